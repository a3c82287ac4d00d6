"""Declared validation rules for stored tables.

A rule names a condition under which a row breaks it.  All rules of a table are
evaluated in one pass, which yields for every row the names of the rules it breaks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citymetrics.functions import categorize_pm25, parse_measure, parse_reading_day
from citymetrics.operators.cleaning import AIR_MEASURES, WEATHER_MEASURES
from citymetrics.workspace import stored

#: Added to every checked row: the names of the rules it breaks.
BROKEN = "broken_rules"
#: Up to so many known values are sent to all tasks, so that the checked rows stay where they are.
FEW_VALUES = 100_000
#: Size of the bitmap that tells most single values from repeated ones: 16 MB at most.
MOST_BITS = 1 << 27


@dataclass(frozen=True)
class Rule:
    """``broken`` tells which rows break the rule; NULL counts as kept.

    With ``known_in`` the rule demands that ``column`` occurs in that table's column of
    the same name.  With ``once`` it demands that no other row has the same ``column``.
    """

    name: str
    broken: Column | None = None
    column: str | None = None
    known_in: str | None = None
    once: bool = False


def _reading_rules(measures: list[str]) -> list[Rule]:
    unreadable = [F.col(m).isNotNull() & parse_measure(F.col(m)).isNull() for m in measures]
    return [
        Rule("city_known", column="city", known_in="cities"),
        Rule("date_readable", F.col("date").isNotNull() & parse_reading_day(F.col("date"), F.lit(None)).isNull()),
        Rule("measures_numeric", F.greatest(*unreadable)),
        Rule("id_once", column="reading_id", once=True),
    ]


def layer_rules() -> dict[str, list[Rule]]:
    """The rules of the raw and metrics tables."""
    return {
        "air_readings": _reading_rules(AIR_MEASURES),
        "weather_readings": _reading_rules(WEATHER_MEASURES),
        "daily_metrics": [
            Rule("city_known", column="city", known_in="cities"),
            Rule("run_known", column="run_id", known_in="run_ledger"),
            Rule("category_matches", ~F.col("pollution_category").eqNullSafe(categorize_pm25(F.col("pm25_avg")))),
            Rule("humidity_in_range", ~F.col("humidity_avg").between(0, 100)),
        ],
    }


def _perhaps_among(values: DataFrame, column: str, count: int) -> tuple[DataFrame, Column, Column]:
    """A bitmap of hashed values: the table of its pieces, a row's condition to join its piece, and whether its bit is set.

    All values among ``values`` have their bit set, and few others do.
    """
    bits = min(MOST_BITS, max(1 << 15, 32 * count))
    place = F.pmod(F.xxhash64(column), F.lit(bits))
    pieces = values.groupBy(F.bitmap_bucket_number(place).alias("_piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return pieces, F.col("_piece") == F.bitmap_bucket_number(place), F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def _flag_repeated(table: DataFrame, given: DataFrame, column: str, flag: str) -> DataFrame:
    """The table with ``flag`` set where another row of the ``given`` one has the same ``column``.

    Only the values travel to be counted, then the rows that may have a repeated one.
    """
    counted = given.where(F.col(column).isNotNull()).groupBy(column).count()
    repeated = stored(counted.where("count > 1").select(column), "repeated")
    pieces, same_piece, perhaps = _perhaps_among(repeated, column, repeated.count())
    tested = table.join(F.broadcast(pieces), same_piece, "left").withColumn("_perhaps", perhaps).drop("_piece", "_bits")
    single = tested.where(~F.col("_perhaps")).withColumn(flag, F.lit(None).cast("boolean"))
    others = tested.where("_perhaps").join(repeated.withColumn(flag, F.lit(True)), column, "left")
    return single.unionByName(others).drop("_perhaps")


def check_rows(table: DataFrame, rules: list[Rule], known: dict[str, DataFrame]) -> DataFrame:
    """All rows of the table with the names of the rules they break, in the order of the rules.

    ``known`` holds the tables that rules refer to.  Names and ids are looked up by joins
    on their distinct values, so that a value with very many rows is checked in parallel.
    Ids that must not repeat are counted at once.
    """
    tests, given = [], table
    for rule in rules:
        flag = f"_{rule.name}"
        if rule.once:
            table = _flag_repeated(table, given, rule.column, flag)
            broken = F.col(flag)
        elif rule.known_in:
            values = known[rule.known_in].select(rule.column).where(F.col(rule.column).isNotNull()).distinct()
            values = values.withColumn(flag, F.lit(True))
            few = values.limit(FEW_VALUES + 1).count() <= FEW_VALUES
            table = table.join(F.broadcast(values) if few else values, rule.column, "left")
            broken = F.col(flag).isNull()
        else:
            broken = rule.broken
        tests.append(F.when(broken, F.lit(rule.name)))
    flags = [c for c in table.columns if c in {f"_{r.name}" for r in rules}]
    return table.withColumn(BROKEN, F.array_compact(F.array(*tests))).drop(*flags)


def count_failures(name: str, rules: list[Rule], checked: int, failing: DataFrame) -> DataFrame:
    """One row per rule: rows checked, rows that break it, and whether there are none."""
    declared = failing.sparkSession.createDataFrame([(name, r.name, checked) for r in rules], "table_name string, rule string, checked long")
    failures = failing.select(F.explode(BROKEN).alias("rule")).groupBy("rule").agg(F.count("*").alias("failed"))
    failed = F.coalesce("failed", F.lit(0))
    return declared.join(failures, "rule", "left").select("table_name", "rule", "checked", failed.alias("failed"), (failed == 0).alias("passed"))
