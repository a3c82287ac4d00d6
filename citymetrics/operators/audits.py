"""Audits of the raw reading feeds and of the stored metrics table.

They explain what the curated table hides: imputed rows, re-landed records,
late arrivals, out-of-range spikes, city spellings that split one city, and
stored days that no longer match a recomputation.  Each is one or two
aggregations with map-side combine, so hot cities do not skew the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymetrics.functions import categorize_pm25, parse_measure, parse_reading_day, utc_date
from citymetrics.operators.cleaning import clean_air, clean_weather, reading_rejects
from citymetrics.sources.payloads import payload_rejects
from citymetrics.tables import MEASURE_COLUMNS


def categorize_readings(air_raw: DataFrame) -> DataFrame:
    """Severity label of every raw PM2.5 text, read by the cleaning rule."""
    return air_raw.select(
        "reading_id", "pm25", categorize_pm25(parse_measure(F.col("pm25"))).alias("pollution_category")
    )


def coverage_report(air_raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Per tracked city: days with measured air readings, imputed-only days, and their span."""
    per_day = (
        clean_air(air_raw, keep=["source"])
        .groupBy("city", "date")
        .agg(
            F.max(F.col("source") == "openaq").alias("measured"),
            F.min(F.col("source") == "fallback").alias("imputed_only"),
        )
        .withColumn("counted", F.col("measured") | F.col("imputed_only"))
    )
    per_city = per_day.groupBy("city").agg(
        F.count_if(F.col("measured")).alias("measured_days"),
        F.count_if(~F.col("measured") & F.col("imputed_only")).alias("fallback_days"),
        F.min(F.when(F.col("counted"), F.col("date"))).alias("first_date"),
        F.max(F.when(F.col("counted"), F.col("date"))).alias("last_date"),
    )
    tracked = cities.where(F.col("tracked")).select("city")
    return tracked.join(per_city, "city", "left").select(
        "city",
        F.coalesce("measured_days", F.lit(0)).alias("measured_days"),
        F.coalesce("fallback_days", F.lit(0)).alias("fallback_days"),
        (F.coalesce("measured_days", F.lit(0)) + F.coalesce("fallback_days", F.lit(0))).alias("covered_days"),
        "first_date",
        "last_date",
    )


def fallback_share_per_day(air_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Per feed and run date: landed rows, imputed rows and their share."""

    def one(raw: DataFrame, feed: str) -> DataFrame:
        return raw.groupBy("run_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("source") == "fallback").alias("fallback_rows")
        ).select(F.lit(feed).alias("feed"), "run_date", "rows", "fallback_rows")

    both = one(air_raw, "air").unionByName(one(weather_raw, "weather"))
    return both.withColumn("fallback_share", F.col("fallback_rows") / F.col("rows"))


def duplicate_readings(raw: DataFrame, feed: str) -> DataFrame:
    """Re-landed records of one feed.

    Rows that share a ``reading_id`` are whole copies of one record, so counting by
    id finds the distinct and the repeated ones.  City and day are read for the
    repeated records only, to count the distinct clean city days they fall on.
    """
    copies = raw.groupBy(F.col("reading_id").alias("_id")).agg(F.count(F.lit(1)).alias("copies"))
    repeated = copies.where(F.col("copies") > 1)
    day = parse_reading_day(F.col("date"), F.col("run_date"))
    days = (
        raw.join(repeated, F.col("reading_id").eqNullSafe(F.col("_id")), "left_semi")
        .select("city", day.alias("day"))
        .where(F.col("city").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    none = F.lit(0).cast("bigint")
    counted = copies.agg(
        F.coalesce(F.sum("copies"), none).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_ids"),
    ).withColumn("affected_city_days", none)
    affected = days.agg(F.count(F.lit(1)).alias("affected_city_days")).select(
        none.alias("rows"), none.alias("distinct_rows"), none.alias("repeated_ids"), "affected_city_days"
    )
    totals = counted.unionByName(affected).agg(*[F.sum(c).alias(c) for c in counted.columns])
    return totals.select(
        F.lit(feed).alias("feed"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_ids",
        "affected_city_days",
    )


def duplicate_readings_report(air_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Re-landed records of both feeds, which the daily means count again."""
    return duplicate_readings(air_raw, "air").unionByName(duplicate_readings(weather_raw, "weather"))


def late_arrivals(air_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Histogram of landing delay in days (UTC landing day minus reading day), per feed."""

    def one(clean: DataFrame, feed: str) -> DataFrame:
        lag = F.datediff(utc_date(F.col("landed_at")), F.col("date")).cast("int")
        return clean.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("feed"), "lag_days", "rows"
        )

    return one(clean_air(air_raw, keep=["landed_at"]), "air").unionByName(
        one(clean_weather(weather_raw, keep=["landed_at"]), "weather")
    )


def raw_pm25_out_of_range(air_raw: DataFrame, low: float = 0.0, high: float = 1000.0) -> DataFrame:
    """Per city, clean PM2.5 readings outside [low, high] (NaN and infinities included)."""
    pm = F.col("pm25")
    out = pm.isNotNull() & ~pm.between(low, high)
    return (
        clean_air(air_raw)
        .groupBy("city")
        .agg(
            F.count_if(out).alias("out_of_range"),
            F.count_if(out & (pm < low)).alias("negative"),
            F.count(pm).alias("readings"),
        )
        .where(F.col("out_of_range") > 0)
    )


@F.pandas_udf(T.StringType())
def _canonical_city(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", s.strip(" ")).lower(), na_action="ignore")


def city_spelling_variants(air_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Canonical city names reached by two or more exact spellings.

    Spellings are first reduced to distinct values with their row counts, so
    the Unicode normalisation (a vectorised pandas UDF, since Spark has no NFC
    function) runs once per spelling, not once per reading.
    """
    spellings = (
        air_raw.select("city")
        .unionByName(weather_raw.select("city"))
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    canon = spellings.withColumn("canonical", _canonical_city(F.col("city")))
    return (
        canon.groupBy("canonical")
        .agg(F.array_sort(F.collect_list("city")).alias("variants"), F.sum("rows").alias("rows"))
        .where(F.size("variants") >= 2)
    )


def metrics_reconciliation(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """City days where the stored table and a fresh recomputation disagree."""
    compared = MEASURE_COLUMNS + ["pollution_category"]
    s = stored.select("city", "date", F.lit(True).alias("_s"), *[F.col(c).alias(f"s_{c}") for c in compared])
    r = recomputed.select("city", "date", F.lit(True).alias("_r"), *[F.col(c).alias(f"r_{c}") for c in compared])
    both = s.join(r, ["city", "date"], "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in compared])
    )
    status = (
        F.when(F.col("_r").isNull(), F.lit("only_stored"))
        .when(F.col("_s").isNull(), F.lit("only_recomputed"))
        .when(F.size(diffs) > 0, F.lit("differs"))
    )
    return (
        both.select(
            "city",
            "date",
            status.alias("status"),
            F.when(F.col("_s") & F.col("_r"), diffs).otherwise(F.array().cast("array<string>")).alias("differing"),
        )
        .where(F.col("status").isNotNull())
    )


def quarantine_summary(
    air_raw: DataFrame, weather_raw: DataFrame, air_payloads: DataFrame, weather_payloads: DataFrame
) -> DataFrame:
    """Per landed table, run date and reason: quarantined rows and their share of what landed.

    Brings the reading and payload quarantines together so a bad landing (a
    source outage, a date format change) shows up as one spike per run date.
    """
    rejected = (
        reading_rejects(air_raw, weather_raw)
        .select(F.concat("feed", F.lit("_readings")).alias("source_table"), "run_date", "reason")
        .unionByName(
            payload_rejects(air_payloads, weather_payloads).select(
                F.concat("feed", F.lit("_payloads")).alias("source_table"), "run_date", "reason"
            )
        )
        .groupBy("source_table", "run_date", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    landed = None
    for name, df in [
        ("air_readings", air_raw),
        ("weather_readings", weather_raw),
        ("air_payloads", air_payloads),
        ("weather_payloads", weather_payloads),
    ]:
        counts = df.groupBy("run_date").agg(F.count(F.lit(1)).alias("landed")).withColumn("source_table", F.lit(name))
        landed = counts if landed is None else landed.unionByName(counts)
    return rejected.join(landed, ["source_table", "run_date"], "left").select(
        "source_table", "run_date", "reason", "rows", "landed", (F.col("rows") / F.col("landed")).alias("share")
    )
