"""Parsing landed API payloads into reading rows.

Bodies are JSON text as received.  A body must be one whole JSON value; it is
then opened level by level, each part kept as JSON text until it is needed, so an
oddly shaped part never spoils its neighbours.  Measures are read as text and
converted by the same rule as landed readings, so ``"47.72"`` and ``47.72``
give the same number.  Everything is a narrow projection: parsing scales
with the number of payloads and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citymetrics.functions import parse_measure

AIR_PARAMETERS = ["pm25", "pm10", "no2"]
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CURRENT = "current struct<temperature_2m string, relative_humidity_2m string>"


def _with_parsed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that later filters and projections reuse instead of parsing again."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _opened(payloads: DataFrame, schema: str) -> DataFrame:
    """Payloads with ``_valid`` (the body is exactly one JSON value) and ``_j``, the body's fields.

    Spark's parser ignores text after a value.  Inside an array with a known last
    element, such text, a missing value or a second one shows.
    """
    array = F.concat(F.lit("["), F.col("body"), F.lit(',"end"]'))
    parts = _with_parsed(payloads, "_parts", F.from_json(array, "array<string>", _STRICT))
    valid = F.coalesce((F.size("_parts") == 2) & (F.get("_parts", F.lit(1)) == "end"), F.lit(False))
    fields = F.when(valid, F.from_json(F.get("_parts", F.lit(0)), schema, _STRICT))
    return _with_parsed(parts.withColumn("_valid", valid), "_j", fields).drop("_parts")


def _day_text(col: str = "run_date") -> Column:
    return F.date_format(F.col(col), "yyyy-MM-dd")


def _air_stage(payloads: DataFrame) -> DataFrame:
    """Payload columns plus the opened body and the reject reason (NULL when usable)."""
    reason = (
        F.when(F.col("status_code") != 200, F.lit("http_status"))
        .when(~F.col("_valid"), F.lit("bad_json"))
        .when(~F.coalesce(F.size("_j.results") > 0, F.lit(False)), F.lit("no_results"))
    )
    return _opened(payloads, "results array<string>").withColumn("_reason", reason)


def _sensors(result: Column) -> Column:
    """The sensors of one result as parameter ``name`` and latest ``value``, both text."""
    return F.transform(
        F.from_json(result, "sensors array<string>", _STRICT)["sensors"],
        lambda s: F.struct(
            F.get_json_object(s, "$.parameter.name").alias("name"), F.get_json_object(s, "$.latest.value").alias("value")
        ),
    )


def _last_value(parameter: str) -> Column:
    """Value of the last sensor in array order naming ``parameter`` with a non-NULL value."""
    matching = F.filter("_sensors", lambda s: (s["name"] == F.lit(parameter)) & s["value"].isNotNull())
    return parse_measure(F.try_element_at(matching, F.lit(-1))["value"])


def parse_air_payloads(payloads: DataFrame) -> DataFrame:
    """One reading row per usable air payload, from the first result's sensors.

    Columns: payload_id, city, date, pm25, pm10, no2, source ('openaq'), run_date.
    A first result without sensors gives a row of NULL measures.
    """
    usable = _air_stage(payloads).where(F.col("_reason").isNull())
    usable = _with_parsed(usable, "_sensors", _sensors(F.get("_j.results", F.lit(0))))
    return usable.select(
        "payload_id",
        "city",
        _day_text().alias("date"),
        *[_last_value(p).alias(p) for p in AIR_PARAMETERS],
        F.lit("openaq").alias("source"),
        "run_date",
    )


def _weather_stage(payloads: DataFrame) -> DataFrame:
    """Payload columns plus the opened body and the reject reason (NULL when usable)."""
    current = F.col("_j.current")
    reason = (
        F.when(F.col("status_code") != 200, F.lit("http_status"))
        .when(~F.col("_valid"), F.lit("bad_json"))
        .when(current.isNull(), F.lit("no_current"))
        .when(current["temperature_2m"].isNull() & current["relative_humidity_2m"].isNull(), F.lit("no_values"))
    )
    return _opened(payloads, _CURRENT).withColumn("_reason", reason)


def parse_weather_payloads(payloads: DataFrame) -> DataFrame:
    """One reading row per usable weather payload, from the current conditions.

    Columns: payload_id, city, date, temperature, humidity, source ('open-meteo'), run_date.
    """
    usable = _weather_stage(payloads).where(F.col("_reason").isNull())
    return usable.select(
        "payload_id",
        "city",
        _day_text().alias("date"),
        parse_measure(F.col("_j.current.temperature_2m")).alias("temperature"),
        parse_measure(F.col("_j.current.relative_humidity_2m")).alias("humidity"),
        F.lit("open-meteo").alias("source"),
        "run_date",
    )


def _rejects(staged: DataFrame, feed: str) -> DataFrame:
    return staged.where(F.col("_reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "payload_id", "city", "run_date", "status_code", F.col("_reason").alias("reason")
    )


def air_payload_rejects(payloads: DataFrame) -> DataFrame:
    """Air payloads that give no reading, with the first reason that rules each out."""
    return _rejects(_air_stage(payloads), "air")


def weather_payload_rejects(payloads: DataFrame) -> DataFrame:
    """Weather payloads that give no reading, with the first reason that rules each out."""
    return _rejects(_weather_stage(payloads), "weather")


def payload_rejects(air_payloads: DataFrame, weather_payloads: DataFrame) -> DataFrame:
    """Quarantine of both feeds: ``feed, payload_id, city, run_date, status_code, reason``."""
    return air_payload_rejects(air_payloads).unionByName(weather_payload_rejects(weather_payloads))


def fetch_outcomes(payloads: DataFrame, feed: str) -> DataFrame:
    """All payloads of one feed (``air`` or ``weather``) with the reason that rules each out, NULL for usable ones."""
    staged = {"air": _air_stage, "weather": _weather_stage}[feed](payloads)
    return staged.select(F.lit(feed).alias("feed"), "city", "fetched_at", F.col("_reason").alias("reason"))


def payload_status_per_run_date(air_payloads: DataFrame, weather_payloads: DataFrame) -> DataFrame:
    """Per feed, run date, HTTP status and outcome ('ok' or the reject reason): payloads and their share of the day."""

    def one(staged: DataFrame, feed: str) -> DataFrame:
        return staged.groupBy(
            F.lit(feed).alias("feed"), "run_date", "status_code", F.coalesce("_reason", F.lit("ok")).alias("outcome")
        ).agg(F.count(F.lit(1)).alias("payloads"))

    counts = one(_air_stage(air_payloads), "air").unionByName(one(_weather_stage(weather_payloads), "weather"))
    landed = F.sum("payloads").over(Window.partitionBy("feed", "run_date"))
    return counts.withColumn("share", F.col("payloads") / landed)


def sensor_parameter_inventory(payloads: DataFrame) -> DataFrame:
    """Every sensor of every result of valid 200 payloads, counted per parameter name."""
    opened = _opened(payloads.where(F.col("status_code") == 200), "results array<string>")
    results = opened.select("payload_id", F.explode("_j.results").alias("result"))
    sensors = results.select("payload_id", F.explode(_sensors(F.col("result"))).alias("s"))
    per_payload = sensors.groupBy(F.col("s.name").alias("parameter_name"), "payload_id").agg(
        F.count(F.lit(1)).alias("sensors"), F.count(F.col("s.value")).alias("with_value")
    )
    return per_payload.groupBy("parameter_name").agg(
        F.sum("sensors").alias("sensors"),
        F.count(F.lit(1)).alias("payloads"),
        F.sum("with_value").alias("with_value"),
    )
