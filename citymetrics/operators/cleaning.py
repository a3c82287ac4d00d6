"""Cleaning of raw readings.

Cleaning keeps the city exactly as landed (case, spaces and Unicode form make
distinct cities), reads the reading's own day, and turns measure text into
doubles.  Rows without a city or with an unreadable day are left out of the
clean frame and reported by :func:`reading_rejects`, so every raw row ends up
in exactly one of the two.  All of it is a narrow projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citymetrics.functions import parse_measure, parse_reading_day

AIR_MEASURES = ["pm25", "pm10", "no2"]
WEATHER_MEASURES = ["temperature", "humidity"]


def _day(raw: DataFrame):
    return parse_reading_day(F.col("date"), F.col("run_date"))


def clean_readings(raw: DataFrame, measures: list[str], keep: list[str] | None = None) -> DataFrame:
    """Clean rows of a raw feed: ``city, date, <measures>`` plus any ``keep`` columns."""
    keep = keep or []
    cols = (
        [F.col("city"), _day(raw).alias("date")]
        + [parse_measure(F.col(m)).alias(m) for m in measures]
        + [F.col(k) for k in keep]
    )
    return raw.where(F.col("city").isNotNull()).select(*cols).where(F.col("date").isNotNull())


def clean_air(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean air readings: ``city, date, pm25, pm10, no2``."""
    return clean_readings(raw, AIR_MEASURES, keep)


def clean_weather(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean weather readings: ``city, date, temperature, humidity``."""
    return clean_readings(raw, WEATHER_MEASURES, keep)


def rejected_readings(raw: DataFrame, feed: str) -> DataFrame:
    """Raw rows of one feed that cleaning leaves out, with the reason."""
    reason = (
        F.when(F.col("city").isNull(), F.lit("null_city"))
        .when(_day(raw).isNull(), F.lit("bad_date"))
    )
    return raw.select(
        F.lit(feed).alias("feed"),
        "reading_id",
        "run_date",
        "city",
        "date",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def reading_rejects(air_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Quarantine of both feeds: ``feed, reading_id, run_date, city, date, reason``."""
    return rejected_readings(air_raw, "air").unionByName(rejected_readings(weather_raw, "weather"))
