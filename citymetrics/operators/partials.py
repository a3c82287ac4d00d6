"""Curation from partial sums, for jobs that see the readings bit by bit.

A city day is fully described by a few sums per measure, which can be added up over
any split of its readings: micro-batches of a stream, or the landings of single runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citymetrics.functions import categorize_pm25
from citymetrics.functions.numbers import mean_from_parts, mean_parts, merged_parts
from citymetrics.operators.cleaning import AIR_MEASURES, WEATHER_MEASURES, clean_air, clean_weather
from citymetrics.tables import CURATED_COLUMNS

MEASURES = AIR_MEASURES + WEATHER_MEASURES
KEY = ["city", "date"]


def both_feeds(air: DataFrame, weather: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean rows of both feeds as one frame: city, date, five measures, is_air and any ``keep`` columns."""
    feeds = []
    for clean, own, is_air in ((clean_air(air, keep), AIR_MEASURES, True), (clean_weather(weather, keep), WEATHER_MEASURES, False)):
        measures = [F.col(m) if m in own else F.lit(None).cast("double").alias(m) for m in MEASURES]
        feeds.append(clean.select(*KEY, *measures, F.lit(is_air).alias("is_air"), *(keep or [])))
    return feeds[0].unionByName(feeds[1])


def day_parts(readings: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Per key: air row count and the mean parts of every measure."""
    return readings.groupBy(*key).agg(F.count_if("is_air").alias("air_rows"), *[p for m in MEASURES for p in mean_parts(m)])


def merge_parts(parts: DataFrame) -> DataFrame:
    """Parts of the same city day added up."""
    return parts.groupBy(*KEY).agg(F.sum("air_rows").alias("air_rows"), *[p for m in MEASURES for p in merged_parts(m)])


def finish_days(parts: DataFrame) -> DataFrame:
    """Curated rows from parts; days without air readings give no row."""
    means = [mean_from_parts(m).alias(f"{m}_avg") for m in MEASURES]
    finished = parts.where("air_rows > 0").select(*KEY, *means)
    return finished.withColumn("pollution_category", categorize_pm25(F.col("pm25_avg"))).select(*CURATED_COLUMNS)
