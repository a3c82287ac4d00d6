"""Gap filling: locating cities, finding missing city days, imputing placeholders.

A tracked city with no landed reading on a run date gets one placeholder row
whose values are drawn from a hash of (city, run date, feed), so reruns and
any partitioning give the same values.  Placeholders are whole rows marked
``source='fallback'``; no cell of a landed row is ever filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citymetrics.functions import uniform

FALLBACK = "fallback"


def locate_cities(requested: DataFrame, cities: DataFrame) -> DataFrame:
    """Coordinates of each distinct requested city spelling (exact name match)."""
    asked = requested.select("city").where(F.col("city").isNotNull()).distinct()
    coords = cities.select("city", "lat", "lon")
    return asked.join(coords, "city", "left").select(
        "city", "lat", "lon", (F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("located")
    )


def missing_city_days(cities: DataFrame, landed: DataFrame, run_dates: DataFrame | None = None) -> DataFrame:
    """Tracked cities without any landed row on each run date: ``city, run_date``.

    The run dates (by default those present in ``landed``) number one per
    day, so they travel as one small sorted array.  Each city's landed run
    dates are gathered as a set (at most one entry per day, built with
    partial aggregation, so a hot city costs no more than any other), and
    the missing dates are the difference of the two arrays.  Only missing
    (city, run date) pairs are ever produced; no grid of all pairs is built.
    """
    dates = (run_dates if run_dates is not None else landed).select("run_date").distinct()
    all_dates = dates.agg(F.sort_array(F.collect_list("run_date"))).scalar()
    present = (
        landed.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.collect_set("run_date").alias("have"))
    )
    none = F.array().cast("array<date>")
    return (
        cities.where(F.col("tracked"))
        .select("city")
        .join(present, "city", "left")
        .select("city", F.explode(F.array_except(all_dates, F.coalesce(F.col("have"), none))).alias("run_date"))
    )


def impute_air(missing: DataFrame, cities: DataFrame) -> DataFrame:
    """Placeholder air readings for missing (city, run_date) keys.

    pm25 = baseline + U(-5, 25), pm10 = pm25 x U(1.3, 1.8), no2 = U(5, 45),
    each rounded to one decimal; ``date`` is the run date as text.
    """
    keyed = missing.join(cities.select("city", "baseline_pm25"), "city", "left")
    key = [F.col("city"), F.col("run_date")]
    pm25 = F.round(F.col("baseline_pm25") + uniform(-5.0, 25.0, "air.pm25", *key), 1)
    return keyed.select(
        "city",
        F.date_format("run_date", "yyyy-MM-dd").alias("date"),
        pm25.alias("pm25"),
        F.round(pm25 * uniform(1.3, 1.8, "air.pm10", *key), 1).alias("pm10"),
        F.round(uniform(5.0, 45.0, "air.no2", *key), 1).alias("no2"),
        F.lit(FALLBACK).alias("source"),
        "run_date",
    )


def impute_weather(missing: DataFrame) -> DataFrame:
    """Placeholder weather readings: temperature U(5, 35), humidity U(30, 90), one decimal."""
    key = [F.col("city"), F.col("run_date")]
    return missing.select(
        "city",
        F.date_format("run_date", "yyyy-MM-dd").alias("date"),
        F.round(uniform(5.0, 35.0, "weather.temperature", *key), 1).alias("temperature"),
        F.round(uniform(30.0, 90.0, "weather.humidity", *key), 1).alias("humidity"),
        F.lit(FALLBACK).alias("source"),
        "run_date",
    )


def _as_text(col: str):
    return F.format_string("%.1f", F.col(col))


def fill_gaps(landed: DataFrame, placeholders: DataFrame, measures: list[str], fill: bool = True) -> DataFrame:
    """Landed rows unchanged, plus the placeholder rows with measures as one-decimal text."""
    cols = ["run_date", "city", "date", *measures, "source"]
    out = landed.select(*cols)
    if not fill:
        return out
    filler = placeholders.select(
        "run_date", "city", "date", *[_as_text(m).alias(m) for m in measures], "source"
    )
    return out.unionByName(filler)
