"""Read queries over the metrics table: latest day, trends, distributions.

"Latest day" is the greatest date of the whole table.  It is computed as a
scalar subquery, so with a date-partitioned table Spark prunes the scan to one
partition.  Per-city windows are bounded by the number of stored days of a
city, never by the number of readings, so they stay small at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citymetrics.functions import category_rank
from citymetrics.tables import CURATED_COLUMNS, MEASURE_COLUMNS


def latest_date(metrics: DataFrame) -> Column:
    """The table's greatest date, as a scalar subquery column."""
    return metrics.select(F.max("date")).scalar()


def latest_day(metrics: DataFrame) -> DataFrame:
    """All rows of the table's greatest date."""
    return metrics.where(F.col("date") == latest_date(metrics))


def _check_range(name: str, value: int, low: int, high: int) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {value!r}")


def latest_metrics(metrics: DataFrame, limit: int = 100) -> DataFrame:
    """The latest day's curated rows in city order, first ``limit`` (1..1000) rows."""
    _check_range("limit", limit, 1, 1000)
    return latest_day(metrics).select(*CURATED_COLUMNS).orderBy("city").limit(limit)


def city_trend(metrics: DataFrame, city: str, days: int = 30) -> DataFrame:
    """A city's newest ``days`` rows (1..365), oldest first; exact, case-sensitive city match."""
    if city is None or not str(city).strip():
        raise ValueError("city must be a non-blank name")
    return newest_rows(metrics.where(F.col("city") == F.lit(city)), days)


def newest_rows(one_city: DataFrame, days: int = 30) -> DataFrame:
    """The newest ``days`` rows (1..365) of a frame holding one city, oldest first."""
    _check_range("days", days, 1, 365)
    newest = one_city.orderBy(F.desc("date")).limit(days)
    return newest.select(*CURATED_COLUMNS).orderBy("date")


def all_city_trends(metrics: DataFrame, days: int = 30) -> DataFrame:
    """Every city's newest ``days`` rows in one job (a per-city top-k window)."""
    _check_range("days", days, 1, 365)
    w = Window.partitionBy("city").orderBy(F.desc("date"))
    return (
        metrics.select(*CURATED_COLUMNS)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= days)
        .drop("_rn")
    )


def category_distribution(metrics: DataFrame) -> DataFrame:
    """Latest-day city count per category, most frequent first, NULL left out."""
    counts = (
        latest_day(metrics)
        .where(F.col("pollution_category").isNotNull())
        .groupBy("pollution_category")
        .agg(F.count(F.lit(1)).alias("cities"))
    )
    return counts.orderBy(
        F.desc("cities"), category_rank(F.col("pollution_category")).desc(), F.asc("pollution_category")
    )


def reporting_cities(metrics: DataFrame, default_cities: DataFrame) -> DataFrame:
    """Sorted distinct cities of the latest day; the default list when the table is empty."""
    reporting = latest_day(metrics).select("city")
    empty = metrics.select((F.count(F.lit(1)) == 0).alias("e")).scalar()
    fallback = default_cities.select("city").where(empty)
    return reporting.unionByName(fallback).distinct().orderBy("city")


def metric_series(rows: DataFrame, measures: list[str]) -> DataFrame:
    """Long form ``city, date, metric, value`` of the given measure columns."""
    return rows.unpivot(["city", "date"], measures, "metric", "value")


def latest_metric_series(metrics: DataFrame) -> DataFrame:
    """Latest day's PM2.5, PM10 and temperature per city, in long form."""
    return metric_series(latest_day(metrics), ["pm25_avg", "pm10_avg", "temperature_avg"])


def city_metric_series(metrics: DataFrame, days: int = 30) -> DataFrame:
    """The five measures of every city's newest ``days`` rows, in long form."""
    return metric_series(all_city_trends(metrics, days), MEASURE_COLUMNS)


def latest_per_city(metrics: DataFrame) -> DataFrame:
    """Each city's newest row and how many days it lags the table's latest day."""
    newest = metrics.groupBy("city").agg(
        F.max_by(F.struct(*CURATED_COLUMNS[1:]), F.col("date")).alias("r")
    )
    return newest.select("city", "r.*").withColumn(
        "days_behind", F.datediff(latest_date(metrics), F.col("date")).cast("int")
    )


def stale_cities(metrics: DataFrame, cities: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Tracked cities whose newest row is ``threshold_days`` or more behind, or absent."""
    last = metrics.groupBy("city").agg(F.max("date").alias("last_date"))
    tracked = cities.where(F.col("tracked")).select("city")
    return (
        tracked.join(last, "city", "left")
        .withColumn("days_behind", F.datediff(latest_date(metrics), F.col("last_date")).cast("int"))
        .where(F.col("last_date").isNull() | (F.col("days_behind") >= threshold_days))
        .select("city", "last_date", "days_behind")
    )


def measure_profile(metrics: DataFrame) -> DataFrame:
    """NULL and NaN counts, range and mean of each measure, in one scan."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in MEASURE_COLUMNS:
        c = F.col(m)
        value = F.when(~F.isnan(c), c)
        aggs += [
            F.count_if(c.isNull()).alias(f"{m}__nulls"),
            F.count_if(F.isnan(c)).alias(f"{m}__nans"),
            F.min(value).alias(f"{m}__min"),
            F.max(value).alias(f"{m}__max"),
            F.avg(value).alias(f"{m}__mean"),
        ]
    one = metrics.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col("rows").alias("rows"),
                F.col(f"{m}__nulls").alias("nulls"),
                F.col(f"{m}__nans").alias("nans"),
                F.col(f"{m}__min").alias("min_value"),
                F.col(f"{m}__max").alias("max_value"),
                F.col(f"{m}__mean").alias("mean_value"),
            )
            for m in MEASURE_COLUMNS
        ]
    )
    return one.select(F.inline(rows))


def category_rank_counts(metrics: DataFrame) -> DataFrame:
    """Each stored category value (NULL and empty text included), its rank and row count."""
    return metrics.groupBy("pollution_category").agg(F.count(F.lit(1)).alias("rows")).select(
        "pollution_category", category_rank(F.col("pollution_category")).alias("rank"), "rows"
    )
