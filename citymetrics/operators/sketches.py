"""Approximate summaries of the raw air feed.

These are the aggregates to reach for when the exact answer would need a
full sort or a distinct set per group: Spark's quantile summaries and
HyperLogLog++ both merge partial states, so a hot city is summarised by many
tasks in parallel and only small sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citymetrics.operators.cleaning import clean_air


def pm25_quantiles_approx(air_raw: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per city: finite PM2.5 count and approximate p50, p90, p99.

    ``accuracy`` bounds the rank error by n / accuracy (0.1% by default), and
    the memory of each partial summary by about ``accuracy`` entries.
    """
    pm = F.col("pm25")
    finite = clean_air(air_raw).where(pm.isNotNull() & ~F.isnan(pm) & (F.abs(pm) != float("inf")))
    q = F.percentile_approx(pm, [0.5, 0.9, 0.99], accuracy)
    return finite.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "city", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_cities_per_day(air_raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per date: HyperLogLog estimate of distinct city spellings, and exact clean rows."""
    return clean_air(air_raw).groupBy("date").agg(
        F.approx_count_distinct("city", rsd).alias("cities"), F.count(F.lit(1)).alias("rows")
    )


def heavy_hitter_cities(air_raw: DataFrame, share: float = 0.05) -> DataFrame:
    """Cities (NULL included) holding at least ``share`` of all raw air rows.

    Counting per city is a partial aggregate, so even a city with a third of
    the rows costs one small partial row per task.  The cut-off sits between
    the reported share and 80% of it, so every city at or above ``share`` is
    listed and none far below it.
    """
    counts = air_raw.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return (
        counts.where(F.col("rows") >= F.lit(share * 0.9) * total)
        .select("city", "rows", (F.col("rows") / total).alias("share"))
    )
