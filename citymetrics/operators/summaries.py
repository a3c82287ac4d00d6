"""Small daily summaries of PM2.5 readings that answer questions about any range of days.

A summary holds a quantile sketch, a distinct-count sketch and exact counts.  Summaries
can be merged, so a range of days costs a few of them instead of all its readings.
Each run stores those of the readings it landed, late ones under their own day;
landing a run date again replaces its summaries and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymetrics.operators.cleaning import clean_air

#: Size of the quantile sketch: ranks are off by about 0.3 % of all values.
SKETCH_SIZE = 1000
#: Binary logarithm of the distinct-count sketch's size: counts are off by about 1.6 %.
COUNT_BITS = 12
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def add_summaries(store: str, air_raw: DataFrame) -> None:
    """Store one summary per day and run date of the readings, in place of earlier ones of these run dates."""
    finite = F.when(F.abs("pm25") < float("inf"), F.col("pm25"))
    summaries = clean_air(air_raw, ["run_date"]).groupBy("run_date", "date").agg(
        F.count("*").alias("rows"),
        F.count(finite).alias("n"),
        F.kll_sketch_agg_double(finite, SKETCH_SIZE).alias("values"),
        F.hll_sketch_agg("city", COUNT_BITS).alias("cities"),
    )
    summaries.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(store)


def trailing_ranges(spark: SparkSession, store: str, days: int) -> DataFrame:
    """``first_date, last_date`` of the ``days`` calendar days that end on each stored day."""
    return spark.read.parquet(store).select(F.date_sub("date", days - 1).alias("first_date"), F.col("date").alias("last_date")).distinct()


def summarise_ranges(spark: SparkSession, store: str, ranges: DataFrame) -> DataFrame:
    """Rows, finite values, their percentiles and the number of cities for each range, from the summaries alone.

    A range without finite values has no percentiles, one without any readings no row.
    """
    wanted = ranges.select("first_date", "last_date", F.explode(F.sequence("first_date", "last_date")).alias("date"))
    merged = wanted.join(spark.read.parquet(store), "date").groupBy("first_date", "last_date").agg(
        F.sum("rows").alias("rows"),
        F.sum("n").alias("n"),
        F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("values")), SKETCH_SIZE).alias("values"),
        F.hll_union_agg("cities").alias("cities"),
    )
    shares = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("values", F.lit(q))).alias(name) for name, q in SHARES.items()]
    return merged.select("first_date", "last_date", "rows", "n", *shares, F.hll_sketch_estimate("cities").alias("cities"))
