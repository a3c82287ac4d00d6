"""Data-quality checks on the latest day of the metrics table, and the quality log.

The three checks run as one conditional aggregate over the latest day, so a
check costs one pass over one date partition whatever the number of cities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citymetrics.operators.reports import latest_day

CHECK_NAMES = ["non_empty_metrics", "pm25_in_range", "category_present"]


def quality_checks(metrics: DataFrame, low: float = 0.0, high: float = 1000.0) -> DataFrame:
    """Three rows ``check_name, passed, details`` for the table's latest day.

    * non_empty_metrics: the day has rows (``row_count=N``);
    * pm25_in_range: no PM2.5 mean outside [low, high], NaN counted as out
      (``out_of_range=N``);
    * category_present: no NULL or empty category (``missing=N``).
    """
    pm, cat = F.col("pm25_avg"), F.col("pollution_category")
    counts = latest_day(metrics).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(pm.isNotNull() & ~pm.between(low, high)).alias("out_of_range"),
        F.count_if(cat.isNull() | (cat == F.lit(""))).alias("missing"),
    )
    checks = F.array(
        F.struct(
            F.lit("non_empty_metrics").alias("check_name"),
            (F.col("row_count") > 0).alias("passed"),
            F.concat(F.lit("row_count="), F.col("row_count").cast("string")).alias("details"),
        ),
        F.struct(
            F.lit("pm25_in_range").alias("check_name"),
            (F.col("out_of_range") == 0).alias("passed"),
            F.concat(F.lit("out_of_range="), F.col("out_of_range").cast("string")).alias("details"),
        ),
        F.struct(
            F.lit("category_present").alias("check_name"),
            (F.col("missing") == 0).alias("passed"),
            F.concat(F.lit("missing="), F.col("missing").cast("string")).alias("details"),
        ),
    )
    return counts.select(F.inline(checks))


def stamp_results(checks: DataFrame, run_id: str, checked_at: dt.datetime) -> DataFrame:
    """Quality-log rows: ``run_id, check_name, passed, details, checked_at``."""
    return checks.select(
        F.lit(run_id).alias("run_id"),
        "check_name",
        "passed",
        "details",
        F.lit(checked_at).cast("timestamp").alias("checked_at"),
    )


def quality_history(results: DataFrame) -> DataFrame:
    """Per check name: logged results, runs, failures and the latest outcome."""
    return results.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("run_id").alias("runs"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.max("checked_at").alias("last_checked_at"),
        F.max(F.struct("checked_at", "id", "passed"))["passed"].alias("last_passed"),
    )


def failed_runs(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Runs with failed checks, with the status their ledger row shows."""
    failed = (
        results.where(~F.col("passed") & F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.array_sort(F.collect_set("check_name")).alias("failed_checks"),
            F.count(F.lit(1)).alias("failures"),
        )
    )
    return failed.join(ledger.select("run_id", F.col("status").alias("ledger_status")), "run_id", "left")
