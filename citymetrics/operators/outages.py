"""Spells in which a source kept failing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citymetrics.functions import utc_date


def _joined(spans: DataFrame, per: list[str], gap_seconds: float) -> DataFrame:
    """Spans (feed, start, end) joined where each starts less than the gap after all before it ended."""
    order = Window.partitionBy(*per).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("start") - F.unix_micros(reached) >= F.lit(int(gap_seconds * 1e6)), F.lit(True))
    numbered = spans.withColumn("apart", apart.cast("int")).withColumn("spell", F.sum("apart").over(order))
    return numbered.groupBy(*per, "spell").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("spell")


def source_outages(fetches: DataFrame, failed: Column, gap_minutes: float = 60.0) -> DataFrame:
    """One row per outage of each feed: span, failed and all fetches in it, and the cities hit.

    ``fetches`` has feed, city and fetched_at; ``failed`` tells which of them failed.
    Failures belong together while each follows the one before by less than the gap;
    successes in between don't end an outage.  Fetches without a time are left out.

    Failures are first joined within each day, so only one row for each spell of a day is
    left for the pass over a whole feed.
    """
    fetches = fetches.where("fetched_at IS NOT NULL").select("feed", "city", "fetched_at", F.coalesce(failed, F.lit(False)).alias("failed"))
    fetches = fetches.withColumn("day", utc_date(F.col("fetched_at")))
    moments = fetches.where("failed").select("feed", "day", F.col("fetched_at").alias("start"), F.col("fetched_at").alias("end")).distinct()
    spells = _joined(_joined(moments, ["feed", "day"], gap_minutes * 60).drop("day"), ["feed"], gap_minutes * 60)
    days = F.explode(F.sequence(utc_date(F.col("start")), utc_date(F.col("end"))))
    inside = fetches.join(spells.withColumn("day", days), ["feed", "day"]).where(F.col("fetched_at").between(F.col("start"), F.col("end")))
    return inside.groupBy("feed", F.col("start").alias("started_at"), F.col("end").alias("ended_at")).agg(
        F.count_if("failed").alias("failed"),
        F.count("*").alias("fetches"),
        F.array_sort(F.collect_set(F.when(F.col("failed"), F.col("city")))).alias("cities"),
    )
