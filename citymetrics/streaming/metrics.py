"""Streaming curation: keep the daily metrics current while readings land.

Both feeds are read as one stream (a union with NULLs for the other feed's
measures) and aggregated per (city, date) into the partial sums of the
rounded mean.  No watermark is set: a reading weeks late still updates its
day, and the state holds one row per city day, the size of the curated table
itself.  In update mode each micro-batch carries the full current partial
sums of every city day it touched, so ``foreachBatch`` finishes those days
and replaces them in the output table.  A replayed batch writes the same
rows again, so restarts neither lose nor double count readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from citymetrics.operators import merge
from citymetrics.operators.partials import both_feeds, day_parts, finish_days
from citymetrics.sources.files import complete, exists, read_partitioned
from citymetrics.tables import (
    AIR_READINGS_SCHEMA,
    CURATED_SCHEMA,
    METRICS_SCHEMA,
    WEATHER_READINGS_SCHEMA,
    read_table,
)
from citymetrics.streaming.sources import table_stream
from citymetrics.workspace import new_location

def _start(spark: SparkSession, landing_dir: str, checkpoint_path: str, apply, available_now: bool, max_files):
    """Run the per-city-day partial aggregation over both feeds, handing each micro-batch to ``apply``."""
    air = table_stream(spark, landing_dir, "air_readings", AIR_READINGS_SCHEMA, max_files)
    weather = table_stream(spark, landing_dir, "weather_readings", WEATHER_READINGS_SCHEMA, max_files)
    writer = (
        day_parts(both_feeds(air, weather))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_daily_metrics(
    spark: SparkSession,
    landing_dir: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the curation stream; returns the running ``StreamingQuery``."""
    if not exists(spark, output_path):
        merge.create_empty(spark, output_path, CURATED_SCHEMA, "date")

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge.replace_rows(spark, output_path, finish_days(batch), ["city", "date"], "date", CURATED_SCHEMA)

    return _start(spark, landing_dir, checkpoint_path, apply, available_now, max_files_per_trigger)


def stream_daily_metrics(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Run the curation stream over everything landed in ``tables_dir`` and return the output table."""
    root = new_location(spark, "stream-metrics")
    output_path = output_path or f"{root}/curated"
    checkpoint_path = checkpoint_path or f"{root}/checkpoint"
    start_daily_metrics(spark, tables_dir, output_path, checkpoint_path).awaitTermination()
    return read_partitioned(spark, output_path, CURATED_SCHEMA)


def start_upsert_metrics(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream that upserts every touched city day into the metrics table at ``table_path``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        run_id = f"stream-batch-{batch_id}"
        loaded_at = dt.datetime.now(dt.timezone.utc)
        stamped = merge.stamp(finish_days(batch), run_id, loaded_at)
        merge.replace_rows(spark, table_path, stamped, ["city", "date"], "date", METRICS_SCHEMA)

    return _start(spark, landing_dir, checkpoint_path, apply, available_now, max_files_per_trigger)


def stream_upsert_metrics(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Upsert stream over everything landed in ``tables_dir``, into a copy of the stored metrics table."""
    root = new_location(spark, "stream-upsert")
    table_path = table_path or f"{root}/daily_metrics"
    if not complete(spark, table_path):
        merge.create_table(read_table(spark, tables_dir, "daily_metrics"), table_path)
    checkpoint_path = checkpoint_path or f"{root}/checkpoint"
    start_upsert_metrics(spark, tables_dir, table_path, checkpoint_path).awaitTermination()
    return merge.read_metrics_table(spark, table_path)
