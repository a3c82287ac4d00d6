"""Streaming jobs over the landing feeds: payload parsing, reading quarantine, landing counts, range alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymetrics.functions import utc_date
from citymetrics.operators import merge
from citymetrics.operators.cleaning import clean_air, reading_rejects
from citymetrics.plans.sql_parts import clean_air_sql
from citymetrics.sources import files, payloads
from citymetrics.streaming.sources import table_stream
from citymetrics.tables import AIR_READINGS_SCHEMA, PAYLOADS_SCHEMA, WEATHER_READINGS_SCHEMA
from citymetrics.workspace import new_location

PARSED_AIR_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("pm25", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
        T.StructField("no2", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("run_date", T.DateType()),
    ]
)
PAYLOAD_REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
READING_REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
LANDING_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("window_day", T.DateType()),
    ]
)
ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("pm25", T.DoubleType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


# --------------------------------------------------------------------------- payload parsing


def start_parse_air_payloads(
    spark: SparkSession,
    landing_dir: str,
    readings_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Start two file-sink queries over one payload stream: readings by run date, and the quarantine.

    The file sink commits each micro-batch in its own log, and readers of the
    output folders see committed batches only, so every payload lands exactly
    once even across stops and restarts.
    """
    stream = table_stream(spark, landing_dir, "air_payloads", PAYLOADS_SCHEMA)
    readings = _trigger(
        payloads.parse_air_payloads(stream)
        .writeStream.format("parquet")
        .partitionBy("run_date")
        .option("checkpointLocation", f"{checkpoint_path}/readings"),
        available_now,
    ).start(readings_path)
    rejects = _trigger(
        payloads.air_payload_rejects(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_path}/quarantine"),
        available_now,
    ).start(quarantine_path)
    return readings, rejects


def stream_parse_air_payloads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Parse every landed air payload as a stream; returns the appended readings."""
    root = root or new_location(spark, "stream-payloads")
    queries = start_parse_air_payloads(
        spark, tables_dir, f"{root}/readings", f"{root}/quarantine", f"{root}/checkpoint"
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(PARSED_AIR_SCHEMA).parquet(f"{root}/readings").select(
        *[f.name for f in PARSED_AIR_SCHEMA.fields]
    )


def read_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PAYLOAD_REJECTS_SCHEMA).parquet(f"{root}/quarantine")


# --------------------------------------------------------------------------- reading quarantine


def start_reading_rejects(
    spark: SparkSession, landing_dir: str, quarantine_path: str, checkpoint_path: str, available_now: bool = True
):
    """Start appending raw readings of both feeds that cleaning leaves out, each landed copy once.

    The file sink's own log makes every micro-batch count once across restarts.
    """
    air = table_stream(spark, landing_dir, "air_readings", AIR_READINGS_SCHEMA)
    weather = table_stream(spark, landing_dir, "weather_readings", WEATHER_READINGS_SCHEMA)
    rejects = reading_rejects(air, weather).writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    return _trigger(rejects, available_now).start(quarantine_path)


def stream_reading_rejects(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The reading quarantine over everything landed in ``tables_dir``."""
    root = root or new_location(spark, "stream-rejects")
    start_reading_rejects(spark, tables_dir, f"{root}/quarantine", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(READING_REJECTS_SCHEMA).parquet(f"{root}/quarantine")


# --------------------------------------------------------------------------- landing counts


def hourly_landing_counts(readings: DataFrame) -> DataFrame:
    """Landed rows per whole UTC hour of ``landed_at`` and source."""
    w = F.window("landed_at", "1 hour")
    return readings.groupBy(w.alias("w"), "source").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "source",
        "rows",
        utc_date(F.col("w.start")).alias("window_day"),
    )


def start_landing_counts(
    spark: SparkSession, landing_dir: str, output_path: str, checkpoint_path: str, available_now: bool = True
):
    """Start the hourly landing-count stream.

    No watermark: a row landing for an old hour still updates it.  The state
    holds one count per hour and source.  Each micro-batch replaces the counts
    of the hours it touched.
    """
    if not files.exists(spark, output_path):
        merge.create_empty(spark, output_path, LANDING_COUNTS_SCHEMA, "window_day")
    stream = table_stream(spark, landing_dir, "air_readings", AIR_READINGS_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge.replace_rows(spark, output_path, batch, ["window_start", "source"], "window_day", LANDING_COUNTS_SCHEMA)

    return _trigger(
        hourly_landing_counts(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(apply),
        available_now,
    ).start()


def stream_landing_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Hourly landed air rows by source, maintained over the landing stream."""
    root = root or new_location(spark, "stream-counts")
    start_landing_counts(spark, tables_dir, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return files.read_partitioned(spark, f"{root}/counts", LANDING_COUNTS_SCHEMA).drop("window_day")


# --------------------------------------------------------------------------- range alerts


def range_alerts(readings: DataFrame, low: float = 0.0, high: float = 1000.0) -> DataFrame:
    """Clean air rows whose PM2.5 lies outside [low, high] (NaN and infinities included)."""
    pm = F.col("pm25")
    return (
        clean_air(readings, keep=["reading_id", "landed_at"])
        .where(pm.isNotNull() & ~pm.between(low, high))
        .select("reading_id", "city", "date", "pm25", "landed_at")
    )


def start_range_alerts(
    spark: SparkSession, landing_dir: str, output_path: str, checkpoint_path: str, available_now: bool = True
):
    """Start the alert stream: one alert per reading id, however often it lands.

    Copies of a reading are merged by a streaming aggregation on the reading
    id, which combines copies inside each task before the shuffle, so even a
    reading landed millions of times costs one partial row per task.  The
    state holds one row per alerting reading (alerts are rare).  Each
    micro-batch replaces the alerts of the ids it touched, so a replayed batch
    writes the same rows again.
    """
    if not files.exists(spark, output_path):
        merge.create_empty(spark, output_path, ALERTS_SCHEMA, "date")
    stream = table_stream(spark, landing_dir, "air_readings", AIR_READINGS_SCHEMA)
    alerts = range_alerts(stream).groupBy("reading_id").agg(
        *[F.first(c).alias(c) for c in ["city", "date", "pm25", "landed_at"]]
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge.replace_rows(spark, output_path, batch, ["reading_id"], "date", ALERTS_SCHEMA)

    return _trigger(
        alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(apply),
        available_now,
    ).start()


def stream_range_alerts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Range alerts over everything landed in ``tables_dir``."""
    root = root or new_location(spark, "stream-alerts")
    start_range_alerts(spark, tables_dir, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    return files.read_partitioned(spark, f"{root}/alerts", ALERTS_SCHEMA)


# Equivalent SQL statements (DuckDB, session time zone UTC) of the final results.
STREAM_LANDING_COUNTS_SQL = """
SELECT date_trunc('hour', landed_at) AS window_start, date_trunc('hour', landed_at) + INTERVAL 1 HOUR AS window_end,
       source, count(*) AS rows
FROM air_readings GROUP BY 1, 2, 3"""


def _alerts_sql() -> str:
    return f"""
SELECT DISTINCT reading_id, city, date, pm25, landed_at FROM ({clean_air_sql()})
WHERE pm25 IS NOT NULL AND NOT (pm25 BETWEEN 0 AND 1000)"""


STREAM_RANGE_ALERTS_SQL = _alerts_sql()
