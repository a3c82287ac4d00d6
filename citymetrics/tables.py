"""Stored tables and their declared schemas.

Tables are read by name from a folder holding ``<name>.parquet`` (a file or a
directory of part files).  Only the columns a query selects reach the scan,
and filters are pushed into it by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("pm25_avg", T.DoubleType()),
        T.StructField("pm10_avg", T.DoubleType()),
        T.StructField("no2_avg", T.DoubleType()),
        T.StructField("temperature_avg", T.DoubleType()),
        T.StructField("humidity_avg", T.DoubleType()),
        T.StructField("pollution_category", T.StringType()),
    ]
)
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]
MEASURE_COLUMNS = ["pm25_avg", "pm10_avg", "no2_avg", "temperature_avg", "humidity_avg"]

METRICS_SCHEMA = T.StructType(
    CURATED_SCHEMA.fields
    + [T.StructField("run_id", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)
METRICS_COLUMNS = [f.name for f in METRICS_SCHEMA.fields]

AIR_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("pm25", T.StringType()),
        T.StructField("pm10", T.StringType()),
        T.StructField("no2", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
WEATHER_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("temperature", T.StringType()),
        T.StructField("humidity", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
CITIES_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tracked", T.BooleanType()),
        T.StructField("baseline_pm25", T.DoubleType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)
RUN_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("dag_run_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("rows_processed", T.IntegerType()),
        T.StructField("notes", T.StringType()),
    ]
)
QUALITY_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("details", T.StringType()),
        T.StructField("checked_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "air_readings": AIR_READINGS_SCHEMA,
    "weather_readings": WEATHER_READINGS_SCHEMA,
    "air_payloads": PAYLOADS_SCHEMA,
    "weather_payloads": PAYLOADS_SCHEMA,
    "cities": CITIES_SCHEMA,
    "daily_metrics": METRICS_SCHEMA,
    "run_events": RUN_EVENTS_SCHEMA,
    "quality_results": QUALITY_RESULTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table by name, selecting its declared columns in order."""
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(tables_dir, name))
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))
