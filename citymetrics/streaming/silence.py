"""Alerts for cities whose live air readings stop landing.

Placeholder rows keep landing for a silent city, so only live ones count.  Time is cut
into periods as long as the silence that raises an alert.  No silence fits inside one,
so the first and the last live landing of each city and period tell all of them.
That is little state, and readings may arrive in any order: a late one moves a first or
last landing, and an alert it disproves is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymetrics.functions import utc_date
from citymetrics.operators import merge
from citymetrics.operators.gaps import FALLBACK
from citymetrics.sources import files
from citymetrics.streaming.sources import table_stream
from citymetrics.tables import AIR_READINGS_SCHEMA
from citymetrics.workspace import new_location

#: One row per city and period; the rows without a city tell when anything landed at all.
LANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("period", T.LongType()),
        T.StructField("first_landed_at", T.TimestampType()),
        T.StructField("last_landed_at", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)


def _micros(hours: float) -> int:
    return int(hours * 3_600_000_000)


def landing_periods(readings: DataFrame, silent_hours: float) -> DataFrame:
    """First and last live landing per city and period, and of all rows together under a NULL city."""
    live = F.col("city").isNotNull() & ~F.col("source").eqNullSafe(F.lit(FALLBACK))
    everyone = F.array(F.lit(None).cast("string"))
    counted = F.explode(F.when(live, F.array(F.lit(None).cast("string"), "city")).otherwise(everyone))
    period = F.floor(F.unix_micros("landed_at") / F.lit(_micros(silent_hours)))
    landed = readings.where("landed_at IS NOT NULL").select("landed_at", period.alias("period"), counted.alias("city"))
    landings = landed.groupBy("city", "period").agg(F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    starts = F.timestamp_micros(F.col("period") * F.lit(_micros(silent_hours)))
    return landings.withColumn("day", utc_date(starts))


def silent_cities(landings: DataFrame, silent_hours: float) -> DataFrame:
    """``city, last_landed_at, alert_at`` for every silence so far, past ones and those that last.

    A city's last landing is measured against the newest landing of any city.
    """
    newest = landings.where("city IS NULL").agg(F.max("last_landed_at")).scalar()
    following = F.lead("first_landed_at").over(Window.partitionBy("city").orderBy("period"))
    silence = F.unix_micros(F.coalesce(following, newest)) - F.unix_micros("last_landed_at")
    alert_at = F.timestamp_micros(F.unix_micros("last_landed_at") + F.lit(_micros(silent_hours)))
    silences = landings.where("city IS NOT NULL").withColumn("silence", silence).where(F.col("silence") > _micros(silent_hours))
    return silences.select("city", "last_landed_at", alert_at.alias("alert_at"))


def start_silence_watch(
    spark: SparkSession,
    landing_dir: str,
    output_path: str,
    checkpoint_path: str,
    silent_hours: float = 72.0,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start keeping the landing periods at ``output_path``; :func:`silent_cities` reads the alerts off them at any time.

    Each micro-batch replaces the periods it touched, so a replayed one changes nothing.
    """
    if not files.exists(spark, output_path):
        merge.create_empty(spark, output_path, LANDINGS_SCHEMA, "day")
    stream = table_stream(spark, landing_dir, "air_readings", AIR_READINGS_SCHEMA, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge.replace_rows(spark, output_path, batch, ["city", "period"], "day", LANDINGS_SCHEMA)

    writer = landing_periods(stream, silent_hours).writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_silent_cities(spark: SparkSession, tables_dir: str, silent_hours: float = 72.0, root: str | None = None) -> DataFrame:
    """Silences of all cities over everything landed in ``tables_dir``."""
    root = root or new_location(spark, "stream-silence")
    start_silence_watch(spark, tables_dir, f"{root}/landings", f"{root}/checkpoint", silent_hours).awaitTermination()
    return silent_cities(files.read_partitioned(spark, f"{root}/landings", LANDINGS_SCHEMA), silent_hours)


STREAM_SILENT_CITIES_SQL = """
WITH l AS (SELECT DISTINCT city, landed_at FROM air_readings WHERE city IS NOT NULL AND source IS DISTINCT FROM 'fallback'),
n AS (SELECT *, coalesce(lead(landed_at) OVER (PARTITION BY city ORDER BY landed_at), (SELECT max(landed_at) FROM air_readings)) AS next FROM l)
SELECT city, landed_at, landed_at + INTERVAL 72 HOUR FROM n WHERE next - landed_at > INTERVAL 72 HOUR"""
