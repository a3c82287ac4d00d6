"""Daily jobs that build on what earlier runs stored instead of rereading history.

For every run date, a store keeps the partial sums of the readings that landed with
it: one row per city day they are dated on, whatever that day.  A run reads its own
landing only and replaces its own sums, so repeating it, running dates in another
order or stopping midway changes nothing.  The curated table is the merged sums, which
are much smaller than the readings.

The sums of a run date appear all at once, together with a row without a city that
marks the date as done.  That row is there even if nothing landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymetrics.operators import history, partials, summaries
from citymetrics.plans import jobs
from citymetrics.sources.files import exists
from citymetrics.tables import read_table
from citymetrics.workspace import new_location


def add_landings(store: str, air: DataFrame, weather: DataFrame, run_dates: DataFrame) -> None:
    """Store the partial sums of the raw rows of some run dates, in place of earlier ones.

    ``run_dates`` lists them; a date without any rows is emptied.
    """
    readings = partials.both_feeds(air, weather, ["run_date"]).join(run_dates, "run_date", "left_semi")
    parts = partials.day_parts(readings, ["run_date", *partials.KEY]).unionByName(run_dates.distinct(), allowMissingColumns=True)
    # One task for each run date, so that its sums are a single file.
    write = parts.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    write.partitionBy("run_date").parquet(store)


def add_new_landings(spark: SparkSession, store: str, air: DataFrame, weather: DataFrame) -> None:
    """Store the partial sums of all run dates that the store lacks."""
    landed = air.select("run_date").union(weather.select("run_date")).distinct()
    if exists(spark, store):
        landed = landed.join(spark.read.parquet(store).where("city IS NULL").select("run_date"), "run_date", "left_anti")
    run_dates = [r["run_date"] for r in landed.collect()]  # one for each day since the last run
    if run_dates:
        missing = spark.createDataFrame([(d,) for d in run_dates], "run_date date")
        add_landings(store, *[feed.where(F.col("run_date").isin(run_dates)) for feed in (air, weather)], missing)


def curated_days(spark: SparkSession, store: str, until: dt.date | None = None) -> DataFrame:
    """The curated rows of everything in the store, or of the run dates up to one."""
    parts = spark.read.parquet(store).where("city IS NOT NULL")
    return partials.finish_days(partials.merge_parts(parts if until is None else parts.where(F.col("run_date") <= F.lit(until))))


def incremental_curation(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, store: str | None = None) -> DataFrame:
    """Bring the stored city days up to date with the raw tables, then land ``run_date`` again from its payloads.

    ``run_date`` is by default the latest of either payload table.  Its old readings no
    longer count, on whatever day they were dated.  A later call with the same ``store``
    reads only what has landed since.
    """
    store = store or new_location(spark, "city-day-parts")
    add_new_landings(spark, store, read_table(spark, tables_dir, "air_readings"), read_table(spark, tables_dir, "weather_readings"))
    payloads = [read_table(spark, tables_dir, f"{feed}_payloads") for feed in ("air", "weather")]
    if run_date is None:
        run_date = payloads[0].select("run_date").union(payloads[1].select("run_date")).agg(F.max("run_date")).first()[0]
    if run_date is not None:
        cities = read_table(spark, tables_dir, "cities")
        air = jobs.fetched_air(payloads[0], cities, run_date, fill=False)
        weather = jobs.fetched_weather(payloads[1], cities, run_date, fill=False)
        add_landings(store, air, weather, spark.createDataFrame([(run_date,)], "run_date date"))
    return curated_days(spark, store)


def metrics_history(spark: SparkSession, tables_dir: str, run_dates: list[dt.date] | None = None, store: str | None = None) -> DataFrame:
    """Every version of each metrics row over a series of loads.

    Load 0 is the stored metrics table.  Each further load upserts what the readings up
    to and including a run date give, by default the three latest.  ``history.metrics_as_of``
    hands back the table after any load.
    """
    air, weather = read_table(spark, tables_dir, "air_readings"), read_table(spark, tables_dir, "weather_readings")
    if run_dates is None:
        run_dates = sorted(r["run_date"] for r in air.select("run_date").distinct().orderBy(F.desc("run_date")).limit(3).collect())
    parts, store = new_location(spark, "city-day-parts"), store or new_location(spark, "metrics-history")
    add_new_landings(spark, parts, air, weather)
    history.add_load(spark, store, 0, read_table(spark, tables_dir, "daily_metrics"))
    for load, run_date in enumerate(run_dates, 1):
        history.add_load(spark, store, load, curated_days(spark, parts, run_date))
    return history.versions(spark, store)


def rolling_30day_percentiles(spark: SparkSession, tables_dir: str, days: int = 30, store: str | None = None) -> DataFrame:
    """PM2.5 percentiles and reporting cities over the ``days`` days ending on each day, from stored daily summaries."""
    store = store or new_location(spark, "daily-summaries")
    summaries.add_summaries(store, read_table(spark, tables_dir, "air_readings"))
    return summaries.summarise_ranges(spark, store, summaries.trailing_ranges(spark, store, days))
