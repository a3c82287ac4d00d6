"""The daily run's tasks as Spark jobs with their side effects.

Each task writes real outputs: the landed raw layer (Parquet by run date),
the curated layer (Parquet by date plus a headed CSV), the metrics table
(Parquet by date, upserted), the quality log and the run-events log.  Tasks
take the locations they write as arguments; when one is not given, a fresh
folder under the session's ``spark.checkpoint.dir`` is used, seeded from the
stored table where the task updates existing data.  Each task returns the
table it produced, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymetrics.operators import cleaning, curate, gaps, ledger, merge, quality
from citymetrics.sources import files, jdbc, payloads
from citymetrics.tables import (
    AIR_READINGS_SCHEMA,
    CURATED_COLUMNS,
    CURATED_SCHEMA,
    METRICS_SCHEMA,
    RUN_EVENTS_SCHEMA,
    WEATHER_READINGS_SCHEMA,
    read_table,
)
from citymetrics.workspace import new_location

log = logging.getLogger("citymetrics")

# Pass as ``target`` to publish into a fresh folder under the work root.
AUTO = "auto"

AIR_LAYER_COLUMNS = ["city", "date", "pm25", "pm10", "no2", "source", "run_date"]
WEATHER_LAYER_COLUMNS = ["city", "date", "temperature", "humidity", "source", "run_date"]
QUALITY_LOG_COLUMNS = ["run_id", "check_name", "passed", "details", "checked_at"]


class QualityGateFailed(RuntimeError):
    """At least one data-quality check failed; its results are already logged."""


def _now() -> dt.datetime:
    """The current instant, time-zone aware so Spark stores it the same in any zone."""
    return dt.datetime.now(dt.timezone.utc)


def _run_id(prefix: str) -> str:
    return f"{prefix}__{_now().isoformat(timespec='seconds')}_{uuid.uuid4().hex[:8]}"


# --------------------------------------------------------------------------- curation


def curate_layer(
    spark: SparkSession, air_raw: DataFrame, weather_raw: DataFrame, out_dir: str, broken_lines: DataFrame | None = None
) -> int:
    """Curate a raw layer and write its outputs under ``out_dir``.

    Writes ``rejects`` (rows whose date cannot be read, or without a city, and
    the ``broken_lines`` of the files they came from, if given),
    ``curated_parquet`` (partitioned by date, replacing the old output) and
    ``curated_csv`` (headed), the CSV derived from the written Parquet so the
    curation runs once.  Returns the curated row count; zero is logged as a
    warning and still writes both outputs.
    """
    rejects = cleaning.reading_rejects(air_raw, weather_raw)
    if broken_lines is not None:
        rejects = rejects.unionByName(broken_lines.withColumn("reason", F.lit("broken_line")), allowMissingColumns=True)
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    curated = curate.curate_daily_metrics(air_raw, weather_raw)
    files.replace_partitioned(curated, f"{out_dir}/curated_parquet", "date")
    stored = read_curated(spark, out_dir)
    files.write_csv(stored, f"{out_dir}/curated_csv")
    rows = stored.count()
    if rows == 0:
        log.warning("curation produced no rows under %s", out_dir)
    return rows


def read_curated(spark: SparkSession, out_dir: str) -> DataFrame:
    return files.read_partitioned(spark, f"{out_dir}/curated_parquet", CURATED_SCHEMA)


def read_curated_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    return files.read_csv(spark, f"{out_dir}/curated_csv", CURATED_SCHEMA).select(*CURATED_COLUMNS)


def curate_landed_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate the whole landed raw layer; returns the written Parquet output read back."""
    out_dir = out_dir or new_location(spark, "curated")
    air = read_table(spark, tables_dir, "air_readings")
    weather = read_table(spark, tables_dir, "weather_readings")
    curate_layer(spark, air, weather, out_dir)
    return read_curated(spark, out_dir)


def curate_json_folders(
    spark: SparkSession, air_dir: str, weather_dir: str, out_dir: str, run_date: dt.date | None = None
) -> DataFrame:
    """Curate two folders of raw JSON files; returns the written Parquet output read back.

    ``run_date`` fills readings that name no run date.  Lines that are not valid
    JSON go, with their whole text, to the rejects and spoil no other line.
    """
    feeds = {"air": (air_dir, cleaning.AIR_MEASURES), "weather": (weather_dir, cleaning.WEATHER_MEASURES)}
    air, weather = (files.read_raw_json(spark, path, measures, run_date) for path, measures in feeds.values())
    air_broken, weather_broken = (
        files.broken_json_lines(spark, path, measures).withColumn("feed", F.lit(feed)) for feed, (path, measures) in feeds.items()
    )
    curate_layer(spark, air, weather, out_dir, air_broken.unionByName(weather_broken))
    return read_curated(spark, out_dir)


def curated_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the metrics table as headed CSV and read it back with the declared schema."""
    path = f"{out_dir or new_location(spark, 'metrics-csv')}/daily_metrics_csv"
    files.write_csv(read_table(spark, tables_dir, "daily_metrics"), path)
    return files.read_csv(spark, path, METRICS_SCHEMA)


# --------------------------------------------------------------------------- landing


def _land(layer_path: str, rows: DataFrame, fmt: str = "parquet") -> None:
    """Store rows by run date, replacing only the run dates they hold (``parquet`` or ``json`` lines).

    Rows are rebalanced by run date first: rows of one run date land in few
    files, and adaptive execution splits a run date that holds an outsized
    share of the rows over several tasks instead of one.
    """
    (
        rows.hint("rebalance", "run_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .format(fmt)
        .save(layer_path)
    )


def _read_layer(spark: SparkSession, layer_path: str, columns: list[str], fmt: str) -> DataFrame:
    if fmt == "json":
        measures = [c for c in columns if c not in ("city", "date", "source", "run_date")]
        return files.read_raw_json(spark, layer_path, measures).select(
            "city", "date", *[F.col(m).cast("double").alias(m) for m in measures], "source", "run_date"
        )
    return spark.read.parquet(layer_path).select(*columns)


def air_landing_rows(air_payloads: DataFrame, cities: DataFrame, fill: bool = True) -> DataFrame:
    """Parsed air payloads plus one placeholder per tracked city without a parsed row, per run date.

    Run dates are those of the payloads; a city with a parsed row (even with
    all measures NULL) gets no placeholder.  Without ``fill`` there are none.
    """
    fetched = payloads.parse_air_payloads(air_payloads).select(*AIR_LAYER_COLUMNS)
    if not fill:
        return fetched
    missing = gaps.missing_city_days(cities, fetched, run_dates=air_payloads)
    return fetched.unionByName(gaps.impute_air(missing, cities).select(*AIR_LAYER_COLUMNS))


def weather_landing_rows(weather_payloads: DataFrame, cities: DataFrame, fill: bool = True) -> DataFrame:
    """Parsed weather payloads of located cities plus placeholders for tracked cities without one.

    Payloads for cities without coordinates cannot have been fetched live and
    count as missing.  Without ``fill`` there are no placeholders.
    """
    located = cities.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("city")
    fetched = (
        payloads.parse_weather_payloads(weather_payloads)
        .join(located, "city", "left_semi")
        .select(*WEATHER_LAYER_COLUMNS)
    )
    if not fill:
        return fetched
    missing = gaps.missing_city_days(cities, fetched, run_dates=weather_payloads)
    return fetched.unionByName(gaps.impute_weather(missing).select(*WEATHER_LAYER_COLUMNS))


def land_air(
    spark: SparkSession, air_payloads: DataFrame, cities: DataFrame, layer_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Land air payloads with their placeholders, stored by run date.

    Only the payloads' run dates are replaced in the layer, stored as Parquet
    or JSON lines (``fmt``).  Returns the landed rows of those run dates and
    logs how many placeholders were added.
    """
    _land(layer_path, air_landing_rows(air_payloads, cities), fmt)
    landed = _read_layer(spark, layer_path, AIR_LAYER_COLUMNS, fmt).join(
        air_payloads.select("run_date").distinct(), "run_date", "left_semi"
    )
    log.info("air landing added %d fallback rows", landed.where(F.col("source") == gaps.FALLBACK).count())
    return landed.select(*AIR_LAYER_COLUMNS)


def land_weather(
    spark: SparkSession, weather_payloads: DataFrame, cities: DataFrame, layer_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Land weather payloads of located cities with their placeholders, stored by run date."""
    _land(layer_path, weather_landing_rows(weather_payloads, cities), fmt)
    landed = _read_layer(spark, layer_path, WEATHER_LAYER_COLUMNS, fmt).join(
        weather_payloads.select("run_date").distinct(), "run_date", "left_semi"
    )
    log.info("weather landing added %d fallback rows", landed.where(F.col("source") == gaps.FALLBACK).count())
    return landed.select(*WEATHER_LAYER_COLUMNS)


def land_air_readings(spark: SparkSession, tables_dir: str, layer_path: str | None = None) -> DataFrame:
    """Air extract task over every landed air payload."""
    layer_path = layer_path or new_location(spark, "raw-air")
    return land_air(
        spark, read_table(spark, tables_dir, "air_payloads"), read_table(spark, tables_dir, "cities"), layer_path
    )


def land_weather_readings(spark: SparkSession, tables_dir: str, layer_path: str | None = None) -> DataFrame:
    """Weather extract task over every landed weather payload."""
    layer_path = layer_path or new_location(spark, "raw-weather")
    return land_weather(
        spark,
        read_table(spark, tables_dir, "weather_payloads"),
        read_table(spark, tables_dir, "cities"),
        layer_path,
    )


def _as_text(col: str):
    """A measure as plain decimal text (``47.72``, ``100.0``, ``0.00001``).

    Values that 12 decimals can not hold exactly, NaN and infinities keep Spark's
    spelling, which reads back as the same number.
    """
    c = F.col(col)
    plain = F.regexp_replace(c.try_cast("decimal(38,12)").cast("string"), r"(\.[0-9]*?[0-9])0+$", "$1")
    return F.when(plain.cast("double") == c, plain).otherwise(c.cast("string"))


def _as_landed_rows(rows: DataFrame, measures: list[str]) -> DataFrame:
    """Parsed rows in the landed-reading layout: measures as text, no id or landing time."""
    return rows.select(
        F.lit(None).cast("bigint").alias("reading_id"),
        "run_date",
        "city",
        "date",
        *[_as_text(m).alias(m) for m in measures],
        "source",
        F.lit(None).cast("timestamp").alias("landed_at"),
    )


def _replace_run_date(layer_path: str, rows: DataFrame, run_date: dt.date) -> None:
    """Make ``rows`` all that a raw layer holds for one run date, even if there are none."""
    rows.drop("run_date").write.mode("overwrite").parquet(f"{layer_path}/run_date={run_date.isoformat()}")


def fetched_air(air_payloads: DataFrame, cities: DataFrame, run_date: dt.date, fill: bool = True) -> DataFrame:
    """What lands for one run date of air payloads, as landed-reading rows."""
    day = air_payloads.where(F.col("run_date") == F.lit(run_date))
    return _as_landed_rows(air_landing_rows(day, cities, fill), cleaning.AIR_MEASURES)


def fetched_weather(weather_payloads: DataFrame, cities: DataFrame, run_date: dt.date, fill: bool = True) -> DataFrame:
    """What lands for one run date of weather payloads, as landed-reading rows."""
    day = weather_payloads.where(F.col("run_date") == F.lit(run_date))
    return _as_landed_rows(weather_landing_rows(day, cities, fill), cleaning.WEATHER_MEASURES)


def reland_air_run_date(
    spark: SparkSession, layer_path: str, air_payloads: DataFrame, cities: DataFrame, run_date: dt.date, fill: bool = True
) -> DataFrame:
    """Land one run date again into a raw air layer of landed-reading rows.

    Only that date's partition is replaced, so
    repeating the job, or rerunning it after a stop, leaves the same layer.
    Returns the whole layer after the rerun.
    """
    _replace_run_date(layer_path, fetched_air(air_payloads, cities, run_date, fill), run_date)
    return files.read_partitioned(spark, layer_path, AIR_READINGS_SCHEMA)


def reland_weather_run_date(
    spark: SparkSession, layer_path: str, weather_payloads: DataFrame, cities: DataFrame, run_date: dt.date, fill: bool = True
) -> DataFrame:
    """Land one run date of weather payloads again into a raw weather layer."""
    _replace_run_date(layer_path, fetched_weather(weather_payloads, cities, run_date, fill), run_date)
    return files.read_partitioned(spark, layer_path, WEATHER_READINGS_SCHEMA)


def rerun_run_date(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, layer_path: str | None = None
) -> DataFrame:
    """Rerun the air landing for one run date (default: the latest payload run date).

    Without ``layer_path``, a raw layer is first seeded from the stored
    ``air_readings`` table, partitioned by run date.
    """
    air_payloads = read_table(spark, tables_dir, "air_payloads")
    if run_date is None:
        run_date = air_payloads.agg(F.max("run_date")).first()[0]
    if layer_path is None:
        layer_path = new_location(spark, "raw-air")
        files.write_partitioned(read_table(spark, tables_dir, "air_readings"), layer_path, "run_date", keyed=False)
    return reland_air_run_date(spark, layer_path, air_payloads, read_table(spark, tables_dir, "cities"), run_date)


def publish_raw_layer(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = AUTO,
    run_id: str | None = None,
    events_path: str | None = None,
) -> DataFrame:
    """Record the run's start and copy the landed raw layer under ``target``.

    Returns landed rows per dataset and run date, counted from the published
    copy; with no target nothing is written and every count is 0.
    """
    run_id = run_id or _run_id("publish")
    events_path = events_path or new_location(spark, "run-events")
    ledger.record_event(spark, events_path, run_id=run_id, kind="start", status="running", at=_now(), dag_run_id=run_id)
    layers = {
        "air": (read_table(spark, tables_dir, "air_readings"), AIR_READINGS_SCHEMA, "air_quality"),
        "weather": (read_table(spark, tables_dir, "weather_readings"), WEATHER_READINGS_SCHEMA, "weather"),
    }
    if target == AUTO:
        target = new_location(spark, "published")
    out = None
    for dataset, (df, schema, folder) in layers.items():
        if target:
            files.publish(df, f"{target}/{folder}", partition_col="run_date")
            counted = files.read_partitioned(spark, f"{target}/{folder}", schema).groupBy("run_date").count()
        else:
            counted = df.select("run_date").distinct().withColumn("count", F.lit(0).cast("bigint"))
        part = counted.select(F.lit(dataset).alias("dataset"), "run_date", F.col("count").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------- loading


def _seed_metrics(spark: SparkSession, tables_dir: str, path: str | None = None) -> str:
    """The metrics table to update: ``path`` if it is complete, else created there from the stored table."""
    if path and files.complete(spark, path):
        return path
    path = path or new_location(spark, "metrics")
    merge.create_table(read_table(spark, tables_dir, "daily_metrics"), path)
    return path


def upsert_daily_metrics(
    spark: SparkSession,
    tables_dir: str,
    run_id: str | None = None,
    loaded_at: dt.datetime | None = None,
    since: dt.date | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Upsert freshly curated rows (from ``since`` on, when set) into the metrics table."""
    batch = curate.curate_daily_metrics(
        read_table(spark, tables_dir, "air_readings"), read_table(spark, tables_dir, "weather_readings")
    )
    if since is not None:
        batch = batch.where(F.col("date") >= F.lit(since))
    table_path = _seed_metrics(spark, tables_dir, table_path)
    merge.upsert(
        spark, table_path, batch, run_id or _run_id("upsert"), loaded_at or _now())
    return merge.read_metrics_table(spark, table_path)


def backfill_date_range(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    run_id: str | None = None,
    loaded_at: dt.datetime | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Recompute curated rows for ``first_day``..``last_day`` only and upsert them.

    Without explicit days, the range is the 30 days ending at the metrics
    table's greatest date.
    """
    if last_day is None:
        last_day = read_table(spark, tables_dir, "daily_metrics").agg(F.max("date")).first()[0]
    if first_day is None and last_day is not None:
        first_day = last_day - dt.timedelta(days=29)
    batch = curate.curate_daily_metrics(
        read_table(spark, tables_dir, "air_readings"), read_table(spark, tables_dir, "weather_readings")
    ).where(F.col("date").between(F.lit(first_day), F.lit(last_day)))
    table_path = _seed_metrics(spark, tables_dir, table_path)
    merge.upsert(
        spark, table_path, batch, run_id or _run_id("backfill"), loaded_at or _now())
    return merge.read_metrics_table(spark, table_path)


def load_curated(
    spark: SparkSession,
    curated_dir: str,
    table_path: str,
    run_id: str,
    loaded_at: dt.datetime,
    events_path: str,
    processed_target: str | None = None,
) -> int:
    """Load task: upsert the curated CSV into the metrics table and record the run's finish.

    A missing curated CSV fails before any change.  The processed layer (the
    curated Parquet) is published when a target is set.
    """
    batch = read_curated_csv(spark, curated_dir)
    rows = merge.upsert(spark, table_path, batch, run_id, loaded_at)
    files.publish(read_curated(spark, curated_dir), processed_target, partition_col="date")
    ledger.record_event(
        spark, events_path, run_id=run_id, kind="finish", status="success", at=_now(), rows_processed=rows
    )
    return rows


def load_curated_metrics(
    spark: SparkSession,
    tables_dir: str,
    run_id: str | None = None,
    loaded_at: dt.datetime | None = None,
    table_path: str | None = None,
    processed_target: str | None = None,
    events_path: str | None = None,
) -> DataFrame:
    """Curate the raw tables, then load the curated CSV into the metrics table."""
    curated_dir = new_location(spark, "curated")
    curate_layer(
        spark, read_table(spark, tables_dir, "air_readings"), read_table(spark, tables_dir, "weather_readings"), curated_dir
    )
    table_path = _seed_metrics(spark, tables_dir, table_path)
    load_curated(
        spark,
        curated_dir,
        table_path,
        run_id or _run_id("load"),
        loaded_at or _now(),
        events_path or new_location(spark, "run-events"),
        processed_target,
    )
    return merge.read_metrics_table(spark, table_path)


def export_metrics_jdbc(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    table: str = "daily_metrics",
    run_id: str | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load the merged metrics table into a relational table and read it back.

    The merged table is computed as the load task does; keys already in the
    database table that the export does not carry are kept.  Without a URL an
    in-process embedded Derby database is used.
    """
    merged = load_curated_metrics(spark, tables_dir, run_id=run_id, loaded_at=loaded_at)
    url = url or f"jdbc:derby:memory:citymetrics_{uuid.uuid4().hex[:8]};create=true"
    jdbc.upsert_table(spark, merged, url, table, new_location(spark, "jdbc-staging"))
    return jdbc.read_table(spark, url, table)


# --------------------------------------------------------------------------- quality


def run_quality_gate(
    spark: SparkSession,
    metrics: DataFrame,
    run_id: str,
    checked_at: dt.datetime,
    log_path: str,
    events_path: str,
    fail_on_error: bool = True,
    rows_processed: int | None = None,
) -> DataFrame:
    """Check the latest day, append the results to the quality log, then record the verdict.

    The three results are appended before anything else happens; the run's
    finish is then recorded as ``success`` or ``failed``.  With
    ``fail_on_error`` a failed check raises :class:`QualityGateFailed` after
    logging.  Returns the appended rows read back from the log.
    """
    results = quality.stamp_results(quality.quality_checks(metrics), run_id, checked_at)
    results.write.mode("append").parquet(log_path)
    appended = spark.read.parquet(log_path).where(
        (F.col("run_id") == F.lit(run_id)) & (F.col("checked_at") == F.lit(checked_at).cast("timestamp"))
    ).select(*QUALITY_LOG_COLUMNS)
    failed = [r["check_name"] for r in appended.where(~F.col("passed")).select("check_name").collect()]
    ledger.record_event(
        spark,
        events_path,
        run_id=run_id,
        kind="finish",
        status="failed" if failed else "success",
        at=_now(),
        rows_processed=rows_processed,
        notes=("failed checks: " + ", ".join(sorted(failed))) if failed else None,
    )
    if failed and fail_on_error:
        raise QualityGateFailed(f"quality checks failed: {', '.join(sorted(failed))}")
    return appended


def quality_gate(
    spark: SparkSession,
    tables_dir: str,
    run_id: str | None = None,
    checked_at: dt.datetime | None = None,
    log_path: str | None = None,
    events_path: str | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """Quality task over the stored metrics table; returns the three logged rows.

    A failed check raises :class:`QualityGateFailed` once everything is logged, unless
    ``fail_on_error`` is off.
    """
    return run_quality_gate(
        spark,
        read_table(spark, tables_dir, "daily_metrics"),
        run_id or _run_id("quality"),
        checked_at or _now(),
        log_path or new_location(spark, "quality-log"),
        events_path or new_location(spark, "run-events"),
        fail_on_error,
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality gate's three logged rows, whatever their verdict."""
    return quality_gate(spark, tables_dir, fail_on_error=False)


# --------------------------------------------------------------------------- the whole run


def run_daily_job(
    spark: SparkSession,
    tables_dir: str,
    run_id: str | None = None,
    run_date: dt.date | None = None,
    work_dir: str | None = None,
    fail_on_quality: bool = False,
    publish_target: str | None = None,
    fill: bool = True,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """One daily run as one Spark application.

    Records the start, lands the payloads of ``run_date`` (default: the latest
    payload run date) into the raw layers, curates them whole, writes Parquet and
    CSV, upserts the metrics table, publishes the raw and processed layers when a
    target is set, runs the quality gate, and records the finish with the real
    outcome, also when a step fails.  Returns the run's folded ledger row.

    ``work_dir`` holds the lasting raw layers, metrics table and logs.  Runs that
    name the same folder build on each other; layers it lacks are first created from
    the stored tables.  ``fill`` adds placeholders for tracked cities that were not fetched.
    """
    run_id = run_id or _run_id("daily")
    work_dir = work_dir or new_location(spark, "daily-run")
    events_path = f"{work_dir}/run_events"
    ledger.record_event(spark, events_path, run_id=run_id, kind="start", status="running", at=_now(), dag_run_id=run_id)

    try:
        cities = read_table(spark, tables_dir, "cities")
        air_payloads = read_table(spark, tables_dir, "air_payloads")
        weather_payloads = read_table(spark, tables_dir, "weather_payloads")
        if run_date is None:
            run_date = air_payloads.agg(F.max("run_date")).first()[0]
        air_layer, weather_layer = f"{work_dir}/raw/air_quality", f"{work_dir}/raw/weather"
        for layer, name in ((air_layer, "air_readings"), (weather_layer, "weather_readings")):
            if not files.complete(spark, layer):
                files.publish(read_table(spark, tables_dir, name), layer, "run_date")
        reland_air_run_date(spark, air_layer, air_payloads, cities, run_date, fill)
        reland_weather_run_date(spark, weather_layer, weather_payloads, cities, run_date, fill)

        curated_dir = f"{work_dir}/processed"
        curate_layer(
            spark,
            files.read_partitioned(spark, air_layer, AIR_READINGS_SCHEMA),
            files.read_partitioned(spark, weather_layer, WEATHER_READINGS_SCHEMA),
            curated_dir,
        )
        table_path = _seed_metrics(spark, tables_dir, f"{work_dir}/daily_metrics")
        batch = read_curated_csv(spark, curated_dir)
        rows = merge.upsert(spark, table_path, batch, run_id, loaded_at or _now())
        if publish_target:
            files.publish(files.read_partitioned(spark, air_layer, AIR_READINGS_SCHEMA), f"{publish_target}/air_quality", "run_date")
            files.publish(files.read_partitioned(spark, weather_layer, WEATHER_READINGS_SCHEMA), f"{publish_target}/weather", "run_date")
            files.publish(read_curated(spark, curated_dir), f"{publish_target}/processed", "date")
        run_quality_gate(
            spark,
            merge.read_metrics_table(spark, table_path),
            run_id,
            _now(),
            f"{work_dir}/quality_log",
            events_path,
            fail_on_error=fail_on_quality,
            rows_processed=rows,
        )
    except QualityGateFailed:  # its finish is recorded
        raise
    except Exception:
        ledger.record_event(spark, events_path, run_id=run_id, kind="finish", status="failed", at=_now())
        raise
    events = read_table(spark, tables_dir, "run_events").unionByName(spark.read.schema(RUN_EVENTS_SCHEMA).parquet(events_path))
    return ledger.run_ledger(events.where(F.col("run_id") == F.lit(run_id)))


def consecutive_daily_runs(
    spark: SparkSession,
    tables_dir: str,
    runs: list[tuple[dt.date, str, dt.datetime]] | None = None,
    work_dir: str | None = None,
    publish_target: str | None = None,
    fill: bool = False,
) -> DataFrame:
    """Daily runs in a row on the same lasting tables; returns the metrics table after the last one.

    ``runs`` names each run's date, id and load time; by default the two latest payload
    run dates are run now.  A run whose quality checks fail is recorded as failed and the next one
    still starts; a run that breaks raises its error.
    """
    work_dir = work_dir or new_location(spark, "daily-runs")
    if runs is None:
        dates = [read_table(spark, tables_dir, f"{feed}_payloads").select("run_date") for feed in ("air", "weather")]
        latest = dates[0].union(dates[1]).distinct().orderBy(F.desc("run_date")).limit(2).collect()
        runs = [(r["run_date"], _run_id("daily"), _now()) for r in reversed(latest)]
    for run_date, run_id, loaded_at in runs:
        run_daily_job(spark, tables_dir, run_id, run_date, work_dir, publish_target=publish_target, fill=fill, loaded_at=loaded_at)
    return merge.read_metrics_table(spark, _seed_metrics(spark, tables_dir, f"{work_dir}/daily_metrics"))
