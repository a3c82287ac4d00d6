"""Run-ledger and quality-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citymetrics.operators import ledger, quality
from citymetrics.tables import read_table


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.run_ledger(read_table(spark, tables_dir, "run_events"))


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ledger row per started run, folded from its events."""
    return _ledger(spark, tables_dir)


RUN_LEDGER_SQL = """
WITH e AS (SELECT *, min(CASE WHEN kind = 'start' THEN struct_pack("at", event_id) END) OVER (PARTITION BY run_id) AS f FROM run_events),
a AS (SELECT * FROM e WHERE f IS NOT NULL AND (kind = 'start' OR (kind = 'finish' AND struct_pack("at", event_id) > f))),
g AS (SELECT run_id,
        arg_min(dag_run_id, struct_pack("at", event_id)) FILTER (WHERE kind = 'start') AS dag_run_id,
        max("at") FILTER (WHERE kind = 'start') AS started_at,
        arg_max(kind, struct_pack("at", event_id)) AS last_kind, arg_max(status, struct_pack("at", event_id)) AS last_status,
        max(struct_pack("at", event_id)) FILTER (WHERE kind = 'finish') AS fk,
        arg_max(rows_processed, struct_pack("at", event_id)) FILTER (WHERE kind = 'finish') AS rp,
        arg_max(notes, struct_pack("at", event_id)) FILTER (WHERE kind = 'finish') AS nt
      FROM a GROUP BY run_id)
SELECT run_id, dag_run_id, CASE WHEN last_kind = 'start' THEN 'running' ELSE last_status END AS status,
       started_at, fk."at" AS finished_at, CASE WHEN fk IS NULL THEN 0 ELSE rp END AS rows_processed,
       CASE WHEN fk IS NULL THEN NULL ELSE nt END AS notes
FROM g"""


def latest_run_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of the newest run, or 'unknown'."""
    return ledger.latest_run_state(_ledger(spark, tables_dir))


LATEST_RUN_STATE_SQL = f"""
SELECT max(struct_pack(started_at, run_id, status)).run_id AS run_id,
       coalesce(max(struct_pack(started_at, run_id, status)).status, 'unknown') AS state FROM ({RUN_LEDGER_SQL})"""


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each recorded run took."""
    return ledger.run_durations(_ledger(spark, tables_dir))


RUN_DURATIONS_SQL = f"""
SELECT run_id, status, started_at, finished_at,
       CASE WHEN finished_at >= started_at THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 END AS duration_seconds
FROM ({RUN_LEDGER_SQL})"""


def run_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric rows per writing run, with the run's ledger status."""
    return ledger.run_row_audit(read_table(spark, tables_dir, "daily_metrics"), _ledger(spark, tables_dir))


RUN_ROW_AUDIT_SQL = f"""
SELECT m.run_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date, any_value(l.status) AS ledger_status
FROM daily_metrics m LEFT JOIN ({RUN_LEDGER_SQL}) l ON m.run_id = l.run_id GROUP BY m.run_id"""


def quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three quality checks on the latest day of the metrics table."""
    return quality.quality_checks(read_table(spark, tables_dir, "daily_metrics"))


QUALITY_CHECKS_SQL = """
WITH d AS (SELECT * FROM daily_metrics WHERE date = (SELECT max(date) FROM daily_metrics)),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE pm25_avg IS NOT NULL AND NOT (pm25_avg BETWEEN 0 AND 1000)) AS o,
             count(*) FILTER (WHERE pollution_category IS NULL OR pollution_category = '') AS m FROM d)
SELECT 'non_empty_metrics' AS check_name, n > 0 AS passed, 'row_count=' || n AS details FROM c
UNION ALL SELECT 'pm25_in_range', o = 0, 'out_of_range=' || o FROM c
UNION ALL SELECT 'category_present', m = 0, 'missing=' || m FROM c"""


def quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track record of each quality check across logged runs."""
    return quality.quality_history(read_table(spark, tables_dir, "quality_results"))


QUALITY_HISTORY_SQL = """
SELECT check_name, count(*) AS results, count(DISTINCT run_id) AS runs, count(*) FILTER (WHERE NOT passed) AS failed,
       max(checked_at) AS last_checked_at, arg_max(passed, (checked_at, id)) AS last_passed
FROM quality_results GROUP BY check_name"""


def failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with failed quality checks next to their ledger status."""
    return quality.failed_runs(read_table(spark, tables_dir, "quality_results"), _ledger(spark, tables_dir))


FAILED_RUNS_SQL = f"""
WITH f AS (SELECT run_id, list_sort(list(DISTINCT check_name)) AS failed_checks, count(*) AS failures
           FROM quality_results WHERE NOT passed AND run_id IS NOT NULL GROUP BY run_id)
SELECT f.run_id, failed_checks, failures, l.status AS ledger_status FROM f LEFT JOIN ({RUN_LEDGER_SQL}) l ON f.run_id = l.run_id"""
