"""Payload parsing jobs over the landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citymetrics.plans import sql_parts as q
from citymetrics.sources import payloads
from citymetrics.tables import read_table


def parse_air_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per usable air payload, pivoting the first result's sensors."""
    return payloads.parse_air_payloads(read_table(spark, tables_dir, "air_payloads"))


def _last_sensor_sql(name: str) -> str:
    pick = (
        "list_filter(json_extract(body, '$.results[0].sensors[*]'), lambda s: "
        f"json_extract_string(s, '$.parameter.name') = '{name}' "
        "AND json_extract_string(s, '$.latest.value') IS NOT NULL)"
    )
    return q.measure_sql(f"json_extract_string(({pick})[-1], '$.latest.value')")


PARSE_AIR_PAYLOADS_SQL = f"""
SELECT payload_id, city, strftime(run_date, '%Y-%m-%d') AS date, {_last_sensor_sql('pm25')} AS pm25,
       {_last_sensor_sql('pm10')} AS pm10, {_last_sensor_sql('no2')} AS no2, 'openaq' AS source, run_date
FROM air_payloads
WHERE status_code = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
  AND json_array_length(body, '$.results') > 0"""


def parse_weather_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per usable weather payload, from current temperature and humidity."""
    return payloads.parse_weather_payloads(read_table(spark, tables_dir, "weather_payloads"))


_T = "json_extract_string(body, '$.current.temperature_2m')"
_H = "json_extract_string(body, '$.current.relative_humidity_2m')"

PARSE_WEATHER_PAYLOADS_SQL = f"""
SELECT payload_id, city, strftime(run_date, '%Y-%m-%d') AS date, {q.measure_sql(_T)} AS temperature,
       {q.measure_sql(_H)} AS humidity, 'open-meteo' AS source, run_date
FROM weather_payloads
WHERE status_code = 200 AND json_valid(body) AND json_type(body, '$.current') = 'OBJECT'
  AND ({_T} IS NOT NULL OR {_H} IS NOT NULL)"""


def payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads of both feeds that give no reading, with the first reason."""
    return payloads.payload_rejects(
        read_table(spark, tables_dir, "air_payloads"), read_table(spark, tables_dir, "weather_payloads")
    )


PAYLOAD_REJECTS_SQL = f"""
SELECT 'air' AS feed, payload_id, city, run_date, status_code,
  CASE WHEN status_code <> 200 THEN 'http_status' WHEN NOT json_valid(body) THEN 'bad_json' ELSE 'no_results' END AS reason
FROM air_payloads
WHERE status_code <> 200 OR NOT json_valid(body) OR coalesce(json_type(body, '$.results'), '') <> 'ARRAY'
   OR json_array_length(body, '$.results') = 0
UNION ALL
SELECT 'weather', payload_id, city, run_date, status_code,
  CASE WHEN status_code <> 200 THEN 'http_status' WHEN NOT json_valid(body) THEN 'bad_json'
       WHEN coalesce(json_type(body, '$.current'), '') <> 'OBJECT' THEN 'no_current' ELSE 'no_values' END
FROM weather_payloads
WHERE status_code <> 200 OR NOT json_valid(body) OR coalesce(json_type(body, '$.current'), '') <> 'OBJECT'
   OR ({_T} IS NULL AND {_H} IS NULL)"""


def payload_status_per_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed payloads of both feeds per run date by HTTP status and outcome, to spot source outages."""
    return payloads.payload_status_per_run_date(
        read_table(spark, tables_dir, "air_payloads"), read_table(spark, tables_dir, "weather_payloads")
    )


def _outcomes_sql(feed: str, missing: str, usable: str) -> str:
    return f"""
SELECT '{feed}' AS feed, run_date, status_code,
  CASE WHEN status_code <> 200 THEN 'http_status' WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
       {missing} WHEN NOT coalesce({usable}, false) THEN '{"no_results" if feed == "air" else "no_values"}' ELSE 'ok' END AS outcome
FROM {feed}_payloads"""


_NO_CURRENT = "WHEN coalesce(json_type(body, '$.current'), '') <> 'OBJECT' THEN 'no_current'"
PAYLOAD_STATUS_PER_RUN_DATE_SQL = f"""
SELECT *, payloads / sum(payloads) OVER (PARTITION BY feed, run_date) AS share
FROM (SELECT feed, run_date, status_code, outcome, count(*) AS payloads
      FROM ({_outcomes_sql('air', '', "json_array_length(body, '$.results') > 0")} UNION ALL
            {_outcomes_sql('weather', _NO_CURRENT, f'{_T} IS NOT NULL OR {_H} IS NOT NULL')})
      GROUP BY ALL)"""


def sensor_parameter_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor parameter names reported by the air source, with counts."""
    return payloads.sensor_parameter_inventory(read_table(spark, tables_dir, "air_payloads"))


SENSOR_PARAMETER_INVENTORY_SQL = """
WITH r AS (SELECT payload_id, unnest(json_extract(body, '$.results[*]')) AS r FROM air_payloads
           WHERE status_code = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'),
s AS (SELECT payload_id, unnest(json_extract(r, '$.sensors[*]')) AS s FROM r)
SELECT json_extract_string(s, '$.parameter.name') AS parameter_name, count(*) AS sensors,
       count(DISTINCT payload_id) AS payloads,
       count(*) FILTER (WHERE json_extract_string(s, '$.latest.value') IS NOT NULL) AS with_value
FROM s GROUP BY 1"""
