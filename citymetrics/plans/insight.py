"""Episodes, forecasts, estimates, outages and validation over the stored tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymetrics.operators import asof, episodes, forecast, ledger, neighbours, outages, rules, trends
from citymetrics.plans.ingestion import PAYLOAD_REJECTS_SQL
from citymetrics.plans.operations import RUN_LEDGER_SQL
from citymetrics.plans.sql_parts import category_sql, clean_air_sql, clean_weather_sql, day_sql, measure_sql
from citymetrics.sources import payloads
from citymetrics.tables import read_table
from citymetrics.workspace import new_location


def smog_episodes(spark: SparkSession, tables_dir: str, within_km: float = 1000.0) -> DataFrame:
    """Regional smog episodes: polluted days of neighbouring cities that join up across space and time."""
    return episodes.smog_episodes(read_table(spark, tables_dir, "daily_metrics"), read_table(spark, tables_dir, "cities"), within_km)


def forecast_pm25(spark: SparkSession, tables_dir: str, horizon: int = 28, out_dir: str | None = None) -> DataFrame:
    """Forecast each city's PM2.5 for the coming ``horizon`` days, and test the method on the newest stored ones.

    Writes under ``out_dir``: ``forecasts`` for the days after the newest stored date,
    learned from everything, and ``test_error``, how far the forecasts of the newest
    ``horizon`` stored days were off, beside the error of repeating each city's last
    value.  Returns those test forecasts, which know nothing of the days they are for.
    """
    metrics, out_dir = read_table(spark, tables_dir, "daily_metrics"), out_dir or new_location(spark, "forecast")
    # Without any stored day there is nothing to forecast, whatever the date.
    last_day = metrics.agg(F.max("date")).first()[0] or dt.date.today()
    tomorrow, first_test_day = last_day + dt.timedelta(1), last_day - dt.timedelta(horizon - 1)
    coming = forecast.forecast_days(forecast.levels(metrics, tomorrow, horizon), tomorrow, horizon)
    coming.write.mode("overwrite").parquet(f"{out_dir}/forecasts")
    forecast.levels(metrics, first_test_day, horizon).write.mode("overwrite").parquet(f"{out_dir}/test_levels")
    expected = spark.read.parquet(f"{out_dir}/test_levels")
    forecast.forecast_error(expected, metrics, first_test_day, horizon).write.mode("overwrite").parquet(f"{out_dir}/test_error")
    return forecast.forecast_days(expected, first_test_day, horizon)


def validate_layers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw and metrics tables against their declared rules; one row per table and rule.

    Failing rows are set aside whole under ``out_dir/<table>``, each with the names of
    all rules it breaks.
    """
    out_dir = out_dir or new_location(spark, "validation")
    known = {"cities": read_table(spark, tables_dir, "cities"), "run_ledger": ledger.run_ledger(read_table(spark, tables_dir, "run_events"))}
    counts = []
    for name, declared in rules.layer_rules().items():
        table = read_table(spark, tables_dir, name)
        failing = rules.check_rows(table, declared, known).where(F.size(rules.BROKEN) > 0)
        failing.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        set_aside = spark.read.schema(failing.schema).parquet(f"{out_dir}/{name}")
        counts.append(rules.count_failures(name, declared, table.count(), set_aside))
    return reduce(DataFrame.unionByName, counts)


def _reading_rules_sql(table: str, measures: list[str]) -> str:
    unreadable = " OR ".join(f"({m} IS NOT NULL AND ({measure_sql(m)}) IS NULL)" for m in measures)
    return f"""
SELECT '{table}' AS t, unnest(['city_known', 'date_readable', 'measures_numeric', 'id_once']) AS rule, unnest([
  city IS NULL OR city NOT IN (SELECT city FROM cities), date IS NOT NULL AND ({day_sql('date')}) IS NULL, {unreadable},
  count(*) OVER (PARTITION BY reading_id) > 1]) AS broken FROM {table}"""


VALIDATE_LAYERS_SQL = f"""
WITH broken AS ({_reading_rules_sql('air_readings', ['pm25', 'pm10', 'no2'])}
UNION ALL {_reading_rules_sql('weather_readings', ['temperature', 'humidity'])}
UNION ALL SELECT 'daily_metrics', unnest(['city_known', 'run_known', 'category_matches', 'humidity_in_range']), unnest([
  city IS NULL OR city NOT IN (SELECT city FROM cities), run_id IS NULL OR run_id NOT IN (SELECT run_id FROM ({RUN_LEDGER_SQL}) WHERE run_id IS NOT NULL),
  pollution_category IS DISTINCT FROM {category_sql('pm25_avg')}, humidity_avg IS NOT NULL AND NOT (humidity_avg BETWEEN 0 AND 100)]) FROM daily_metrics)
SELECT t AS table_name, rule, count(*) AS checked, count(*) FILTER (WHERE broken) AS failed, count(*) FILTER (WHERE broken) = 0 AS passed
FROM broken GROUP BY ALL"""


def fill_from_neighbours(spark: SparkSession, tables_dir: str, most: int = 5, within_km: float = 1000.0, out_dir: str | None = None) -> DataFrame:
    """Estimate missing PM2.5 of tracked city days from the nearest cities that reported that day.

    Writes ``error`` under ``out_dir``: how far such estimates are off on days whose value
    is known, beside the error of the placeholders they could replace.
    """
    metrics, cities = read_table(spark, tables_dir, "daily_metrics"), read_table(spark, tables_dir, "cities")
    error = neighbours.estimate_error(metrics, cities, most, within_km)
    error.write.mode("overwrite").parquet(f"{out_dir or new_location(spark, 'neighbours')}/error")
    return neighbours.estimate_days(neighbours.days_without_value(metrics, cities), metrics, cities, most, within_km)


def weather_at_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every air reading with its city's weather as last landed before it."""
    return asof.weather_at_landing(read_table(spark, tables_dir, "air_readings"), read_table(spark, tables_dir, "weather_readings"))


WEATHER_AT_LANDING_SQL = f"""
WITH a AS (SELECT DISTINCT reading_id, city, landed_at, pm25 FROM ({clean_air_sql()})),
w AS (SELECT city, landed_at, max(reading_id) AS reading_id FROM ({clean_weather_sql()}) WHERE temperature IS NOT NULL OR humidity IS NOT NULL GROUP BY ALL),
m AS (SELECT reading_id, any_value(temperature) AS temperature, any_value(humidity) AS humidity FROM ({clean_weather_sql()}) GROUP BY ALL)
SELECT a.reading_id, a.city, a.landed_at, a.pm25, w.reading_id, w.landed_at, m.temperature, m.humidity
FROM a ASOF LEFT JOIN w ON a.city = w.city AND a.landed_at >= w.landed_at LEFT JOIN m ON w.reading_id = m.reading_id"""


def source_outages(spark: SparkSession, tables_dir: str, gap_minutes: float = 60.0) -> DataFrame:
    """When each source was failing: spells of failed fetches with their span, extent and affected cities."""
    feeds = {feed: read_table(spark, tables_dir, f"{feed}_payloads") for feed in ("air", "weather")}
    fetches = reduce(DataFrame.unionByName, [payloads.fetch_outcomes(table, feed) for feed, table in feeds.items()])
    return outages.source_outages(fetches, F.col("reason").isNotNull(), gap_minutes)


SOURCE_OUTAGES_SQL = f"""
WITH p AS (SELECT 'air' AS feed, * FROM air_payloads UNION ALL SELECT 'weather', * FROM weather_payloads),
f AS (SELECT p.* FROM p JOIN ({PAYLOAD_REJECTS_SQL}) r ON p.feed = r.feed AND p.payload_id = r.payload_id),
g AS (SELECT *, coalesce(fetched_at - lag(fetched_at) OVER (PARTITION BY feed ORDER BY fetched_at) >= INTERVAL 60 MINUTE, true) AS apart FROM f),
n AS (SELECT *, sum(apart::INT) OVER (PARTITION BY feed ORDER BY fetched_at) AS spell FROM g),
o AS (SELECT feed, min(fetched_at) AS s, max(fetched_at) AS e, count(*) AS failed,
        coalesce(list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)), []) AS cities FROM n GROUP BY feed, spell)
SELECT feed, s, e, failed, (SELECT count(*) FROM p WHERE p.feed = o.feed AND p.fetched_at BETWEEN o.s AND o.e), cities FROM o"""


def weather_adjusted_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly PM2.5 of every city with the effect of temperature and humidity taken out."""
    return trends.weather_adjusted_trend(read_table(spark, tables_dir, "daily_metrics"))
