"""Cleaning and curation jobs over the raw reading tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citymetrics.operators import cleaning, curate
from citymetrics.plans import sql_parts as q
from citymetrics.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "air_readings"), read_table(spark, tables_dir, "weather_readings")


def daily_city_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated metrics: clean both feeds, average per city and day, join, label."""
    air, weather = _raw(spark, tables_dir)
    return curate.curate_daily_metrics(air, weather)


DAILY_CITY_METRICS_SQL = q.curated_sql()


def clean_air_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean air rows: city, day, and measures as numbers; rows without a city or day dropped."""
    return cleaning.clean_air(read_table(spark, tables_dir, "air_readings"))


CLEAN_AIR_READINGS_SQL = f"SELECT city, date, pm25, pm10, no2 FROM ({q.clean_air_sql()})"


def clean_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean weather rows with the air feed's rules."""
    return cleaning.clean_weather(read_table(spark, tables_dir, "weather_readings"))


CLEAN_WEATHER_READINGS_SQL = f"SELECT city, date, temperature, humidity FROM ({q.clean_weather_sql()})"


def daily_air_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded daily means of the air measures per city and day."""
    return curate.daily_air_means(read_table(spark, tables_dir, "air_readings"))


DAILY_AIR_MEANS_SQL = f"""
SELECT city, date, {q.rounded_mean_sql('pm25')} AS pm25_avg, {q.rounded_mean_sql('pm10')} AS pm10_avg,
       {q.rounded_mean_sql('no2')} AS no2_avg, count(*) AS readings
FROM ({q.clean_air_sql()}) GROUP BY city, date"""


def daily_weather_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded daily means of temperature and humidity per city and day."""
    return curate.daily_weather_means(read_table(spark, tables_dir, "weather_readings"))


DAILY_WEATHER_MEANS_SQL = f"""
SELECT city, date, {q.rounded_mean_sql('temperature')} AS temperature_avg,
       {q.rounded_mean_sql('humidity')} AS humidity_avg, count(*) AS readings
FROM ({q.clean_weather_sql()}) GROUP BY city, date"""


def reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of both feeds that cleaning leaves out, with the reason."""
    air, weather = _raw(spark, tables_dir)
    return cleaning.reading_rejects(air, weather)


def _rejects_sql(feed: str, table: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, reading_id, run_date, city, date, "
        f"CASE WHEN city IS NULL THEN 'null_city' ELSE 'bad_date' END AS reason FROM {table} "
        f"WHERE city IS NULL OR ({q.day_sql('date')}) IS NULL"
    )


READING_REJECTS_SQL = f"{_rejects_sql('air', 'air_readings')} UNION ALL {_rejects_sql('weather', 'weather_readings')}"


def curated_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the curated result; zero is flagged, not an error."""
    return curate.curated_row_count(daily_city_metrics(spark, tables_dir))


CURATED_ROW_COUNT_SQL = f"SELECT count(*) AS rows, count(*) = 0 AS empty FROM ({q.curated_sql()})"


def weather_only_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City days with weather but no air readings, which the curated join drops."""
    air, weather = _raw(spark, tables_dir)
    return curate.weather_only_days(air, weather)


WEATHER_ONLY_DAYS_SQL = f"""
SELECT w.city, w.date, count(*) AS weather_readings FROM ({q.clean_weather_sql()}) w
WHERE NOT EXISTS (SELECT 1 FROM ({q.clean_air_sql()}) a WHERE a.city = w.city AND a.date = w.date)
GROUP BY w.city, w.date"""


def feed_key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, city days covered by both feeds, air only or weather only."""
    air, weather = _raw(spark, tables_dir)
    return curate.feed_key_overlap(air, weather)


FEED_KEY_OVERLAP_SQL = f"""
WITH a AS (SELECT DISTINCT city, date FROM ({q.clean_air_sql()})),
w AS (SELECT DISTINCT city, date FROM ({q.clean_weather_sql()})),
k AS (SELECT coalesce(a.date, w.date) AS date, a.city IS NOT NULL AS ina, w.city IS NOT NULL AS inw
      FROM a FULL OUTER JOIN w ON a.city = w.city AND a.date = w.date)
SELECT date, count(*) FILTER (WHERE ina AND inw) AS both,
       count(*) FILTER (WHERE ina AND NOT inw) AS air_only,
       count(*) FILTER (WHERE inw AND NOT ina) AS weather_only
FROM k GROUP BY date"""
