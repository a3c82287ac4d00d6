"""Reporting and analytic jobs over the stored metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymetrics.operators import analytics, reports
from citymetrics.plans import sql_parts as q
from citymetrics.tables import read_table

_CURATED = "city, date, pm25_avg, pm10_avg, no2_avg, temperature_avg, humidity_avg, pollution_category"
_LATEST = "(SELECT max(date) FROM daily_metrics)"


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_metrics")


def latest_metrics(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Latest day's metrics in city order, first ``limit`` rows."""
    return reports.latest_metrics(_metrics(spark, tables_dir), limit)


LATEST_METRICS_SQL = f"SELECT {_CURATED} FROM daily_metrics WHERE date = {_LATEST} ORDER BY city LIMIT 100"


def city_trend(spark: SparkSession, tables_dir: str, city: str | None = None, days: int = 30) -> DataFrame:
    """One city's newest ``days`` rows, oldest first.

    Without a city, the trend is drawn for the city of the table's newest row
    (greatest date, then greatest name), which is always a city with data.
    """
    metrics = _metrics(spark, tables_dir)
    if city is None:
        newest = metrics.orderBy(F.desc("date"), F.desc("city")).select("city").limit(1).scalar()
        return reports.newest_rows(metrics.where(F.col("city") == newest), days)
    return reports.city_trend(metrics, city, days)


CITY_TREND_SQL = f"""
WITH c AS (SELECT city FROM daily_metrics ORDER BY date DESC, city DESC LIMIT 1)
SELECT * FROM (SELECT {_CURATED} FROM daily_metrics WHERE city = (SELECT city FROM c)
ORDER BY date DESC LIMIT 30) ORDER BY date"""


def all_city_trends(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Every city's newest ``days`` rows."""
    return reports.all_city_trends(_metrics(spark, tables_dir), days)


ALL_CITY_TRENDS_SQL = f"""
SELECT {_CURATED} FROM daily_metrics
QUALIFY row_number() OVER (PARTITION BY city ORDER BY date DESC) <= 30"""


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-day city counts per category, most frequent first."""
    return reports.category_distribution(_metrics(spark, tables_dir))


CATEGORY_DISTRIBUTION_SQL = f"""
SELECT pollution_category, count(*) AS cities FROM daily_metrics
WHERE date = {_LATEST} AND pollution_category IS NOT NULL GROUP BY pollution_category
ORDER BY cities DESC, {q.rank_sql('pollution_category')} DESC, pollution_category"""


def reporting_cities(spark: SparkSession, tables_dir: str, default_cities: list[str] | None = None) -> DataFrame:
    """Cities reporting on the latest day, or the default list when the table is empty.

    Without an explicit list, the tracked cities of the ``cities`` table are the
    default choice.
    """
    if default_cities is None:
        defaults = read_table(spark, tables_dir, "cities").where("tracked").select("city")
    else:
        defaults = spark.createDataFrame([(c,) for c in default_cities], "city string")
    return reports.reporting_cities(_metrics(spark, tables_dir), defaults)


REPORTING_CITIES_SQL = f"""
SELECT DISTINCT city FROM daily_metrics WHERE date = {_LATEST}
UNION SELECT city FROM cities WHERE tracked AND NOT EXISTS (SELECT 1 FROM daily_metrics)
ORDER BY city"""


def latest_metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest day's PM2.5, PM10 and temperature per city, long form."""
    return reports.latest_metric_series(_metrics(spark, tables_dir))


LATEST_METRIC_SERIES_SQL = f"""
SELECT city, date, metric, value FROM (SELECT * FROM daily_metrics WHERE date = {_LATEST})
UNPIVOT INCLUDE NULLS (value FOR metric IN (pm25_avg, pm10_avg, temperature_avg))"""


def city_metric_series(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Five measures of every city's newest ``days`` rows, long form."""
    return reports.city_metric_series(_metrics(spark, tables_dir), days)


CITY_METRIC_SERIES_SQL = f"""
SELECT city, date, metric, value FROM ({ALL_CITY_TRENDS_SQL})
UNPIVOT INCLUDE NULLS (value FOR metric IN (pm25_avg, pm10_avg, no2_avg, temperature_avg, humidity_avg))"""


def latest_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's newest row and its lag behind the table's latest day."""
    return reports.latest_per_city(_metrics(spark, tables_dir))


LATEST_PER_CITY_SQL = f"""
SELECT {_CURATED}, CAST({_LATEST} - date AS INTEGER) AS days_behind FROM daily_metrics
QUALIFY row_number() OVER (PARTITION BY city ORDER BY date DESC) = 1"""


def stale_cities(spark: SparkSession, tables_dir: str, threshold_days: int = 7) -> DataFrame:
    """Tracked cities whose metrics stopped arriving."""
    return reports.stale_cities(
        _metrics(spark, tables_dir), read_table(spark, tables_dir, "cities"), threshold_days
    )


STALE_CITIES_SQL = f"""
WITH l AS (SELECT city, max(date) AS last_date FROM daily_metrics GROUP BY city)
SELECT c.city, l.last_date, CAST({_LATEST} - l.last_date AS INTEGER) AS days_behind
FROM cities c LEFT JOIN l ON c.city = l.city
WHERE c.tracked AND (l.last_date IS NULL OR {_LATEST} - l.last_date >= 7)"""


def measure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN counts, range and mean of each stored measure."""
    return reports.measure_profile(_metrics(spark, tables_dir))


MEASURE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS metric, count(*) AS rows, count(*) FILTER (WHERE {m} IS NULL) AS nulls,
    count(*) FILTER (WHERE isnan({m})) AS nans, min({m}) FILTER (WHERE NOT isnan({m})) AS min_value,
    max({m}) FILTER (WHERE NOT isnan({m})) AS max_value, avg({m}) FILTER (WHERE NOT isnan({m})) AS mean_value
    FROM daily_metrics"""
    for m in ["pm25_avg", "pm10_avg", "no2_avg", "temperature_avg", "humidity_avg"]
)


def category_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored category value with its severity rank and row count."""
    return reports.category_rank_counts(_metrics(spark, tables_dir))


CATEGORY_RANK_SQL = f"""
SELECT pollution_category, {q.rank_sql('pollution_category')} AS rank, count(*) AS rows
FROM daily_metrics GROUP BY pollution_category"""


def monthly_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and month: days, PM2.5 mean and max, unhealthy days."""
    return analytics.monthly_city_summary(_metrics(spark, tables_dir))


MONTHLY_CITY_SUMMARY_SQL = """
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
       avg(pm25_avg) FILTER (WHERE NOT isnan(pm25_avg)) AS pm25_mean,
       max(pm25_avg) FILTER (WHERE NOT isnan(pm25_avg)) AS pm25_max,
       count(*) FILTER (WHERE pollution_category IN ('Unhealthy', 'Very Unhealthy', 'Hazardous')) AS unhealthy_days
FROM daily_metrics GROUP BY 1, 2"""


def category_days_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days per category, one wide row per city."""
    return analytics.category_days_per_city(_metrics(spark, tables_dir))


CATEGORY_DAYS_PER_CITY_SQL = """
SELECT city, count(*) AS days,
  count(*) FILTER (WHERE pollution_category = 'Good') AS good,
  count(*) FILTER (WHERE pollution_category = 'Moderate') AS moderate,
  count(*) FILTER (WHERE pollution_category = 'Unhealthy for Sensitive Groups') AS sensitive,
  count(*) FILTER (WHERE pollution_category = 'Unhealthy') AS unhealthy,
  count(*) FILTER (WHERE pollution_category = 'Very Unhealthy') AS very_unhealthy,
  count(*) FILTER (WHERE pollution_category = 'Hazardous') AS hazardous,
  count(*) FILTER (WHERE pollution_category = 'Unknown') AS unknown,
  count(*) FILTER (WHERE pollution_category IS NULL OR pollution_category NOT IN
    ('Good', 'Moderate', 'Unhealthy for Sensitive Groups', 'Unhealthy', 'Very Unhealthy', 'Hazardous', 'Unknown')) AS missing
FROM daily_metrics GROUP BY city"""


def worst_days_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most polluted city days of the table."""
    return analytics.worst_days_top_k(_metrics(spark, tables_dir), k)


WORST_DAYS_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pm25_avg DESC, city, date) AS INTEGER) AS position,
       city, date, pm25_avg, pollution_category
FROM daily_metrics WHERE pm25_avg IS NOT NULL AND NOT isnan(pm25_avg)
ORDER BY pm25_avg DESC, city, date LIMIT 10"""


def city_pollution_ranking(spark: SparkSession, tables_dir: str, window_days: int = 30) -> DataFrame:
    """Cities ranked by recent mean PM2.5, worst first."""
    return analytics.city_pollution_ranking(_metrics(spark, tables_dir), window_days)


CITY_POLLUTION_RANKING_SQL = f"""
WITH r AS (SELECT city, avg(pm25_avg) AS pm25_mean, count(*) AS days FROM daily_metrics
           WHERE date > {_LATEST} - 30 AND pm25_avg IS NOT NULL AND NOT isnan(pm25_avg) GROUP BY city)
SELECT city, pm25_mean, days, CAST(dense_rank() OVER (ORDER BY round(pm25_mean, 6) DESC) AS INTEGER) AS rank FROM r"""


def rolling_7day_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-calendar-day PM2.5 mean per city day."""
    return analytics.rolling_7day_pm25(_metrics(spark, tables_dir))


ROLLING_7DAY_PM25_SQL = """
SELECT a.city, a.date, avg(b.pm25_avg) FILTER (WHERE NOT isnan(b.pm25_avg)) AS pm25_7d,
       CAST(count(b.pm25_avg) FILTER (WHERE NOT isnan(b.pm25_avg)) AS INTEGER) AS values_7d
FROM daily_metrics a JOIN daily_metrics b ON a.city = b.city AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.city, a.date"""


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in PM2.5 from each city's previous stored day."""
    return analytics.day_over_day_change(_metrics(spark, tables_dir))


DAY_OVER_DAY_CHANGE_SQL = """
WITH p AS (SELECT city, date, CASE WHEN NOT isnan(pm25_avg) THEN pm25_avg END AS pm,
                  lag(date) OVER (PARTITION BY city ORDER BY date) AS prev_date,
                  lag(CASE WHEN NOT isnan(pm25_avg) THEN pm25_avg END) OVER (PARTITION BY city ORDER BY date) AS prev_pm
           FROM daily_metrics)
SELECT city, date, prev_date, CAST(date - prev_date AS INTEGER) AS gap_days, pm - prev_pm AS change FROM p"""


def unhealthy_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days rated Unhealthy or worse, per city."""
    return analytics.unhealthy_streaks(_metrics(spark, tables_dir))


UNHEALTHY_STREAKS_SQL = """
WITH b AS (SELECT city, date, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS g
           FROM daily_metrics WHERE pollution_category IN ('Unhealthy', 'Very Unhealthy', 'Hazardous'))
SELECT city, min(date) AS start_date, max(date) AS end_date, CAST(max(date) - min(date) + 1 AS INTEGER) AS days
FROM b GROUP BY city, g"""


def category_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of category pairs on consecutive calendar days."""
    return analytics.category_transitions(_metrics(spark, tables_dir))


CATEGORY_TRANSITIONS_SQL = """
SELECT a.pollution_category AS from_category, b.pollution_category AS to_category, count(*) AS transitions
FROM daily_metrics a JOIN daily_metrics b ON a.city = b.city AND b.date = a.date + 1
GROUP BY 1, 2"""


def pm25_weather_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city correlation of PM2.5 with temperature and humidity."""
    return analytics.pm25_weather_correlation(_metrics(spark, tables_dir))


def _corr_sql(y: str, suffix: str) -> str:
    ok = f"pm25_avg IS NOT NULL AND NOT isnan(pm25_avg) AND {y} IS NOT NULL AND NOT isnan({y})"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {ok}) >= 3 "
        f"AND min(pm25_avg) FILTER (WHERE {ok}) < max(pm25_avg) FILTER (WHERE {ok}) "
        f"AND min({y}) FILTER (WHERE {ok}) < max({y}) FILTER (WHERE {ok}) "
        f"THEN corr(pm25_avg, {y}) FILTER (WHERE {ok}) END AS corr_{suffix}, "
        f"count(*) FILTER (WHERE {ok}) AS pairs_{suffix}"
    )


PM25_WEATHER_CORRELATION_SQL = f"""
SELECT city, {_corr_sql('temperature_avg', 'temperature')}, {_corr_sql('humidity_avg', 'humidity')}
FROM daily_metrics GROUP BY city"""


def daily_city_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, cities ranked from most to least polluted."""
    return analytics.daily_city_ranks(_metrics(spark, tables_dir))


DAILY_CITY_RANKS_SQL = """
SELECT date, city, pm25_avg, CAST(rank() OVER (PARTITION BY date ORDER BY pm25_avg DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY date) AS cities
FROM daily_metrics WHERE pm25_avg IS NOT NULL AND NOT isnan(pm25_avg)"""
