"""Audit and sketch jobs over the raw feeds, and gap analysis against the city list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymetrics.operators import audits, curate, gaps, sketches
from citymetrics.plans import curation, ingestion
from citymetrics.plans import sql_parts as q
from citymetrics.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def categorize_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity label of every raw PM2.5 value."""
    return audits.categorize_readings(_t(spark, tables_dir, "air_readings"))


CATEGORIZE_READINGS_SQL = (
    f"SELECT reading_id, pm25, {q.category_sql(q.measure_sql('pm25'))} AS pollution_category FROM air_readings"
)


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured, imputed-only and covered days per tracked city."""
    return audits.coverage_report(_t(spark, tables_dir, "air_readings"), _t(spark, tables_dir, "cities"))


COVERAGE_REPORT_SQL = f"""
WITH d AS (SELECT city, date, bool_or(source = 'openaq') AS measured, bool_and(source = 'fallback') AS fb
           FROM ({q.clean_air_sql()}) GROUP BY city, date),
p AS (SELECT city, count(*) FILTER (WHERE measured) AS m, count(*) FILTER (WHERE NOT measured AND fb) AS f,
             min(date) FILTER (WHERE measured OR fb) AS first_date, max(date) FILTER (WHERE measured OR fb) AS last_date
      FROM d GROUP BY city)
SELECT c.city, coalesce(m, 0) AS measured_days, coalesce(f, 0) AS fallback_days,
       coalesce(m, 0) + coalesce(f, 0) AS covered_days, first_date, last_date
FROM cities c LEFT JOIN p ON c.city = p.city WHERE c.tracked"""


def fallback_share_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of imputed rows per feed and run date."""
    return audits.fallback_share_per_day(_t(spark, tables_dir, "air_readings"), _t(spark, tables_dir, "weather_readings"))


FALLBACK_SHARE_PER_DAY_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, run_date, count(*) AS rows, count(*) FILTER (WHERE source = 'fallback') AS fallback_rows,
    count(*) FILTER (WHERE source = 'fallback') / count(*) AS fallback_share FROM {feed}_readings GROUP BY run_date"""
    for feed in ["air", "weather"]
)


def duplicate_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-landed records per feed and the city days they inflate."""
    return audits.duplicate_readings_report(
        _t(spark, tables_dir, "air_readings"), _t(spark, tables_dir, "weather_readings")
    )


def _dup_sql(feed: str) -> str:
    return f"""SELECT '{feed}' AS feed, (SELECT count(*) FROM {feed}_readings) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}_readings)) AS distinct_rows,
    (SELECT count(*) FROM {feed}_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}_readings)) AS repeated_rows,
    (SELECT count(*) FROM (SELECT reading_id FROM {feed}_readings GROUP BY reading_id HAVING count(*) > 1)) AS repeated_ids,
    (SELECT count(*) FROM (SELECT DISTINCT city, {q.day_sql('date')} AS d FROM {feed}_readings
        WHERE reading_id IN (SELECT reading_id FROM {feed}_readings GROUP BY reading_id HAVING count(*) > 1)
        AND city IS NOT NULL AND ({q.day_sql('date')}) IS NOT NULL)) AS affected_city_days"""


DUPLICATE_READINGS_REPORT_SQL = f"{_dup_sql('air')} UNION ALL {_dup_sql('weather')}"


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of landing delay in days per feed."""
    return audits.late_arrivals(_t(spark, tables_dir, "air_readings"), _t(spark, tables_dir, "weather_readings"))


LATE_ARRIVALS_SQL = f"""
SELECT 'air' AS feed, CAST(CAST(timezone('UTC', landed_at) AS DATE) - date AS INTEGER) AS lag_days, count(*) AS rows
FROM ({q.clean_air_sql()}) GROUP BY 2
UNION ALL
SELECT 'weather', CAST(CAST(timezone('UTC', landed_at) AS DATE) - date AS INTEGER), count(*)
FROM ({q.clean_weather_sql()}) GROUP BY 2"""


def raw_pm25_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, raw PM2.5 readings outside [0, 1000]."""
    return audits.raw_pm25_out_of_range(_t(spark, tables_dir, "air_readings"))


RAW_PM25_OUT_OF_RANGE_SQL = f"""
SELECT city, count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT (pm25 BETWEEN 0 AND 1000)) AS out_of_range,
       count(*) FILTER (WHERE pm25 < 0) AS negative, count(pm25) AS readings
FROM ({q.clean_air_sql()}) GROUP BY city
HAVING count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT (pm25 BETWEEN 0 AND 1000)) > 0"""


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City spellings that differ only in case, spaces or Unicode form."""
    return audits.city_spelling_variants(
        _t(spark, tables_dir, "air_readings"), _t(spark, tables_dir, "weather_readings")
    )


CITY_SPELLING_VARIANTS_SQL = """
WITH s AS (SELECT city, count(*) AS n FROM (SELECT city FROM air_readings UNION ALL SELECT city FROM weather_readings)
           WHERE city IS NOT NULL GROUP BY city)
SELECT lower(nfc_normalize(trim(city))) AS canonical, list_sort(list(city)) AS variants, sum(n) AS rows
FROM s GROUP BY 1 HAVING count(*) >= 2"""


def metrics_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City days where the stored table and a recomputation from raw readings disagree."""
    recomputed = curate.curate_daily_metrics(
        _t(spark, tables_dir, "air_readings"), _t(spark, tables_dir, "weather_readings")
    )
    return audits.metrics_reconciliation(_t(spark, tables_dir, "daily_metrics"), recomputed)


def _differs(c: str) -> str:
    return f"CASE WHEN s.{c} IS NOT DISTINCT FROM r.{c} OR (isnan(s.{c}) AND isnan(r.{c})) THEN NULL ELSE '{c}' END"


METRICS_RECONCILIATION_SQL = f"""
WITH r AS ({q.curated_sql()}),
j AS (SELECT coalesce(s.city, r.city) AS city, coalesce(s.date, r.date) AS date,
             s.city IS NOT NULL AS ins, r.city IS NOT NULL AS inr,
             list_filter([{_differs('pm25_avg')}, {_differs('pm10_avg')}, {_differs('no2_avg')},
                          {_differs('temperature_avg')}, {_differs('humidity_avg')},
                          CASE WHEN s.pollution_category IS NOT DISTINCT FROM r.pollution_category THEN NULL
                               ELSE 'pollution_category' END], lambda x: x IS NOT NULL) AS d
      FROM daily_metrics s FULL OUTER JOIN r ON s.city = r.city AND s.date = r.date)
SELECT city, date, CASE WHEN NOT inr THEN 'only_stored' WHEN NOT ins THEN 'only_recomputed' ELSE 'differs' END AS status,
       CASE WHEN ins AND inr THEN d ELSE [] END AS differing
FROM j WHERE NOT (ins AND inr) OR len(d) > 0"""


def pm25_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate PM2.5 median, p90 and p99 per city."""
    return sketches.pm25_quantiles_approx(_t(spark, tables_dir, "air_readings"))


def approx_distinct_cities_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct city spellings per day, with exact row counts."""
    return sketches.approx_distinct_cities_per_day(_t(spark, tables_dir, "air_readings"))


def approx_heavy_hitter_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding an outsized share of raw air rows."""
    return sketches.heavy_hitter_cities(_t(spark, tables_dir, "air_readings"))


def locate_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every city spelling asked of the weather source."""
    return gaps.locate_cities(_t(spark, tables_dir, "weather_payloads"), _t(spark, tables_dir, "cities"))


LOCATE_CITIES_SQL = """
SELECT p.city, c.lat, c.lon, c.lat IS NOT NULL AND c.lon IS NOT NULL AS located
FROM (SELECT DISTINCT city FROM weather_payloads WHERE city IS NOT NULL) p LEFT JOIN cities c ON p.city = c.city"""


def missing_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked cities without a landed reading per feed and run date."""
    cities = _t(spark, tables_dir, "cities")
    air = gaps.missing_city_days(cities, _t(spark, tables_dir, "air_readings"))
    weather = gaps.missing_city_days(cities, _t(spark, tables_dir, "weather_readings"))
    return air.select(F.lit("air").alias("feed"), "city", "run_date").unionByName(
        weather.select(F.lit("weather").alias("feed"), "city", "run_date")
    )


def _missing_sql(feed: str) -> str:
    return f"""SELECT '{feed}' AS feed, c.city, d.run_date FROM cities c, (SELECT DISTINCT run_date FROM {feed}_readings) d
    WHERE c.tracked AND NOT EXISTS (SELECT 1 FROM {feed}_readings r WHERE r.city = c.city AND r.run_date = d.run_date)"""


MISSING_CITY_DAYS_SQL = f"{_missing_sql('air')} UNION ALL {_missing_sql('weather')}"


def impute_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable placeholder air readings for tracked cities missing on a run date."""
    cities = _t(spark, tables_dir, "cities")
    return gaps.impute_air(gaps.missing_city_days(cities, _t(spark, tables_dir, "air_readings")), cities)


def impute_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable placeholder weather readings for tracked cities missing on a run date."""
    cities = _t(spark, tables_dir, "cities")
    return gaps.impute_weather(gaps.missing_city_days(cities, _t(spark, tables_dir, "weather_readings")))


def fill_air_gaps(spark: SparkSession, tables_dir: str, fill: bool = True) -> DataFrame:
    """Landed air readings plus one placeholder per missing tracked city and run date."""
    cities = _t(spark, tables_dir, "cities")
    landed = _t(spark, tables_dir, "air_readings")
    placeholders = gaps.impute_air(gaps.missing_city_days(cities, landed), cities)
    return gaps.fill_gaps(landed, placeholders, ["pm25", "pm10", "no2"], fill)


def fill_weather_gaps(spark: SparkSession, tables_dir: str, fill: bool = True) -> DataFrame:
    """Landed weather readings plus one placeholder per missing tracked city and run date."""
    cities = _t(spark, tables_dir, "cities")
    landed = _t(spark, tables_dir, "weather_readings")
    placeholders = gaps.impute_weather(gaps.missing_city_days(cities, landed))
    return gaps.fill_gaps(landed, placeholders, ["temperature", "humidity"], fill)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per landed table, run date and reason, with their share of the landing."""
    return audits.quarantine_summary(
        _t(spark, tables_dir, "air_readings"),
        _t(spark, tables_dir, "weather_readings"),
        _t(spark, tables_dir, "air_payloads"),
        _t(spark, tables_dir, "weather_payloads"),
    )


def _quarantine_sql() -> str:
    landed = " UNION ALL ".join(
        f"SELECT '{t}' AS source_table, run_date, count(*) AS landed FROM {t} GROUP BY run_date"
        for t in ["air_readings", "weather_readings", "air_payloads", "weather_payloads"]
    )
    return f"""
WITH r AS (SELECT feed || '_readings' AS source_table, run_date, reason FROM ({curation.READING_REJECTS_SQL})
           UNION ALL SELECT feed || '_payloads', run_date, reason FROM ({ingestion.PAYLOAD_REJECTS_SQL})),
g AS (SELECT source_table, run_date, reason, count(*) AS rows FROM r GROUP BY ALL),
l AS ({landed})
SELECT g.source_table, g.run_date, reason, rows, landed, rows / landed AS share
FROM g LEFT JOIN l ON g.source_table = l.source_table AND g.run_date = l.run_date"""


QUARANTINE_SUMMARY_SQL = _quarantine_sql()
