"""Shared SQL fragments (DuckDB dialect) for the equivalent SQL statements of the jobs.

They restate the cleaning rules in SQL so that a second engine can check the
Spark jobs: measure text to double, reading day from date text, the rounded
mean computed in integer millionths, and the severity label.
"""


def measure_sql(col: str) -> str:
    """A measure's text as a double by the cleaning rule, else NULL."""
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN lower({t}) = 'nan' THEN 'nan'::DOUBLE "
        f"WHEN lower({t}) IN ('infinity', '+infinity') THEN 'inf'::DOUBLE "
        f"WHEN lower({t}) = '-infinity' THEN '-inf'::DOUBLE END"
    )


def day_sql(col: str, run_date: str = "run_date") -> str:
    """The reading day of date text, NULL text meaning the run date."""
    return (
        f"CASE WHEN {col} IS NULL THEN {run_date} "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
        f"(T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?)?') "
        f"THEN TRY_CAST(substr({col}, 1, 10) AS DATE) END"
    )


def clean_air_sql(source: str = "air_readings") -> str:
    return (
        f"SELECT city, {day_sql('date')} AS date, {measure_sql('pm25')} AS pm25, "
        f"{measure_sql('pm10')} AS pm10, {measure_sql('no2')} AS no2, source, reading_id, landed_at "
        f"FROM {source} WHERE city IS NOT NULL AND ({day_sql('date')}) IS NOT NULL"
    )


def clean_weather_sql(source: str = "weather_readings") -> str:
    return (
        f"SELECT city, {day_sql('date')} AS date, {measure_sql('temperature')} AS temperature, "
        f"{measure_sql('humidity')} AS humidity, source, reading_id, landed_at "
        f"FROM {source} WHERE city IS NOT NULL AND ({day_sql('date')}) IS NOT NULL"
    )


def rounded_mean_sql(col: str) -> str:
    """Mean rounded half away from zero to 2 decimals via integer millionths."""
    s = f"sum(CASE WHEN isfinite({col}) THEN CAST(round({col} * 1000000) AS HUGEINT) END)"
    n = f"count({col})"
    finite = f"count(CASE WHEN isfinite({col}) THEN 1 END)"
    return (
        f"CASE WHEN {n} = 0 THEN NULL "
        f"WHEN {finite} = {n} THEN CAST(sign({s}) * ((2 * abs({s}) + {n} * 10000) // ({n} * 20000)) AS DOUBLE) / 100 "
        f"ELSE avg({col}) END"
    )


def category_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR {col} < 0 THEN 'Unknown' "
        f"WHEN isnan({col}) THEN 'Hazardous' "
        f"WHEN {col} <= 12.0 THEN 'Good' WHEN {col} <= 35.4 THEN 'Moderate' "
        f"WHEN {col} <= 55.4 THEN 'Unhealthy for Sensitive Groups' "
        f"WHEN {col} <= 150.4 THEN 'Unhealthy' WHEN {col} <= 250.4 THEN 'Very Unhealthy' "
        f"ELSE 'Hazardous' END"
    )


def rank_sql(col: str) -> str:
    return (
        f"CASE {col} WHEN 'Good' THEN 0 WHEN 'Moderate' THEN 1 "
        f"WHEN 'Unhealthy for Sensitive Groups' THEN 2 WHEN 'Unhealthy' THEN 3 "
        f"WHEN 'Very Unhealthy' THEN 4 WHEN 'Hazardous' THEN 5 ELSE -1 END"
    )


def curated_sql() -> str:
    """Curated daily metrics from both raw feeds."""
    return f"""
WITH a AS ({clean_air_sql()}), w AS ({clean_weather_sql()}),
ad AS (SELECT city, date, {rounded_mean_sql('pm25')} AS pm25_avg, {rounded_mean_sql('pm10')} AS pm10_avg,
              {rounded_mean_sql('no2')} AS no2_avg FROM a GROUP BY city, date),
wd AS (SELECT city, date, {rounded_mean_sql('temperature')} AS temperature_avg,
              {rounded_mean_sql('humidity')} AS humidity_avg FROM w GROUP BY city, date)
SELECT ad.city, ad.date, pm25_avg, pm10_avg, no2_avg, temperature_avg, humidity_avg,
       {category_sql('pm25_avg')} AS pollution_category
FROM ad LEFT JOIN wd ON ad.city = wd.city AND ad.date = wd.date"""
