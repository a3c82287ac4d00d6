import datetime as dt

from citymetrics.tables import (
    AIR_READINGS_SCHEMA,
    CITIES_SCHEMA,
    METRICS_SCHEMA,
    PAYLOADS_SCHEMA,
    RUN_EVENTS_SCHEMA,
    WEATHER_READINGS_SCHEMA,
)

RUN = dt.date(2026, 6, 11)
LANDED = dt.datetime(2026, 6, 11, 1, 0, 0)


def air(spark, rows):
    """rows: (city, date, pm25, pm10, no2[, source[, reading_id[, run_date]]]) with text measures."""
    out = []
    for i, r in enumerate(rows):
        city, date, pm25, pm10, no2 = r[:5]
        source = r[5] if len(r) > 5 else "openaq"
        rid = r[6] if len(r) > 6 else i
        run = r[7] if len(r) > 7 else RUN
        out.append((rid, run, city, date, pm25, pm10, no2, source, LANDED))
    return spark.createDataFrame(out, AIR_READINGS_SCHEMA)


def weather(spark, rows):
    """rows: (city, date, temperature, humidity[, source[, reading_id[, run_date]]])."""
    out = []
    for i, r in enumerate(rows):
        city, date, t, h = r[:4]
        source = r[4] if len(r) > 4 else "open-meteo"
        rid = r[5] if len(r) > 5 else i
        run = r[6] if len(r) > 6 else RUN
        out.append((rid, run, city, date, t, h, source, LANDED))
    return spark.createDataFrame(out, WEATHER_READINGS_SCHEMA)


def metrics(spark, rows):
    """rows: (city, date, pm25_avg, category[, run_id])."""
    out = []
    for r in rows:
        city, date, pm, cat = r[:4]
        run_id = r[4] if len(r) > 4 else "r0"
        out.append((city, date, pm, None, None, None, None, cat, run_id, LANDED))
    return spark.createDataFrame(out, METRICS_SCHEMA)


def cities(spark, rows):
    """rows: (city, lat, lon, tracked, baseline)."""
    return spark.createDataFrame([(*r, LANDED) for r in rows], CITIES_SCHEMA)


def payloads(spark, rows):
    """rows: (payload_id, city, status, body[, run_date])."""
    out = [(r[0], r[4] if len(r) > 4 else RUN, r[1], LANDED, r[2], r[3]) for r in rows]
    return spark.createDataFrame(out, PAYLOADS_SCHEMA)


def events(spark, rows):
    """rows: (event_id, run_id, kind, status, at[, rows_processed, notes, dag_run_id])."""
    out = []
    for r in rows:
        eid, run_id, kind, status, at = r[:5]
        rp = r[5] if len(r) > 5 else None
        notes = r[6] if len(r) > 6 else None
        dag = r[7] if len(r) > 7 else (run_id if kind == "start" else None)
        out.append((eid, run_id, dag, kind, status, at, rp, notes))
    return spark.createDataFrame(out, RUN_EVENTS_SCHEMA)


def by_key(df, *key):
    if len(key) == 1:
        return {r[key[0]]: r.asDict() for r in df.collect()}
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
