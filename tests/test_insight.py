"""Episodes, forecasts and validation against plain restatements over the stored tables."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from citymetrics.operators import asof, episodes, forecast, neighbours, outages, rules, trends
from citymetrics.operators.places import city_cells, neighbouring_cities
from citymetrics.plans import insight
from citymetrics.tables import AIR_READINGS_SCHEMA, METRICS_SCHEMA, WEATHER_READINGS_SCHEMA, read_table
from tests.conftest import data_dir
from tests.helpers import air, cities, metrics
from tests.oracle import assert_same, duck

DAY = dt.date(2026, 6, 1)


def km(a, b):
    """Spherical law of cosines in radians: another formula than the library's."""
    (lat1, lon1), (lat2, lon2) = ((math.radians(x) for x in p) for p in (a, b))
    cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2)
    return 6371.0 * math.acos(max(-1.0, min(1.0, cosine)))


def episodes_by_hand(days, places, within_km):
    """All pairs of polluted days compared, joined with a list of sets."""
    groups = [{d} for d in days]
    for (city, date), (other, other_date) in combinations(days, 2):
        linked = abs((date - other_date).days) == 1 if city == other else (
            date == other_date and city in places and other in places and km(places[city], places[other]) <= within_km
        )
        if linked:
            a, b = (next(g for g in groups if d in g) for d in ((city, date), (other, other_date)))
            if a is not b:
                groups.remove(b)
                a |= b
    out = set()
    for g in groups:
        start = min(date for _, date in g)
        values = [v for v in (days[d] for d in g) if v is not None and not math.isnan(v)]
        out.add((start, min(c for c, d in g if d == start), max(d for _, d in g), len({c for c, _ in g}), len(g), max(values, default=None)))
    return out


@pytest.mark.parametrize("within_km", [300.0, 1000.0, 9000.0])
def test_episodes_match_comparing_all_pairs(spark, odd_dir, within_km):
    stored, known = read_table(spark, odd_dir, "daily_metrics"), read_table(spark, odd_dir, "cities")
    polluted = stored.where(F.col("pollution_category").isin("Unhealthy", "Very Unhealthy", "Hazardous")).collect()
    places = {r["city"]: (r["lat"], r["lon"]) for r in known.collect() if r["lat"] is not None and r["lon"] is not None}
    expected = episodes_by_hand({(r["city"], r["date"]): r["pm25_avg"] for r in polluted}, places, within_km)
    got = episodes.smog_episodes(stored, known, within_km).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_episodes_join_across_days_poles_and_the_date_line(spark):
    days = [("A", DAY, 200.0, "Very Unhealthy"), ("A", DAY + dt.timedelta(1), float("nan"), "Hazardous"), ("B", DAY + dt.timedelta(1), 60.0, "Unhealthy"),
            ("N", DAY, 99.0, "Unhealthy"), ("M", DAY, None, "Unhealthy"), ("X", DAY, 80.0, "Unhealthy"), ("B", DAY + dt.timedelta(3), 1.0, "Good")]
    places = [("A", 0.0, 179.5, True, 15.0), ("B", 0.0, -179.5, True, 15.0), ("N", 89.5, 10.0, True, 15.0), ("M", 89.5, -170.0, True, 15.0), ("X", None, 10.0, True, 15.0)]
    got = {tuple(r) for r in episodes.smog_episodes(metrics(spark, days), cities(spark, places), 150.0).collect()}
    assert got == {(DAY, "A", DAY + dt.timedelta(1), 2, 3, 200.0), (DAY, "M", DAY, 2, 2, 99.0), (DAY, "X", DAY, 1, 1, 80.0)}
    assert episodes.smog_episodes(metrics(spark, []), cities(spark, places)).count() == 0


def test_neighbours_are_all_found_once(spark, tiny_dir):
    located = [r for r in read_table(spark, tiny_dir, "cities").collect() if r["lat"] is not None and r["lon"] is not None]
    for within_km in (50.0, 2000.0, 25_000.0):
        got = neighbouring_cities(city_cells(read_table(spark, tiny_dir, "cities"), within_km), within_km).collect()
        expected = {(a["city"], b["city"]) for a in located for b in located if a != b and km((a["lat"], a["lon"]), (b["lat"], b["lon"])) <= within_km}
        assert {(r["city"], r["neighbour"]) for r in got} == expected and len(got) == len(expected)


def test_forecasts_ignore_the_days_they_are_for_and_beat_the_last_value(spark, small_dir, tmp_path):
    first = insight.forecast_pm25(spark, small_dir, out_dir=str(tmp_path / "a"))
    error = spark.read.parquet(str(tmp_path / "a" / "test_error")).first()
    assert error["days"] > 50 and error["error"] < error["last_value_error"]
    stored = read_table(spark, small_dir, "daily_metrics")
    last = stored.agg(F.max("date")).first()[0]
    coming = spark.read.parquet(str(tmp_path / "a" / "forecasts")).agg(F.min("date"), F.max("date")).first()
    assert tuple(coming) == (last + dt.timedelta(1), last + dt.timedelta(28))
    changed = stored.withColumn("pm25_avg", F.when(F.col("date") > F.lit(last - dt.timedelta(28)), F.lit(999.0)).otherwise(F.col("pm25_avg")))
    changed.write.parquet(str(tmp_path / "daily_metrics.parquet"))
    assert sorted(insight.forecast_pm25(spark, str(tmp_path), out_dir=str(tmp_path / "b")).collect()) == sorted(first.collect())


def test_forecast_levels_follow_each_city(spark):
    rows = [("steady", DAY - dt.timedelta(i), 20.0 if i % 2 else 10.0, "Good") for i in range(1, 200)]
    rows += [("shifted", DAY - dt.timedelta(i), 90.0 if i < 90 else 10.0, "Good") for i in range(1, 200)]
    rows += [("new", DAY - dt.timedelta(1), 7.0, "Good"), ("new", DAY - dt.timedelta(2), float("nan"), "Good"), ("unusable", DAY - dt.timedelta(1), 1001.0, "Good")]
    got = {r["city"]: (r["level"], r["last_value"]) for r in forecast.levels(metrics(spark, rows), DAY, 14).collect()}
    assert got["shifted"] == (90.0, 90.0) and got["new"] == (7.0, 7.0) and 10 <= got["steady"][0] <= 20 and set(got) == {"shifted", "new", "steady"}
    assert forecast.levels(metrics(spark, []), DAY, 14).count() == 0


def test_failing_rows_are_set_aside_with_every_broken_rule(spark):
    rows = [("A", None, "NaN", None, "1e3", "openaq", 1), ("a", "yesterday", "12,5", "1", "1", "openaq", 2), (None, "2026-06-01", "1", "1", "x", "openaq", 2)]
    known = {"cities": cities(spark, [("A", 0.0, 0.0, True, 15.0)])}
    declared = rules.layer_rules()["air_readings"]
    got = rules.check_rows(air(spark, rows), declared, known)
    assert sorted(r[rules.BROKEN] for r in got.collect()) == [
        [], ["city_known", "date_readable", "measures_numeric", "id_once"], ["city_known", "measures_numeric", "id_once"],
    ]
    counts = rules.count_failures("t", declared, 0, got.limit(0)).collect()
    assert [(r["checked"], r["failed"], r["passed"]) for r in counts] == [(0, 0, True)] * 4


def test_checked_rows_stay_where_they_are_unless_an_id_may_repeat(spark):
    rows = [("A", None, "1", None, "1", "openaq", i // 2 if i < 20 else i) for i in range(3000)]
    known = {"cities": cities(spark, [("A", 0.0, 0.0, True, 15.0)])}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = rules.check_rows(air(spark, rows), rules.layer_rules()["air_readings"], known)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 1 and "_perhaps" not in got.columns
        assert sorted(r["reading_id"] for r in got.where(F.array_contains(rules.BROKEN, "id_once")).collect()) == [i // 2 for i in range(20)]
        assert got.count() == 3000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_metrics_rules(spark):
    rows = [("A", DAY, 12.0, "Good", 100.0, "r"), ("A", DAY, 12.0, None, float("nan"), "r"), ("A", DAY, None, "Unknown", None, None), ("A", DAY, -1.0, "Good", -0.1, "s")]
    table = spark.createDataFrame([(c, d, p, None, None, None, h, cat, run, None) for c, d, p, cat, h, run in rows], METRICS_SCHEMA)
    known = {"cities": cities(spark, [("A", 0.0, 0.0, True, 15.0)]), "run_ledger": spark.createDataFrame([("r",)], "run_id string")}
    got = sorted(r[rules.BROKEN] for r in rules.check_rows(table, rules.layer_rules()["daily_metrics"], known).collect())
    assert got == [[], ["category_matches", "humidity_in_range"], ["run_known"], ["run_known", "category_matches", "humidity_in_range"]]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["validate_layers", "weather_at_landing", "source_outages"])
def test_jobs_match_sql(spark, tables, job):
    assert_same(getattr(insight, job)(spark, data_dir(tables)), duck(data_dir(tables)), getattr(insight, f"{job.upper()}_SQL"))


def moment(hours):
    return dt.datetime(2026, 6, 1) + dt.timedelta(hours=hours)


def test_weather_is_the_latest_landed_by_then(spark):
    landed = {1: ("A", 1.5), 2: ("A", 0.5), 3: ("A", 50.0), 4: ("B", 2.0), 5: ("A", 1.0)}
    readings = spark.createDataFrame([(i, DAY, city, None, "1", None, None, "openaq", moment(t)) for i, (city, t) in landed.items()], AIR_READINGS_SCHEMA)
    rows = [(7, "A", "1", 1.0), (8, "A", "2", 1.0), (9, "A", "x", 1.2), (6, "A", "3", 1.6), (10, "b", "4", 0.0)]
    known = spark.createDataFrame([(i, DAY, city, None, t, None, "open-meteo", moment(at)) for i, city, t, at in rows], WEATHER_READINGS_SCHEMA)
    got = {r["reading_id"]: (r["weather_reading_id"], r["temperature"]) for r in asof.weather_at_landing(readings.union(readings), known.union(known)).collect()}
    assert got == {1: (8, 2.0), 2: (None, None), 3: (6, 3.0), 4: (None, None), 5: (8, 2.0)}


def test_outages_end_after_a_full_gap_and_may_pass_midnight(spark):
    failures = [("air", "A", 23.5), ("air", None, 24.4), ("air", "", 25.3), ("air", "A", 26.3), ("weather", "Z", 24.0)]
    fetches = [(*f, True) for f in failures] + [("air", "B", 24.0, False), ("air", "B", 27.0, False)]
    table = spark.createDataFrame([(feed, city, moment(t), bad) for feed, city, t, bad in fetches], "feed string, city string, fetched_at timestamp, bad boolean")
    got = {tuple(r)[:5] + (tuple(r["cities"]),) for r in outages.source_outages(table, F.col("bad")).collect()}
    assert got == {
        ("air", moment(23.5), moment(25.3), 3, 4, ("", "A")), ("air", moment(26.3), moment(26.3), 1, 1, ("A",)),
        ("weather", moment(24), moment(24), 1, 1, ("Z",)),
    }


def test_trend_matches_least_squares(spark, small_dir):
    stored = read_table(spark, small_dir, "daily_metrics").toPandas()
    good = stored["pm25_avg"].between(0, 1000) & np.isfinite(stored["temperature_avg"]) & np.isfinite(stored["humidity_avg"])
    expected = {}
    for city, days in stored[good].groupby("city"):
        weather_then = days[["temperature_avg", "humidity_avg"]] - days[["temperature_avg", "humidity_avg"]].mean()
        slopes, _, rank, _ = np.linalg.lstsq(np.column_stack((np.ones(len(days)), weather_then)), days["pm25_avg"], rcond=None)
        adjusted = days["pm25_avg"] - weather_then @ slopes[1:]
        for month, values in adjusted.groupby(days["date"].map(lambda d: d.replace(day=1))):
            expected[city, month] = values.mean() if len(days) >= 10 and rank == 3 else None
    got = {(r["city"], r["month"]): r["pm25_adjusted"] for r in insight.weather_adjusted_trend(spark, small_dir).collect()}
    assert got.keys() == expected.keys() and all(got[k] == (v if v is None else pytest.approx(v)) for k, v in expected.items())


def test_constant_weather_has_no_trend(spark):
    rows = [("A", DAY + dt.timedelta(i), float(i), None, None, 20.0, float(i % 7), "Good", "r", None) for i in range(12)]
    got = trends.weather_adjusted_trend(spark.createDataFrame(rows, METRICS_SCHEMA)).collect()
    assert [(r["days"], r["pm25"], r["pm25_adjusted"]) for r in got] == [(12, 5.5, None)]


def test_estimates_match_sorting_all_cities(spark, odd_dir, tmp_path):
    got = insight.fill_from_neighbours(spark, odd_dir, out_dir=str(tmp_path)).collect()
    stored, known = read_table(spark, odd_dir, "daily_metrics").collect(), read_table(spark, odd_dir, "cities").collect()
    places = {r["city"]: (r["lat"], r["lon"]) for r in known if r["lat"] is not None and r["lon"] is not None}
    value = {(r["city"], r["date"]): r["pm25_avg"] for r in stored if r["pm25_avg"] is not None and 0 <= r["pm25_avg"] <= 1000}
    first, last = min(r["date"] for r in stored), max(r["date"] for r in stored)
    expected = {}
    for city in {r["city"] for r in known if r["tracked"]} & places.keys():
        near = sorted((km(places[city], places[c]), c) for c in places if c != city)
        for date in (first + dt.timedelta(i) for i in range((last - first).days + 1)):
            if (city, date) not in value:
                donors = [(far, value[c, date]) for far, c in near if far <= 1000 and (c, date) in value][:5]
                expected[city, date] = donors
    assert {(r["city"], r["date"]) for r in got} == expected.keys() and len(got) == len(expected)
    for r in got:
        donors = expected[r["city"], r["date"]]
        assert r["donors"] == len(donors) and (r["pm25"] is None) == (not donors)
        if donors:
            assert r["pm25"] == pytest.approx(sum(v for _, v in donors) / len(donors)) and r["farthest_km"] == pytest.approx(donors[-1][0], abs=1e-3)
    error = spark.read.parquet(str(tmp_path / "error")).first()
    assert error["days"] > 0 and error["error"] > 0 and error["placeholder_error"] > 0


def test_far_neighbours_are_only_looked_at_when_near_ones_are_silent(spark, monkeypatch):
    steps, store = [], neighbours.stored
    monkeypatch.setattr(neighbours, "stored", lambda df, label: steps.append((label, store(df, label))) or steps[-1][1])
    places = [(f"C{i:02}", 0.0, i / 10, True, 15.0) for i in range(60)]
    silent = DAY + dt.timedelta(1)  # only the farthest cities report on this day
    stored = metrics(spark, [(f"C{i:02}", day, float(i), "Good") for i in range(1, 60) for day in (DAY, silent) if day == DAY or i > 56])
    days = spark.createDataFrame([("C00", DAY), ("C00", silent), ("C00", silent + dt.timedelta(1))], "city string, date date")
    got = {r["date"]: (r["pm25"], r["donors"]) for r in neighbours.estimate_days(days, stored, cities(spark, places), 3).collect()}
    assert got == {DAY: (2.0, 3), silent: (58.0, 3), silent + dt.timedelta(1): (None, 0)}
    assert [t.count() for label, t in steps if label == "estimates"] == [1, 0, 1]
