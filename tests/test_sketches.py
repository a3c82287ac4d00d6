import math

from pyspark.sql import functions as F

from citymetrics.operators import sketches
from citymetrics.operators.cleaning import clean_air
from citymetrics.tables import read_table


def test_quantiles_within_rank_bound(spark, small_dir):
    raw = read_table(spark, small_dir, "air_readings")
    got = {r["city"]: r for r in sketches.pm25_quantiles_approx(raw).collect()}
    values = {}
    for r in clean_air(raw).select("city", "pm25").collect():
        v = r["pm25"]
        if v is not None and math.isfinite(v):
            values.setdefault(r["city"], []).append(v)
    assert set(got) == set(values)
    for city, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[city]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            lo, hi = max(1, target - math.floor(0.01 * n)), min(n, target + math.floor(0.01 * n))
            allowed = set(vals[lo - 1 : hi])
            assert got[city][col] in allowed, (city, q)


def test_distinct_estimate_close(spark, small_dir):
    raw = read_table(spark, small_dir, "air_readings")
    est = {r["date"]: (r["cities"], r["rows"]) for r in sketches.approx_distinct_cities_per_day(raw).collect()}
    exact = {
        r["date"]: (r["c"], r["n"])
        for r in clean_air(raw).groupBy("date").agg(F.countDistinct("city").alias("c"), F.count("*").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for d, (c, n) in exact.items():
        assert est[d][1] == n and abs(est[d][0] - c) <= max(1, 0.1 * c)


def test_heavy_hitters_threshold(spark, odd_dir):
    raw = read_table(spark, odd_dir, "air_readings")
    n = raw.count()
    exact = {r["city"]: r["count"] for r in raw.groupBy("city").count().collect()}
    got = {r["city"]: r for r in sketches.heavy_hitter_cities(raw).collect()}
    for city, c in exact.items():
        if c >= 0.05 * n:
            assert city in got
        if c < 0.04 * n:
            assert city not in got
    for city, r in got.items():
        assert abs(r["rows"] - exact[city]) <= 0.01 * n and abs(r["share"] - r["rows"] / n) < 1e-12
