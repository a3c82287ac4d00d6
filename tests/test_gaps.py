import datetime as dt

from pyspark.sql import functions as F

from citymetrics.operators import gaps
from tests.helpers import RUN, air, cities, weather


def test_missing_impute_and_fill(spark):
    dim = cities(spark, [("A", 1.0, 2.0, True, 15.0), ("B", None, None, True, 70.0), ("C", 0.0, 0.0, False, 15.0)])
    landed = air(spark, [("A", None, None, None, None), ("a", None, "1", "1", "1")])
    missing = gaps.missing_city_days(dim, landed)
    assert [(r["city"], r["run_date"]) for r in missing.collect()] == [("B", RUN)]
    imputed = gaps.impute_air(missing, dim).collect()
    assert len(imputed) == 1
    r = imputed[0]
    assert 65.0 <= r["pm25"] <= 95.0 and r["source"] == "fallback" and r["date"] == "2026-06-11"
    assert 1.3 * r["pm25"] - 0.05 <= r["pm10"] <= 1.8 * r["pm25"] + 0.05 and 5.0 <= r["no2"] <= 45.0
    filled = gaps.fill_gaps(landed, gaps.impute_air(missing, dim), ["pm25", "pm10", "no2"]).collect()
    assert len(filled) == 3 and sum(1 for x in filled if x["source"] == "fallback") == 1
    text = [x["pm25"] for x in filled if x["source"] == "fallback"][0]
    assert text == f"{r['pm25']:.1f}"
    unfilled = gaps.fill_gaps(landed, gaps.impute_air(missing, dim), ["pm25", "pm10", "no2"], fill=False)
    assert unfilled.count() == 2


def test_imputation_is_repeatable_and_spread(spark):
    n = 400
    dim = cities(spark, [(f"c{i}", 0.0, 0.0, True, 15.0) for i in range(n)])
    keys = spark.createDataFrame([(f"c{i}", RUN + dt.timedelta(days=i % 7)) for i in range(n)], "city string, run_date date")
    a = gaps.impute_air(keys, dim)
    b = gaps.impute_air(keys.repartition(7, F.rand()), dim.repartition(3))
    assert a.exceptAll(b).count() == 0
    stats = gaps.impute_weather(keys).agg(
        F.min("temperature"), F.max("temperature"), F.countDistinct("temperature"), F.min("humidity"), F.max("humidity")
    ).first()
    assert 5.0 <= stats[0] < 8.0 and 32.0 < stats[1] <= 35.0 and stats[2] > 100
    assert 30.0 <= stats[3] and stats[4] <= 90.0


def test_locate_cities_exact_names(spark):
    dim = cities(spark, [("Paris", 1.0, 2.0, True, 15.0), ("Oslo", None, None, True, 15.0)])
    asked = weather(spark, [("Paris", None, None, None), ("paris", None, None, None), ("Oslo", None, None, None),
                            (None, None, None, None)])
    got = {r["city"]: r["located"] for r in gaps.locate_cities(asked, dim).collect()}
    assert got == {"Paris": True, "paris": False, "Oslo": False}
