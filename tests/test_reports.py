import datetime as dt

import pytest

from citymetrics.operators import reports
from tests.helpers import metrics

D = dt.date(2026, 6, 1)


def day(n):
    return D + dt.timedelta(days=n)


def test_request_bounds(spark):
    m = metrics(spark, [("A", D, 1.0, "Good")])
    for bad in [0, 1001, -1]:
        with pytest.raises(ValueError):
            reports.latest_metrics(m, bad)
    for bad_city in ["", "   ", None]:
        with pytest.raises(ValueError):
            reports.city_trend(m, bad_city)
    with pytest.raises(ValueError):
        reports.city_trend(m, "A", 366)


def test_trend_counts_rows_not_days(spark):
    m = metrics(spark, [("A", day(1), 1.0, "Good"), ("A", day(5), 2.0, "Good"), ("A", day(9), 3.0, "Good"),
                        ("a", day(9), 3.0, "Good")])
    got = [r["date"] for r in reports.city_trend(m, "A", 2).collect()]
    assert got == [day(5), day(9)]


def test_latest_day_only_global_max(spark):
    m = metrics(spark, [("A", day(1), 1.0, "Good"), ("B", day(2), 2.0, "Good")])
    assert [r["city"] for r in reports.latest_metrics(m).collect()] == ["B"]
    defaults = spark.createDataFrame([("Z",), ("Y",), ("Z",)], "city string")
    assert [r["city"] for r in reports.reporting_cities(m, defaults).collect()] == ["B"]
    assert [r["city"] for r in reports.reporting_cities(metrics(spark, []), defaults).collect()] == ["Y", "Z"]
