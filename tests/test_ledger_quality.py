import datetime as dt
import math

from citymetrics.operators import quality
from tests.helpers import metrics

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_quality_checks(spark):
    d = dt.date(2026, 6, 1)
    m = metrics(
        spark,
        [("A", d, 0.0, "Good"), ("B", d, 1000.0, "Unknown"), ("C", d, None, ""), ("D", d, -0.01, None),
         ("E", d, 1000.01, "Hazardous"), ("F", d, math.nan, "Hazardous"), ("G", d - dt.timedelta(days=1), -5.0, None)],
    )
    got = {r["check_name"]: (r["passed"], r["details"]) for r in quality.quality_checks(m).collect()}
    assert got == {
        "non_empty_metrics": (True, "row_count=6"),
        "pm25_in_range": (False, "out_of_range=3"),
        "category_present": (False, "missing=2"),
    }


def test_quality_checks_on_empty_table(spark):
    got = {r["check_name"]: (r["passed"], r["details"]) for r in quality.quality_checks(metrics(spark, [])).collect()}
    assert got == {
        "non_empty_metrics": (False, "row_count=0"),
        "pm25_in_range": (True, "out_of_range=0"),
        "category_present": (True, "missing=0"),
    }
