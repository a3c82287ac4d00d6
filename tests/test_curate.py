import datetime as dt
import math
import random

from citymetrics.operators import cleaning
from tests.helpers import RUN, air, weather

D = "2026-06-11"


def test_cleaning_rules(spark):
    a = air(
        spark,
        [(None, D, "1", None, None), ("", D, "x", None, None), ("A", None, "10", None, None),
         ("A", "2026-06-11T10:00:00Z", "2", None, None), ("A", "junk", "3", None, None),
         ("A", "2026-02-30", "4", None, None), ("A", "31/12/2025", "5", None, None),
         ("A", "2026-06-01", "6", None, None)],
    )
    clean = cleaning.clean_air(a).collect()
    assert len(clean) == 4
    assert {(r["city"], r["date"], r["pm25"]) for r in clean} == {
        ("", RUN, None), ("A", RUN, 10.0), ("A", RUN, 2.0), ("A", dt.date(2026, 6, 1), 6.0)
    }
    rejects = cleaning.reading_rejects(a, weather(spark, [])).collect()
    assert sorted(r["reason"] for r in rejects) == ["bad_date", "bad_date", "bad_date", "null_city"]


def plan_text(df):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan_has_no_python_udf(spark, small_dir):
    from citymetrics.plans import curation

    plan = plan_text(curation.daily_city_metrics(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
