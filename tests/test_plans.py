"""Physical-plan checks: no cross products, no row-at-a-time Python, filters reach the scan."""

import contextlib
import inspect
import io

import pytest

from citymetrics.plans import auditing, curation, ingestion, operations, reporting

MODULES = [curation, reporting, auditing, ingestion, operations]
JOBS = [
    (module, name)
    for module in MODULES
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
]


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_cross_products_or_row_udfs(spark, tiny_dir, module, name):
    plan = plan_text(getattr(module, name)(spark, tiny_dir))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]:
        assert bad not in plan, f"{name} plans a {bad}"


def test_latest_day_filter_reaches_the_scan(spark, tiny_dir):
    plan = plan_text(reporting.latest_metrics(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,ScalarSubquery" in plan


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = plan_text(curation.daily_city_metrics(spark, tiny_dir))
    assert "reading_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(city)]" in plan
