"""Each job against its equivalent SQL statement, run by DuckDB over the same tables."""

import pytest

from citymetrics.plans import auditing, curation, ingestion, operations, reporting
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

MODULES = [curation, reporting, auditing, ingestion, operations]
PAIRS = [
    (module, name[: -len("_SQL")].lower())
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and isinstance(getattr(module, name), str)
]


@pytest.fixture(scope="module")
def cons():
    return {}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
def test_job_matches_sql_statement(spark, cons, sf, module, name):
    folder = data_dir(sf)
    con = cons.setdefault(sf, duck(folder))
    job = getattr(module, name)
    assert_same(job(spark, folder), con, getattr(module, f"{name.upper()}_SQL"))
