"""Incremental curation against curating the whole raw tables again."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right

import pytest

from citymetrics.operators import cleaning, summaries
from citymetrics.plans import increments
from citymetrics.tables import read_table
from tests.helpers import air, weather

FIRST, SECOND = dt.date(2026, 6, 1), dt.date(2026, 6, 2)


def landing(spark, run_date, rows):
    return air(spark, [(city, day, pm25, None, None, "openaq", i, run_date) for i, (city, day, pm25) in enumerate(rows)])


def test_a_new_landing_replaces_the_old_one_on_every_day(spark, tmp_path):
    store, nothing = str(tmp_path / "parts"), weather(spark, [])
    dates = {d: spark.createDataFrame([(d,)], "run_date date") for d in (FIRST, SECOND)}
    # The second run date comes first and holds a late reading of the first day.
    increments.add_landings(store, landing(spark, SECOND, [("A", None, "30"), ("A", "2026-06-01", "20"), ("B", "2026-05-01", "9")]), nothing, dates[SECOND])
    increments.add_landings(store, landing(spark, FIRST, [("A", None, "10"), ("A", None, "10")]), nothing, dates[FIRST])
    got = {(r["city"], r["date"]): r["pm25_avg"] for r in increments.curated_days(spark, store).collect()}
    assert got == {("A", FIRST): 13.33, ("A", SECOND): 30.0, ("B", dt.date(2026, 5, 1)): 9.0}
    increments.add_landings(store, landing(spark, SECOND, []), nothing, dates[SECOND])
    got = {(r["city"], r["date"]): r["pm25_avg"] for r in increments.curated_days(spark, store).collect()}
    assert got == {("A", FIRST): 10.0}


def test_only_new_run_dates_are_read(spark, tmp_path):
    store, nothing = str(tmp_path / "parts"), weather(spark, [])
    increments.add_new_landings(spark, store, landing(spark, FIRST, [("A", None, "10")]), nothing)
    # The first run date now looks different, which a run that does not read it can't see.
    both = landing(spark, FIRST, [("A", None, "99")]).union(landing(spark, SECOND, [("A", None, "40")]))
    increments.add_new_landings(spark, store, both, nothing)
    assert sorted(r["pm25_avg"] for r in increments.curated_days(spark, store).collect()) == [10.0, 40.0]


def same(a, b):
    return a == b or (a != a and b != b)


def test_percentiles_of_any_range_from_daily_summaries(spark, small_dir, tmp_path):
    store = str(tmp_path / "summaries")
    got = increments.rolling_30day_percentiles(spark, small_dir, store=store).collect()
    rows = cleaning.clean_air(read_table(spark, small_dir, "air_readings")).select("date", "city", "pm25").collect()
    assert {r["last_date"] for r in got} == {r["date"] for r in rows}
    for r in sorted(got)[::23]:
        inside = [x for x in rows if r["first_date"] <= x["date"] <= r["last_date"]]
        values = sorted(x["pm25"] for x in inside if x["pm25"] is not None and abs(x["pm25"]) < float("inf"))
        assert (r["rows"], r["n"], (r["last_date"] - r["first_date"]).days) == (len(inside), len(values), 29)
        for name, share in summaries.SHARES.items():
            wanted, slack = math.ceil(share * len(values)), max(1, 0.01 * len(values))
            ranks = bisect_left(values, r[name]) + 1, bisect_right(values, r[name])
            assert r[name] in values and ranks[0] - slack <= wanted <= ranks[1] + slack
        cities = len({x["city"] for x in inside})
        assert abs(r["cities"] - cities) <= max(1, 0.1 * cities)
    # Landing the same readings again counts nothing twice.
    summaries.add_summaries(store, read_table(spark, small_dir, "air_readings"))
    again = summaries.summarise_ranges(spark, store, summaries.trailing_ranges(spark, store, 30))
    assert {tuple(r)[:4] for r in again.collect()} == {tuple(r)[:4] for r in got}


def test_days_without_numbers_have_no_percentiles(spark, tmp_path):
    store = str(tmp_path / "summaries")
    summaries.add_summaries(store, landing(spark, FIRST, [("A", None, "NaN"), ("B", None, None)]))
    got = summaries.summarise_ranges(spark, store, summaries.trailing_ranges(spark, store, 3)).collect()
    assert [tuple(r)[2:] for r in got] == [(2, 0, None, None, None, 2)]
