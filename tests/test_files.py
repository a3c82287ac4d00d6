import datetime as dt
import math

import pytest

from citymetrics.sources import files, jdbc
from citymetrics.tables import METRICS_SCHEMA

LOADED = dt.datetime(2026, 6, 11, 13, 14, 15, 123456)


def tricky_rows():
    d = dt.date(2026, 6, 11)
    return [
        ("Zürich", d, None, math.nan, 1.5, None, 99.99, "", "run,1", LOADED),
        ("Paris ", d, 12.0, 0.0, -1.0, math.inf, None, None, 'quote"d', LOADED),
        (" São Paulo", d, 1e-7, 123456.789, None, None, None, "Unknown", "", LOADED),
    ]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_csv_round_trip_loses_nothing(spark, tmp_path):
    df = spark.createDataFrame(tricky_rows(), METRICS_SCHEMA)
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    with open(next((tmp_path / "csv").glob("*.csv"))) as fh:
        assert fh.readline().startswith("city,date,pm25_avg")
    back = {r["city"]: r for r in files.read_csv(spark, path, METRICS_SCHEMA).collect()}
    for row in tricky_rows():
        got = back[row[0]]
        assert all(same(x, y) for x, y in zip(row, got)), (row, got)


def test_reading_folder_without_files_fails(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        files.read_csv(spark, str(tmp_path / "empty"), METRICS_SCHEMA)


def test_jdbc_export_keeps_untouched_keys(spark, tmp_path):
    d = dt.date(2026, 6, 11)
    url = "jdbc:derby:memory:citymetrics_test;create=true"
    first = spark.createDataFrame(
        [("A", d, 1.0, None, None, None, None, "Good", "r1", LOADED), ("B", d, 2.0, 3.0, None, None, None, None, "r1", LOADED)],
        METRICS_SCHEMA,
    )
    jdbc.upsert_table(spark, first, url, "metrics_test", str(tmp_path / "s1"))
    second = spark.createDataFrame([("A", d, None, None, None, None, None, "Unknown", "r2", LOADED)], METRICS_SCHEMA)
    jdbc.upsert_table(spark, second, url, "metrics_test", str(tmp_path / "s2"))
    got = {r["city"]: r for r in jdbc.read_table(spark, url, "metrics_test").collect()}
    assert set(got) == {"A", "B"}
    assert got["A"]["pm25_avg"] is None and got["A"]["run_id"] == "r2"
    assert got["B"]["pm10_avg"] == 3.0 and got["B"]["loaded_at"] == LOADED and got["B"]["date"] == d


def test_broken_json_lines_are_set_aside_whole(spark, tmp_path):
    from citymetrics.__main__ import main
    from citymetrics.plans import jobs

    # Made-up readings; the second line of each file is cut short on purpose.
    cut = '{"city": "Turku", "date": "2026-06-11", "pm25": 99'
    lines = {
        "air": f'{{"pm25": 8, "city": "Turku", "date": "2026-06-11", "extra": [1]}}\n{cut}\n[]\n{{"city": "Turku", "pm25": "10", "date": null}}\n',
        "weather": '{"city": "Turku", "date": "2026-06-11", "humidity": 50}\n{"city"\n{"city": "Turku", "date": "soon"}\n',
    }
    for feed, text in lines.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "day.json").write_text(text)
    out = str(tmp_path / "out")
    assert main(["curate", "--air-json", str(tmp_path / "air"), "--weather-json", str(tmp_path / "weather"), "--run-date", "2026-06-11", "--out", out]) == 0
    assert [(r["city"], r["pm25_avg"], r["humidity_avg"]) for r in jobs.read_curated(spark, out).collect()] == [("Turku", 9.0, 50.0)]
    rejects = {(r["feed"], r["reason"], r["broken_line"]) for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {("air", "broken_line", cut), ("weather", "broken_line", '{"city"'), ("weather", "bad_date", None)}


def test_landing_without_placeholders(spark, tiny_dir):
    from citymetrics.plans import jobs
    from citymetrics.tables import read_table

    cities = read_table(spark, tiny_dir, "cities")
    for rows, table in ((jobs.air_landing_rows, "air_payloads"), (jobs.weather_landing_rows, "weather_payloads")):
        landed = rows(read_table(spark, tiny_dir, table), cities, fill=False)
        assert landed.count() > 0 and landed.where("source = 'fallback'").count() == 0
