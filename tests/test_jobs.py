"""Jobs with side effects, checked on real tables by round trips and brute-force restatements."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from citymetrics.operators import gaps, quality
from citymetrics.plans import auditing, jobs
from citymetrics.sources import payloads
from citymetrics.tables import METRICS_COLUMNS, read_table

R = "run-under-test"
T = dt.datetime(2026, 7, 1, 12, 0, 0, 654321)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def brute_force_upsert(stored, batch):
    """Restatement of the merge: batch rows win, stamped; other stored rows unchanged."""
    stamped = batch.select(*[c for c in METRICS_COLUMNS[:8]], F.lit(R).alias("run_id"), F.lit(T).alias("loaded_at"))
    keys = stamped.select("city", "date")
    return stored.join(keys, ["city", "date"], "left_anti").unionByName(stamped)


def test_csv_round_trip_of_metrics_table(spark, odd_dir, tmp_path):
    back = jobs.curated_csv_roundtrip(spark, odd_dir, str(tmp_path / "csv"))
    assert same_rows(back, read_table(spark, odd_dir, "daily_metrics"))


def test_missing_curated_output_fails_before_change(spark, tmp_path):
    (tmp_path / "cur" / "curated_csv").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        jobs.load_curated(spark, str(tmp_path / "cur"), str(tmp_path / "t"), R, T, str(tmp_path / "ev"))


def test_quality_gate_logs_then_fails(spark, tiny_dir, tmp_path):
    log, ev = str(tmp_path / "log"), str(tmp_path / "ev")
    m = read_table(spark, tiny_dir, "daily_metrics")
    rows = jobs.run_quality_gate(spark, m, R, T, log, ev, fail_on_error=False)
    assert same_rows(rows.drop("run_id", "checked_at"), quality.quality_checks(m))
    with pytest.raises(jobs.QualityGateFailed):
        jobs.run_quality_gate(spark, m, R, T + dt.timedelta(seconds=1), log, ev, fail_on_error=True)
    assert spark.read.parquet(log).count() == 6
    statuses = [e["status"] for e in spark.read.parquet(ev).collect()]
    assert statuses == ["failed", "failed"]


def test_landing_matches_parse_plus_placeholders(spark, odd_dir, tmp_path):
    cities = read_table(spark, odd_dir, "cities")
    ap = read_table(spark, odd_dir, "air_payloads")
    landed = jobs.land_air(spark, ap, cities, str(tmp_path / "air"))
    parsed = payloads.parse_air_payloads(ap).select(*jobs.AIR_LAYER_COLUMNS)
    assert same_rows(landed.where(F.col("source") == "openaq"), parsed)
    fallback_keys = landed.where(F.col("source") == "fallback").select("city", "run_date")
    tracked = cities.where("tracked").select("city")
    run_dates = ap.select("run_date").distinct()
    # Brute force: every tracked city and payload run date without a parsed row of exactly that city.
    grid = tracked.join(run_dates, how="cross")
    want = grid.join(parsed.select("city", "run_date").distinct(), ["city", "run_date"], "left_anti")
    assert same_rows(fallback_keys, want)


def test_rerun_replaces_only_its_date_and_is_repeatable(spark, tiny_dir, tmp_path):
    layer = str(tmp_path / "layer")
    d = read_table(spark, tiny_dir, "air_payloads").agg(F.max("run_date")).first()[0]
    once = spark.createDataFrame(jobs.rerun_run_date(spark, tiny_dir, d, None).collect(), read_table(spark, tiny_dir, "air_readings").schema)
    # Seed explicitly to rerun twice on the same layer.
    from citymetrics.sources import files

    files.write_partitioned(read_table(spark, tiny_dir, "air_readings"), layer, "run_date", keyed=False)
    jobs.rerun_run_date(spark, tiny_dir, d, layer)
    twice = jobs.rerun_run_date(spark, tiny_dir, d, layer)
    assert same_rows(once, twice)
    raw = read_table(spark, tiny_dir, "air_readings")
    assert same_rows(twice.where(F.col("run_date") != d), raw.where(F.col("run_date") != d))
    assert twice.where((F.col("run_date") == d) & F.col("reading_id").isNotNull()).count() == 0
    # The measure text reads back as exactly the landed numbers.
    from citymetrics.functions import parse_measure

    day = read_table(spark, tiny_dir, "air_payloads").where(F.col("run_date") == d)
    landed = jobs.air_landing_rows(day, read_table(spark, tiny_dir, "cities"))
    back = twice.where(F.col("run_date") == d).select(
        "city", "date", *[parse_measure(F.col(m)).alias(m) for m in ["pm25", "pm10", "no2"]], "source", "run_date"
    )
    assert same_rows(back, landed)


def test_publish_counts_and_copy(spark, tiny_dir, tmp_path):
    target = str(tmp_path / "pub")
    got = {(r["dataset"], r["run_date"]): r["rows"] for r in jobs.publish_raw_layer(spark, tiny_dir, target, R, str(tmp_path / "ev")).collect()}
    raw = read_table(spark, tiny_dir, "air_readings")
    want = {("air", r["run_date"]): r["count"] for r in raw.groupBy("run_date").count().collect()}
    assert {k: v for k, v in got.items() if k[0] == "air"} == want
    skipped = jobs.publish_raw_layer(spark, tiny_dir, None, R, str(tmp_path / "ev"))
    assert skipped.where(F.col("rows") != 0).count() == 0 and skipped.count() == len(got)


def test_fill_gaps_on_real_tables(spark, odd_dir):
    filled = auditing.fill_air_gaps(spark, odd_dir)
    raw = read_table(spark, odd_dir, "air_readings")
    missing = gaps.missing_city_days(read_table(spark, odd_dir, "cities"), raw)
    assert filled.count() == raw.count() + missing.count()
    assert auditing.fill_air_gaps(spark, odd_dir, fill=False).count() == raw.count()


def test_a_broken_quality_step_ends_the_run_as_failed(spark, tiny_dir, tmp_path, monkeypatch):
    def broken(metrics):
        raise OSError("the quality log can not be written")

    monkeypatch.setattr(jobs.quality, "quality_checks", broken)
    with pytest.raises(OSError):
        jobs.run_daily_job(spark, tiny_dir, run_id=R, work_dir=str(tmp_path / "run"))
    events = spark.read.parquet(str(tmp_path / "run" / "run_events")).orderBy("at").collect()
    assert [(e["kind"], e["status"]) for e in events] == [("start", "running"), ("finish", "failed")]


def test_quality_gate_raises_unless_switched_off(spark, tiny_dir):
    with pytest.raises(jobs.QualityGateFailed):
        jobs.quality_gate(spark, tiny_dir)
    assert jobs.quality_report(spark, tiny_dir).count() == 3


def test_landing_as_json_lines(spark, tiny_dir, tmp_path):
    cities = read_table(spark, tiny_dir, "cities")
    ap = read_table(spark, tiny_dir, "air_payloads")
    as_json = jobs.land_air(spark, ap, cities, str(tmp_path / "json"), fmt="json")
    as_parquet = jobs.land_air(spark, ap, cities, str(tmp_path / "parquet"))
    assert same_rows(as_json, as_parquet)


def test_command_line_curate(spark, tiny_dir, tmp_path):
    from citymetrics.__main__ import main

    assert main(["curate", "--tables", tiny_dir, "--out", str(tmp_path / "out")]) == 0
    assert jobs.read_curated(spark, str(tmp_path / "out")).count() > 0


def test_weather_landing_only_counts_located_cities(spark, odd_dir, tmp_path):
    cities = read_table(spark, odd_dir, "cities")
    wp = read_table(spark, odd_dir, "weather_payloads")
    landed = jobs.land_weather(spark, wp, cities, str(tmp_path / "weather"))
    located = cities.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("city")
    parsed = payloads.parse_weather_payloads(wp).join(located, "city", "left_semi").select(*jobs.WEATHER_LAYER_COLUMNS)
    assert same_rows(landed.where(F.col("source") == "open-meteo"), parsed)
    tracked = cities.where("tracked").select("city")
    grid = tracked.join(wp.select("run_date").distinct(), how="cross")
    want = grid.join(parsed.select("city", "run_date").distinct(), ["city", "run_date"], "left_anti")
    fallback = landed.where(F.col("source") == "fallback")
    assert same_rows(fallback.select("city", "run_date"), want)
    bad = fallback.where(~F.col("temperature").between(5.0, 35.0) | ~F.col("humidity").between(30.0, 90.0))
    assert bad.count() == 0
