import os

import pyarrow.parquet as pq
from citymetrics.operators.cleaning import reading_rejects
from citymetrics.streaming import landing
from citymetrics.tables import read_table
from citymetrics.sources.files import read_partitioned


def split_table(src_dir, name, dest, pieces):
    """Land a stored table as several files, in shuffled order, to simulate arrivals."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(dest, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // pieces for i in range(pieces + 1)]
    order = list(range(pieces))[::-1]
    paths = []
    for k, i in enumerate(order):
        path = os.path.join(dest, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return paths


def test_range_alerts_once_per_reading(spark, tiny_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    air_dir = landing_dir / "air_readings.parquet"
    split_table(tiny_dir, "air_readings", str(air_dir), 3)
    # The same file landing twice must not raise its alerts twice.
    first = sorted(air_dir.iterdir())[0]
    os.link(first, air_dir / "relanded.parquet")
    out, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    landing.start_range_alerts(spark, str(landing_dir), out, ckpt).awaitTermination()
    got = read_partitioned(spark, out, landing.ALERTS_SCHEMA)
    want = landing.range_alerts(read_table(spark, tiny_dir, "air_readings")).dropDuplicates(["reading_id"])
    assert got.count() == want.count() == got.select("reading_id").distinct().count()


def test_payload_stream_exactly_once_across_restart(spark, odd_dir, tmp_path):
    from citymetrics.sources import payloads

    landing_dir = tmp_path / "landing"
    pay_dir = landing_dir / "air_payloads.parquet"
    split_table(odd_dir, "air_payloads", str(tmp_path / "all"), 3)
    parts = sorted((tmp_path / "all").iterdir())
    os.makedirs(pay_dir)
    root = str(tmp_path / "out")
    args = (str(landing_dir), f"{root}/readings", f"{root}/quarantine", f"{root}/checkpoint")
    os.link(parts[0], pay_dir / parts[0].name)
    for q in landing.start_parse_air_payloads(spark, *args):
        q.awaitTermination()
    for p in parts[1:]:
        os.link(p, pay_dir / p.name)
    for q in landing.start_parse_air_payloads(spark, *args):
        q.awaitTermination()
    raw = read_table(spark, odd_dir, "air_payloads")
    got = spark.read.schema(landing.PARSED_AIR_SCHEMA).parquet(f"{root}/readings")
    want = payloads.parse_air_payloads(raw)
    assert got.count() == want.count() == got.select("payload_id").distinct().count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
    quarantine = landing.read_payload_quarantine(spark, root)
    assert quarantine.exceptAll(payloads.air_payload_rejects(raw)).count() == 0
    assert quarantine.count() == payloads.air_payload_rejects(raw).count()


def test_landing_counts_over_restart(spark, tiny_dir, tmp_path):
    from pyspark.sql import functions as F

    landing_dir = tmp_path / "landing"
    air_dir = landing_dir / "air_readings.parquet"
    split_table(tiny_dir, "air_readings", str(tmp_path / "all"), 2)
    parts = sorted((tmp_path / "all").iterdir())
    os.makedirs(air_dir)
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    os.link(parts[0], air_dir / parts[0].name)
    landing.start_landing_counts(spark, str(landing_dir), out, ckpt).awaitTermination()
    os.link(parts[1], air_dir / parts[1].name)
    landing.start_landing_counts(spark, str(landing_dir), out, ckpt).awaitTermination()
    got = read_partitioned(spark, out, landing.LANDING_COUNTS_SCHEMA).drop("window_day")
    want = landing.hourly_landing_counts(read_table(spark, tiny_dir, "air_readings")).drop("window_day")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.agg(F.sum("rows")).first()[0] == read_table(spark, tiny_dir, "air_readings").count()


def test_reading_rejects_survive_restart(spark, odd_dir, tmp_path):
    landing_dir, root = tmp_path / "landing", str(tmp_path / "rejects")
    for feed in ("air_readings", "weather_readings"):
        split_table(odd_dir, feed, str(landing_dir / f"{feed}.parquet"), 2)
    late = landing_dir / "air_readings.parquet" / "part-001.parquet"
    os.rename(late, tmp_path / "late.parquet")
    landing.stream_reading_rejects(spark, str(landing_dir), root)
    os.rename(tmp_path / "late.parquet", late)
    got = landing.stream_reading_rejects(spark, str(landing_dir), root)
    want = reading_rejects(read_table(spark, odd_dir, "air_readings"), read_table(spark, odd_dir, "weather_readings"))
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
