"""Silent-city alerts against SQL, and over arrivals out of order with restarts."""

import os

from citymetrics.sources.files import read_partitioned
from citymetrics.streaming import silence
from tests.oracle import assert_same, duck
from tests.test_streaming import split_table


def test_alerts_match_sql(spark, odd_dir):
    assert_same(silence.stream_silent_cities(spark, odd_dir), duck(odd_dir), silence.STREAM_SILENT_CITIES_SQL)


def test_late_readings_take_alerts_back(spark, tiny_dir, tmp_path):
    landing_dir, state = tmp_path / "landing", [str(tmp_path / "landings"), str(tmp_path / "checkpoint")]
    os.makedirs(landing_dir / "air_readings.parquet")
    parts = [os.path.basename(p) for p in split_table(tiny_dir, "air_readings", str(tmp_path / "all"), 3)]
    alerts = []
    for part in parts:  # the newest readings land first
        os.link(tmp_path / "all" / part, landing_dir / "air_readings.parquet" / part)
        silence.start_silence_watch(spark, str(landing_dir), *state).awaitTermination()
        found = silence.silent_cities(read_partitioned(spark, state[0], silence.LANDINGS_SCHEMA), 72.0)
        alerts.append({(r["city"], r["last_landed_at"]) for r in found.collect()})
    assert alerts[0] - alerts[-1]
    assert_same(found, duck(tiny_dir), silence.STREAM_SILENT_CITIES_SQL)
