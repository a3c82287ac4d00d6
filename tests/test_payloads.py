import json

from citymetrics.sources import payloads as P
from tests.helpers import payloads


def sensor(name, value, latest=True):
    s = {"id": 1, "parameter": {"name": name, "units": "x"} if name is not None else None}
    s["latest"] = {"value": value, "datetime": {"utc": "2026-06-11T00:00:00Z"}} if latest else None
    return s


def body(*sensors, extra_results=()):
    return json.dumps({"meta": {}, "results": [{"id": 0, "sensors": list(sensors)}, *extra_results]})


def test_air_pivot_rules(spark):
    rows = [
        (1, "A", 200, body(sensor("pm25", 1), sensor("pm25", 2), sensor("pm25", None, latest=False))),
        (2, "B", 200, body(sensor("pm10", "47.5"), sensor("PM25", 9), sensor("no2", "x"), sensor(None, 3))),
        (3, "C", 200, body(sensor("pm25", 5), extra_results=[{"sensors": [sensor("pm10", 99)]}])),
        (4, "D", 200, json.dumps({"results": [{"sensors": []}]})),
        (5, "E", 200, json.dumps({"results": []})),
        (6, "F", 200, '{"results": [{"sensors": [{"parameter"'),
        (7, "G", 429, body(sensor("pm25", 1))),
        (8, None, 200, body(sensor("no2", 7.25))),
        (9, "H", 200, json.dumps({"meta": {}})),
        (10, "I", 200, body(sensor("pm25", 4), sensor("pm25", None))),
    ]
    df = payloads(spark, rows)
    got = {r["payload_id"]: r.asDict() for r in P.parse_air_payloads(df).collect()}
    assert set(got) == {1, 2, 3, 4, 8, 10}
    assert got[1]["pm25"] == 2.0
    assert (got[2]["pm25"], got[2]["pm10"], got[2]["no2"]) == (None, 47.5, None)
    assert got[3]["pm10"] is None and got[3]["pm25"] == 5.0
    assert (got[4]["pm25"], got[4]["pm10"], got[4]["no2"]) == (None, None, None)
    assert got[8]["city"] is None and got[8]["no2"] == 7.25
    assert got[10]["pm25"] == 4.0
    assert got[1]["source"] == "openaq" and got[1]["date"] == "2026-06-11"
    rejects = {r["payload_id"]: r["reason"] for r in P.air_payload_rejects(df).collect()}
    assert rejects == {5: "no_results", 6: "bad_json", 7: "http_status", 9: "no_results"}


def test_weather_rules(spark):
    def w(cur):
        return json.dumps({"latitude": 1, "current": cur} if cur is not ... else {"latitude": 1})

    rows = [
        (1, "A", 200, w({"temperature_2m": 11.3, "relative_humidity_2m": 70})),
        (2, "B", 200, w({"relative_humidity_2m": 55})),
        (3, "C", 200, w({"temperature_2m": "12.5", "relative_humidity_2m": None})),
        (4, "D", 200, w({})),
        (5, "E", 200, w(...)),
        (6, "F", 200, json.dumps({"error": True, "reason": "bad"})),
        (7, "G", 400, w({"temperature_2m": 1})),
        (8, "H", 200, '{"current": {"temperature_2m": 1'),
        (9, "I", 200, w({"temperature_2m": None, "relative_humidity_2m": None})),
    ]
    df = payloads(spark, rows)
    got = {r["payload_id"]: r.asDict() for r in P.parse_weather_payloads(df).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1]["temperature"], got[1]["humidity"]) == (11.3, 70.0)
    assert (got[2]["temperature"], got[2]["humidity"]) == (None, 55.0)
    assert got[3]["temperature"] == 12.5 and got[3]["source"] == "open-meteo"
    rejects = {r["payload_id"]: r["reason"] for r in P.weather_payload_rejects(df).collect()}
    assert rejects == {4: "no_values", 5: "no_current", 6: "no_current", 7: "http_status", 8: "bad_json", 9: "no_values"}


def test_every_payload_parsed_or_quarantined_once(spark, odd_dir):
    from citymetrics.tables import read_table

    for name, parse, reject in [
        ("air_payloads", P.parse_air_payloads, P.air_payload_rejects),
        ("weather_payloads", P.parse_weather_payloads, P.weather_payload_rejects),
    ]:
        df = read_table(spark, odd_dir, name)
        ids = parse(df).select("payload_id").unionByName(reject(df).select("payload_id"))
        assert ids.count() == df.count() == ids.distinct().count()


def test_sensor_inventory_counts_every_result(spark):
    rows = [
        (1, "A", 200, body(sensor("pm25", 1), sensor("pm25", None), extra_results=[{"sensors": [sensor("o3", 2)]}])),
        (2, "B", 200, body(sensor(None, 1))),
        (3, "C", 429, body(sensor("pm25", 1))),
    ]
    got = {r["parameter_name"]: r.asDict() for r in P.sensor_parameter_inventory(payloads(spark, rows)).collect()}
    assert (got["pm25"]["sensors"], got["pm25"]["payloads"], got["pm25"]["with_value"]) == (2, 1, 1)
    assert got["o3"]["sensors"] == 1 and got[None]["sensors"] == 1


def test_a_body_is_one_whole_json_value(spark):
    good = body(sensor("pm25", 1))
    bodies = {
        1: good + " trailing", 2: good.replace('"', "'"), 3: "", 4: "null", 5: "123", 6: "[1, 2]", 7: None,
        8: good + "," + good, 9: good + "] x", 10: ' {"results": [7]} ', 11: '{"results": {"a": 1}}',
    }
    df = payloads(spark, [(i, "A", 200, b) for i, b in bodies.items()])
    air = {r["payload_id"]: r["reason"] for r in P.air_payload_rejects(df).collect()}
    broken = dict.fromkeys([1, 2, 3, 7, 8, 9], "bad_json")
    assert air == broken | dict.fromkeys([4, 5, 6, 11], "no_results")
    weather = {r["payload_id"]: r["reason"] for r in P.weather_payload_rejects(df).collect()}
    assert weather == broken | dict.fromkeys([4, 5, 6, 10, 11], "no_current")
    status = {r["outcome"]: (r["payloads"], r["share"]) for r in P.payload_status_per_run_date(df, df.limit(0)).collect()}
    assert status == {"bad_json": (6, 6 / 11), "no_results": (4, 4 / 11), "ok": (1, 1 / 11)}


def test_an_odd_sensor_leaves_the_others_alone(spark):
    odd = json.dumps({"results": [{"sensors": [5, "x", {"parameter": 3, "latest": []}, sensor("pm25", 8)]}, 4]})
    df = payloads(spark, [(1, "A", 200, odd)])
    assert P.parse_air_payloads(df).first()["pm25"] == 8.0
    got = {r["parameter_name"]: r["sensors"] for r in P.sensor_parameter_inventory(df).collect()}
    assert got == {"pm25": 1, None: 3}
