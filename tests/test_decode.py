import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridsurge.functions.grid import grid_id
from gridsurge.functions.payload import payload_text
from gridsurge.operators import decode as D
from gridsurge.plans import core

from . import reference as ref

T0 = dt.datetime(2024, 1, 1)

# Made-up payloads for the test, several deliberately malformed.
# (payload, expected lat, expected lon); None means the record is dropped.
DECODING_CASES = [
    ('{"lat":37.7749,"lon":-122.4194}', 37.7749, -122.4194),
    ('{"lat":37,"lon":-122}', 37.0, -122.0),
    ('{"lat":"37.77","lon":"-122.41"}', 37.77, -122.41),
    ('{"lat":null,"lon":1}', 0.0, 1.0),
    ('{"lat":"abc","lon":1}', 0.0, 1.0),
    ('{"lat":true,"lon":false}', 1.0, 0.0),
    ('{"lat":[1],"lon":{}}', 0.0, 0.0),
    ('{"lat":"NaN","lon":2}', math.nan, 2.0),
    ('{"lat":999,"lon":999}', 999.0, 999.0),
    ('{"lat":1,"lon":2,"timestamp":"x"}', 1.0, 2.0),
    ('{"lat":1,"lon":2} x', 1.0, 2.0),
    ('{"lat":1,"lat":5,"lon":2}', 5.0, 2.0),
    ('  \n{"lat":" 1.5 ","lon":"1.5d"}', 1.5, 0.0),
    ('{"lat":"Infinity","lon":"inf"}', 0.0, 0.0),
    ('{"lat":"n/a","lon":""}', 0.0, 0.0),
    ('{"lon":1}', None, None),
    ('{"LAT":1,"lon":1}', None, None),
    ('{"lat":1,"lon":', None, None),
    ('{"lat":NaN,"lon":2}', None, None),
    ("{'lat':1,'lon':2}", None, None),
    ('[{"lat":1,"lon":2}]', None, None),
    ("null", None, None),
    ("", None, None),
]


def records(spark, payloads, topic="driver-locations"):
    rows = [(topic, 0, i, None if p is None else bytearray(p.encode("utf-8") if isinstance(p, str) else p),
             T0 + dt.timedelta(seconds=i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "topic string, topic_partition int, record_offset bigint, value binary, arrival_ts timestamp")


def test_decoding_cases(spark):
    df = D.extract_coordinates(records(spark, [p for p, _, _ in DECODING_CASES]))
    got = {r.record_offset: r for r in df.collect()}
    for i, (payload, lat, lon) in enumerate(DECODING_CASES):
        row = got[i]
        if lat is None:
            assert not row.valid and row.lat is None and row.lon is None, payload
        else:
            assert row.valid, payload
            for g, e in ((row.lat, lat), (row.lon, lon)):
                assert (math.isnan(g) and math.isnan(e)) or g == e, (payload, g, e)


def test_invalid_utf8_inside_string_is_kept_outside_is_dropped(spark):
    # Made-up payloads with deliberately broken UTF-8.
    inside = b'{"lat":1,"lon":2,"note":"caf\xc3"}'
    outside = b'{"lat":1\xff,"lon":2}'
    df = D.malformed_quarantine(records(spark, [inside, outside, None]))
    reasons = {r.record_offset: r.reason for r in df.collect()}
    assert reasons == {1: "not_json", 2: "null_value"}


def test_payload_text_replaces_invalid_sequences(spark):
    # Made-up byte strings, deliberately not valid UTF-8.
    df = records(spark, [b"\xff\xfe", b"\xc3\x28", "line\nbreak \U0001F525", None]).select(
        "record_offset", payload_text("value").alias("p"))
    got = {r.record_offset: r.p for r in df.collect()}
    assert got == {0: "��", 1: "�(", 2: "line\nbreak \U0001F525", 3: None}


def test_reject_reasons(spark):
    # Made-up payloads, one per reason.
    payloads = [None, "", "{'lat':1}", "[1]", "17", '"x"', '{"lon":1}', '{"LAT":1,"lat":2}', '{"lat":1,"lon":2}']
    df = D.malformed_quarantine(records(spark, payloads))
    got = {r.record_offset: r.reason for r in df.collect()}
    assert got == {0: "null_value", 1: "not_json", 2: "not_json", 3: "not_object", 4: "not_object",
                   5: "not_object", 6: "missing_lat", 7: "missing_lon"}


@pytest.mark.parametrize("lat,lon,expected", [
    (37.7749, -122.4194, "37.77,-122.42"),
    (37.7751, -122.4149, "37.78,-122.41"),
    (37.775, -122.425, "37.78,-122.43"),
    (37.7, -122.4, "37.70,-122.40"),
    (-0.001, 0.001, "-0.00,0.00"),
    (999.0, float("nan"), "999.00,NaN"),
])
def test_grid_cells(spark, lat, lon, expected):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert df.select(grid_id("lat", "lon")).first()[0] == expected
    assert ref.grid(lat, lon) == expected


def test_grid_one_decimal(spark):
    df = spark.createDataFrame([(37.75, -122.45)], "lat double, lon double")
    assert df.select(grid_id("lat", "lon", 1)).first()[0] == "37.8,-122.5"


def _rows_by_id(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.topic, r.topic_partition, r.record_offset, r.arrival_ts), []).append(r)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extract_coordinates_matches_reference(spark, request, which):
    tables = request.getfixturevalue(which)
    got = _rows_by_id(core.extract_coordinates(spark, tables))
    n = 0
    for name in ("driver_pings", "ride_requests"):
        for row in ref.load(tables, name):
            valid, lat, lon, _, _ = ref.decode(row["value"])
            key = (row["topic"], row["topic_partition"], row["record_offset"], row["arrival_ts"])
            candidates = got[key]
            assert any(c.valid == valid and (not valid or (
                (c.lat == lat or (math.isnan(c.lat) and math.isnan(lat)))
                and (c.lon == lon or (math.isnan(c.lon) and math.isnan(lon))))) for c in candidates), (row, candidates)
            n += 1
    assert n == sum(len(v) for v in got.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantine_reasons_match_reference(spark, request, which):
    tables = request.getfixturevalue(which)
    expected = {k: v for k, v in ref.reasons(tables).items() if k[1] is not None}
    got = {(r.topic, r.reason): r.records for r in core.malformed_quarantine(spark, tables)
           .groupBy("topic", "reason").agg(F.count("*").alias("records")).collect()}
    assert got == expected


def test_grid_matches_reference_on_odd_rows(spark, odd):
    got = core.assign_grid(spark, odd).groupBy("grid_id").count().collect()
    expected = {}
    for name in ("driver_pings", "ride_requests"):
        for row in ref.load(odd, name):
            valid, lat, lon, _, _ = ref.decode(row["value"])
            if valid:
                g = ref.grid(lat, lon)
                expected[g] = expected.get(g, 0) + 1
    assert {r.grid_id: r["count"] for r in got} == expected


def test_tumbling_windows_are_half_open(spark):
    payload = b'{"lat": 1, "lon": 2}'
    times = [dt.datetime(2025, 3, 11, 17, 0, 9, 999999), dt.datetime(2025, 3, 11, 17, 0, 10), dt.datetime(1969, 12, 31, 23, 59, 59)]
    rows = [("t", 0, i, payload, t) for i, t in enumerate(times)] + [("t", 0, 9, b"not json", times[0])]
    frame = spark.createDataFrame(rows, "topic string, topic_partition int, record_offset long, value binary, arrival_ts timestamp")
    got = D.tumbling_window(frame).orderBy("record_offset").collect()
    starts = [dt.datetime(2025, 3, 11, 17), dt.datetime(2025, 3, 11, 17, 0, 10), dt.datetime(1969, 12, 31, 23, 59, 50)]
    assert [(r.window_start, r.window_end) for r in got] == [(s, s + dt.timedelta(seconds=10)) for s in starts]
