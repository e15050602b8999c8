import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from gridsurge.plans import reports

from . import reference as ref


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(tables):
    return ref.decoded_rows(tables)


def test_offset_gap_report(spark, tables, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["topic"], r["topic_partition"])].append(r["record_offset"])
    expected = {}
    for k, offs in groups.items():
        records = len(set(offs))
        expected[k] = (len(offs), records, min(offs), max(offs), len(offs) - records,
                       max(offs) - min(offs) + 1 - records)
    got = {(r.topic, r.topic_partition): (r.rows, r.records, r.min_offset, r.max_offset, r.repeated, r.missing)
           for r in reports.offset_gap_report(spark, tables).collect()}
    assert got == expected


def test_malformed_rate_by_window(spark, tables, rows):
    expected = defaultdict(lambda: [0, 0])
    for r in rows:
        e = expected[(r["topic"], r["window"])]
        e[0] += 1
        e[1] += 0 if r["valid"] else 1
    got = {(r.topic, r.window_start): [r.received, r.dropped] for r in
           reports.malformed_rate_by_window(spark, tables).collect()}
    assert got == dict(expected)


def test_quarantine_reason_counts(spark, tables, rows):
    totals = Counter(r["topic"] for r in rows)
    reasons = Counter((r["topic"], r["reason"]) for r in rows if r["reason"])
    got = {(r.topic, r.reason): (r.records, r.share) for r in reports.quarantine_reason_counts(spark, tables).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(reasons)
    for (topic, reason), (n, share) in got.items():
        assert share == pytest.approx(n / totals[topic])


def test_payload_key_census(spark, tables, rows):
    expected = Counter()
    for r in rows:
        if isinstance(r["root"], dict):
            for key in r["root"]:
                expected[(r["topic"], key)] += 1
    got = {(r.topic, r.key): r.records for r in reports.payload_key_census(spark, tables).collect()}
    assert got == dict(expected)


def test_redelivery_report(spark, tables, rows):
    by_record = defaultdict(list)
    for r in rows:
        by_record[(r["topic"], r["topic_partition"], r["record_offset"])].append(r)
    expected = defaultdict(lambda: [0, 0, 0])
    for recs in by_record.values():
        recs.sort(key=lambda r: r["arrival_ts"])
        first_window = recs[0]["window"]
        for i, r in enumerate(recs):
            e = expected[(r["topic"], r["window"])]
            e[0] += 1
            if i > 0:
                e[1] += 1
                e[2] += 1 if r["window"] != first_window else 0
    got = {(r.topic, r.window_start): [r.rows, r.repeats, r.late_repeats]
           for r in reports.redelivery_report(spark, tables).collect()}
    assert got == dict(expected)


def test_driver_activity(spark, tables, rows):
    expected = {}
    for r in rows:
        if r["side"] != "DRIVER" or not r["valid"]:
            continue
        d = ref.json_int(r["root"], "driver_id")
        if d is None:
            continue
        e = expected.setdefault(d, [0, set(), r["arrival_ts"], r["arrival_ts"]])
        e[0] += 1
        e[1].add(r["grid"])
        e[2] = min(e[2], r["arrival_ts"])
        e[3] = max(e[3], r["arrival_ts"])
    expected = {k: (v[0], len(v[1]), v[2], v[3]) for k, v in expected.items()}
    got = {r.driver_id: (r.pings, r.cells, r.first_arrival, r.last_arrival)
           for r in reports.driver_activity(spark, tables).collect()}
    assert got == expected


def test_arrival_time_policy(spark, tables, rows):
    epoch = dt.datetime(1970, 1, 1)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        if not r["valid"]:
            continue
        e = expected[r["window"]]
        e[0] += 1
        ts = ref.json_int(r["root"], "timestamp")
        start = (r["window"] - epoch) // dt.timedelta(milliseconds=1)
        if ts is None:
            e[3] += 1
        elif ts < start:
            e[1] += 1
        elif ts >= start + 10000:
            e[2] += 1
    got = {r.window_start: [r.events, r.stale, r.ahead, r.untimed]
           for r in reports.arrival_time_policy(spark, tables).collect()}
    assert got == dict(expected)


def _rank_ok(values, got, q, tolerance):
    values = sorted(values)
    n = len(values)
    exact_rank = math.ceil(q * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    slack = math.floor(tolerance * n)
    return lo - slack <= exact_rank <= hi + slack


def test_payload_lag_quantiles(spark, tables, rows):
    epoch = dt.datetime(1970, 1, 1)
    lags = defaultdict(list)
    for r in rows:
        ts = ref.json_int(r["root"], "timestamp") if r["valid"] else None
        if ts is not None:
            arrival_ms = (r["arrival_ts"] - epoch) // dt.timedelta(milliseconds=1)
            lags[r["topic"]].append(arrival_ms - ts)
    got = {r.topic: r for r in reports.payload_lag_quantiles(spark, tables).collect()}
    assert set(got) == set(lags)
    for topic, values in lags.items():
        row = got[topic]
        assert row.rows == len(values)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(values, v, q, 0.005), (topic, q, v)
