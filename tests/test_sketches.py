import math
from collections import Counter, defaultdict

import pytest

from gridsurge.plans import reports

from . import reference as ref
from .test_quality import _rank_ok


@pytest.fixture(scope="module")
def rows(sf001):
    return ref.decoded_rows(sf001)


def test_approx_distinct_drivers(spark, sf001, rows):
    exact = defaultdict(set)
    for r in rows:
        if r["side"] == "DRIVER" and r["valid"]:
            d = ref.json_int(r["root"], "driver_id")
            if d is not None:
                exact[(r["window"], r["grid"])].add(d)
    got = {(r.window_start, r.grid_id): r.approx_drivers for r in reports.approx_distinct_drivers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def test_approx_active_cells(spark, sf001, rows):
    exact = defaultdict(set)
    for r in rows:
        if r["valid"]:
            exact[r["arrival_ts"].replace(minute=0, second=0, microsecond=0)].add(r["grid"])
    got = {r.hour: r.approx_cells for r in reports.approx_active_cells(spark, sf001).collect()}
    assert set(got) == set(exact)
    for h, cells in exact.items():
        assert abs(got[h] - len(cells)) <= 0.05 * len(cells)


def test_approx_demand_quantiles(spark, sf001, rows):
    per_hour = defaultdict(list)
    for (w, _), (_, d) in ref.counts_of(rows).items():
        if d > 0:
            per_hour[w.replace(minute=0, second=0, microsecond=0)].append(d)
    got = {r.hour: r for r in reports.approx_demand_quantiles(spark, sf001).collect()}
    assert set(got) == set(per_hour)
    for h, values in per_hour.items():
        row = got[h]
        assert row.groups == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, q, 0.01)


def test_approx_hot_cells(spark, sf001, rows):
    demand = Counter(r["grid"] for r in rows if r["valid"] and r["side"] == "REQUEST")
    total = sum(demand.values())
    got = {r.grid_id: r.approx_demand for r in reports.approx_hot_cells(spark, sf001).collect()}
    for g, d in demand.items():
        if d >= 0.01 * total:
            assert g in got
        if d < 0.005 * total:
            assert g not in got
    for g, est in got.items():
        assert abs(est - demand[g]) <= 0.001 * total


def test_heavy_hitters_bound_on_a_skewed_made_up_stream(spark):
    # Made-up keys: one key holds a third of the rows, the rest are spread thin.
    from gridsurge.operators.sketches import heavy_hitters
    keys = [("hot",)] * 3000 + [(f"k{i % 4000}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(keys, "key string").repartition(4)
    got = {r.key: r["count"] for r in heavy_hitters(df, 100).collect()}
    n = got.pop(None)
    assert n == 9000
    assert 3000 - n / 101 <= got["hot"] <= 3000
    assert all(v <= 2 for k, v in got.items() if k != "hot")
    assert math.isfinite(sum(got.values()))
