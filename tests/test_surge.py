import datetime as dt

import pytest

from gridsurge.config import COARSE_PARAMS
from gridsurge.operators import aggregate as A
from gridsurge.operators import decode as D
from gridsurge.plans import core

from . import reference as ref
from .test_decode import T0

MS = dt.timedelta(milliseconds=1)


@pytest.mark.parametrize("demand,supply,multiplier,printed", [
    (1, 0, 2.0, "2.0"), (2, 0, 3.0, "3.0"), (151, 100, 2.51, "2.5"), (31, 20, 2.55, "2.6"),
    (5, 3, 1.0 + 5 / 3, "2.7"), (39, 20, 2.95, "3.0"), (4, 2, 3.0, "3.0"), (100, 1, 3.0, "3.0"),
    (0, 5, None, None), (1, 1, None, None), (3, 2, None, None),
])
def test_surge_rule(spark, demand, supply, multiplier, printed):
    counts = spark.createDataFrame([(T0, T0 + 10 * 1000 * MS, "1.00,2.00", supply, demand)],
                                   "window_start timestamp, window_end timestamp, grid_id string, supply long, demand long")
    rows = A.alerts_from_counts(counts).collect()
    if multiplier is None:
        assert rows == []
    else:
        (row,) = rows
        assert row.multiplier == multiplier
        assert row.message == (f"\U0001F525 SURGE DETECTED in Grid [1.00,2.00]! Demand: {demand}, "
                               f"Supply: {supply}, Multiplier: {printed}x")


def small_topics(spark):
    """The end-to-end case: two cells, two windows, ids repeated, status and payload time ignored.

    The records are made up for the test.
    """
    d1 = '{"driver_id":1,"lat":37.77,"lon":-122.42,"status":"AVAILABLE"}'
    r1 = '{"request_id":100001,"lat":37.77,"lon":-122.42}'
    d2 = '{"driver_id":2,"lat":37.70,"lon":-122.50,"status":"BUSY"}'
    r2 = '{"request_id":100002,"lat":37.70,"lon":-122.50}'
    r3 = '{"request_id":100003,"lat":37.70}'
    r4 = '{"request_id":100004,"lat":37.77,"lon":-122.42,"timestamp":0}'
    drivers = [(d1, t) for t in (0, 1000, 2000)] + [(d2, t) for t in (1000, 2000)]
    requests = ([(r1, t) for t in (3000, 4000, 5000, 6000, 9999)] + [(r2, t) for t in (3000, 4000, 5000)]
                + [(r3, 6000), (r4, 10000)])

    def frame(rows, topic):
        data = [(topic, 0, i, bytearray(p.encode()), T0 + t * MS) for i, (p, t) in enumerate(rows)]
        return spark.createDataFrame(
            data, "topic string, topic_partition int, record_offset bigint, value binary, arrival_ts timestamp")

    return frame(drivers, "driver-locations"), frame(requests, "ride-requests")


def test_end_to_end_small_case(spark):
    drivers, requests = small_topics(spark)
    tagged = D.union_events(D.tagged_events(drivers, D.DRIVER), D.tagged_events(requests, D.REQUEST))
    rows = sorted(A.surge_alerts(tagged).collect(), key=lambda r: r.window_start)
    assert [r.message for r in rows] == [
        "\U0001F525 SURGE DETECTED in Grid [37.77,-122.42]! Demand: 5, Supply: 3, Multiplier: 2.7x",
        "\U0001F525 SURGE DETECTED in Grid [37.77,-122.42]! Demand: 1, Supply: 0, Multiplier: 2.0x",
    ]
    assert [r.window_start for r in rows] == [T0, T0 + 10000 * MS]
    assert all(r.window_end - r.window_start == dt.timedelta(seconds=10) for r in rows)


def _alert_map(df):
    return {(r.window_start, r.grid_id): (r.demand, r.supply, r.multiplier, r.message) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_surge_alerts_match_reference(spark, request, which):
    tables = request.getfixturevalue(which)
    assert _alert_map(core.surge_alerts(spark, tables)) == ref.surge_alerts(tables)


def test_coarse_alerts_match_reference(spark, sf001):
    got = _alert_map(core.surge_alerts_coarse(spark, sf001))
    assert got == ref.surge_alerts(sf001, COARSE_PARAMS.grid_decimals, COARSE_PARAMS.window_seconds)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_supply_demand_matches_reference(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r.window_start, r.grid_id): [r.supply, r.demand] for r in core.supply_demand(spark, tables).collect()}
    assert got == ref.supply_demand(tables)


def test_supply_plus_demand_equals_valid_rows(spark, odd):
    totals = core.group_by_cell(spark, odd).groupBy().sum("events", "supply", "demand").first()
    valid = core.drop_malformed(spark, odd).count()
    assert totals[0] == valid == totals[1] + totals[2]


def test_union_keeps_duplicates(spark, odd):
    assert core.union_events(spark, odd).count() == (
        core.driver_events(spark, odd).count() + core.request_events(spark, odd).count())
