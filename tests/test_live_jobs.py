import datetime as dt
from collections import Counter

import pytest

from gridsurge.plans import core, streams
from gridsurge.streaming.driver_map import newest_version

from . import reference as ref


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_driver_map_holds_each_drivers_latest_ping(spark, tables):
    latest = {}
    for r in ref.first_deliveries([r for r in ref.decoded_rows(tables) if r["side"] == "DRIVER"]):
        driver = ref.json_int(r["root"], "driver_id")
        if r["valid"] and driver is not None:
            status = r["root"].get("status")
            row = (r["arrival_ts"], r["topic_partition"], r["record_offset"]), (
                repr(r["lat"]), repr(r["lon"]), r["grid"], status if isinstance(status, str) else None, r["arrival_ts"])
            latest[driver] = max(latest.get(driver, row), row, key=lambda x: x[0])
    stops = tuple(dt.datetime(2025, 3, 11, 17, m, tzinfo=dt.timezone.utc) for m in (12, 40))
    got = streams.live_driver_map(spark, tables, stops).collect()
    assert len(got) == len(latest)
    assert {r.driver_id: (repr(r.lat), repr(r.lon), *r[3:]) for r in got} == {d: row for d, (_, row) in latest.items()}


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    for number, done in ((0, True), (3, True), (7, False)):
        folder = tmp_path / f"version={number}"
        folder.mkdir()
        if done:
            (folder / "_SUCCESS").touch()
    assert newest_version(spark, str(tmp_path)) == 3
    assert newest_version(spark, str(tmp_path), before=3) == 0
    assert newest_version(spark, str(tmp_path / "none")) is None


def test_live_clock_counts_every_valid_record_once(spark, sf001):
    began = dt.datetime.now()
    rows = streams.surge_alerts_live_clock(spark, sf001).collect()
    ended = dt.datetime.now()
    cells = {r.grid_id: (r.supply, r.demand) for r in core.group_by_cell(spark, sf001).collect()}
    supply, demand = Counter(), Counter()
    for r in rows:
        supply[r.grid_id] += r.supply
        demand[r.grid_id] += r.demand
        assert r.window_end - r.window_start == dt.timedelta(seconds=10)
        assert r.window_start <= ended and r.window_end >= began
        surges = r.demand > 1.5 * r.supply
        assert r.multiplier == (min(3.0, 1 + r.demand / max(1, r.supply)) if surges else None)
        assert (r.message is not None) == surges
    assert {c: (supply[c], demand[c]) for c in supply} == cells
    assert len({(r.window_start, r.grid_id) for r in rows}) == len(rows)


def test_events_are_stamped_with_the_time_of_processing(spark, sf001):
    began = dt.datetime.now()
    got = streams.stamp_arrival(spark, sf001).collect()
    assert all(began <= r.arrival_ts <= dt.datetime.now() for r in got)
    expected = Counter((r.type, r.grid_id) for r in core.union_events(spark, sf001).collect())
    assert Counter((r.type, r.grid_id) for r in got) == expected
