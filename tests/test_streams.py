import datetime as dt

import pytest

from gridsurge.plans import core, streams, writes
from gridsurge.sources import tables as T
from gridsurge.streaming.sources import kafka_options
from gridsurge.config import BrokerParams


@pytest.fixture(scope="module")
def tiny(data_root):
    return f"{data_root}/sf0.001"


def _alerts(df):
    return {(r.window_start, r.grid_id): (r.window_end, r.demand, r.supply, r.multiplier, r.message) for r in df.collect()}


@pytest.fixture(scope="module")
def batch_alerts(spark, tiny):
    return _alerts(core.surge_alerts(spark, tiny))


def test_stream_equals_batch(spark, tiny, batch_alerts):
    assert _alerts(streams.surge_alerts_stream(spark, tiny)) == batch_alerts


def test_restart_from_checkpoint_equals_batch(spark, tiny, batch_alerts):
    got = streams.surge_alerts_restart(spark, tiny, stop_at=dt.datetime(2025, 3, 11, 17, 30, 5, tzinfo=dt.timezone.utc))
    rows = got.collect()
    assert len(rows) == len({(r.window_start, r.grid_id) for r in rows})
    assert _alerts(got) == batch_alerts


def test_supply_demand_stream_equals_batch(spark, tiny):
    got = streams.supply_demand_stream(spark, tiny).collect()
    expected = core.supply_demand(spark, tiny).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_alert_sink_lines(spark, tiny, batch_alerts):
    lines = sorted(r.message for r in streams.alert_sink(spark, tiny).collect())
    assert lines == sorted(v[-1] for v in batch_alerts.values())


def test_sources_keep_every_record(spark, tiny):
    for fn, table in ((streams.driver_source, T.DRIVER_PINGS), (streams.request_source, T.RIDE_REQUESTS)):
        got = fn(spark, tiny)
        full = spark.read.parquet(T.table_path(tiny, table)).select(*got.columns)
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_source_started_late_skips_earlier_records(spark, tiny):
    start = dt.datetime(2025, 3, 11, 17, 30, tzinfo=dt.timezone.utc)
    got = streams.driver_source(spark, tiny, start_ts=start)
    full = spark.read.parquet(T.table_path(tiny, T.DRIVER_PINGS))
    assert got.count() == full.where(full.arrival_ts >= start).count()


def test_event_ingest_stream_exactly_once(spark, tiny):
    got = streams.event_ingest_stream(spark, tiny)
    expected = writes.event_ingest(spark, tiny)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_kafka_options_per_topic_group():
    broker = BrokerParams()
    d = kafka_options(broker, broker.driver_topic, broker.driver_group)
    r = kafka_options(broker, broker.request_topic, broker.request_group)
    assert d["subscribe"] == "driver-locations" and r["subscribe"] == "ride-requests"
    assert d["startingOffsets"] == "latest" and d["groupIdPrefix"] != r["groupIdPrefix"]
    assert d["failOnDataLoss"] == "true" and "kafka.group.id" not in d
    assert d["kafka.bootstrap.servers"] == "localhost:9092"
    t = kafka_options(broker, "x", "g", dt.datetime(2025, 3, 11, 17, 0, tzinfo=dt.timezone.utc))
    assert t["startingTimestamp"] == str(1741712400000) and "startingOffsets" not in t


def test_live_clock_closes_windows_with_no_further_input(spark, tiny):
    import time

    from pyspark.sql import functions as F

    from gridsurge.session import new_work_dir
    from gridsurge.streaming import jobs as J
    from gridsurge.streaming.sources import landed_records, live_clock

    work = new_work_dir(spark, "test-live-clock")
    for name, table in (("d", T.DRIVER_PINGS), ("r", T.RIDE_REQUESTS)):
        spark.read.parquet(T.table_path(tiny, table)).select(
            "topic", "topic_partition", "record_offset", "value", "arrival_ts").write.parquet(f"{work}/{name}")

    def stamped(name):
        return landed_records(spark, f"{work}/{name}").withColumn("arrival_ts", F.current_timestamp())

    counts = J.supply_demand_stream(stamped("d"), stamped("r"), clock=live_clock(spark))
    sink = J.SinkSpec(f"{work}/out", f"{work}/ck", trigger_seconds=1)
    q = J.start_append(counts, sink)
    valid = core.drop_malformed(spark, tiny).count()
    total = 0
    deadline = time.time() + 90
    while time.time() < deadline:
        time.sleep(3)
        got = spark.read.parquet(sink.path)
        total = got.agg(F.sum(F.col("supply") + F.col("demand"))).first()[0] or 0
        if total >= valid:
            break
    q.stop()
    assert total == valid


def _small_case_stream(spark, stops):
    from gridsurge.session import new_work_dir
    from gridsurge.streaming import jobs as J
    from gridsurge.streaming.replay import RecordedClockReplay

    from .test_surge import small_topics

    drivers, requests = small_topics(spark)
    work = new_work_dir(spark, "test-small-case")
    replay = RecordedClockReplay(spark, {"d": drivers, "r": requests}, f"{work}/landing", slice_seconds=1)
    sink = J.SinkSpec(f"{work}/out", f"{work}/ck", until_done=True)
    seen = []

    def start():
        return J.start_append(J.alert_stream(replay.stream("d"), replay.stream("r"), clock=replay.clock()), sink)

    for stop in [*stops, None]:
        replay.run([start], until=stop)
        seen.append(spark.read.parquet(sink.path).collect())
    replay.go_idle([start])
    return seen, spark.read.parquet(sink.path).collect()


def test_small_case_stream_restart_and_idle_close(spark):
    # Stop after the arrival at 4000 ms, resume, then let the input go idle.
    from .test_decode import T0

    stop = (T0 + dt.timedelta(milliseconds=4001)).replace(tzinfo=dt.timezone.utc)
    seen, final = _small_case_stream(spark, [stop])
    assert seen[0] == []
    # With every record landed but no idle time, the last window stays open.
    assert [r.window_start for r in seen[1]] == [T0]
    assert sorted(r.message for r in final) == sorted([
        "\U0001F525 SURGE DETECTED in Grid [37.77,-122.42]! Demand: 5, Supply: 3, Multiplier: 2.7x",
        "\U0001F525 SURGE DETECTED in Grid [37.77,-122.42]! Demand: 1, Supply: 0, Multiplier: 2.0x",
    ])


def test_windows_are_emitted_only_after_they_end(spark, tiny):
    from gridsurge.session import new_work_dir
    from gridsurge.streaming import jobs as J
    from gridsurge.streaming.replay import RecordedClockReplay

    work = new_work_dir(spark, "test-emit-after-end")
    replay = RecordedClockReplay(spark, {"d": T.driver_records(spark, tiny), "r": T.request_records(spark, tiny)},
                                 f"{work}/landing")
    sink = J.SinkSpec(f"{work}/out", f"{work}/ck", until_done=True)
    start = lambda: J.start_append(J.alert_stream(replay.stream("d"), replay.stream("r"), clock=replay.clock()), sink)
    stop = dt.datetime(2025, 3, 11, 17, 30, 5, tzinfo=dt.timezone.utc)
    replay.run([start], until=stop)
    early = spark.read.parquet(sink.path).collect()
    replay.run([start])
    replay.go_idle([start])
    assert early and all(r.window_end.replace(tzinfo=dt.timezone.utc) <= stop for r in early)
    final = spark.read.parquet(sink.path).collect()
    assert len(final) == len({(r.window_start, r.grid_id) for r in final})
    assert {(r.window_start, r.grid_id) for r in early} <= {(r.window_start, r.grid_id) for r in final}


def test_stream_equals_batch_on_odd_rows(spark, odd):
    assert _alerts(streams.surge_alerts_stream(spark, odd)) == _alerts(core.surge_alerts(spark, odd))


def test_state_of_emitted_windows_is_dropped(spark, tiny):
    from gridsurge.session import new_work_dir
    from gridsurge.streaming import jobs as J
    from gridsurge.streaming.replay import RecordedClockReplay

    work = new_work_dir(spark, "test-state-dropped")
    replay = RecordedClockReplay(spark, {"d": T.driver_records(spark, tiny), "r": T.request_records(spark, tiny)},
                                 f"{work}/landing")
    start = lambda: J.start_append(J.alert_stream(replay.stream("d"), replay.stream("r"), clock=replay.clock()),
                                   J.SinkSpec(f"{work}/out", f"{work}/ck", until_done=True))
    replay.run([start])
    state = replay.go_idle([start])[0].lastProgress["stateOperators"][0]
    # Only the window holding the final heartbeat may still be open.
    assert state["numRowsTotal"] <= 1


def test_archive_replay_equals_batch(spark, tiny):
    from gridsurge.plans import archive

    assert _alerts(streams.archive_replay_stream(spark, tiny)) == _alerts(archive.surge_alerts_from_archive(spark, tiny))


def test_archive_files_hours_apart_in_reverse_order(spark):
    # Made-up archive: the later file arrives first, each has one surging cell.
    import json

    from gridsurge.operators.tables import read_alert_table
    from gridsurge.session import new_work_dir
    from gridsurge.streaming.archive import start_archive_alerts
    from gridsurge.streaming.sources import landed_lines

    work = new_work_dir(spark, "test-archive-order")
    for name, hour in (("late", 15), ("early", 10)):
        at = int(dt.datetime(2025, 3, 11, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)
        line = json.dumps({"topic": "ride-requests", "partition": 0, "offset": hour, "timestamp": at,
                           "value": '{"lat": 1.0, "lon": 2.0}'})
        bad = line.replace(str(at), str(2 ** 62))
        spark.createDataFrame([(line,), (line,), (bad,)], "line string").write.text(f"{work}/files/file_name={name}")
        start_archive_alerts(landed_lines(spark, f"{work}/files"), f"{work}/staged", f"{work}/alerts",
                             f"{work}/ck").awaitTermination()
    rows = read_alert_table(spark, f"{work}/alerts").collect()
    assert sorted((r.window_start.hour, r.demand) for r in rows) == [(10, 1), (15, 1)]


def test_a_topic_that_lands_late_loses_nothing(spark, tiny, batch_alerts, monkeypatch):
    import time

    from gridsurge.streaming.replay import RecordedClockReplay

    land = RecordedClockReplay._land

    def slow(self, df, name):
        time.sleep(3 if name == streams.REQUESTS else 0)
        land(self, df, name)

    monkeypatch.setattr(RecordedClockReplay, "_land", slow)
    assert _alerts(streams.surge_alerts_stream(spark, tiny)) == batch_alerts


def test_event_time_stream_with_a_clock_a_year_ahead(spark):
    # Made-up requests: one handset runs a year ahead, one record comes after its window closed.
    from gridsurge.session import new_work_dir
    from gridsurge.streaming import jobs as J
    from gridsurge.streaming.replay import RecordedClockReplay
    from gridsurge.streaming.sources import RECORD_SCHEMA

    t0 = dt.datetime(2025, 3, 11, 12, tzinfo=dt.timezone.utc)

    def record(n, arrival, event):
        at = int((t0 + dt.timedelta(seconds=event)).timestamp() * 1000)
        value = f'{{"lat": {n}.0, "lon": 1.0, "timestamp": {at}}}'
        return ("ride-requests", 0, n, bytearray(value.encode()), t0 + dt.timedelta(seconds=arrival))

    year = 365 * 86400
    rows = [record(1, 1, 0), record(2, 2, year), record(3, 61, 60), record(4, 400, 395), record(5, 401, 5)]
    requests = spark.createDataFrame(rows, RECORD_SCHEMA)
    work = new_work_dir(spark, "test-event-time")
    replay = RecordedClockReplay(spark, {"d": requests.limit(0), "r": requests}, f"{work}/landing", slice_seconds=60,
                                 window_seconds=300)
    sink = J.SinkSpec(f"{work}/out", f"{work}/ck", until_done=True)
    start = lambda: J.start_append(J.event_time_alert_stream(replay.stream("d"), replay.stream("r"), replay.clock()), sink)
    replay.run([start])
    replay.go_idle([start])
    cells = sorted(r.grid_id for r in spark.read.parquet(sink.path).collect())
    assert cells == ["1.00,1.00", "3.00,1.00", "4.00,1.00"]
