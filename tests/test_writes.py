import datetime as dt

from pyspark.sql import functions as F

from gridsurge.operators import tables as W
from gridsurge.plans import core, writes
from gridsurge.plans.common import both_records
from gridsurge.session import new_work_dir


def _keyed(df):
    return {(r.window_start, r.grid_id): (r.demand, r.supply, r.multiplier, r.message) for r in df.collect()}


def test_ingest_splits_every_record_once(spark, sf001):
    work = new_work_dir(spark, "test-ingest")
    writes.ingest(spark, sf001, f"{work}/e", f"{work}/q")
    events, quarantine = spark.read.parquet(f"{work}/e"), spark.read.parquet(f"{work}/q")
    total = sum(spark.read.parquet(f"{sf001}/{t}.parquet").count() for t in ("driver_pings", "ride_requests"))
    assert events.count() + quarantine.count() == total
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_backfill_rerun_and_partial_then_full(spark, sf001):
    path = f"{new_work_dir(spark, 'test-backfill')}/alerts"
    expected = _keyed(core.surge_alerts(spark, sf001))
    writes.surge_alerts_backfill(spark, sf001, path)
    writes.surge_alerts_backfill(spark, sf001, path)
    table = W.read_alert_table(spark, path)
    assert table.count() == len(expected) and _keyed(table) == expected
    assert {r.hour for r in table.select("hour").distinct().collect()} == \
        {k[0].replace(minute=0, second=0, microsecond=0) for k in expected}


def test_upsert_replaces_partial_run(spark, sf001):
    expected = _keyed(core.surge_alerts(spark, sf001))
    table = writes.alert_table_upsert(spark, sf001)
    rows = table.collect()
    assert len(rows) == len(expected) and _keyed(table) == expected


def test_merge_deletes_keys_that_stop_alerting(spark, sf001):
    path = f"{new_work_dir(spark, 'test-merge')}/alerts"
    drivers, requests = both_records(spark, sf001)
    split = dt.datetime(2025, 3, 11, 17, 20, 5, tzinfo=dt.timezone.utc)
    early = F.col("arrival_ts") < F.lit(split)
    writes.merge_run(spark, drivers.where(early), requests.where(early), path)
    final = writes.merge_run(spark, drivers, requests, path)
    assert _keyed(final) == _keyed(core.surge_alerts(spark, sf001))


def test_backfill_leaves_hours_outside_the_input_untouched(spark, sf001):
    from gridsurge.operators import aggregate as A
    from gridsurge.operators import decode as D

    path = f"{new_work_dir(spark, 'test-backfill-hours')}/alerts"
    drivers, requests = both_records(spark, sf001)
    full = A.surge_alerts(D.union_events(D.tagged_events(drivers, D.DRIVER), D.tagged_events(requests, D.REQUEST)))
    W.backfill_alerts(spark, full, path, writes.covered_hours(drivers.unionByName(requests)))
    before = W.read_alert_table(spark, path)
    hours = sorted(r.hour for r in before.select("hour").distinct().collect())
    assert len(hours) >= 2
    first_hour_end = hours[0] + dt.timedelta(hours=1)
    early = F.col("arrival_ts") < F.lit(first_hour_end)
    partial = A.surge_alerts(D.union_events(D.tagged_events(drivers.where(early), D.DRIVER),
                                            D.tagged_events(requests.where(early), D.REQUEST)))
    W.backfill_alerts(spark, partial, path, writes.covered_hours(drivers.unionByName(requests).where(early)))
    after = W.read_alert_table(spark, path)
    later = F.col("hour") > F.lit(hours[0])
    assert sorted(map(tuple, after.where(later).collect())) == sorted(map(tuple, before.where(later).collect()))
    first = after.where(~later).drop("hour")
    assert _keyed(first) == _keyed(partial.where(F.col("window_start") < F.lit(first_hour_end)))


def test_alerts_that_vanish_leave_no_rows(spark):
    # Made-up records: the only alert of the hour disappears once a driver is near.
    from .test_surge import small_topics

    drivers, requests = small_topics(spark)
    folder = new_work_dir(spark, "test-vanish")
    many = requests.unionByName(drivers)
    runs = ((drivers.limit(0), requests), (many, requests.limit(0)))
    for n, (pings, asks) in enumerate(runs):
        table = writes.merge_run(spark, pings, asks, f"{folder}/merged")
        pings.write.parquet(f"{folder}/{n}/driver_pings.parquet")
        asks.write.parquet(f"{folder}/{n}/ride_requests.parquet")
        filled = writes.surge_alerts_backfill(spark, f"{folder}/{n}", f"{folder}/filled")
        assert (table.count() > 0, filled.count() > 0) == (n == 0, n == 0)
        for name, rows in (("merged", table), ("filled", filled)):  # any reader sees the alerts and nothing else
            assert spark.read.parquet(f"{folder}/{name}").count() == rows.count()
    none = drivers.limit(0)
    assert writes.merge_run(spark, none, none, f"{folder}/merged").count() == 0
    assert writes.merge_run(spark, none, none, f"{folder}/new").count() == 0
    assert writes.merge_run(spark, drivers, none, f"{folder}/quiet").count() == 0
    assert spark.read.parquet(f"{folder}/quiet").count() == 0
