"""Jobs that land results in tables: event ingest, alert backfill, alert merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, SurgeParams
from ..functions.windows import floor_to, hour_of
from ..operators import aggregate as A
from ..operators import decode as D
from ..operators import tables as W
from ..session import new_work_dir
from ..sources import tables as T
from .common import all_records, both_records, tagged_union

DEFAULT_SPLIT = dt.datetime(2025, 3, 11, 17, 30, tzinfo=dt.timezone.utc)


def ingest(spark: SparkSession, tables_dir: str, events_path: str, quarantine_path: str,
           params: SurgeParams = DEFAULT_PARAMS) -> None:
    """Write valid events of both topics to one table and invalid records to another."""
    drivers, requests = both_records(spark, tables_dir)
    events = D.union_events(D.driver_events(drivers, params, lineage=True),
                            D.request_events(requests, params, lineage=True))
    quarantine = D.malformed_quarantine(drivers).unionByName(D.malformed_quarantine(requests))
    W.write_table(events, events_path)
    W.write_table(quarantine, quarantine_path)


def event_ingest(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Land the event table (and the quarantine table beside it); returns the event table."""
    work = new_work_dir(spark, "event-ingest")
    ingest(spark, tables_dir, f"{work}/events", f"{work}/quarantine", params)
    return spark.read.parquet(f"{work}/events")


def surge_alerts_backfill(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                          params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Recompute alerts from stored records into an hour-partitioned alerts table.

    Every hour with records is replaced, also if nothing alerts in it any more; other
    hours are untouched, so reruns never duplicate rows. Returns the table's rows for the hours covered.
    """
    path = table_path or f"{new_work_dir(spark, 'alerts-backfill')}/alerts"
    alerts = A.surge_alerts(tagged_union(spark, tables_dir, params), params)
    hours = covered_hours(all_records(spark, tables_dir, ("arrival_ts",)), params)
    written = W.backfill_alerts(spark, alerts, path, hours)
    return written.join(hours, "hour", "left_semi").select("hour", *A.ALERT_COLUMNS)


def covered_hours(records: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """The hours in which the windows of some records start."""
    return records.select(hour_of(floor_to("arrival_ts", params.window_seconds)).alias(W.PARTITION)).distinct().checkpoint()


def _window_span(records: DataFrame, params: SurgeParams):
    """The windows a set of records covers, [first window start, last window end); None without records."""
    b = records.agg(F.min(floor_to("arrival_ts", params.window_seconds)).alias("lo"),
                    F.max(floor_to("arrival_ts", params.window_seconds)).alias("hi")).first()
    return b.lo and (b.lo, b.hi + dt.timedelta(seconds=params.window_seconds))


def merge_run(spark: SparkSession, drivers: DataFrame, requests: DataFrame, table_path: str,
              params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Compute alerts over the given records and merge them into the alerts table.

    A run without records changes nothing.
    """
    tagged = D.union_events(D.tagged_events(drivers, D.DRIVER, params),
                            D.tagged_events(requests, D.REQUEST, params))
    span = _window_span(drivers.select("arrival_ts").unionByName(requests.select("arrival_ts")), params)
    alerts = A.surge_alerts(tagged, params)
    if span is None:
        if W.table_exists(spark, table_path):
            return W.read_alert_table(spark, table_path)
        return W.with_hour(alerts).withColumn("updated_at", F.current_timestamp())
    return W.merge_alerts(spark, alerts, table_path, *span)


def alert_table_upsert(spark: SparkSession, tables_dir: str, split_at: dt.datetime = DEFAULT_SPLIT,
                       params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Two runs merged into one alerts table: records before ``split_at``, then all records."""
    path = f"{new_work_dir(spark, 'alert-upsert')}/alerts"
    drivers, requests = both_records(spark, tables_dir)
    before = F.col("arrival_ts") < F.lit(split_at)
    merge_run(spark, drivers.where(before), requests.where(before), path, params)
    table = merge_run(spark, drivers, requests, path, params)
    return table.select(*A.ALERT_COLUMNS, "updated_at")
