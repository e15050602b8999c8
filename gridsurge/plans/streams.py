"""The streaming job and its companions, run on stored records with their recorded clock.

Each function replays the topic tables through a Structured Streaming query in
arrival order (see ``streaming.replay``), waits until the input has gone idle,
and returns what the sink holds. Working folders (landing, checkpoint, sink)
are created under the session's checkpoint root for each run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, SurgeParams
from ..operators import decode as D
from ..operators.aggregate import ALERT_COLUMNS
from ..operators.tables import read_alert_table
from ..session import configure, new_work_dir
from ..sources import tables as T
from ..streaming import jobs as J
from ..streaming.archive import start_archive_alerts
from ..streaming.driver_map import read_driver_map, start_driver_map
from ..streaming.driver_shifts import shift_stream
from ..streaming.replay import RecordedClockReplay
from ..streaming.sources import landed_lines, live_clock

DEFAULT_STOP = dt.datetime(2025, 3, 11, 17, 30, tzinfo=dt.timezone.utc)
DRIVERS, REQUESTS = "drivers", "requests"
PRICED_COUNTS = ("window_start timestamp, window_end timestamp, grid_id string, supply long, demand long, "
                 "multiplier double, message string")
SHIFTS = ("driver_id long, shift_start timestamp, shift_end timestamp, pings long, cells long, "
          "first_cell string, last_cell string")


def _replay(spark: SparkSession, tables_dir: str, work: str, params: SurgeParams,
            names=(DRIVERS, REQUESTS)) -> RecordedClockReplay:
    configure(spark)
    sources = {DRIVERS: T.driver_records(spark, tables_dir), REQUESTS: T.request_records(spark, tables_dir)}
    return RecordedClockReplay(spark, {n: sources[n] for n in names}, f"{work}/landing",
                               window_seconds=params.window_seconds)


def _sink(work: str, name: str) -> J.SinkSpec:
    return J.SinkSpec(f"{work}/{name}", f"{work}/checkpoints/{name}", until_done=True)


def _run_to_idle(spark, tables_dir, purpose, build, params=DEFAULT_PARAMS, fmt="parquet",
                 stops: tuple[dt.datetime, ...] = ()) -> str:
    """Replay both topics into the query made by ``build``; stop and resume at each of ``stops``."""
    work = new_work_dir(spark, purpose)
    replay = _replay(spark, tables_dir, work, params)
    sink = _sink(work, "out")
    sink.fmt = fmt

    def start():
        df = build(replay.stream(DRIVERS), replay.stream(REQUESTS), replay.clock())
        if fmt == "text":
            return J.start_alert_lines(df, sink)
        return J.start_append(df, sink)

    for stop in stops:
        replay.run([start], until=stop)
    replay.run([start])
    replay.go_idle([start])
    return sink.path


def surge_alerts_stream(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """The continuous job on the recorded clock: the alerts its sink holds once input is idle."""
    path = _run_to_idle(spark, tables_dir, "surge-alerts-stream",
                        lambda d, r, c: J.alert_stream(d, r, params, c), params)
    return spark.read.parquet(path)


def window_close(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Alerts emitted once per cell-window after the window ends, state dropped after emission."""
    return surge_alerts_stream(spark, tables_dir, params)


def supply_demand_stream(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Counts of every active cell-window, appended once each window closes."""
    path = _run_to_idle(spark, tables_dir, "supply-demand-stream",
                        lambda d, r, c: J.supply_demand_stream(d, r, params, c), params)
    return spark.read.parquet(path)


def alert_sink(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Every alert line the text sink received, one row per line."""
    path = _run_to_idle(spark, tables_dir, "alert-sink",
                        lambda d, r, c: J.alert_stream(d, r, params, c), params, fmt="text")
    return spark.read.text(path).select(F.col("value").alias("message"))


def surge_alerts_restart(spark: SparkSession, tables_dir: str, stop_at: dt.datetime = DEFAULT_STOP,
                         params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """The job stopped once records before ``stop_at`` are processed, then resumed from its checkpoint."""
    path = _run_to_idle(spark, tables_dir, "surge-alerts-restart",
                        lambda d, r, c: J.alert_stream(d, r, params, c), params, stops=(stop_at,))
    return spark.read.parquet(path)


def event_time_surge_stream(spark: SparkSession, tables_dir: str, lateness: str = "2 minutes",
                            params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Alerts on payload time with a lateness allowance; records behind the watermark are dropped."""
    path = _run_to_idle(spark, tables_dir, "event-time-surge-stream",
                        lambda d, r, c: J.event_time_alert_stream(d, r, c, params, lateness), params)
    return spark.read.parquet(path)


def _source_only(spark, tables_dir, name, start_ts):
    work = new_work_dir(spark, f"{name}-source")
    replay = _replay(spark, tables_dir, work, DEFAULT_PARAMS, names=(name,))
    sink = _sink(work, "out")
    if start_ts is not None:
        replay.run([], until=start_ts)
    replay.run([lambda: J.start_append(replay.stream(name, start_ts), sink)])
    return spark.read.parquet(sink.path)


def driver_source(spark: SparkSession, tables_dir: str, start_ts: dt.datetime | None = None) -> DataFrame:
    """Driver records as read by a stream reader started at ``start_ts`` (default: before any arrival)."""
    return _source_only(spark, tables_dir, DRIVERS, start_ts)


def request_source(spark: SparkSession, tables_dir: str, start_ts: dt.datetime | None = None) -> DataFrame:
    """Request records as read by a stream reader started at ``start_ts`` (default: before any arrival)."""
    return _source_only(spark, tables_dir, REQUESTS, start_ts)


def event_ingest_stream(spark: SparkSession, tables_dir: str, stops: tuple[dt.datetime, ...] = (DEFAULT_STOP,),
                        params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Valid events appended to the event table, exactly once across a stop and restart.

    Invalid records go to the quarantine table by a second query over the same
    sources; both sinks live next to each other in the run's folder.
    """
    work = new_work_dir(spark, "event-ingest-stream")
    replay = _replay(spark, tables_dir, work, params)
    events_sink, quarantine_sink = _sink(work, "events"), _sink(work, "quarantine")

    def both():
        return replay.stream(DRIVERS), replay.stream(REQUESTS)

    starts = [lambda: J.start_append(J.event_rows(*both(), params), events_sink),
              lambda: J.start_append(J.quarantine_rows(*both()), quarantine_sink)]
    for stop in stops:
        replay.run(starts, until=stop)
    replay.run(starts)
    return spark.read.parquet(events_sink.path)


def stamp_arrival(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Events stamped with the wall clock of the micro-batch that processed them.

    ``arrival_ts`` is the processing time, as the live job uses it, not the
    stored arrival; records are replayed in arrival order.
    """
    work = new_work_dir(spark, "stamp-arrival")
    replay = _replay(spark, tables_dir, work, params)
    sink = _sink(work, "out")

    def stamped(records):
        return records.withColumn("arrival_ts", F.current_timestamp())

    events = D.union_events(
        D.driver_events(stamped(replay.stream(DRIVERS)), params),
        D.request_events(stamped(replay.stream(REQUESTS)), params))
    replay.run([lambda: J.start_append(events, sink)])
    return spark.read.parquet(sink.path)


def surge_alerts_live_clock(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """The continuous job on the live clock: every active cell-window of its own run, surging ones priced.

    The stored records are all there when the job starts and count in the windows in which it
    gets to them. It runs until the last of these windows has closed, with only its heartbeat left.
    """
    work = new_work_dir(spark, "surge-alerts-live-clock")
    replay = _replay(spark, tables_dir, work, params)
    replay.run([])
    drivers, requests = (J.on_live_clock(replay.stream(name)) for name in (DRIVERS, REQUESTS))
    sink = J.SinkSpec(f"{work}/out", f"{work}/checkpoints/out", trigger_seconds=2)
    query = J.start_append(J.priced_counts_stream(drivers, requests, params, live_clock(spark)), sink)
    try:
        if replay.first_arrival is not None:
            J.await_closed_windows(query, "FileStreamSource", params)
    finally:
        query.stop()
    return spark.read.schema(PRICED_COUNTS).parquet(sink.path)


def live_driver_map(spark: SparkSession, tables_dir: str, stops: tuple[dt.datetime, ...] = (DEFAULT_STOP,),
                    params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Each driver's latest position and status, kept up to date as pings arrive, across a stop and restart."""
    work = new_work_dir(spark, "live-driver-map")
    replay = _replay(spark, tables_dir, work, params, names=(DRIVERS,))

    def start():
        return start_driver_map(replay.stream(DRIVERS), f"{work}/map", f"{work}/checkpoint", params, until_done=True)

    for stop in stops:
        replay.run([start], until=stop)
    replay.run([start])
    return read_driver_map(spark, f"{work}/map")


def driver_shifts(spark: SparkSession, tables_dir: str, silence_seconds: int = 120, stops: tuple[dt.datetime, ...] = (DEFAULT_STOP,),
                  params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """When drivers came online and went silent, and where, each shift as it ended; across a stop and restart."""
    configure(spark)
    work = new_work_dir(spark, "driver-shifts")
    replay = RecordedClockReplay(spark, {DRIVERS: T.driver_records(spark, tables_dir)}, f"{work}/landing", window_seconds=silence_seconds)
    sink = _sink(work, "out")

    def start():
        return J.start_append(shift_stream(replay.stream(DRIVERS), replay.clock(), silence_seconds, params), sink)

    for stop in stops:
        replay.run([start], until=stop)
    replay.run([start])
    replay.go_idle([start])
    return spark.read.schema(SHIFTS).parquet(sink.path)


def land_archive_files(lines: DataFrame, path: str) -> None:
    """Add archive files to a folder, each file's lines in order.

    Lines are sorted to be written, so they are first dealt into parts of bounded size:
    one stored file may hold the whole archive, and would otherwise be sorted by one task.
    """
    (lines.select("file_name", "line_no", "line").hint("rebalance", "file_name", "line_no")
     .sortWithinPartitions("file_name", "line_no").select("file_name", "line")
     .write.mode("append").partitionBy("file_name").text(path))


def archive_replay_stream(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Surge alerts of the archived hour from its files arriving in two drops, in no order of time."""
    configure(spark)
    work = new_work_dir(spark, "archive-replay")
    archive = T.archive_lines(spark, tables_dir)
    first_drop = F.pmod(F.hash("file_name"), F.lit(2)) == 0
    for drop in (first_drop, ~first_drop):
        land_archive_files(archive.where(drop), f"{work}/files")
        start_archive_alerts(landed_lines(spark, f"{work}/files"), f"{work}/staged", f"{work}/alerts",
                             f"{work}/checkpoint", params).awaitTermination()
    return read_alert_table(spark, f"{work}/alerts").select(*ALERT_COLUMNS)
