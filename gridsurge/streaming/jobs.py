"""The continuous surge job and its companions, as Structured Streaming queries.

Windows are closed by a watermark on the arrival time with no delay: arrival
time is the processing time, so no record is ever late, and a window can be
emitted as soon as the clock passes its end. Heartbeat rows (a clock stream)
are unioned in so the clock also advances while the topics are idle. They carry
a non-null placeholder cell and are excluded inside the counters, and the
surge filter then drops their empty groups; filtering on the grouping key would
be pushed below the watermark and keep windows open.

State is keyed on (window, numeric cell key); the cell is named once per
emitted group. The placeholder key (NaN marked negative) is one no real point
produces, since only values rounding to zero carry the negative mark.

Each alert is appended to the sink once, after its window closes, and the
window's state is dropped. Sinks are file sinks whose commit log, together with
the checkpoint, gives exactly-once output across restarts.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_PARAMS, SurgeParams
from ..functions import surge as S
from ..functions.grid import cell_name
from ..functions.windows import tumbling
from ..operators import decode as D
from ..operators.aggregate import SUPPLY_DEMAND_COLUMNS, alerts_from_counts

HEARTBEAT = "HEARTBEAT"


def no_cell() -> F.Column:
    """The placeholder cell key of heartbeats and invalid records."""
    return F.struct(F.lit(float("nan")).alias("y"), F.lit(float("nan")).alias("x"),
                    F.lit(True).alias("neg_y"), F.lit(True).alias("neg_x"))


def _cell(col: str = "cell") -> F.Column:
    return F.coalesce(F.col(col), no_cell()).alias("cell")


def _stream_events(drivers: DataFrame, requests: DataFrame, params: SurgeParams,
                   clock: DataFrame | None) -> DataFrame:
    """type, cell (never null), arrival_ts and valid, for both topics plus heartbeats."""
    parts = [D.tagged_events(drivers, D.DRIVER, params), D.tagged_events(requests, D.REQUEST, params)]
    events = [p.select("type", _cell(), "arrival_ts", "valid")
              for p in parts]
    if clock is not None:
        events.append(clock.select(F.lit(HEARTBEAT).alias("type"), no_cell().alias("cell"),
                                   "arrival_ts", F.lit(False).alias("valid")))
    out = events[0]
    for e in events[1:]:
        out = out.unionByName(e)
    return out


def windowed_counts(events: DataFrame, params: SurgeParams = DEFAULT_PARAMS,
                    delay: str | None = "0 seconds") -> DataFrame:
    """Supply and demand per (window, cell), finalised once the watermark passes the window end.

    ``delay`` None means ``events`` already carry their watermark.
    """
    valid = F.col("valid")
    marked = events if delay is None else events.withWatermark("arrival_ts", delay)
    counts = marked.groupBy(tumbling("arrival_ts", params.window_seconds).alias("window"), "cell").agg(
        F.count_if(valid & (F.col("type") == D.DRIVER)).alias("supply"),
        F.count_if(valid & (F.col("type") == D.REQUEST)).alias("demand"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         cell_name("cell", params.grid_decimals).alias("grid_id"), "supply", "demand")


def alert_stream(drivers: DataFrame, requests: DataFrame, params: SurgeParams = DEFAULT_PARAMS,
                 clock: DataFrame | None = None, delay: str = "0 seconds") -> DataFrame:
    """Surge alerts from the two topic streams, one row per closed surging cell-window.

    With processing time as the clock nothing is ever late and ``delay`` stays
    0. With broker timestamps, partitions can run a little apart; a delay of a
    few seconds keeps a lagging partition's records from counting as late.
    """
    counts = windowed_counts(_stream_events(drivers, requests, params, clock), params, delay)
    return alerts_from_counts(counts, params)


def supply_demand_stream(drivers: DataFrame, requests: DataFrame, params: SurgeParams = DEFAULT_PARAMS,
                         clock: DataFrame | None = None, delay: str = "0 seconds") -> DataFrame:
    """Counts for every active cell-window, emitted once when the window closes."""
    counts = windowed_counts(_stream_events(drivers, requests, params, clock), params, delay)
    return counts.where((F.col("supply") + F.col("demand")) > 0).select(*SUPPLY_DEMAND_COLUMNS)


def priced_counts_stream(drivers: DataFrame, requests: DataFrame, params: SurgeParams = DEFAULT_PARAMS,
                         clock: DataFrame | None = None) -> DataFrame:
    """Counts for every active cell-window, with multiplier and message where the cell surges, else null."""
    counts = supply_demand_stream(drivers, requests, params, clock)
    surges = S.is_surge("demand", "supply", params)
    priced = counts.withColumn("multiplier", F.when(surges, S.multiplier("demand", "supply", params)))
    return priced.withColumn("message", F.when(surges, S.alert_message("grid_id", "demand", "supply", "multiplier")))


def on_live_clock(records: DataFrame) -> DataFrame:
    """Records stamped with the time at which the job processes them, whenever they arrived."""
    return records.withColumn("arrival_ts", F.current_timestamp())


def await_closed_windows(query: StreamingQuery, topic_source: str, params: SurgeParams = DEFAULT_PARAMS) -> None:
    """Wait until a query on the live clock has emitted the window of its last records.

    ``topic_source`` is part of the description of the sources that deliver records; the
    others are clocks. Records are stamped before the next micro-batch begins, so their
    window is out once a batch runs with a watermark that lies a window beyond that.
    """
    started: dict[int, dt.datetime] = {}
    last_records = -1
    while query.isActive:
        for progress in query.recentProgress:
            batch = progress["batchId"]
            started[batch] = _utc(progress["timestamp"])
            if any(topic_source in s["description"] and s["numInputRows"] for s in progress["sources"]):
                last_records = max(last_records, batch)
            after = min((b for b in started if b > last_records), default=None)
            watermark = progress.get("eventTime", {}).get("watermark")
            if after is not None and watermark and _utc(watermark) >= started[after] + dt.timedelta(
                    seconds=params.window_seconds):
                return
        time.sleep(0.5)
    if query.exception():
        raise query.exception()


def _utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def event_rows(drivers: DataFrame, requests: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Valid events of both topics with their record lineage (the event table rows)."""
    return D.union_events(D.driver_events(drivers, params, lineage=True),
                          D.request_events(requests, params, lineage=True))


def quarantine_rows(drivers: DataFrame, requests: DataFrame) -> DataFrame:
    """Invalid records of both topics with payload and reason (the quarantine table rows)."""
    return D.malformed_quarantine(drivers).unionByName(D.malformed_quarantine(requests))


def event_time_alert_stream(drivers: DataFrame, requests: DataFrame, clock: DataFrame,
                            params: SurgeParams = DEFAULT_PARAMS, lateness: str = "2 minutes") -> DataFrame:
    """Surge alerts on the payload's own timestamp, with a lateness allowance.

    Windows use the payload ``timestamp`` (epoch milliseconds, JSON integer); records
    without a usable one are ignored. A window closes once the arrival clock, less
    ``lateness``, passes its end; records for a closed window are dropped as late.
    A handset whose clock runs ahead can't close windows: the heartbeats of ``clock``
    are watermarked on their own too, and the lower watermark counts.
    """
    parts = [D.tagged_events(drivers, D.DRIVER, params, extras=("payload_ts",)),
             D.tagged_events(requests, D.REQUEST, params, extras=("payload_ts",))]
    counted = F.col("valid") & F.col("payload_ts").isNotNull()
    timed = [p.select("type", _cell(), counted.alias("valid"),
                      F.when(counted, F.timestamp_millis("payload_ts")).alias("arrival_ts"))
             for p in parts]
    beats = clock.select(F.lit(HEARTBEAT).alias("type"), no_cell().alias("cell"), F.lit(False).alias("valid"),
                         "arrival_ts")
    events = timed[0].unionByName(timed[1]).unionByName(beats).withWatermark("arrival_ts", lateness)
    events = events.unionByName(beats.withWatermark("arrival_ts", lateness))
    return alerts_from_counts(windowed_counts(events, params, delay=None), params)


@dataclass
class SinkSpec:
    """Where a streaming query writes and keeps its checkpoint.

    With ``until_done`` it processes what is there and stops, instead of running on.
    """

    path: str
    checkpoint: str
    fmt: str = "parquet"
    query_name: str | None = None
    trigger_seconds: float | None = None
    until_done: bool = False


def start_append(df: DataFrame, sink: SinkSpec) -> StreamingQuery:
    """Append ``df`` to a file sink, exactly once per row across restarts."""
    writer = (df.writeStream.outputMode("append").format(sink.fmt)
              .option("path", sink.path).option("checkpointLocation", sink.checkpoint))
    if sink.query_name:
        writer = writer.queryName(sink.query_name)
    if sink.until_done:
        writer = writer.trigger(availableNow=True)
    elif sink.trigger_seconds:
        writer = writer.trigger(processingTime=f"{sink.trigger_seconds} seconds")
    return writer.start()


def start_alert_lines(alerts: DataFrame, sink: SinkSpec) -> StreamingQuery:
    """Append each alert's text as one line of the sink's text files.

    Lines are written whole, with no header, banner, truncation or row limit.
    """
    lines = alerts.select(F.col("message").alias("value"))
    return start_append(lines, replace(sink, fmt="text"))
