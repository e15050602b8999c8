"""Replay stored topic records through a streaming job on their recorded clock.

Stored records carry ``arrival_ts``, the moment the consumer received them. A
replay lands the records in folders watched by file-stream sources, one time
slice after another in arrival order, and after each slice lands a heartbeat
stamped with the slice's end: the recorded clock has reached that moment. The
job's watermark therefore moves exactly as it would have live, no record is
ever behind it, and the final heartbeat closes the last window as an idle
period would.

A slice is landed in full, with its heartbeat, before the queries run. They then
process what has landed and stop, to resume from their checkpoints after the next
slice. A query can so never see half a slice and take the rest for late.

Landing a slice is one Spark job per topic (a filtered read of the stored
table, pruned by Parquet statistics on ``arrival_ts``, appended to the landing
folder), so the replay itself is distributed; the driver only sequences slices.
Slices are 30 minutes by default; any stop time may fall inside one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .sources import CLOCK_SCHEMA, RECORD_SCHEMA, landed_clock, landed_records

CLOCK = "_clock"
UTC = dt.timezone.utc
StartQuery = Callable[[], StreamingQuery]


def as_utc(ts: dt.datetime) -> dt.datetime:
    """An aware UTC datetime; naive values are read as local time, as PySpark returns them."""
    return ts.astimezone(UTC)


class RecordedClockReplay:
    """Lands stored topic records slice by slice under ``root``.

    ``tables`` maps a landing name to a DataFrame of records with the topic
    table columns (topic, topic_partition, record_offset, value, arrival_ts).
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], root: str,
                 slice_seconds: int = 1800, window_seconds: int = 10):
        self.spark = spark
        self.tables = {name: df.select(*RECORD_SCHEMA.fieldNames()) for name, df in tables.items()}
        self.root = root.rstrip("/")
        self.slice_seconds = slice_seconds
        self.window_seconds = window_seconds
        bounds = None
        for df in self.tables.values():
            b = df.agg(F.min("arrival_ts").alias("lo"), F.max("arrival_ts").alias("hi")).first()
            if b.lo is None:
                continue
            lo, hi = as_utc(b.lo), as_utc(b.hi)
            bounds = (lo, hi) if bounds is None else (min(bounds[0], lo), max(bounds[1], hi))
        self.first_arrival, self.last_arrival = bounds if bounds else (None, None)
        for name in self.tables:
            self._land(spark.createDataFrame([], RECORD_SCHEMA), name)
        self._land(spark.createDataFrame([], CLOCK_SCHEMA), CLOCK)
        self.clock_time: dt.datetime | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _land(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def stream(self, name: str, start_ts: dt.datetime | None = None) -> DataFrame:
        """The landed records of ``name`` as a stream."""
        return landed_records(self.spark, self.path(name), start_ts)

    def clock(self) -> DataFrame:
        """The heartbeat stream of the recorded clock."""
        return landed_clock(self.spark, self.path(CLOCK))

    def boundaries(self, until: dt.datetime | None = None) -> list[dt.datetime]:
        """Slice ends from the current clock time up to ``until`` (default: past the last arrival)."""
        if self.first_arrival is None:
            return []
        width = dt.timedelta(seconds=self.slice_seconds)
        start = self.clock_time or self.first_arrival
        end = as_utc(until) if until else self.last_arrival + dt.timedelta(microseconds=1)
        if end <= start:
            return []
        epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
        k = (start - epoch) // width + 1
        out = []
        t = epoch + k * width
        while t < end:
            out.append(t)
            t += width
        out.append(end)
        return out

    def land_until(self, t: dt.datetime) -> None:
        """Land every record with clock time <= arrival_ts < t, then a heartbeat at t."""
        t = as_utc(t)
        lo = self.clock_time
        for name, df in self.tables.items():
            cond = F.col("arrival_ts") < F.lit(t)
            if lo is not None:
                cond = cond & (F.col("arrival_ts") >= F.lit(lo))
            self._land(df.where(cond), name)
        self._land(self.spark.createDataFrame([(t,)], CLOCK_SCHEMA), CLOCK)
        self.clock_time = t

    def run(self, starts: Sequence[StartQuery], until: dt.datetime | None = None) -> list[StreamingQuery]:
        """Land slices up to ``until`` (or all) and run the queries after each.

        ``starts`` start queries that process what has landed and then stop
        (``SinkSpec.until_done``). Returns the finished queries of the last slice.
        """
        finished: list[StreamingQuery] = []
        for t in self.boundaries(until):
            self.land_until(t)
            finished = self._finish(starts)
        return finished

    def go_idle(self, starts: Sequence[StartQuery]) -> list[StreamingQuery]:
        """Advance the clock past the last window with no further records."""
        if self.last_arrival is None:
            return []
        t = max(self.clock_time or self.last_arrival, self.last_arrival) + dt.timedelta(
            seconds=2 * self.window_seconds)
        self._land(self.spark.createDataFrame([(t,)], CLOCK_SCHEMA), CLOCK)
        self.clock_time = t
        return self._finish(starts)

    @staticmethod
    def _finish(starts: Sequence[StartQuery]) -> list[StreamingQuery]:
        queries = [start() for start in starts]
        for query in queries:
            query.awaitTermination()
        return queries
