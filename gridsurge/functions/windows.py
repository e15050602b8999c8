"""Tumbling windows on a timestamp column.

Windows are epoch-aligned and half-open: [start, start + width). ``F.window``
keeps the event-time metadata that streaming aggregation needs to close windows
by watermark, so the same expression serves batch and stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tumbling(ts: Column | str, seconds: int) -> Column:
    """A struct<start, end> window of the given width."""
    if seconds <= 0:
        raise ValueError("window width must be positive")
    return F.window(ts, f"{int(seconds)} seconds")


def floor_to(ts: Column | str, seconds: int) -> Column:
    """The timestamp rounded down to a whole multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    width = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def hour_of(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)
