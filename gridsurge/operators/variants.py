"""Variants of the surge count: per-record dedup, distinct drivers, payload time.

Each one changes a single rule of the job and reuses the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, SurgeParams
from ..functions.windows import tumbling
from .aggregate import alerts_from_counts, cell_group
from .decode import DRIVER, REQUEST


def first_delivery(tagged: DataFrame) -> DataFrame:
    """One row per broker record (topic, partition, offset): its earliest delivery.

    Each field is taken from the earliest row on its own; rows that share an arrival are
    copies. The fields are numbers and flags, which Spark aggregates by hash, and
    record ids have no hot keys.
    """
    fields = {"valid": F.col("valid"), "_driver": F.col("type") == DRIVER,
              **{c: F.col("cell")[c] for c in ("y", "x", "neg_y", "neg_x")}}
    return tagged.groupBy("topic", "topic_partition", "record_offset").agg(
        F.min("arrival_ts").alias("arrival_ts"),
        *[F.min_by(value, "arrival_ts").alias(name) for name, value in fields.items()]).select(
        "topic", "topic_partition", "record_offset", "arrival_ts", "valid",
        F.when(F.col("_driver"), DRIVER).otherwise(REQUEST).alias("type"),
        F.when(F.col("valid"), F.struct("y", "x", "neg_y", "neg_x")).alias("cell"))


def _window_counts(events: DataFrame, params: SurgeParams, ts: str = "arrival_ts") -> DataFrame:
    valid = F.col("valid")
    key, name = cell_group(events, params)
    grouped = events.groupBy(tumbling(ts, params.window_seconds).alias("_w"), key)
    counts = grouped.agg(F.count_if(valid & (F.col("type") == DRIVER)).alias("supply"),
                         F.count_if(valid & (F.col("type") == REQUEST)).alias("demand"))
    return counts.where(F.col("supply") + F.col("demand") > 0).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        name.alias("grid_id"), "supply", "demand")


def dedup_redelivered_alerts(tagged: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Surge alerts where each broker record counts once, in the window of its first delivery.

    Only what the count needs (type, validity, numeric cell key) travels
    through the per-record shuffle.
    """
    needed = ["topic", "topic_partition", "record_offset", "arrival_ts", "type", "valid", "cell"]
    return alerts_from_counts(_window_counts(first_delivery(tagged.select(*needed)), params), params)


def distinct_driver_counts(tagged: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per (window, cell): distinct integer driver_id among valid pings, and valid requests.

    The distinct count is planned as a two-level aggregate: first one row per
    (window, cell, driver) with a map-side partial, so a flooding handset is
    folded before the shuffle.
    """
    valid = F.col("valid")
    driver = F.when(valid & (F.col("type") == DRIVER), F.col("driver_id"))
    key, name = cell_group(tagged, params)
    grouped = tagged.groupBy(tumbling("arrival_ts", params.window_seconds).alias("_w"), key)
    counts = grouped.agg(F.count_distinct(driver).alias("supply"),
                         F.count_if(valid & (F.col("type") == REQUEST)).alias("demand"))
    return counts.where(F.col("supply") + F.col("demand") > 0).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        name.alias("grid_id"), "supply", "demand")


def distinct_driver_supply(tagged: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Surge alerts with supply measured as distinct drivers instead of pings."""
    return alerts_from_counts(distinct_driver_counts(tagged, params), params)


def event_time_supply_demand(tagged: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Supply and demand per cell in windows of the payload's own timestamp.

    Rows without an integer payload timestamp are left out; late and early rows
    count in their own window. The window is integer arithmetic on the epoch
    milliseconds, which keeps the payload parse out of any pushed-down filter.
    """
    width_ms = F.lit(params.window_seconds * 1000)
    ts = F.col("payload_ts")
    counted = F.col("valid") & ts.isNotNull()
    key, name = cell_group(tagged, params)
    timed = tagged.select("type", key, counted.alias("valid"),
                          (ts - F.pmod(ts, width_ms)).alias("_start_ms"))
    grouped = timed.groupBy("_start_ms", key)
    counts = grouped.agg(F.count_if(F.col("valid") & (F.col("type") == DRIVER)).alias("supply"),
                         F.count_if(F.col("valid") & (F.col("type") == REQUEST)).alias("demand"))
    return counts.where(F.col("supply") + F.col("demand") > 0).select(
        F.timestamp_millis("_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("_start_ms") + width_ms).alias("window_end"),
        name.alias("grid_id"), "supply", "demand")
