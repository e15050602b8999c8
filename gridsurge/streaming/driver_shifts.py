"""Shifts of drivers: from when they come online until they go silent.

A shift is a longest run of a driver's pings in which each arrives at most a given time after
the one before. The same shifts come from stored pings in one batch and from a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..config import DEFAULT_PARAMS, SurgeParams
from ..functions.windows import floor_to
from ..operators.decode import decode, with_grid

SHIFT_COLUMNS = ("driver_id", "shift_start", "shift_end", "pings", "cells", "first_cell", "last_cell")
#: Offsets of a topic partition whose deliveries are remembered together, one bit each.
OFFSETS = 8192
_DELIVERY = "topic_partition int, record_offset long, arrival_ts timestamp, valid boolean, driver_id long, grid_id string"


def shifts_of(pings: DataFrame, silence_seconds: int = 120) -> DataFrame:
    """Shifts in stored ``pings`` (each record once), as ``SHIFT_COLUMNS``.

    Pings of a driver within a slice as long as the silence always belong together. So they are
    merged before they are moved, and only one row per driver and slice is put in order.
    """
    at = F.struct("arrival_ts", "topic_partition", "record_offset")
    slices = pings.groupBy("driver_id", floor_to("arrival_ts", silence_seconds).alias("slice")).agg(
        F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"), F.count("*").alias("pings"),
        F.collect_set("grid_id").alias("cells"), F.min_by("grid_id", at).alias("first_cell"), F.max_by("grid_id", at).alias("last_cell"))
    order = Window.partitionBy("driver_id").orderBy("slice")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    numbered = slices.withColumn("begins", F.when(silence <= silence_seconds * 1_000_000, 0).otherwise(1)).withColumn(
        "shift", F.sum("begins").over(order))
    return numbered.groupBy("driver_id", "shift").agg(
        F.min("first").alias("shift_start"), F.max("last").alias("shift_end"), F.sum("pings").alias("pings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("cells")))).cast("long").alias("cells"),
        F.min_by("first_cell", "slice").alias("first_cell"), F.max_by("last_cell", "slice").alias("last_cell")).select(*SHIFT_COLUMNS)


def _new_records(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first delivery of each record not seen before."""
    known = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(OFFSETS // 8, np.uint8)
    seen = np.unpackbits(known).astype(bool)
    batch = pd.concat(rows).sort_values("arrival_ts", kind="stable").drop_duplicates("record_offset")
    place = batch["record_offset"].to_numpy() % OFFSETS
    new = batch[~seen[place]]
    seen[place] = True
    state.update((np.packbits(seen).tobytes(),))
    yield new.drop(columns="block")


def first_deliveries_stream(records: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Driver records of a stream in arrival order, each once, however late it is delivered again.

    Records that are no ping are not ``valid`` and have 0 as ``driver_id``.
    """
    decoded = with_grid(decode(records, ("topic_partition", "record_offset", "arrival_ts"), extras=("driver_id",)), params)
    return (decoded.select(
        "topic_partition", F.floor(F.col("record_offset") / OFFSETS).alias("block"), "record_offset", "arrival_ts",
        (F.col("valid") & F.col("driver_id").isNotNull()).alias("valid"), F.coalesce("driver_id", F.lit(0)).alias("driver_id"), "grid_id")
            .groupBy("topic_partition", "block")
            .applyInPandasWithState(_new_records, _DELIVERY, "seen binary", "append", GroupStateTimeout.NoTimeout))


def shift_stream(records: DataFrame, clock: DataFrame, silence_seconds: int = 120, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Each shift in a stream of driver records, emitted once, when it has ended.

    The heartbeats of ``clock`` end shifts while no pings arrive.
    """
    pings = first_deliveries_stream(records, params).withColumn("driver_id", F.expr("if(valid, driver_id, null)")).drop("valid")
    at = F.struct("arrival_ts", "topic_partition", "record_offset")
    # A ping right at the end of the silence still belongs to the shift, so shifts stay open a moment longer.
    shifts = (pings.unionByName(clock.select("arrival_ts"), allowMissingColumns=True).withWatermark("arrival_ts", "1 millisecond")
              .groupBy(F.session_window("arrival_ts", f"{silence_seconds} seconds"), F.col("driver_id").alias("driver")).agg(
                  F.max("driver_id").alias("driver_id"), F.min("arrival_ts").alias("shift_start"), F.max("arrival_ts").alias("shift_end"),
                  F.count("*").alias("pings"), F.size(F.collect_set("grid_id")).cast("long").alias("cells"),
                  F.min_by("grid_id", at).alias("first_cell"), F.max_by("grid_id", at).alias("last_cell")))
    return shifts.where("driver_id is not null").select(*SHIFT_COLUMNS)
