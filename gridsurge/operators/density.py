"""Cells sized by traffic: small where it is busy, large where it is sparse.

A cell of level L is a square with sides of 1/2**L degrees. Cells with more events than
the limit are split into quarters until they have few enough or are of the last level.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .aggregate import count_sides

#: Doubles from here on are whole multiples of the sides of all cells.
COARSE = float(1 << 44)


def _edge(value: Column, level: Column | int) -> Column:
    """Lower edge of the cell that holds ``value``, on one axis."""
    side = F.pow(F.lit(2.0), level if isinstance(level, Column) else F.lit(level))
    return F.when(F.abs(value) < COARSE, F.floor(value * side) / side).otherwise(value)


def adaptive_cells(events: DataFrame, most_events: int = 500, last_level: int = 10) -> DataFrame:
    """Cells that cover all finite events, each with at most ``most_events`` unless of ``last_level``.

    ``events`` are tagged events, of which valid rows count, repeats included. They are counted
    in the smallest cells first, so a hot spot is a few rows; larger cells add these up. A cell
    is in the result if the cell around it was split and it isn't split itself.
    """
    checkpoint_root(events.sparkSession)
    lat, lon = F.col("lat"), F.col("lon")
    finite = F.col("valid") & (F.abs(lat) <= sys.float_info.max) & (F.abs(lon) <= sys.float_info.max)
    smallest = (events.groupBy(F.when(finite, _edge(lat, last_level)).alias("y"), F.when(finite, _edge(lon, last_level)).alias("x"))
                .agg(*count_sides(counted=finite)).where("supply + demand > 0"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(last_level)))
    cells = (smallest.withColumn("level", levels)
             .groupBy("level", _edge(F.col("y"), F.col("level")).alias("lat_min"), _edge(F.col("x"), F.col("level")).alias("lon_min"))
             .agg(F.sum("supply").alias("supply"), F.sum("demand").alias("demand")).checkpoint())
    split = (F.col("supply") + F.col("demand") > most_events) & (F.col("level") < last_level)
    quarters = F.explode(F.array(*[F.struct((F.col("lat_min") + a * F.pow(F.lit(0.5), F.col("level") + 1)).alias("lat_min"),
                                            (F.col("lon_min") + b * F.pow(F.lit(0.5), F.col("level") + 1)).alias("lon_min"))
                                   for a in (0, 1) for b in (0, 1)]))
    inside = cells.where(split).select((F.col("level") + 1).alias("level"), quarters.alias("q")).select("level", "q.*").distinct()
    kept = cells.where(~split)
    return kept.where("level = 0").unionByName(
        kept.where("level > 0").join(inside, ["level", "lat_min", "lon_min"], "left_semi")).select(
        "level", "lat_min", "lon_min", "supply", "demand")
