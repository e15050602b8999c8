"""Connected surge zones: alerting cells of a window that touch, diagonals included.

Cells become nodes with exact integer grid coordinates, and neighbours are
found by looking up the eight surrounding coordinates, never by comparing all
pairs. Zones are the connected components of all windows at once, so a window's cells
are spread over the cluster like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grid import cell_coordinate
from .components import connected_components

OFFSETS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def cell_nodes(alerts: DataFrame, decimals: int = 2) -> DataFrame:
    """(window_start, grid_id) with integer coordinates; null when not a finite decimal."""
    return alerts.select(
        "window_start", "grid_id",
        cell_coordinate("grid_id", 0, decimals).alias("y"),
        cell_coordinate("grid_id", 1, decimals).alias("x"))


def touching_edges(nodes: DataFrame) -> DataFrame:
    """Directed edges (both ways) between different cells of a window one step apart or less."""
    shifts = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in OFFSETS])
    probes = (nodes.where(F.col("y").isNotNull() & F.col("x").isNotNull())
              .select("window_start", F.col("grid_id").alias("src"), "y", "x", F.explode(shifts).alias("_d"))
              .select("window_start", "src", (F.col("y") + F.col("_d.dy")).alias("y"),
                      (F.col("x") + F.col("_d.dx")).alias("x")))
    targets = nodes.select("window_start", F.col("grid_id").alias("dst"), "y", "x")
    edges = probes.join(targets, ["window_start", "y", "x"], "inner")
    return edges.where(F.col("src") != F.col("dst")).select("window_start", "src", "dst").distinct()


def hot_cell_clusters(alerts: DataFrame, decimals: int = 2) -> DataFrame:
    """Each alerting (window, cell) with its zone id (least grid_id) and zone size."""
    alerts = alerts.select("window_start", "grid_id").checkpoint()  # read by every join below
    edges = touching_edges(cell_nodes(alerts, decimals)).select(
        *[F.struct("window_start", F.col(end).alias("grid_id")).alias(end) for end in ("src", "dst")])
    zones = connected_components(edges, "src", "dst").select(
        "node.window_start", "node.grid_id", F.col("component.grid_id").alias("cluster_id"))
    labels = alerts.join(zones, ["window_start", "grid_id"], "left").select(
        "window_start", "grid_id", F.coalesce("cluster_id", "grid_id").alias("cluster_id"))
    sizes = labels.groupBy("window_start", "cluster_id").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, ["window_start", "cluster_id"]).select(
        "window_start", "grid_id", "cluster_id", "cluster_size")


def neighbourhood_pressure(counts: DataFrame, alerts: DataFrame, decimals: int = 2) -> DataFrame:
    """For each alerting cell-window, supply and demand summed over the cell and its eight neighbours.

    Alerts at cells that are not finite decimals (NaN, Infinity) have no
    place on the grid and are left out.

    A zone view of each alert: a surge surrounded by idle drivers is priced
    differently from one inside a wide shortage. Neighbours are found with the
    same equi-join on integer coordinates as the surge zones. Pass
    checkpointed counts (one row per cell-window): join keys derived from the
    cell would otherwise be tested below the aggregation, on every event.
    """
    shifts = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in OFFSETS])
    centres = (cell_nodes(alerts, decimals).where(F.col("y").isNotNull() & F.col("x").isNotNull())
               .select("window_start", "grid_id", "y", "x", F.explode(shifts).alias("_d"))
               .select("window_start", "grid_id", (F.col("y") + F.col("_d.dy")).alias("y"),
                       (F.col("x") + F.col("_d.dx")).alias("x")))
    around = counts.select("window_start", "supply", "demand",
                           cell_coordinate("grid_id", 0, decimals).alias("y"),
                           cell_coordinate("grid_id", 1, decimals).alias("x"))
    joined = centres.join(around, ["window_start", "y", "x"], "inner")
    return joined.groupBy("window_start", "grid_id").agg(
        F.sum("supply").alias("zone_supply"), F.sum("demand").alias("zone_demand"),
        F.count(F.lit(1)).alias("zone_cells"))
