"""When a cell's demand moves to a new lasting level.

Each cell's series of demand per window is cut into segments with a steady rate. The cuts
are those with the least total cost, where a segment costs what its counts deviate from a
Poisson process of its own rate, and every cut costs extra, so chance ups and downs don't pay.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, SurgeParams
from ..session import checkpoint_root

CHANGES = "grid_id string, first int, mean_before double, mean_after double"


def _segment_cost(windows: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Twice the negative log-likelihood of segments, less what all ways to cut have in common."""
    return 2 * demand * np.log(windows / np.maximum(demand, 1)) * (demand > 0)


def best_cuts(at: np.ndarray, demand: np.ndarray, windows: int, cut_cost: float) -> list[int]:
    """First window of every segment but the first, at the least total cost.

    ``at`` lists the windows with demand, ascending. Within a run of equal windows a cut costs
    least at one of its ends, so only these are tried. Starts that have become too costly to
    ever be part of the best cuts are given up.
    """
    values = dict(zip(at.tolist(), demand.tolist()))
    ends = sorted({0, windows} | {p for w in values for p in (w, w + 1)
                                  if 0 < p < windows and values.get(p - 1, 0) != values.get(p, 0)})
    places = np.array(ends)
    total = np.append(0, np.cumsum(demand))[np.searchsorted(at, places)].astype(float)
    least, origin = np.full(len(places), -cut_cost), np.zeros(len(places), np.int64)
    open_starts = np.array([0])
    for i in range(1, len(places)):
        costs = least[open_starts] + _segment_cost(places[i] - places[open_starts], total[i] - total[open_starts])
        best = int(np.argmin(costs))
        least[i], origin[i] = costs[best] + cut_cost, open_starts[best]
        open_starts = np.append(open_starts[costs <= least[i] + 1e-9], i)
    cuts, i = [], int(origin[-1])
    while i > 0:
        cuts.append(int(places[i]))
        i = int(origin[i])
    return cuts[::-1]


def demand_change_points(counts: DataFrame, cut_factor: float = 3.0, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per lasting change of demand in a cell: grid_id, change_start, mean_before, mean_after.

    ``counts`` are supply and demand per cell and window. A series runs from the first to the
    last window of all cells, with 0 where a cell has no row. A cut costs ``cut_factor`` times
    the logarithm of its length. Python gets a cell's windows with demand, never its events.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.select("window_start", "grid_id", "demand").checkpoint()
    width = params.window_seconds
    span = counts.agg(F.min("window_start").alias("first"), F.max("window_start").alias("last")).first()
    if span["first"] is None:
        return counts.sparkSession.createDataFrame([], "grid_id string, change_start timestamp, mean_before double, mean_after double")
    windows = int((span["last"] - span["first"]).total_seconds()) // width + 1
    begin = F.lit(span["first"])

    def changes(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("at")
        at, demand = cell["at"].to_numpy(), cell["demand"].to_numpy()
        cuts = best_cuts(at, demand, windows, cut_factor * math.log(windows))
        bounds = np.array([0, *cuts, windows])
        sums = np.diff(np.append(0, np.cumsum(demand))[np.searchsorted(at, bounds)])
        means = sums / np.diff(bounds)
        return pd.DataFrame({"grid_id": cell["grid_id"].iloc[0], "first": cuts, "mean_before": means[:-1], "mean_after": means[1:]})

    at = ((F.unix_seconds("window_start") - F.unix_seconds(begin)) / width).cast("int")
    found = counts.where("demand > 0").select("grid_id", at.alias("at"), "demand").groupBy("grid_id").applyInPandas(changes, CHANGES)
    start = F.timestamp_seconds(F.unix_seconds(begin) + F.col("first") * width)
    return found.select("grid_id", start.alias("change_start"), "mean_before", "mean_after")
