"""Reports over per cell-window counts and alerts.

Inputs are the small aggregated tables (one row per cell-window), never raw
events. Every report is a hash aggregate with a map-side partial, except
episode detection, which orders each cell's alerts in time: a cell has at most
one alert per window, so its partition is bounded by the number of windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, SurgeParams
from ..functions import surge as S
from ..functions.windows import hour_of
from .aggregate import alerts_from_counts
from .ranking import rank_within, top_rank


def top_surge_cells(alerts: DataFrame, k: int = 10) -> DataFrame:
    """Cells with the most alert windows; rank = 1 + cells with strictly more."""
    # One row per cell, read three times by the ranking: computed once.
    per_cell = alerts.groupBy("grid_id").agg(F.count(F.lit(1)).alias("alerts")).checkpoint()
    return top_rank(per_cell, "alerts", k).select("grid_id", "alerts", "rank")


def top_demand_cells_per_window(counts: DataFrame, k: int = 3) -> DataFrame:
    """Per window, the k cells with the highest demand, ties sharing a rank."""
    ranked = rank_within(counts.where(F.col("demand") > 0), ["window_start"], "demand", k)
    return ranked.select("window_start", "grid_id", "demand", "supply", F.col("rank").cast("int"))


def multiplier_distribution(alerts: DataFrame) -> DataFrame:
    """How many alerts printed each one-decimal multiplier."""
    return (alerts.groupBy(S.printed_multiplier("multiplier").alias("printed"))
            .agg(F.count(F.lit(1)).alias("alerts")))


def surge_episodes(alerts: DataFrame) -> DataFrame:
    """Runs of back-to-back surging windows of a cell, as episodes.

    An alert continues the episode when its window starts where the previous
    alert's window ended (gaps-and-islands with a running count of breaks).
    """
    w = Window.partitionBy("grid_id").orderBy("window_start")
    breaks = alerts.select(
        "grid_id", "window_start", "window_end", "multiplier", "demand", "supply",
        F.when(F.lag("window_end").over(w) == F.col("window_start"), 0).otherwise(1).alias("_new"))
    numbered = breaks.withColumn(
        "_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("grid_id", "_episode").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("multiplier").alias("peak_multiplier"),
        F.sum("demand").alias("total_demand"),
        F.sum("supply").alias("total_supply"),
    ).drop("_episode")


def surge_supply_response(counts: DataFrame, before: int = 6, after: int = 30,
                          params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Mean supply and demand of surging cells, from ``before`` windows ahead of a surge to ``after`` past its start.

    ``usual_supply`` is what the same cells have on average over all windows. A cell has no
    supply or demand in a window without a row; windows outside the recorded time don't count.
    """
    counts = counts.select("window_start", "window_end", "grid_id", "supply", "demand").checkpoint()
    width = params.window_seconds
    number = F.floor(F.unix_seconds("window_start") / width)
    span = counts.agg(F.min(number).alias("first"), F.max(number).alias("last"))
    usual = counts.groupBy("grid_id").agg(F.sum("supply").alias("all_supply"))
    surges = surge_episodes(alerts_from_counts(counts, params)).select(
        "grid_id", F.floor(F.unix_seconds("episode_start") / width).alias("start"))
    first, last = (span.select(c).scalar() for c in ("first", "last"))
    watched = (surges.join(usual, "grid_id")
               .withColumn("window_offset", F.explode(F.sequence(F.lit(-before), F.lit(after))))
               .withColumn("number", F.col("start") + F.col("window_offset")).where(F.col("number").between(first, last)))
    seen = watched.join(counts.select("grid_id", number.alias("number"), "supply", "demand"), ["grid_id", "number"], "left")
    episodes = F.count("*")
    return seen.groupBy("window_offset").agg(
        episodes.alias("episodes"), (F.coalesce(F.sum("supply"), F.lit(0)) / episodes).alias("mean_supply"),
        (F.coalesce(F.sum("demand"), F.lit(0)) / episodes).alias("mean_demand"),
        (F.sum("all_supply") / episodes / (last - first + 1)).alias("usual_supply"))


def latest_surge_per_cell(alerts: DataFrame) -> DataFrame:
    """Each surging cell's most recent alert (window_start is unique per cell)."""
    latest = alerts.groupBy("grid_id").agg(
        F.max(F.struct("window_start", "demand", "supply", "multiplier")).alias("_a"))
    return latest.select("grid_id", "_a.window_start", "_a.demand", "_a.supply", "_a.multiplier")


def alert_counts_per_window(counts: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per window: active cells, total supply and demand, alerts and the top multiplier."""
    surging = S.is_surge("demand", "supply", params)
    return counts.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("active_cells"),
        F.sum("supply").alias("total_supply"),
        F.sum("demand").alias("total_demand"),
        F.count_if(surging).alias("alerts"),
        F.max(F.when(surging, S.multiplier("demand", "supply", params))).alias("max_multiplier"),
    )


def hourly_surge_summary(counts: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per cell and UTC hour: supply, demand, active windows, surging windows, peak multiplier."""
    surging = S.is_surge("demand", "supply", params)
    return counts.groupBy(hour_of("window_start").alias("hour"), "grid_id").agg(
        F.sum("supply").alias("supply"),
        F.sum("demand").alias("demand"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(surging).alias("alert_windows"),
        F.max(F.when(surging, S.multiplier("demand", "supply", params))).alias("max_multiplier"),
    )


def cell_demand_totals(cells: DataFrame) -> DataFrame:
    """Each cell's share of all demand and all supply.

    The two totals are scalar subqueries: computed once, then used as constants.
    The per-cell table is checkpointed so the subqueries and the main query
    read it instead of recounting the events.
    """
    cells = cells.checkpoint()
    totals = cells.agg(F.sum("demand").alias("d"), F.sum("supply").alias("s"))
    total_demand = totals.select("d").scalar()
    total_supply = totals.select("s").scalar()

    def share(col: str, total) -> F.Column:
        return F.when(F.col(col) == 0, F.lit(0.0)).otherwise(F.col(col).cast("double") / total.cast("double"))

    return cells.select("grid_id", "demand", "supply",
                        share("demand", total_demand).alias("demand_share"),
                        share("supply", total_supply).alias("supply_share"))
