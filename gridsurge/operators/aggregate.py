"""Counting supply and demand per cell and window, and the surge rule.

One shuffle: events are counted per (window, cell) with a map-side partial
aggregate, so a hot cell or a flooding handset becomes one partial row per task
before anything crosses the network, and state grows with cells, not events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, SurgeParams
from ..functions import surge as S
from ..functions.grid import cell_name
from ..functions.windows import tumbling
from .decode import DRIVER, REQUEST

ALERT_COLUMNS = ("window_start", "window_end", "grid_id", "demand", "supply", "multiplier", "message")
SUPPLY_DEMAND_COLUMNS = ("window_start", "window_end", "grid_id", "supply", "demand")


def count_sides(type_col: str = "type", counted: F.Column | None = None) -> list:
    """Supply and demand counters; rows outside ``counted`` add to neither."""
    is_driver = F.col(type_col) == F.lit(DRIVER)
    is_request = F.col(type_col) == F.lit(REQUEST)
    if counted is not None:
        is_driver, is_request = is_driver & counted, is_request & counted
    return [F.count_if(is_driver).alias("supply"), F.count_if(is_request).alias("demand")]


def _counted(events: DataFrame):
    return F.col("valid") if "valid" in events.columns else None


def _drop_empty(counts: DataFrame, events: DataFrame) -> DataFrame:
    """Remove the groups made only of rows that were not counted."""
    if "valid" not in events.columns:
        return counts
    return counts.where((F.col("supply") + F.col("demand")) > 0)


def cell_group(events: DataFrame, params: SurgeParams = DEFAULT_PARAMS):
    """(grouping column, cell name after grouping) for ``events``.

    Tagged events carry the numeric ``cell`` key, which is cheaper to group on
    than text; its name is formatted once per group. Other inputs group on
    ``grid_id`` directly.
    """
    if "cell" in events.columns:
        return "cell", cell_name("cell", params.grid_decimals)
    return "grid_id", F.col("grid_id")


def supply_demand(events: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per (window, cell): pings as supply, requests as demand.

    Every event counts, repeats included; counts never carry over between
    windows. ``events`` are either valid events or tagged events with a
    ``valid`` column, of which only valid rows count.
    """
    key, name = cell_group(events, params)
    grouped = events.groupBy(tumbling("arrival_ts", params.window_seconds).alias("window"), key)
    counts = _drop_empty(grouped.agg(*count_sides(counted=_counted(events))), events)
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         name.alias("grid_id"), "supply", "demand")


def group_by_cell(events: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per cell over the whole input: events, supply and demand."""
    key, name = cell_group(events, params)
    counts = _drop_empty(events.groupBy(key).agg(*count_sides(counted=_counted(events))), events)
    return counts.select(name.alias("grid_id"), (F.col("supply") + F.col("demand")).alias("events"),
                         "supply", "demand")


def surge_filter(counts: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Cell-windows whose demand is positive and strictly above threshold x supply."""
    return counts.where(S.is_surge("demand", "supply", params))


def surge_multiplier(surging: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Add the price multiplier to surging cell-windows."""
    return surging.withColumn("multiplier", S.multiplier("demand", "supply", params))


def alerts_from_counts(counts: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Alerts from per cell-window counts: filter, price and render."""
    priced = surge_multiplier(surge_filter(counts, params), params)
    return priced.select(
        "window_start", "window_end", "grid_id", "demand", "supply", "multiplier",
        S.alert_message("grid_id", "demand", "supply", "multiplier").alias("message"))


def surge_alerts(events: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """The whole rule on unified events: count, keep surging cell-windows, price, render."""
    return alerts_from_counts(supply_demand(events, params), params)
