"""Reports and variants of the surge job over stored topic records.

Each function takes a session and the folder of the topic tables and returns a
DataFrame. They share the one-parse decode and the per cell-window counts of
the core job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_PARAMS, SurgeParams
from ..operators import aggregate as A
from ..operators import analytics as R
from ..operators import clusters as C
from ..operators import decode as D
from ..operators import density as N
from ..operators import learn as L
from ..operators import quality as Q
from ..operators import shifts as H
from ..operators import sketches as K
from ..operators import variants as V
from ..session import checkpoint_root
from ..sources import tables as T
from . import core
from .common import all_records, tagged_union


# Reports over alerts and counts.

def top_surge_cells(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The cells that surged in the most windows, ranked with shared ranks (top k, ties kept)."""
    return R.top_surge_cells(core.surge_alerts(spark, tables_dir), k)


def top_demand_cells_per_window(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per window, the k cells with the highest demand, ties sharing a rank."""
    return R.top_demand_cells_per_window(core.supply_demand(spark, tables_dir), k)


def multiplier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many alerts printed each one-decimal multiplier."""
    return R.multiplier_distribution(core.surge_alerts(spark, tables_dir))


def surge_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-to-back surging windows of a cell merged into episodes."""
    return R.surge_episodes(core.surge_alerts(spark, tables_dir))


def surge_supply_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether surge pricing works: supply and demand of a cell before and after a surge begins there."""
    checkpoint_root(spark)
    return R.surge_supply_response(core.supply_demand(spark, tables_dir))


def latest_surge_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current price map: each surging cell's most recent alert."""
    return R.latest_surge_per_cell(core.surge_alerts(spark, tables_dir))


def alert_counts_per_window(spark: SparkSession, tables_dir: str,
                            params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per window: active cells, total supply and demand, alerts and peak multiplier."""
    return R.alert_counts_per_window(core.supply_demand(spark, tables_dir, params), params)


def hourly_surge_summary(spark: SparkSession, tables_dir: str,
                         params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per cell and UTC hour: supply, demand, active and surging windows, peak multiplier."""
    return R.hourly_surge_summary(core.supply_demand(spark, tables_dir, params), params)


def cell_demand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's share of all demand and of all supply."""
    return R.cell_demand_totals(core.group_by_cell(spark, tables_dir))


def hot_cell_clusters(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per window, surging cells that touch (diagonals included) grouped into surge zones."""
    return C.hot_cell_clusters(core.surge_alerts(spark, tables_dir, params), params.grid_decimals)


def neighbourhood_pressure(spark: SparkSession, tables_dir: str,
                           params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per alert, supply and demand over the cell and its eight neighbours."""
    counts = core.supply_demand(spark, tables_dir, params).checkpoint()
    return C.neighbourhood_pressure(counts, A.alerts_from_counts(counts, params), params.grid_decimals)


# Variants of the count.

def dedup_redelivered_alerts(spark: SparkSession, tables_dir: str,
                             params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Surge alerts where each broker record counts once, in its first delivery's window."""
    return V.dedup_redelivered_alerts(tagged_union(spark, tables_dir, params, lineage=True), params)


def distinct_driver_supply(spark: SparkSession, tables_dir: str,
                           params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Surge alerts with supply as distinct drivers instead of pings."""
    tagged = tagged_union(spark, tables_dir, params, extras=("driver_id",))
    return V.distinct_driver_supply(tagged, params)


def event_time_supply_demand(spark: SparkSession, tables_dir: str,
                             params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Supply and demand per cell in windows of the payload's own timestamp."""
    tagged = tagged_union(spark, tables_dir, params, extras=("payload_ts",))
    return V.event_time_supply_demand(tagged, params)


# Data quality.

def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offset range, repeats and gaps."""
    return Q.offset_gap_report(all_records(spark, tables_dir, ("topic", "topic_partition", "record_offset")))


def malformed_rate_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and arrival window: records received and dropped as malformed."""
    return Q.malformed_rate_by_window(all_records(spark, tables_dir))


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and reason: malformed records and their share of the topic."""
    return Q.quarantine_reason_counts(all_records(spark, tables_dir))


def payload_key_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and top-level payload key: how many records carry it."""
    return Q.payload_key_census(all_records(spark, tables_dir, ("topic", "value")))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and arrival window: rows, repeats of earlier records, late repeats."""
    cols = ("topic", "topic_partition", "record_offset", "arrival_ts")
    return Q.redelivery_report(all_records(spark, tables_dir, cols))


def driver_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver: pings, distinct cells, first and last arrival."""
    return Q.driver_activity(T.driver_records(spark, tables_dir))


def arrival_time_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival window: events, and payload times before, after or missing."""
    return Q.arrival_time_policy(all_records(spark, tables_dir))


def payload_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: approximate percentiles of arrival minus payload time."""
    return Q.payload_lag_quantiles(all_records(spark, tables_dir))


# Sketches.

def approx_distinct_drivers(spark: SparkSession, tables_dir: str,
                            params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per cell-window: estimated distinct drivers, from a small sketch."""
    pings = D.tagged_events(T.driver_records(spark, tables_dir), D.DRIVER, params, extras=("driver_id",))
    return K.approx_distinct_drivers(pings, params)


def approx_active_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: estimated distinct cells with any valid event."""
    return K.approx_active_cells(tagged_union(spark, tables_dir))


def approx_demand_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: approximate percentiles of demand over active cell-windows."""
    return K.approx_demand_quantiles(core.supply_demand(spark, tables_dir))


def approx_hot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells carrying the largest shares of demand, as heavy hitters in one pass."""
    requests = D.tagged_events(T.request_records(spark, tables_dir), D.REQUEST)
    return K.approx_hot_cells(requests)


# Learning.

def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-window demand predicted for each active cell-window from its history."""
    return L.demand_forecast(core.supply_demand(spark, tables_dir))


def surge_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each cell surges in the next window."""
    return L.surge_classifier(core.supply_demand(spark, tables_dir))


def request_hotspot_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """k hotspot centres of ride-request locations, by k-means."""
    requests = D.tagged_events(T.request_records(spark, tables_dir), D.REQUEST)
    return L.request_hotspot_clusters(requests, k)


def adaptive_cells(spark: SparkSession, tables_dir: str, most_events: int = 500) -> DataFrame:
    """The map in cells sized by traffic, with the supply and demand of each."""
    return N.adaptive_cells(tagged_union(spark, tables_dir), most_events)


def demand_change_points(spark: SparkSession, tables_dir: str, cut_factor: float = 3.0) -> DataFrame:
    """When the demand of a cell shifted to a new lasting level, and the mean before and after."""
    return H.demand_change_points(core.supply_demand(spark, tables_dir), cut_factor)
