"""The surge job as batch queries over stored topic records.

Each function takes a session and the folder holding the tables
(``driver_pings.parquet``, ``ride_requests.parquet``) and returns a DataFrame;
nothing is collected. ``surge_alerts`` is the whole job; the others expose one
step of it each, so every step can be inspected and tested on real records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COARSE_PARAMS, DEFAULT_PARAMS, SurgeParams
from ..functions import surge as S
from ..functions.payload import payload_text as _payload_text
from ..operators import aggregate as A
from ..operators import decode as D
from ..sources import tables as T
from .common import all_records, tagged_union, unified_events


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's value decoded as UTF-8 text, with the columns identifying it."""
    records = all_records(spark, tables_dir)
    return records.select(*T.ID_COLUMNS, _payload_text("value").alias("payload"))


def extract_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its validity flag and leniently coerced lat and lon."""
    return D.extract_coordinates(all_records(spark, tables_dir))


def drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the records that parse as a JSON object with both coordinate keys."""
    return D.drop_malformed(all_records(spark, tables_dir))


def malformed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the job drops, with its decoded payload and the reason."""
    return D.malformed_quarantine(all_records(spark, tables_dir))


def assign_grid(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Each valid record with its grid cell."""
    return D.assign_grid(all_records(spark, tables_dir), params)


def tumbling_window(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Each valid record with its epoch-aligned arrival window."""
    return D.tumbling_window(all_records(spark, tables_dir), params)


def driver_events(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Valid driver-locations records as events tagged DRIVER."""
    return D.driver_events(T.driver_records(spark, tables_dir), params)


def request_events(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Valid ride-requests records as events tagged REQUEST."""
    return D.request_events(T.request_records(spark, tables_dir), params)


def union_events(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Driver and request events as one table, duplicates kept."""
    return unified_events(spark, tables_dir, params)


def group_by_cell(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per cell over the whole input: events, supply and demand."""
    return A.group_by_cell(tagged_union(spark, tables_dir, params), params)


def supply_demand(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per cell and arrival window: driver pings as supply, ride requests as demand."""
    return A.supply_demand(tagged_union(spark, tables_dir, params), params)


def surge_filter(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """The cell-windows whose demand is positive and above threshold times supply."""
    return A.surge_filter(supply_demand(spark, tables_dir, params), params)


def surge_multiplier(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """The price multiplier of each surging cell-window."""
    priced = A.surge_multiplier(surge_filter(spark, tables_dir, params), params)
    return priced.select("window_start", "grid_id", "demand", "supply", "multiplier")


def surge_alerts(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Surge alerts per arrival window and cell, from both topics' stored records."""
    return A.surge_alerts(tagged_union(spark, tables_dir, params), params)


def alert_message(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """The one-line text of each surge alert."""
    return surge_alerts(spark, tables_dir, params).select("window_start", "grid_id", "message")


def surge_alerts_coarse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same job on 0.1-degree cells and one-minute windows."""
    return surge_alerts(spark, tables_dir, COARSE_PARAMS)
