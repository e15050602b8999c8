"""Shared building blocks of the query plans: the stored tables as events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_PARAMS, SurgeParams
from ..operators import decode as D
from ..sources import tables as T


def both_records(spark: SparkSession, tables_dir: str, columns=T.RECORD_COLUMNS):
    """The two topic tables: driver records and request records."""
    return T.driver_records(spark, tables_dir, columns), T.request_records(spark, tables_dir, columns)


def unified_events(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS,
                   lineage: bool = False, extras=()) -> DataFrame:
    """Valid events of both topics, tagged by topic."""
    drivers, requests = both_records(spark, tables_dir)
    return D.union_events(
        D.driver_events(drivers, params, lineage=lineage, extras=extras),
        D.request_events(requests, params, lineage=lineage, extras=extras))


def tagged_union(spark: SparkSession, tables_dir: str, params: SurgeParams = DEFAULT_PARAMS,
                 lineage: bool = False, extras=()) -> DataFrame:
    """Every record of both topics as a tagged event with its ``valid`` flag.

    The input of choice for aggregations, which count valid rows without a
    separate filter (one payload parse per record).
    """
    drivers, requests = both_records(spark, tables_dir)
    return D.union_events(
        D.tagged_events(drivers, D.DRIVER, params, lineage=lineage, extras=extras),
        D.tagged_events(requests, D.REQUEST, params, lineage=lineage, extras=extras))


def all_records(spark: SparkSession, tables_dir: str, columns=T.RECORD_COLUMNS) -> DataFrame:
    """Records of both topic tables, valid or not."""
    drivers, requests = both_records(spark, tables_dir, columns)
    return drivers.unionByName(requests)
