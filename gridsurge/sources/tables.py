"""Stored topic records and archive files, as DataFrames.

The two topic tables hold one row per broker record: ``topic``,
``topic_partition``, ``record_offset``, ``msg_key``, ``value`` (payload bytes)
and ``arrival_ts`` (when the consumer received it). ``topic_archive`` holds the
lines of JSON-lines archive files: ``file_name``, ``line_no``, ``line``.

Readers select only the columns a query needs so Parquet scans read no more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..session import configure

DRIVER_PINGS = "driver_pings"
RIDE_REQUESTS = "ride_requests"
TOPIC_ARCHIVE = "topic_archive"

RECORD_COLUMNS = ("topic", "topic_partition", "record_offset", "value", "arrival_ts")
ID_COLUMNS = ("topic", "topic_partition", "record_offset", "arrival_ts")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """A stored table, with only ``columns`` read."""
    configure(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def driver_records(spark: SparkSession, tables_dir: str,
                   columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Records of topic driver-locations."""
    return read_table(spark, tables_dir, DRIVER_PINGS, columns)


def request_records(spark: SparkSession, tables_dir: str,
                    columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Records of topic ride-requests."""
    return read_table(spark, tables_dir, RIDE_REQUESTS, columns)


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the archived JSON-lines files."""
    return read_table(spark, tables_dir, TOPIC_ARCHIVE, ("file_name", "line_no", "line"))
