"""Batch queries over the archived JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, DRIVER_TOPIC, REQUEST_TOPIC, SurgeParams
from ..operators import aggregate as A
from ..operators import decode as D
from ..operators.archiving import archive_records, read_archive
from ..session import new_work_dir
from ..sources import archive as AR
from ..sources import tables as T
from .common import all_records


def archive_json_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable envelopes of the archive lines, as typed records."""
    return AR.archive_json_read(T.archive_lines(spark, tables_dir))


def archive_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines that are not readable envelopes."""
    return AR.rejected_lines(T.archive_lines(spark, tables_dir))


def alerts_from_envelopes(envelopes: DataFrame, params: SurgeParams = DEFAULT_PARAMS,
                          driver_topic: str = DRIVER_TOPIC, request_topic: str = REQUEST_TOPIC) -> DataFrame:
    """Surge alerts from archived envelopes; each record counts once, other topics are ignored."""
    records = AR.archived_records(envelopes)
    tagged = D.tagged_events(records, D.topic_tag(driver_topic, request_topic), params, text_column="payload")
    return A.surge_alerts(tagged, params)


def surge_alerts_from_archive(spark: SparkSession, tables_dir: str,
                              params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Surge alerts of the archived hour, on each record's archived arrival time."""
    return alerts_from_envelopes(archive_json_read(spark, tables_dir), params)


def archive_topics(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Archive all records of both topics as JSON-lines files; returns the archive as read back.

    ``path`` names an archive to add to; without one, a new archive is written.
    """
    path = path or f"{new_work_dir(spark, 'topic-archive')}/archive"
    archive_records(all_records(spark, tables_dir), path)
    return read_archive(spark, path).select(
        F.col("folder_hour").alias("hour"), "topic", "topic_partition", "record_offset", "arrival_ts", "payload")
