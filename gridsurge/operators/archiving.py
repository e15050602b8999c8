"""Writing topic records to JSON-lines archive files, in the form ``sources.archive`` reads.

Files lie in folders by topic, date and hour. A run adds only the records that the
archive does not hold yet, so it can be repeated at any time, also after it was
stopped halfway, and hours that the broker has partly deleted keep their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import payload_text
from ..sources.archive import parse_envelopes
from .tables import table_exists

RECORD_ID = ("topic", "topic_partition", "record_offset")
FOLDERS = ("topic", "date", "hour")
ARCHIVE_SCHEMA = "value string, topic string, date string, hour string"


def _folders(arrival: str) -> list:
    return [F.date_format(arrival, "yyyy-MM-dd").alias("date"), F.date_format(arrival, "HH").alias("hour")]


def envelope(partition: str, offset: str, arrival: str, payload: F.Column) -> F.Column:
    """One archive line. JSON escapes line breaks, so a record is always one line."""
    fields = F.struct("topic", F.col(partition).alias("partition"), F.col(offset).alias("offset"),
                      F.unix_millis(arrival).alias("timestamp"), payload.alias("value"))
    return F.to_json(fields, {"ignoreNullFields": "false"})


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's lines as typed records with their hour; ``ok`` is false for lines that can't be read."""
    lines = spark.read.schema(ARCHIVE_SCHEMA).text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"),
        F.to_timestamp(F.concat_ws(" ", "date", "hour"), "yyyy-MM-dd HH").alias("folder_hour"))
    return parse_envelopes(lines)


def archive_records(records: DataFrame, path: str) -> None:
    """Add to the archive at ``path`` every record that it lacks, as its earliest delivery.

    Archived records are looked up in the hours that ``records`` cover. A record delivered
    again in another hour and another run can get a second line; readers count it once.
    """
    spark = records.sparkSession
    missing = records.select(*RECORD_ID, "arrival_ts", "value")
    if table_exists(spark, path):
        hours = records.select("topic", *_folders("arrival_ts")).distinct()
        held = spark.read.schema(ARCHIVE_SCHEMA).text(path).join(F.broadcast(hours), list(FOLDERS), "left_semi")
        known = parse_envelopes(held.select(F.col("value").alias("line"))).select(*RECORD_ID)
        missing = missing.join(known, list(RECORD_ID), "left_anti")
    first = missing.groupBy(*RECORD_ID).agg(F.min("arrival_ts").alias("first_arrival"),
                                            F.min_by("value", "arrival_ts").alias("value"))
    lines = first.select(
        envelope("topic_partition", "record_offset", "first_arrival", payload_text("value")).alias("line"),
        "topic", *_folders("first_arrival"))
    lines.write.mode("append").partitionBy(*FOLDERS).text(path)
