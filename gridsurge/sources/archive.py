"""Archived topic records in JSON-lines files.

Each good line is an envelope::

    {"topic": "ride-requests", "partition": 2, "offset": 17,
     "timestamp": 1741708845749, "value": "<payload text or null>"}

``timestamp`` is the broker arrival time in epoch milliseconds. Files may
start with a byte-order mark and end lines with a carriage return; archiver
retries write the same envelope twice; blank, junk and truncated lines occur.
Envelopes are read with a fixed set of typed fields, never by inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import payload as P
from ..operators.decode import keep_rows

# Epoch milliseconds of the years 1 to 9999, the range of a timestamp.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999

ENVELOPE_COLUMNS = ("file_name", "line_no", "topic", "topic_partition", "record_offset", "arrival_ts", "payload")


def clean_line(line: F.Column) -> F.Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(line.startswith("\ufeff"), F.substring(line, F.lit(2), F.length(line))).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def _kind(node: F.Column, key: str) -> F.Column:
    return F.schema_of_variant(P.json_field(node, key))


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Typed envelope fields for each line, with ``ok`` false for unreadable lines.

    Other columns of ``lines`` are kept. A line is readable when, after
    cleaning, it is a JSON object whose ``topic`` is a string, ``partition``
    and ``offset`` are integers (the partition within 32 bits), ``timestamp``
    is an integer that a timestamp can hold (years 1 to 9999) and ``value`` is a
    string or null; extra keys are ignored.
    """
    others = [c for c in lines.columns if c != "line"]
    parsed = lines.select(*others, P.parse_payload(clean_line(F.col("line"))).alias("_env"))
    env = F.col("_env")
    partition = F.when(_kind(env, "partition") == "BIGINT",
                       F.try_variant_get(env, '$["partition"]', "int"))
    millis = F.when(_kind(env, "timestamp") == "BIGINT", F.try_variant_get(env, '$["timestamp"]', "bigint"))
    ok = (env.isNotNull()
          & (_kind(env, "topic") == "STRING")
          & partition.isNotNull()
          & (_kind(env, "offset") == "BIGINT")
          & millis.between(FIRST_MILLIS, LAST_MILLIS)
          & _kind(env, "value").isin("STRING", "VOID"))
    return parsed.select(
        *others,
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, F.try_variant_get(env, '$["topic"]', "string")).alias("topic"),
        F.when(ok, partition).alias("topic_partition"),
        F.when(ok, F.try_variant_get(env, '$["offset"]', "bigint")).alias("record_offset"),
        F.when(ok, F.timestamp_millis(millis)).alias("arrival_ts"),
        F.when(ok, F.try_variant_get(env, '$["value"]', "string")).alias("payload"),
    )


def readable_envelopes(lines: DataFrame) -> DataFrame:
    """Envelope columns of the readable lines (other columns of ``lines`` kept)."""
    parsed = parse_envelopes(lines)
    return keep_rows(parsed, "ok", [c for c in parsed.columns if c != "ok"])


def archive_json_read(lines: DataFrame) -> DataFrame:
    """Readable envelopes as typed records; repeated lines are all kept."""
    return readable_envelopes(lines).select(*ENVELOPE_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not readable envelopes, by file name and line number."""
    return keep_rows(parse_envelopes(lines), ~F.col("ok"), ["file_name", "line_no"])


def archived_records(envelopes: DataFrame) -> DataFrame:
    """One row per archived record: retries of a (topic, partition, offset) count once.

    Retries repeat the same envelope, so any copy stands for the record.
    """
    return (envelopes.groupBy("topic", "topic_partition", "record_offset")
            .agg(F.min("arrival_ts").alias("arrival_ts"), F.min_by("payload", "arrival_ts").alias("payload")))
