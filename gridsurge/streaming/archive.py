"""Surge alerts from archive files that arrive one by one, in any order.

A file may arrive hours after files with later records, so no watermark is used.
Every micro-batch appends its readable records to a staged table, then recomputes the
hours it touched from all records staged so far and replaces them in the alerts table. A
repeated micro-batch overwrites its own records and hours, so retries are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_PARAMS, SurgeParams
from ..functions.windows import floor_to, hour_of
from ..operators import tables as W
from ..plans.archive import alerts_from_envelopes
from ..sources.archive import readable_envelopes

STAGED = ("topic string, topic_partition int, record_offset long, arrival_ts timestamp, payload string, "
          "batch long, hour timestamp")


def start_archive_alerts(lines: DataFrame, staged: str, table: str, checkpoint: str,
                         params: SurgeParams = DEFAULT_PARAMS) -> StreamingQuery:
    """Process all files that have arrived (a stream of ``file_name``, ``line``), then stop.

    Start it again for files that arrive later; it resumes from ``checkpoint``.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        window_hour = hour_of(floor_to("arrival_ts", params.window_seconds))
        (readable_envelopes(batch).select("topic", "topic_partition", "record_offset", "arrival_ts", "payload")
         .withColumn("hour", window_hour).write.mode("overwrite").partitionBy("hour")
         .parquet(f"{staged}/batch={batch_id}"))
        records = spark.read.schema(STAGED).parquet(staged)
        hours = records.where(F.col("batch") == batch_id).select("hour").distinct().checkpoint()
        touched = records.join(F.broadcast(hours), "hour", "left_semi")  # else one task gets all records of an hour
        W.backfill_alerts(spark, alerts_from_envelopes(touched, params), table, hours)

    return (lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
