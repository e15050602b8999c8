"""Streaming sources: the two broker topics, landed record files, and a clock.

The live job reads each topic with Spark's Kafka source, in a consumer group of
its own, from the latest offsets unless a start time is given; a checkpoint
then carries the read positions across restarts. Records landed as Parquet
files with the same columns (for example by a broker-to-storage connector, or
by a replay of stored records) stream through the same transforms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import BrokerParams
from ..session import configure

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

CLOCK_SCHEMA = T.StructType([T.StructField("arrival_ts", T.TimestampType())])

# What a reader started before the first arrival delivers, in SQL over the
# stored topic tables: every record, unchanged.
DRIVER_SOURCE_SQL = "SELECT topic, topic_partition, record_offset, value, arrival_ts FROM driver_pings"
REQUEST_SOURCE_SQL = "SELECT topic, topic_partition, record_offset, value, arrival_ts FROM ride_requests"


def _epoch_millis(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1000)


def kafka_options(broker: BrokerParams, topic: str, group_id: str,
                  start_ts: dt.datetime | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic in consumer groups of its own.

    ``group_id`` begins the name of each query's group, so two queries never share
    one. A query fails if records it has not read yet have expired.

    Without ``start_ts`` a new query starts at the latest offsets, so records
    produced before it started are never read; with it, at the first offset
    whose broker timestamp is at or after ``start_ts``. A restarted query
    ignores both and resumes from its checkpoint.
    """
    options = {
        "kafka.bootstrap.servers": broker.bootstrap_servers,
        "subscribe": topic,
        "groupIdPrefix": group_id,
        "failOnDataLoss": "true",
    }
    if start_ts is None:
        options["startingOffsets"] = broker.starting_offsets
    else:
        options["startingTimestamp"] = str(_epoch_millis(start_ts))
    return options


def kafka_records(spark: SparkSession, broker: BrokerParams, topic: str, group_id: str,
                  start_ts: dt.datetime | None = None, clock: str = "processing") -> DataFrame:
    """A topic as a stream of records with the columns of the stored topic tables.

    ``clock`` picks ``arrival_ts``: ``processing`` stamps each record with the
    time its micro-batch runs (the job's processing time); ``broker`` uses the
    record's broker timestamp, which is repeatable across replays.
    """
    configure(spark)
    reader = spark.readStream.format("kafka")
    for key, value in kafka_options(broker, topic, group_id, start_ts).items():
        reader = reader.option(key, value)
    raw = reader.load()
    arrival = F.current_timestamp() if clock == "processing" else F.col("timestamp")
    return raw.select("topic", F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("record_offset"), "value", arrival.alias("arrival_ts"))


def driver_source(spark: SparkSession, broker: BrokerParams = BrokerParams(),
                  start_ts: dt.datetime | None = None, clock: str = "processing") -> DataFrame:
    """The driver-locations topic, in the driver consumer group."""
    return kafka_records(spark, broker, broker.driver_topic, broker.driver_group, start_ts, clock)


def request_source(spark: SparkSession, broker: BrokerParams = BrokerParams(),
                   start_ts: dt.datetime | None = None, clock: str = "processing") -> DataFrame:
    """The ride-requests topic, in its own consumer group."""
    return kafka_records(spark, broker, broker.request_topic, broker.request_group, start_ts, clock)


def landed_records(spark: SparkSession, path: str, start_ts: dt.datetime | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Records landed as Parquet files under ``path``, as a stream.

    With ``start_ts`` records that arrived before it are skipped, as a reader
    started at that moment would never have seen them.
    """
    configure(spark)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(path)
    if start_ts is not None:
        records = records.where(F.col("arrival_ts") >= F.lit(start_ts))
    return records


def live_clock(spark: SparkSession, rows_per_second: int = 1, lag_seconds: int = 0) -> DataFrame:
    """Heartbeat rows stamped with the processing time, less ``lag_seconds``.

    Unioned into the job, they advance the watermark while the topics are
    idle, so the last window still closes and its alerts are emitted. When
    records carry broker timestamps, a lag as large as the watermark delay
    keeps the heartbeat from overtaking records still in flight.
    """
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    stamp = F.current_timestamp() - F.make_dt_interval(secs=F.lit(lag_seconds))
    return rate.select(stamp.alias("arrival_ts"))


def landed_clock(spark: SparkSession, path: str) -> DataFrame:
    """Heartbeat rows landed as files, for replays on a recorded clock."""
    return spark.readStream.schema(CLOCK_SCHEMA).parquet(path)


def landed_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON-lines archive files under ``path`` as a stream of (file_name, line).

    New files are picked up as they appear, in any order.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(path)
    return lines.select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
