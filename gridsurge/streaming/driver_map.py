"""A table of every driver's latest known position, updated as pings arrive.

The stream keeps one small row per broker record in its state, so a record that is
delivered again is recognised however late it comes, and only its first delivery
counts. Each micro-batch merges the drivers it heard from into the table and writes
it as a new version. Readers take the newest complete version, so they never see half
an update, and a repeated micro-batch gives the same version again. The table has one row
per driver: its size depends on the fleet, not on the number of pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_PARAMS, SurgeParams
from ..operators.dispatch import driver_pings

MAP_COLUMNS = ("driver_id", "lat", "lon", "grid_id", "status", "arrival_ts")
MAP_SCHEMA = ("driver_id long, lat double, lon double, grid_id string, status string, arrival_ts timestamp, "
              "topic_partition int, record_offset long")
#: Versions that stay for readers which have just opened them.
KEPT_VERSIONS = 3


def latest_pings(pings: DataFrame) -> DataFrame:
    """The last ping of each driver by arrival, then partition, then offset."""
    fields = [c for c in pings.columns if c != "driver_id"]
    order = F.struct("arrival_ts", "topic_partition", "record_offset")
    return pings.groupBy("driver_id").agg(F.max_by(F.struct(*fields), order).alias("last")).select("driver_id", "last.*")


def _files(spark: SparkSession, path: str):
    """The file system of ``path``, and ``path`` in its terms."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _version(path: str, number: int) -> str:
    return f"{path}/version={number}"


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the newest complete version, older than ``before`` if given."""
    files, folder = _files(spark, path)
    found = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    numbers = sorted((int(name.split("=")[1]) for name in found if name.startswith("version=")), reverse=True)
    return next((n for n in numbers if (before is None or n < before)
                 and files.exists(_files(spark, f"{_version(path, n)}/_SUCCESS")[1])), None)


def _read_version(spark: SparkSession, path: str, number: int | None) -> DataFrame:
    if number is None:
        return spark.createDataFrame([], MAP_SCHEMA)
    return spark.read.schema(MAP_SCHEMA).parquet(_version(path, number))


def read_driver_map(spark: SparkSession, path: str) -> DataFrame:
    """The map as of the last finished micro-batch; empty before the first."""
    return _read_version(spark, path, newest_version(spark, path)).select(*MAP_COLUMNS)


def start_driver_map(records: DataFrame, path: str, checkpoint: str, params: SurgeParams = DEFAULT_PARAMS,
                     until_done: bool = False) -> StreamingQuery:
    """Keep the map at ``path`` up to date with a stream of driver records in arrival order.

    With ``until_done`` the query processes what is there and stops; started again, it resumes
    from ``checkpoint``. Versions that this query wrote are removed once newer ones replace them.
    """
    written: list[int] = []

    def merge(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        known = _read_version(spark, path, newest_version(spark, path, before=number))
        latest_pings(batch.select(*known.columns).unionByName(known)).write.mode("overwrite").parquet(_version(path, number))
        written.append(number)
        while len(written) > KEPT_VERSIONS:
            files, folder = _files(spark, _version(path, written.pop(0)))
            files.delete(folder, True)

    writer = (driver_pings(records, params).writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if until_done else writer).start()
