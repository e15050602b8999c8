"""Writing alerts and events to tables.

Alert tables are Parquet folders partitioned by UTC hour. Rewrites use dynamic
partition overwrite, so a run replaces exactly the hours it writes and leaves
every other hour untouched. An hour that a run covers but in which nothing alerts any
more is overwritten with an empty file, so the stored rows are exactly the alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import hour_of

PARTITION = "hour"


def with_hour(alerts: DataFrame) -> DataFrame:
    """Alerts with their UTC hour in front, the partition column."""
    return alerts.select(hour_of("window_start").alias(PARTITION), *alerts.columns)


def overwrite_hours(df: DataFrame, path: str) -> None:
    """Replace the hour partitions present in ``df``; other hours stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_alert_table(spark: SparkSession, path: str) -> DataFrame:
    """The hour-partitioned alerts table at ``path``.

    The partition value comes back from the folder name; it is cast to a
    timestamp rather than left to type inference.
    """
    table = spark.read.option("basePath", path).parquet(path)
    return table.withColumn(PARTITION, F.col(PARTITION).cast("timestamp"))


def replace_hours(spark: SparkSession, alerts: DataFrame, path: str, hours: DataFrame) -> None:
    """Make ``alerts`` (with their hour) all that the table holds for the covered ``hours``.

    The alerts are checkpointed first, because they may come from the files to be overwritten.
    Only hours that lose their last alert are written one by one. A new table without alerts gets one
    empty hour, so that it can be read.
    """
    alerts = alerts.checkpoint()
    if table_exists(spark, path):
        stored = read_alert_table(spark, path).select(PARTITION).distinct().join(hours, PARTITION, "left_semi")
    else:
        stored = hours.limit(1)
    folder = F.date_format(PARTITION, "yyyy-MM-dd HH'%3A'mm'%3A'ss").alias("folder")
    emptied = stored.join(alerts.select(PARTITION), PARTITION, "left_anti").select(folder).collect()
    overwrite_hours(alerts, path)
    for hour in emptied:
        alerts.drop(PARTITION).limit(0).write.mode("overwrite").parquet(f"{path}/{PARTITION}={hour.folder}")


def backfill_alerts(spark: SparkSession, alerts: DataFrame, path: str, hours: DataFrame) -> DataFrame:
    """Write recomputed alerts, replacing the covered ``hours``; returns the table."""
    replace_hours(spark, with_hour(alerts), path, hours)
    return read_alert_table(spark, path)


def merge_alerts(spark: SparkSession, alerts: DataFrame, path: str,
                 covered_from: dt.datetime, covered_to: dt.datetime) -> DataFrame:
    """Merge one run's alerts into the table keyed by (window_start, grid_id).

    The run recomputed every window starting in [covered_from, covered_to):
    its rows replace the table's rows of those windows (inserting new keys,
    updating existing ones, deleting keys that no longer alert). Rows of other
    windows are kept. Only the hours of covered windows are rewritten.
    """
    new = with_hour(alerts).withColumn("updated_at", F.current_timestamp())
    lo, hi = F.lit(covered_from), F.lit(covered_to)
    last = hi - F.expr("interval 1 microsecond")
    hours = spark.range(1).select(F.explode(F.sequence(hour_of(lo), hour_of(last), F.expr("interval 1 hour"))).alias(PARTITION))
    if table_exists(spark, path):
        outside = (F.col("window_start") < lo) | (F.col("window_start") >= hi)
        old = read_alert_table(spark, path).select(*new.columns)
        new = old.where(F.col(PARTITION).between(hour_of(lo), last) & outside).unionByName(new)
    replace_hours(spark, new, path, hours)
    return read_alert_table(spark, path)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing it."""
    df.write.mode("overwrite").parquet(path)
