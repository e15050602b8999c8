"""Drivers who fall silent while the cell they were last seen in is surging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, SurgeParams
from ..functions.windows import floor_to
from ..session import checkpoint_root

#: Surging windows of a cell are counted in slices of this many seconds, so a busy cell is not one task.
SLICE_SECONDS = 3600


def driver_silences(pings: DataFrame, last_window: Column, longer_than: int,
                    params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Runs of more than ``longer_than`` windows without a ping of a driver.

    A silence follows a ping and lasts until the driver's next one, or through
    ``last_window``. Columns: driver_id, last_arrival,
    grid_id (of the ping before it), last_seen and next_seen (the windows around it),
    silent_windows and resumed. A driver's pings become one row per window first.
    """
    width = params.window_seconds
    latest = F.max(F.struct("arrival_ts", "topic_partition", "record_offset", "grid_id"))
    seen = (pings.groupBy("driver_id", floor_to("arrival_ts", width).alias("last_seen")).agg(latest.alias("ping"))
            .withColumn("resumes", F.lead("last_seen").over(Window.partitionBy("driver_id").orderBy("last_seen"))))
    after_last = last_window + F.make_dt_interval(secs=F.lit(width))
    silent = (F.unix_seconds("next_seen") - F.unix_seconds("last_seen")) / width - 1
    return (seen.withColumn("next_seen", F.coalesce("resumes", after_last))
            .withColumn("silent_windows", silent.cast("long")).where(F.col("silent_windows") > longer_than)
            .select("driver_id", F.col("ping.arrival_ts").alias("last_arrival"), F.col("ping.grid_id").alias("grid_id"),
                    "last_seen", "next_seen", "silent_windows", F.col("resumes").isNotNull().alias("resumed")))


def driver_stall_report(pings: DataFrame, counts: DataFrame, alerts: DataFrame, longer_than: int = 6,
                        params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Silences of more than ``longer_than`` windows during which the driver's last cell surged.

    ``counts`` tells how far the records go; ``alerts`` are the surging cell-windows. The alerts
    inside a silence are those up to its end less those up to its start. Both numbers come from
    running counts per cell, so silences and alerts are never paired up.
    """
    checkpoint_root(pings.sparkSession)
    silences = driver_silences(pings, counts.agg(F.max("window_start")).scalar(), longer_than, params).checkpoint()
    surging = alerts.select("grid_id", F.col("window_start").alias("at"), F.lit(1).alias("alert"))
    starts = silences.select("grid_id", F.col("last_seen").alias("at"), F.lit(-1).alias("side"), "driver_id", "last_arrival")
    ends = silences.select("grid_id", (F.col("next_seen") - F.expr("interval 1 microsecond")).alias("at"),
                           F.lit(1).alias("side"), "driver_id", "last_arrival")
    marks = (starts.unionByName(ends).unionByName(surging, allowMissingColumns=True)
             .withColumn("slice", floor_to("at", SLICE_SECONDS)).checkpoint())

    within = Window.partitionBy("grid_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("grid_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = marks.groupBy("grid_id", "slice").agg(F.count("alert").alias("alerts")).select(
        "grid_id", "slice", F.coalesce(F.sum("alerts").over(earlier), F.lit(0)).alias("before"))
    counted = (marks.withColumn("so_far", F.count("alert").over(within)).where("side is not null")
               .join(slices, ["grid_id", "slice"]))
    totals = counted.groupBy("driver_id", "last_arrival").agg(
        F.sum(F.col("side") * (F.col("so_far") + F.col("before"))).alias("surging_windows"))
    return silences.join(totals.where("surging_windows > 0"), ["driver_id", "last_arrival"]).select(
        "driver_id", "last_arrival", "grid_id", "silent_windows", "surging_windows", "resumed")
