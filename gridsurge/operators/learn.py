"""Learning on cell-window counts: demand forecasts, surge probabilities, hotspots.

Features are built with joins on (cell, window) and range windows per cell over
earlier windows only, so a prediction never sees its own or later windows.
A cell has at most one row per window, so per-cell windows are bounded by the
number of windows, not by event volume. The counts are checkpointed before
they are joined, so join filters stay on the small table. Models are Spark ML estimators that
train distributed and ship only coefficients or centres to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, SurgeParams
from ..functions import surge as S
from .decode import keep_rows

DEFAULT_CUTOFF = dt.datetime(2025, 3, 11, 17, 45, tzinfo=dt.timezone.utc)


def _cutoff_lit(cutoff: dt.datetime):
    return F.lit(cutoff.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").cast("timestamp")


def _history_features(counts: DataFrame, width: int, include_current: bool) -> DataFrame:
    """Per row, the cell's recent history: previous window and running means.

    With ``include_current`` the row's own window counts as history (for
    predicting the next window); otherwise only strictly earlier windows.
    """
    t = F.unix_seconds("window_start")
    by_cell = Window.partitionBy("grid_id").orderBy(t)
    hi = 0 if include_current else -1
    lo_short, lo_long = -6 * width, -60 * width
    if include_current:
        lo_short, lo_long = lo_short + width, lo_long + width

    def mean_over(col: str, lo: int, n: int):
        return F.coalesce(F.sum(col).over(by_cell.rangeBetween(lo, hi)), F.lit(0)).cast("double") / n

    def total_before(col: str):
        return F.coalesce(F.sum(col).over(by_cell.rangeBetween(Window.unboundedPreceding, hi)), F.lit(0))

    seen = F.coalesce(F.count(F.lit(1)).over(by_cell.rangeBetween(Window.unboundedPreceding, hi)), F.lit(0))
    lo_last, lo_three = (0, -2 * width) if include_current else (-width, -3 * width)
    return counts.select(
        "*",
        mean_over("demand", lo_last, 1).alias("demand_1"),
        mean_over("demand", lo_three, 3).alias("demand_3"),
        mean_over("demand", lo_short, 6).alias("demand_6"),
        mean_over("demand", lo_long, 60).alias("demand_60"),
        mean_over("supply", lo_short, 6).alias("supply_6"),
        total_before("demand").cast("double").alias("_dsum"),
        seen.cast("double").alias("_seen"),
    ).withColumn("demand_hist", F.when(F.col("_seen") > 0, F.col("_dsum") / F.col("_seen")).otherwise(0.0))


def demand_forecast(counts: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF,
                    params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Predicted demand of each active cell-window from the cell's earlier windows.

    A linear model with Huber loss (robust to the bursts of hot cells, close to
    absolute error for large residuals), trained on windows before ``cutoff``
    and applied to every active cell-window from ``cutoff`` on. Features, all
    from strictly earlier windows of the same cell: its mean demand over the
    active windows so far, and its mean demand over the last 1, 3, 6 and 60
    windows and mean supply over the last 6.
    """
    width = params.window_seconds
    cut = _cutoff_lit(cutoff)
    counts = counts.select("window_start", "grid_id", "demand", "supply").checkpoint()
    feats = _history_features(counts, width, False)
    cols = ["demand_hist", "demand_1", "demand_3", "demand_6", "demand_60", "supply_6"]
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", loss="huber", maxIter=200)
    train = feats.where(F.col("window_start") < cut).withColumn("label", F.col("demand").cast("double"))
    fitted = Pipeline(stages=[assembler, model]).fit(train)
    scored = fitted.transform(feats.where(F.col("window_start") >= cut))
    return scored.select("window_start", "grid_id",
                         F.greatest(F.lit(0.0), F.col("prediction")).alias("predicted_demand"))


def surge_classifier(counts: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF,
                     params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Probability that a cell surges in the next window, from its windows so far.

    The label of (window, cell) is whether the cell alerts in the following
    window, found with an equi-join on (cell, window + width). Logistic
    regression on the current window's counts and surge state and the cell's
    recent history, trained on windows before ``cutoff``.
    """
    width = params.window_seconds
    cut = _cutoff_lit(cutoff)
    # One row per cell-window, read by the label join and the features: kept
    # once, which also stops join filters from reaching below the aggregation.
    base = counts.select("window_start", "grid_id", "demand", "supply").checkpoint()
    surging = S.is_surge("demand", "supply", params)
    nxt = (base.where(surging)
           .select((F.col("window_start") - F.expr(f"INTERVAL {int(width)} SECONDS")).alias("window_start"),
                   "grid_id", F.lit(1.0).alias("label")))
    feats = _history_features(base, width, True)
    feats = feats.withColumn("surging", surging.cast("double")).withColumn(
        "log_ratio", F.log1p("demand") - F.log1p("supply"))
    feats = feats.join(nxt, ["window_start", "grid_id"], "left").fillna({"label": 0.0})
    cols = ["demand", "supply", "surging", "log_ratio", "demand_1", "demand_3", "demand_6", "demand_60",
            "supply_6", "demand_hist"]
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3,
                            standardization=True)
    for c in ["demand", "supply"]:
        feats = feats.withColumn(c, F.col(c).cast("double"))
    model = Pipeline(stages=[assembler, lr]).fit(feats.where(F.col("window_start") < cut))
    scored = model.transform(feats.where(F.col("window_start") >= cut))
    return scored.select("window_start", "grid_id",
                         vector_to_array("probability")[1].alias("probability"))


def request_hotspot_clusters(requests: DataFrame, k: int = 8, seed: int = 11, max_iter: int = 40) -> DataFrame:
    """k hotspot centres of ride-request locations, by k-means (k-means|| start).

    Uses valid requests with a real position: finite, within latitude and
    longitude ranges, and not the 0/0 lost fix. Output: one row per centre with
    its coordinates and the number of requests assigned to it.
    """
    has_place = (F.col("valid") & ~F.isnan("lat") & ~F.isnan("lon") & F.col("lat").between(-90.0, 90.0)
                 & F.col("lon").between(-180.0, 180.0) & ~((F.col("lat") == 0.0) & (F.col("lon") == 0.0)))
    located = keep_rows(requests, has_place, ["lat", "lon"])
    points = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(located)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster_id").fit(points)
    assigned = model.transform(points).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon"))
    return assigned.select(F.col("cluster_id").cast("int"), "center_lat", "center_lon", "requests")
