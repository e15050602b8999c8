"""Approximate answers with small, mergeable sketches.

* Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``): it
  keeps a short exact list of hashed coupons while a group is small and turns
  into a fixed array of 2^lg_k registers only as the group grows, so small
  groups (a few drivers per cell-window) are counted essentially exactly and
  large ones within about 1.04/sqrt(2^lg_k). Sketches merge across tasks.
* Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``.
* Heavy hitters use mergeable Misra-Gries summaries: each task keeps at most
  ``capacity`` counters, so memory is bounded whatever the number of cells,
  and every count is an underestimate by at most total / (capacity + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, SurgeParams
from ..functions.windows import hour_of, tumbling
from ..functions.grid import cell_name
from .aggregate import cell_group

# log2 of the HLL register count at full size: 16384 registers, about 0.8%
# relative standard error.
DISTINCT_LG_K = 14


def approx_distinct(col: F.Column, lg_k: int = DISTINCT_LG_K) -> F.Column:
    """Estimated number of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_drivers(pings: DataFrame, params: SurgeParams = DEFAULT_PARAMS,
                            lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct driver_id per (window, cell) of valid pings.

    ``pings`` are tagged driver events with ``valid`` and ``driver_id``; groups
    without any integer driver_id are left out.
    """
    driver = F.when(F.col("valid"), F.col("driver_id"))
    key, name = cell_group(pings, params)
    grouped = pings.groupBy(tumbling("arrival_ts", params.window_seconds).alias("_w"), key)
    est = grouped.agg(approx_distinct(driver, lg_k).alias("_n"), F.count(driver).alias("_k"))
    return est.where(F.col("_k") > 0).select(
        F.col("_w.start").alias("window_start"), name.alias("grid_id"),
        F.col("_n").cast("double").alias("approx_drivers"))


def approx_active_cells(events: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct cells with any valid event, per UTC hour of arrival.

    Cells enter the sketch as a 64-bit hash of their numeric key; among the
    cells of an hour a hash collision is vanishingly unlikely.
    """
    cell = F.when(F.col("valid"), F.xxhash64("cell") if "cell" in events.columns else F.col("grid_id"))
    est = events.groupBy(hour_of("arrival_ts").alias("hour")).agg(
        approx_distinct(cell, lg_k).alias("_n"), F.count_if(F.col("valid")).alias("_k"))
    return est.where(F.col("_k") > 0).select("hour", F.col("_n").cast("double").alias("approx_cells"))


def approx_demand_quantiles(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC hour, approximate p50, p90 and p99 of demand over cell-windows with demand."""
    active = counts.where(F.col("demand") > 0)
    q = F.percentile_approx("demand", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    out = active.groupBy(hour_of("window_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("groups"), q.alias("_q"))
    return out.select("hour", "groups", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def heavy_hitters(keys: DataFrame, capacity: int) -> DataFrame:
    """Candidate heavy keys with lower-bound counts, from per-task Misra-Gries summaries.

    ``keys`` has a column ``key`` (nulls ignored) and any number of label
    columns that depend only on the key; each summary keeps the labels of the
    first row seen per key. Summaries are merged by adding counters per key,
    which keeps the error of every estimate at most n / (capacity + 1) for n
    non-null keys. One extra row with a null key carries n itself, so callers
    get the total from the same single pass.
    """
    labels = [c for c in keys.columns if c != "key"]
    key_type = keys.schema["key"].dataType.simpleString()
    label_types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keys.schema.fields if f.name != "key")
    schema = f"key {key_type}, count long" + (f", {label_types}" if labels else "")

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # After each Arrow batch the counters are cut back to ``capacity`` by
        # subtracting the (capacity+1)-th largest count from all of them, so
        # memory stays bounded however many distinct keys the task sees.
        state = None
        total = 0
        for batch in batches:
            batch = batch[batch["key"].notna()]
            if batch.empty:
                continue
            total += len(batch)
            grouped = batch.groupby("key", sort=False)
            part = grouped.size().rename("count").to_frame()
            if labels:
                part = part.join(grouped[labels].first())
            if state is not None:
                both = pd.concat([state, part])
                agg = {"count": "sum", **{c: "first" for c in labels}}
                part = both.groupby(level=0, sort=False).agg(agg)
            if len(part) > capacity:
                cut = part["count"].nlargest(capacity + 1).iloc[-1]
                part = part.assign(count=part["count"] - cut)
                part = part[part["count"] > 0]
            state = part
        out = (state.reset_index() if state is not None
               else pd.DataFrame({"key": pd.Series([], dtype="object"), "count": pd.Series([], dtype="int64"),
                                  **{c: pd.Series([], dtype="object") for c in labels}}))
        out = out.astype({"count": "int64"})
        total_row = pd.DataFrame({"key": [None], "count": [total], **{c: [None] for c in labels}})
        yield pd.concat([out[["key", "count", *labels]], total_row], ignore_index=True)

    summaries = keys.mapInPandas(summarize, schema)
    return summaries.groupBy("key").agg(F.sum("count").alias("count"), *[F.first(c).alias(c) for c in labels])


# Parts of a cell key. They travel through pandas as text, which would turn NaN into null.
CELL_FIELDS = {"y": "double", "x": "double", "neg_y": "boolean", "neg_x": "boolean"}


def approx_hot_cells(requests: DataFrame, share: float = 0.01, capacity: int = 2000,
                     params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Cells carrying at least ``share`` of all demand, found in one bounded-memory pass.

    ``requests`` are tagged request events (``valid``, ``cell``). Cells are
    counted by a 64-bit hash of their numeric key, carrying the key itself so
    only reported cells are named. With capacity c every estimate lies at most
    D/(c+1) below the cell's true demand (D = all valid requests). A cell is
    reported when its estimate reaches 0.75 x share x D: every cell at
    ``share`` or above clears that as long as 1/(c+1) <= share/4, and no cell
    under half of ``share`` can reach it. The default capacity keeps each
    estimate within D/2001 of the truth. The merged summaries (at most c rows
    per task) are checkpointed, so the raw events are read once.
    """
    if capacity + 1 < 4 / share:
        raise ValueError("capacity too small for the requested share")
    valid = F.col("valid")
    keys = requests.select(F.when(valid, F.xxhash64("cell")).alias("key"),
                           *[F.col(f"cell.{c}").cast("string").alias(c) for c in CELL_FIELDS])
    merged = heavy_hitters(keys, capacity).checkpoint()
    total = merged.where(F.col("key").isNull()).select("count").scalar()
    hot = merged.where(F.col("key").isNotNull() & (F.col("count") >= F.lit(0.75 * share) * total))
    cell = F.struct(*[F.col(c).cast(kind).alias(c) for c, kind in CELL_FIELDS.items()])
    return hot.select(cell_name(cell, params.grid_decimals).alias("grid_id"),
                      F.col("count").cast("double").alias("approx_demand"))
