"""Exact nearest vectors by integer inner product, with branch and bound.

Vectors are held column by column. A task multiplies a block of queries with a block of
candidates a few dimensions at a time. What the remaining dimensions can still add is at
most the product of both vectors' remaining lengths, so after each step the candidates
of a query that can no longer reach its best ones are dropped and the others compacted.
Dimensions with the most mass come first, so bounds tighten early.

Queries and candidates are cut into blocks of bounded size, and every pair of blocks is a
unit of work of its own; the best of all units are merged per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SearchParams:
    """``best`` results per query; ``step`` dimensions at a time; rows per block."""

    best: int = 5
    step: int = 16
    query_block: int = 1024
    candidate_block: int = 2048


def quantized(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector has a null or non-finite one."""
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale)))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                  params: SearchParams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, row index and score of each query's best rows, ties to smaller ids.

    The rows that carry a query's own id do not count for it.
    """
    order = np.argsort(-(rows.astype(float) ** 2).sum(axis=0), kind="stable")
    exact = float if np.abs(rows).max(initial=0) * np.abs(queries).max(initial=0) * max(1, len(order)) < 2 ** 52 else object
    queries, columns = queries[:, order].astype(exact), np.ascontiguousarray(rows[:, order].T.astype(exact))
    steps = range(0, len(order), params.step)
    rest = lambda v: [np.sqrt((v[s:].astype(float) ** 2).sum(axis=0)) * (1 + 1e-12) for s in [*steps][1:]] + [np.zeros(v.shape[1])]
    query_rest, row_rest = rest(queries.T), rest(columns)
    first = queries[:, :params.step] @ columns[:params.step]

    out = []
    for q in range(len(queries)):
        alive = np.flatnonzero(row_ids != query_ids[q])
        score = first[q, alive]
        for k, start in enumerate(steps):
            if start:
                score = score + queries[q, start:start + params.step] @ columns[start:start + params.step, alive]
            if len(alive) > params.best:
                slack = query_rest[k][q] * row_rest[k][alive]
                least = np.partition((score - slack).astype(float), -params.best)[-params.best]
                keep = (score + slack).astype(float) >= least - 1e-6 * (1 + abs(least)) * (exact is object)
                alive, score = alive[keep], score[keep]
        top = np.lexsort((row_ids[alive], -score))[:params.best]
        out.append((np.full(len(top), q), alive[top], score[top].astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*out))


def nearest_vectors(vectors: DataFrame, is_query: Column, params: SearchParams = SearchParams()) -> DataFrame:
    """The best rows for every query row, among all rows but its own.

    ``vectors`` has ``vec_id`` and ``vector`` (array of integers). Rows with a null id or
    vector take no part, and vectors of different lengths are not compared. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; a query with fewer
    candidates has fewer rows. Repeated rows each count as a candidate.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"),
                          F.size("vector").alias("width"), is_query.alias("asks")).where(
        "vec_id is not null and vector is not null")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks = max(1, math.ceil(total / params.candidate_block))
    query_blocks = max(1, math.ceil(asking / params.query_block))

    def unit(queries: Column, candidates: Column) -> Column:
        return F.xxhash64("width", queries, candidates)

    spread = F.xxhash64("vec_id")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = (rows.where("asks").withColumn("own", F.pmod(spread, F.lit(query_blocks)).cast("int"))
             .withColumn("other", every(row_blocks)).select("vec_id", "vector", unit(F.col("own"), F.col("other")).alias("unit")))
    held = (rows.withColumn("own", F.pmod(spread, F.lit(row_blocks)).cast("int"))
            .withColumn("other", every(query_blocks)).select("vec_id", "vector", unit(F.col("other"), F.col("own")).alias("unit")))

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        own, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        q, r, score = best_of_block(np.stack(left["vector"]), own, np.stack(right["vector"]), ids, params)
        return pd.DataFrame({"query_id": own[q], "vec_id": ids[r], "score": score})

    found = asked.groupBy("unit").cogroup(held.groupBy("unit")).applyInPandas(
        solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= params.best)
            .select("query_id", "rank", "vec_id", "score"))
