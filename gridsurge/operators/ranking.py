"""Ranking with shared ranks (1 + the number of strictly greater values).

A global ORDER BY ... RANK() window runs in one task. ``top_rank`` instead
finds the k-th largest value with a distributed top-k (each task keeps k rows),
keeps only rows at or above it, and ranks those by counting the distinct
values above each one, a table of at most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_rank(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by descending ``value`` is at most k, ties all kept."""
    if k <= 0:
        raise ValueError("k must be positive")
    cutoff = df.select(value).where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k)
    threshold = cutoff.agg(F.min(value)).scalar()
    kept = df.where(F.col(value) >= threshold)
    # At most k distinct values survive, each with its multiplicity.
    counts = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = counts.select(
        value,
        (F.lit(1) + F.coalesce(F.sum("_n").over(
            Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .cast("int").alias(rank_col))
    return kept.join(F.broadcast(ranks), value, "inner")


def rank_within(df: DataFrame, partition: list[str], value: str, k: int,
                rank_col: str = "rank") -> DataFrame:
    """Per partition, rows whose rank by descending ``value`` is at most k.

    Spark turns the ``rank <= k`` filter into a per-task group limit before the
    shuffle, so each partition key ships at most k rows (plus ties).
    """
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)
