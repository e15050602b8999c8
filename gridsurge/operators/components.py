"""Connected components of a graph given as a table of edges.

Alternates two steps until every component is a star around its smallest node: every node hands its larger
neighbours the smallest node it knows, then does the same for its smaller
neighbours. Both are grouped minima and equi-joins. Each round is checkpointed to the
shared checkpoint folder, and the next one reads it in as many tasks as its edges need.

A hub with very many edges would put them all into one task of a join. So hubs, of which there
can only be few, are looked up by every task instead, and their edges stay where they are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsurge.session import checkpoint_root, stored


#: Edges that one task reads; a small graph is not spread over hundreds of tasks and shuffle files.
EDGES_PER_TASK = 100_000


#: A node with more than this share of all edges is a hub, so there are at most twice its inverse.
HUB_SHARE = 0.001


def _kept(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The edges, checkpointed, and their hubs (``node``) if there are any."""
    links = links.transform(stored)
    count = links.count()
    links = links.coalesce(max(1, math.ceil(count / EDGES_PER_TASK)))
    if count <= EDGES_PER_TASK:
        return links, None
    ends = links.select(F.explode(F.array("high", "low")).alias("node"))
    hubs = ends.groupBy("node").count().where(F.col("count") > max(EDGES_PER_TASK, HUB_SHARE * count)).select("node").transform(stored)
    return links, None if hubs.isEmpty() else hubs


def _with_least(edges: DataFrame, least: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """``edges`` joined with the one row of ``least`` for their ``node``."""
    if hubs is None:
        return edges.join(least, "node")
    few = F.broadcast(hubs)
    return edges.join(few, "node", "left_anti").join(least, "node").unionByName(
        edges.join(F.broadcast(least.join(few, "node", "left_semi")), "node"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) per node that has an edge to another node.

    ``component`` is the smallest node reachable. Edges with a null end, loops
    and repeated edges are ignored. An empty table gives an empty result.
    """
    checkpoint_root(edges.sparkSession)
    links, hubs = _kept(edges.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
                        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") != F.col("low")))
                        .distinct())
    while not _only_stars(links):
        links, hubs = _kept(_small_star(_large_star(links, hubs), hubs))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour and no larger ones, or only larger ones."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.where("smaller > 1 or smaller = 1 and larger = 1").isEmpty()


def _large_star(links: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node next to it."""
    around = links.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    smallest = around.groupBy("node").agg(F.min("near").alias("least_near"))
    return _with_least(around.where("near > node"), smallest, hubs).select(
        F.col("near").alias("high"), F.least("node", "least_near").alias("low")).distinct()


def _small_star(links: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them.

    No node has more smaller neighbours here than before ``_large_star``, so its hubs do.
    """
    links = links.withColumnRenamed("high", "node")
    smallest = links.groupBy("node").agg(F.min("low").alias("root"))
    return (_with_least(links, smallest, hubs)
            .select(F.when(F.col("low") == F.col("root"), F.col("node")).otherwise(F.col("low")).alias("high"),
                    F.col("root").alias("low"))
            .unionByName(smallest.select(F.col("node").alias("high"), F.col("root").alias("low"))).distinct())
