import random

import pytest
from pyspark.sql import functions as F

from gridsurge.operators import components
from gridsurge.operators.components import connected_components


def _reachable(edges):
    """Smallest node reachable from each node, by following edges."""
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(near[node])
    return found


@pytest.mark.parametrize("hub", [0, 2500, 9999])
@pytest.mark.parametrize("per_task", [50, 100_000])  # with and without treating nodes as hubs
def test_graph_with_a_hub(spark, monkeypatch, hub, per_task):
    monkeypatch.setattr(components, "EDGES_PER_TASK", per_task)
    rng = random.Random(5)
    edges = [(hub, n) for n in range(0, 5000, 5)] + [(n, n + 1) for n in range(6000, 6040)]
    edges += [(rng.randrange(5000), rng.randrange(5000)) for _ in range(600)] + [(None, 3), (4, 4), (hub, 10)]
    rng.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == _reachable(edges)


def test_edges_of_a_hub_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 500)
    edges = spark.range(1, 8001).select(F.col("id").alias("high"), F.lit(0).cast("long").alias("low"))
    links, hubs = components._kept(edges.repartition(16))
    assert [r.node for r in hubs.collect()] == [0]
    around = links.select(F.col("low").alias("node"), F.col("high").alias("near"))
    joined = components._with_least(around, around.groupBy("node").agg(F.min("near").alias("least_near")), hubs)
    per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 8000 and max(per_task) < 2000
