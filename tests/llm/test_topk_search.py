import math

import numpy as np
from pyspark.sql import functions as F

from gridsurge.llm.queries import nearest_embeddings
from gridsurge.llm.topk_search import SearchParams, nearest_vectors


def brute_force(rows, asks, best=5):
    out = set()
    for q, a in rows:
        if asks(q):
            scored = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in rows if v != q and len(a) == len(b))
            out |= {(q, n + 1, v, -s) for n, (s, v) in enumerate(scored[:best])}
    return out


def test_stored_vectors_equal_brute_force(spark, data_root):
    for scale in ("sf0.01", "odd"):
        rows = []
        for r in spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").collect():
            if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"]):
                rows.append((r["vec_id"], [math.floor(256 * x) for x in r["embedding"]]))
        got = {tuple(r) for r in nearest_embeddings(spark, f"{data_root}/{scale}").collect()}
        assert got == brute_force(rows, lambda q: q % 50 == 0)


def test_ties_blocks_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-2, 3, 20).tolist()) for i in range(300)] + [(900, [1] * 7), (901, [2] * 7), (902, [10 ** 8] * 7)]
    frame = spark.createDataFrame(rows + [(903, None), (None, [1] * 7)], "vec_id long, vector array<long>")
    params = SearchParams(best=4, step=6, query_block=20, candidate_block=50)
    got = [tuple(r) for r in nearest_vectors(frame, F.col("vec_id") % 3 == 0, params).collect()]
    want = brute_force(rows, lambda q: q % 3 == 0, 4)
    assert len(got) == len(want) and set(got) == want
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
