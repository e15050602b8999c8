import random

import numpy as np

from gridsurge.llm.minhash_dedup import MinHashParams, band_keys, minima, near_duplicates
from gridsurge.llm.queries import minhash_duplicates

from .test_jaccard_join import brute_force, edited_copies, result


def test_stored_documents_equal_brute_force(spark, sf001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = minhash_duplicates(spark, sf001)
    assert result(got) == brute_force(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.collect())


def test_edited_copies_of_all_sizes(spark):
    rows = edited_copies()
    rng = random.Random(8)
    base = [f"b{i}" for i in range(50)]
    for doc in range(10_000, 10_300):  # one large family
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(50)] = f"e{rng.randrange(10 ** 6)}"
        rows.append((doc, " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(near_duplicates(frame)) == brute_force(rows, 4)


def test_minima_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(3)
    params = MinHashParams()
    shared = 0
    for _ in range(40):
        pool = rng.integers(0, 1 << 64, 1100, dtype=np.uint64)
        found = minima(np.concatenate([pool[:1000], pool[100:]]), np.array([0, 1000]), params)
        assert abs((found[0] == found[1]).mean() - 900 / 1100) < 0.13
        keys = band_keys(found, params)
        shared += (keys[0] == keys[1]).any()
        assert len(set(keys[0].tolist())) == params.bands
    assert shared == 40


def test_odd_rows(spark):
    text = "One two three four five six seven"
    rows = [(4, text, "k"), (2, text.upper(), "k"), (9, None, None), (8, " \n", "k"), (7, "short", "k"), (6, "Short", "k"),
            (5, "short text", "k"), (3, "a b c d e", None), (3, "a b c d e", None), (None, text, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, keys string")
    got = sorted((tuple(r) for r in near_duplicates(frame).collect()), key=lambda r: (r[0] or 0, r))
    assert got == [(None, 4, 2, None), (2, 4, 2, True), (3, 2, 3, True), (3, 2, 3, True), (4, 4, 2, False), (5, 1, 5, True),
                   (6, 1, 6, True), (7, 1, 6, False), (8, 0, 8, True), (9, 0, 9, True)]
    assert near_duplicates(frame.limit(0)).count() == 0
