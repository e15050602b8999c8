import random
import zlib
from collections import defaultdict

import pytest

from gridsurge.llm.queries import balanced_shards
from gridsurge.llm.sharding import byte_shards


def check(rows, texts, shards, whole_runs=True):
    held = defaultdict(list)
    where = defaultdict(set)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert r["size"] == len(text) + 1 and r["text_crc32"] == zlib.crc32(text)
        held[r["shard"]].append(r)
        where[text].add(r["shard"])
    largest, target = max(r["size"] for r in rows), sum(r["size"] for r in rows) / shards
    for shard, own in held.items():
        assert 0 <= shard < shards
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - target) <= largest
    return where


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = balanced_shards(spark, folder).collect()
    assert len(rows) == len(texts)
    where = check(rows, texts, 16)
    assert all(len(shards) == 1 for shards in where.values())


def test_copies_of_one_text_may_be_cut(spark):
    rng = random.Random(1)
    texts = {i: "same text" if i % 3 else "x" * rng.randrange(30) for i in range(3000)} | {5: None, 7: ""}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = byte_shards(frame, 8).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    where = check(rows, texts, 8)
    assert len(where[b"same text"]) > 4


def test_repeated_and_missing_rows(spark):
    frame = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (None, None, 2)], "doc_id long, text string, size int")
    rows = byte_shards(frame, 2).collect()
    assert sorted(r["size"] for r in rows) == [1, 2, 2]
    assert len({(r["shard"], r["slot"]) for r in rows}) == 3
    assert byte_shards(frame.limit(0), 4).count() == 0
