import hashlib
import random
import re

import pytest

from gridsurge.llm.decontaminate import OverlapParams, benchmark_overlaps, drop_contaminated
from gridsurge.llm.queries import contaminated_documents


def words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items):
    """(words, hit words, items met) per document, comparing every window as text."""
    windows = {}
    for item, text in items:
        found = words(text)
        n = min(13, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            windows.setdefault(tuple(found[i:i + n]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        found, hit, met = words(text), set(), set()
        for n in lengths:
            for i in range(len(found) - n + 1):
                held = windows.get(tuple(found[i:i + n]))
                if held:
                    hit.update(range(i, i + n))
                    met |= held
        out[doc] = (len(found), len(hit), tuple(sorted(met - {None})), bool(hit) and 20 * len(hit) >= len(found))
    return out


def rows(frame):
    return [tuple(r) for r in frame.collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents_equal_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    docs = rows(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    items = rows(spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text"))
    want = brute_force(docs, items)
    assert any(w[3] for w in want.values())
    got = {r["doc_id"]: r for r in contaminated_documents(spark, folder).collect()}
    assert len(got) == len(docs)
    for doc, (n_words, n_hit, met, bad) in want.items():
        digest = hashlib.sha256(",".join(sorted(map(str, met))).encode()).hexdigest()
        r = got[doc]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (
            n_words, n_hit, len(met), digest, bad)


@pytest.mark.parametrize("block_words", [2_000_000, 60])
def test_short_items_repeats_and_blocks(spark, block_words):
    # Made-up texts over a small vocabulary, so that windows of every length recur.
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("abcdé") for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 2, 4, 5, 8, 12, 13, 14, 30, 0])]
    items = items[2:] + [(7, items[8][1]), (None, text(15)), (50, None)]
    docs = [(i, text(rng.randrange(60))) for i in range(80)]
    docs += [(100 + i, f"{text(9)}, {t.upper()}!\n{text(700)}") for i, (_, t) in enumerate(items) if t]
    docs += [(200, None), (201, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = benchmark_overlaps(frame, spark.createDataFrame(items, "item_id long, text string"),
                               OverlapParams(block_words=block_words)).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], tuple(r["items"]), r["contaminated"]) for r in found}
    assert got == brute_force(docs, items)


def test_filter_keeps_columns_and_clean_rows(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"x {passage} y", 5), (2, "clean text", 6), (None, passage, 7), (3, None, 8)],
                                 "doc_id long, text string, items int")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["items"] for r in kept.collect()) == [6, 7, 8]
    assert drop_contaminated(docs, items.limit(0)).count() == 4
    assert benchmark_overlaps(docs.limit(0), items).count() == 0
