import random
import re

import numpy as np

from gridsurge.operators.components import connected_components
from gridsurge.llm import families
from gridsurge.llm.families import SimilarityParams
from gridsurge.llm.jaccard_join import SLOT_BITS, index_keys, similarity_components
from gridsurge.llm.queries import near_duplicate_components


def shingles(text, words=5):
    found = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1)))


def brute_force(rows, words=5):
    """Smallest doc_id reachable by pairwise links, from all pairs."""
    sets = [(d, shingles(t, words)) for d, t in rows]
    root = {d: d for d, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = {}
    for i, (_, s) in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, (d, s) in enumerate(sets):
        shared = {}
        for x in s:
            for j in holders[x]:
                if j < i:
                    shared[j] = shared.get(j, 0) + 1
        for j, n in shared.items():
            if 100 * n >= 80 * (len(s) + len(sets[j][1]) - n):
                a, b = sorted((find(d), find(sets[j][0])))
                root[b] = a
    return {d: (len(s), find(d)) for d, s in sets}


def result(frame):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in frame.collect()}


def test_stored_documents_equal_brute_force(spark, sf001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert result(near_duplicate_components(spark, sf001)) == brute_force(rows)


def edited_copies():
    """Made-up texts of all sizes: copies with a few changed words, near the threshold on both sides."""
    rng = random.Random(3)
    rows, doc = [], 0
    for size in (1, 3, 5, 8, 9, 11, 12, 13, 14, 20, 40, 90, 300):
        for _ in range(6):
            base = [f"w{rng.randrange(10 ** 6)}" for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 3, 5):
                words = list(base)
                for _ in range(min(edits, size - 1)):
                    at = rng.randrange(len(words))
                    words[at:at + 1] = rng.choice([[], ["new"], [words[at], f"x{rng.randrange(9)}"]])
                rows.append((doc := doc + 1, " ".join(words)))
    rng.shuffle(rows)
    return rows


def test_edited_copies_of_all_sizes(spark):
    rows = edited_copies()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(similarity_components(frame)) == brute_force(rows)


def test_large_family_is_cut_into_blocks(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for doc in range(400):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = f"e{rng.randrange(10 ** 6)}"
        rows.append((doc, " ".join(words)))
    assert result(similarity_components(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_small_blocks_lose_no_link(spark, monkeypatch):
    """Near copies, a chain of slow changes and outsiders, in blocks of a few sets."""
    monkeypatch.setattr(families, "BLOCK_SETS", 7)
    rng = random.Random(11)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for doc in range(120):
        words = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            words[rng.randrange(60)] = f"e{rng.randrange(10 ** 6)}"
        rows.append((doc, " ".join(words)))
    for doc in range(200, 260):
        base[(doc * 7) % 60] = f"c{doc}"
        rows.append((doc, " ".join(base)))
    assert result(similarity_components(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_large_family_of_many_sizes(spark):
    """Prefixes of one word sequence, up to four times as long as the shortest."""
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[:100 + i])) for i in range(0, 300, 2)]
    rows += [(1000 + i, " ".join(words[:100 + i] + [f"x{i}.{k}" for k in range(i // 3)])) for i in range(0, 300, 4)]
    assert result(similarity_components(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_odd_rows(spark):
    text = "One two three four five six seven"
    rows = [(4, text, 1), (2, text.upper(), 1), (9, None, 1), (8, " \n", 1), (7, "short", 1), (6, "Short", 1),
            (5, "short text", 1), (3, "a b c d e f g", None), (3, "a b c d e f g", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, set_id long")
    got = sorted(tuple(r) for r in similarity_components(frame).collect())
    assert got == [(2, 3, 2), (3, 3, 3), (3, 3, 3), (4, 3, 2), (5, 1, 5), (6, 1, 6), (7, 1, 6), (8, 0, 8), (9, 0, 9)]
    assert similarity_components(frame.limit(0)).count() == 0


def test_components_of_random_graphs(spark):
    rng = np.random.default_rng(2)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))]
    edges += [(i, i + 1) for i in range(1000, 1060)] + [(5000, i) for i in range(5001, 5200)] + [(7, 7), (None, 3)]
    root = {}
    for a, b in edges:
        if a is not None:
            root.setdefault(a, a), root.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a is not None and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    alone = {n for n in root if not any(n in e and e[0] != e[1] and None not in e for e in edges)}
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in got} == {n: c for n, c in root.items() if n not in alone}
    assert len(got) == len(root) - len(alone)


def test_long_texts_with_one_passage_in_common_are_no_candidates():
    rng = np.random.default_rng(3)
    passage = rng.integers(1, 1 << 63, 11, dtype=np.uint64)
    costs, seen, shared = np.zeros(1 << SLOT_BITS, np.int64), set(), 0
    for _ in range(150):
        keys = set(index_keys(np.append(passage, rng.integers(1, 1 << 63, 3000, dtype=np.uint64)), costs, SimilarityParams()).tolist())
        shared += len(keys & seen)
        seen |= keys
    assert shared <= 10
