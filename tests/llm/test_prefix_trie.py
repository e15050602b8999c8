import hashlib
import random
from collections import defaultdict

from gridsurge.llm.prefix_trie import trie_digests

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ("depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def brute_force(talks):
    """{(conv_id, depth): the other columns}, from a walk through every beginning."""
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = own + sum(saved[c] for c in children[path])
    return {(min(convs), len(path)): (
        min(members[path[:-1]]) if path else None, len(convs), len(children[path]), leaves[path], saved[path],
        hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(path)).encode()).hexdigest())
        for path, convs in members.items()}


def result(frame):
    rows = frame.collect()
    found = {(r.conv_id, r.depth): tuple(r[c] for c in COLUMNS[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def frames(spark, talks):
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in talks], "conv_id long")


def test_nodes_equal_brute_force(spark):
    """Conversations that share beginnings of up to forty turns, and some without turns."""
    rng = random.Random(4)
    talks = {}
    for conv in rng.sample(range(-50_000, 50_000), 150):
        base = talks[rng.choice(list(talks))] if talks and rng.random() < 0.8 else []
        fresh = [("ua"[i % 2], "x" * rng.randrange(4)) for i in range(rng.choice([0, 1, 1, 3, 9, 20]))]
        talks[conv] = base[:rng.randrange(len(base) + 1)] + fresh
    assert max(map(len, talks.values())) > 24 and min(map(len, talks.values())) == 0
    assert result(trie_digests(*frames(spark, talks))) == brute_force(talks)


def test_odd_rows(spark):
    turns = spark.createDataFrame([
        (3, 1, "u", "b"), (3, None, None, "a"), (3, 1, "u", "b"), (5, 0, "", "a"), (5, 9, "u", None), (None, 1, "u", "b")], SCHEMA)
    ids = spark.createDataFrame([(3,), (5,), (5,), (8,), (None,)], "conv_id long")
    talks = {3: [("", "a"), ("u", "b"), ("u", "b")], 5: [("", "a"), ("u", "")], 8: []}
    assert result(trie_digests(turns.selectExpr("*", "1 as node", "2 as block"), ids)) == brute_force(talks)
    assert result(trie_digests(turns.limit(0), ids.limit(0))) == {}
    assert result(trie_digests(turns.limit(0), ids)) == brute_force({3: [], 5: [], 8: []})
