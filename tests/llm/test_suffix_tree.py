import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridsurge.llm.queries import language_model_scores
from gridsurge.llm.repeats import KeyFilter
from gridsurge.llm.suffix_tree import HashIndex, TreeParams, _common_runs, count_words, fit_tree, score_texts


def tokens(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0d]+", lowered), None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents(spark, data_root, scale):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/{scale}/documents.parquet").collect()}
    held_out = {d for d in texts if zlib.crc32(str(d).encode()) % 7 == 2}
    counts = Counter(t for d, text in texts.items() if d not in held_out for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    rows = language_model_scores(spark, f"{data_root}/{scale}").collect()
    assert len(rows) == len(texts)
    better = 0.0
    for r in rows:
        own = tokens(texts[r["doc_id"]])
        assert r["held_out"] == (r["doc_id"] in held_out) and r["train_tokens"] == total
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(t in counts for t in own))
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        better += (r["score"] - r["base_score"]) * r["held_out"]
    assert better > 0


def test_predictions_sum_to_one_and_use_context(spark):
    # Made-up language: after "a b" comes "c", after "x b" comes "d".
    rows = [(i, f"{'a b c' if i % 2 else 'x b d'} " * 20 + f"r{i}") for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    vocabulary = count_words(frame).checkpoint()
    tree = fit_tree(frame, vocabulary, TreeParams(least_count=2))
    for words, level in enumerate(tree.levels, 1):
        contexts = defaultdict(list)
        for r in level.where("spare is not null").collect():
            contexts[r["prefix"]].append(r)
        assert contexts or words > 2  # two words back tell everything
        for follows in contexts.values():  # words that never follow share what the shorter context leaves them
            others = 1 - sum(r["shorter"] for r in follows)
            assert sum(r["chance"] for r in follows) + follows[0]["spare"] * others == pytest.approx(1, abs=1e-9)
    probe = spark.createDataFrame([(1, "a b c"), (2, "a b d"), (3, None), (None, "new")], "doc_id long, text string")
    score = {r["doc_id"]: r for r in score_texts(probe, tree).collect()}
    assert score[1]["score"] > score[2]["score"] + 1 and score[3]["n_tokens"] == 1
    assert (score[None]["n_tokens"], score[None]["n_known"]) == (2, 1)


def test_scores_follow_the_definition(spark):
    # Made-up texts; every probability is worked out here from plain counts.
    texts = ["a b c a b d", "a b c", "x b d x b d e", "a b c e", "e e e a b", None] * 3
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = Counter(tuple(own[i:i + k]) for own in map(tokens, texts) for k in range(1, 6) for i in range(len(own) - k + 1))
    words = {r[0] for r in counts if len(r) == 1}
    total = sum(n for r, n in counts.items() if len(r) == 1) + len(words) + 1

    def gain(context):
        n = counts[context]
        follows = {w: counts[*context, w] for w in words if counts[*context, w] >= 3}
        return follows, sum(c / n * math.log(c / n / chance(context[1:], w)) for w, c in follows.items())

    def chance(context, word):
        if not context:
            return (counts[word,] + 1) / total
        shorter, n = chance(context[1:], word), counts[context]
        if n < 3:
            return shorter
        follows, more = gain(context)
        if more < 0.02:
            return shorter
        return follows.get(word, 0) / (n + 1) + (n - sum(follows.values()) + 1) / (n + 1) * shorter

    vocabulary = count_words(frame).checkpoint()
    for held in (1e-6, 0.05, 1.0):  # all, some or no runs held by the tasks
        for r in score_texts(frame, fit_tree(frame, vocabulary, TreeParams(held=held))).collect():
            own = tokens(texts[r["doc_id"]])
            want = sum(math.log10(chance(tuple(own[max(0, i - 4):i]), w)) for i, w in enumerate(own))
            assert r["score"] == pytest.approx(want, rel=1e-9)


def test_a_word_four_places_back_decides(spark):
    # Made-up directions that differ in their first and last word only.
    rows = [(i, f"{side} turn after the {goal}") for i, (side, goal) in enumerate([("left", "bridge"), ("right", "river")] * 50)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    tree = fit_tree(frame, count_words(frame).checkpoint())
    probe = spark.createDataFrame([(1, "left turn after the bridge"), (2, "left turn after the river")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in score_texts(probe, tree).collect()}
    assert score[1] > score[2] + 1


def test_a_sequence_keeps_its_place_in_a_larger_corpus(spark):
    # Made-up filler around a phrase; "turn" alone is mostly followed by "back".
    phrase = [("left turn ahead",)] * 6 + [("right turn back",)] * 200
    filler = [(" ".join(f"w{(i * k) % 997}" for k in range(1, 400)),) for i in range(1, 1500)]
    frame = spark.createDataFrame(phrase + filler, "text string")
    vocabulary = count_words(frame).checkpoint()
    probe = spark.createDataFrame([(1, "left turn ahead"), (2, "left turn back")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in score_texts(probe, fit_tree(frame, vocabulary)).collect()}
    assert score[1] > score[2]


def test_empty_training_set(spark):
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = frame.limit(0)
    vocabulary = count_words(none)
    row = score_texts(frame, fit_tree(none, vocabulary)).first()
    assert row["score"] == row["base_score"] == 0 and row["n_known"] == 0
    assert score_texts(none, fit_tree(none, vocabulary)).count() == 0


def test_hash_index():
    keys = np.random.default_rng(1).permutation(np.arange(5000, dtype=np.uint64))
    index = HashIndex(keys)
    assert (index.find(keys) == np.arange(5000)).all()
    assert (index.find(keys + np.uint64(5000)) == -1).all()


def test_rare_runs_are_not_moved(spark):
    # Made-up texts of common words in no common order.
    rng = np.random.default_rng(4)
    texts = spark.createDataFrame([(" ".join(f"w{n}" for n in rng.integers(0, 300, 200)),) for _ in range(300)], "text string")
    words = KeyFilter(count_words(texts).withColumnRenamed("token", "key"))
    assert _common_runs(texts, 3, words, 3).count() < 6000  # of about 60,000
