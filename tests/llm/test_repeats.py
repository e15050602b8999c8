from collections import Counter

import numpy as np
import pytest

from gridsurge.llm.jaccard_join import SLOT_BITS, SimilarityParams, _indexed
from gridsurge.llm.repeats import repeated_keys
from gridsurge.llm.words import mix


@pytest.mark.parametrize("least", [1, 2, 3, 5])
def test_repeated_keys_are_never_missed_and_few_others_pass(spark, least):
    numbers = np.random.default_rng(least).zipf(1.3, 40_000) % 30_000
    frame = spark.createDataFrame([(int(n),) for n in numbers], "number long").repartition(7)
    found = repeated_keys(frame, lambda batch: iter([mix(batch.column(0).to_numpy().astype(np.uint64))]), least)
    counts = Counter(numbers.tolist())
    often = found.may_hold(mix(np.array([n for n in counts if counts[n] >= least], np.uint64)))
    assert often.all()
    rare = found.may_hold(mix(np.arange(40_000, 80_000, dtype=np.uint64)))
    assert rare.mean() < 0.15


def test_no_rows_repeat_nothing(spark):
    none = spark.createDataFrame([], "number long")
    found = repeated_keys(none, lambda batch: iter([batch.column(0).to_numpy().view(np.uint64)]), 2)
    assert not found.may_hold(mix(np.arange(100, dtype=np.uint64))).any()


def unrelated(spark):
    """Made-up texts of common words in no common order, and one text that comes twice with one word changed."""
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 300, 200)) for _ in range(300)]
    return spark.createDataFrame([(t,) for t in [*texts, texts[0] + " more"]], "text string").repartition(5)


def test_index_keys_of_one_text_are_not_moved(spark):
    costs = spark.sparkContext.broadcast(np.zeros(1 << SLOT_BITS, np.int64))
    rows = _indexed(unrelated(spark), costs, SimilarityParams()).collect()
    keys = Counter(r["key"] for r in rows)
    assert max(keys.values()) == 2  # the two similar texts meet
    assert len(rows) < 3000  # of about 27,000
