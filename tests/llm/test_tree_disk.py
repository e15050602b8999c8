from gridsurge.llm.suffix_tree import count_words, fit_tree
from gridsurge.session import stored
from tests.test_session import shuffle_blocks


def test_growing_a_tree_leaves_few_shuffle_files(spark):
    # Made-up texts with runs of up to five words that repeat.
    frame = spark.createDataFrame([(f"a b c d e{i % 9} f g",) for i in range(300)], "text string")
    vocabulary, before = stored(count_words(frame)), shuffle_blocks(spark)
    fit_tree(frame, vocabulary)
    left = {b.split("_")[1] for b in shuffle_blocks(spark) - before}
    assert len(left) <= 3
