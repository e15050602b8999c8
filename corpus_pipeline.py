"""Prepare a raw document corpus for language-model training.

Four stages, each over everything the one before it kept:

1. ``toxicity``: documents scored as toxic go.
2. ``near_duplicates``: of each group of similar documents, the one with the smallest id stays.
3. ``decontamination``: documents that hold benchmark passages go.
4. ``packing``: the rest is tokenized and placed in training sequences.

Every stage takes ``(spark, docs, tables_dir)``. The first three return documents with all
their columns; the last returns one row per piece of a document. Between stages the
documents are written as Parquet, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsurge.llm.decontaminate import drop_contaminated
from gridsurge.llm.jaccard_join import drop_near_duplicates
from gridsurge.llm.packing import pack_pieces, token_pieces
from gridsurge.llm.queries import default_tokenizer
from gridsurge.llm.toxicity import drop_toxic, fit_toxicity
from gridsurge.session import brief_shuffles, new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents below the rejection score of a model trained on the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return drop_toxic(docs, fit_toxicity(docs.select("doc_id", "text"), labels=labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents with less than 5% of their words in benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return pack_pieces(token_pieces(docs, default_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        kept = stage(spark, docs, tables_dir)
        with brief_shuffles(spark):
            kept.select("*").write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
