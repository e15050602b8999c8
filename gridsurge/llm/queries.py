"""Ready-made queries: each applies one operator to its whole table.

Every function takes ``(spark, tables_dir)``, where the folder holds one Parquet
table per name, and returns a DataFrame with one row per result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsurge.llm.decontaminate import benchmark_overlaps
from gridsurge.llm.html_extract import extract_main_text
from gridsurge.llm.jaccard_join import similarity_components
from gridsurge.llm.minhash_dedup import near_duplicates
from gridsurge.llm.packing import pack_pieces, token_pieces
from gridsurge.llm.sharding import byte_shards
from gridsurge.llm.suffix_tree import count_words, fit_tree, score_texts
from gridsurge.llm.topk_search import nearest_vectors, quantized
from gridsurge.llm.toxicity import fit_toxicity, is_toxic, with_toxicity
from gridsurge.llm.url_filter import UrlRule, judge_urls, page_links
from gridsurge.session import checkpoint_root, packed


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at 80% overlap of five-word shingles."""
    return similarity_components(_table(spark, tables_dir, "documents"))


def minhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at 80% overlap of four-word shingles, found by MinHash."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, with a digest of the items met."""
    found = benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return pack_pieces(token_pieces(_table(spark, tables_dir, "documents"), default_tokenizer()))


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold_of(doc_id: str, folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text, the same in every run."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two folds of three."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 3) == 1
    model = fit_toxicity(docs.where(~held_out), labels=_table(spark, tables_dir, "labels"))
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", is_toxic(F.col("score")).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    shards = byte_shards(_table(spark, tables_dir, "documents"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by exact search over all."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


URL_RULES = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"),
             UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block or allow the address of every web page, aliases included."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return judge_urls(pages, page_links(pages), URL_RULES)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six folds of seven."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 7) == 2
    checkpoint_root(spark)
    training = docs.where(~held_out)
    vocabulary = packed(count_words(training))
    tree = fit_tree(training, vocabulary)
    return score_texts(docs, tree).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
