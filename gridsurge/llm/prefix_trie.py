"""How much conversations have in common, as a trie of their shared beginnings.

Every distinct sequence of first turns is a node; the conversations that begin with it
are its members. Spark counts all nodes at once: a conversation's turns are laid out in
columns, eight to a row, and a ROLLUP over the columns groups the rows by every prefix.
Longer conversations continue in further rows, each keyed by the node where the row
before it ended, so their number of turns is not limited and takes no further passes.

Sums over subtrees need no walk through the trie either. Each node belongs to its smallest
member. A subtree's nodes then belong to the members of its top, so a second ROLLUP adds up
what the members own; only what the smallest member owns above the top is taken off.

Turns are identified by 64-bit hashes of their depth, role and text.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsurge.session import checkpoint_root

#: Turns laid out in one row.
WIDTH = 8
COLUMNS = tuple(f"turn_{i}" for i in range(WIDTH))
#: Members whose ids lie in a range of this size are listed together before they are digested.
ID_RANGE = 16_384


def lay_out(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Conversations in rows of eight turns, the input of ``trie_nodes`` and ``member_digests``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists all
    conv_ids, also those without turns. Turns go by ``turn``, nulls first, ties in a fixed
    order; repeated rows count as turns. Null roles and texts are empty; null conv_ids and
    other columns are ignored.

    A row holds its turns as (id, chars), ``prior`` (the node in which the row before ended),
    ``prior_chars`` (the text up to there), and the conversation's ``last_node`` and ``all_chars``.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "said")
    said = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    placed = (turns.where("conv_id is not null")
              .select("conv_id", "turn", said.alias("said"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"))
              .withColumn("nth", F.row_number().over(order) - 1))
    turn = F.struct(F.xxhash64("nth", "said").alias("id"), "chars")
    rows = (placed.withColumn("turn", turn).withColumn("column", F.col("nth") % WIDTH)
            .groupBy("conv_id", F.floor(F.col("nth") / WIDTH).alias("block"))
            .agg(*[F.max(F.when(F.col("column") == i, F.col("turn"))).alias(c) for i, c in enumerate(COLUMNS)],
                 F.bit_xor("turn.id").alias("ids"), F.sum("chars").alias("chars")))
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(
        placed.select("conv_id"), "conv_id", "left_anti").withColumn("block", F.lit(0).cast("long"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    return rows.unionByName(silent, allowMissingColumns=True).select(
        "conv_id", "block", *COLUMNS, F.coalesce(F.bit_xor("ids").over(before), F.lit(0)).alias("prior"),
        F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("prior_chars"),
        F.coalesce(F.sum("chars").over(whole), F.lit(0)).alias("all_chars"),
        F.coalesce(F.bit_xor("ids").over(whole), F.lit(0)).alias("last_node"))


def _per_prefix(rows: DataFrame, *sums: str) -> DataFrame:
    """Aggregates for every node at once: its hash, its parent's, its depth, texts before and in it."""
    columns = ", ".join(COLUMNS)
    grouped = rows.sparkSession.sql(f"""
        SELECT block, prior, {columns}, {WIDTH} - bit_count(grouping_id()) AS width,
               prior_chars, {', '.join(sums)}
        FROM {{rows}} GROUP BY block, prior, prior_chars, ROLLUP({columns})""", rows=rows)
    path = F.slice(F.array(*COLUMNS), F.lit(1), F.col("width"))
    last = F.try_element_at(path, F.lit(-1))

    def over(start: Column, field: str, add) -> Column:
        return F.aggregate(path, start, lambda total, turn: add(total, turn[field]))

    # A group whose last column is null holds conversations that ended earlier, and a later row's empty prefix is its prior node.
    real = F.when(F.col("width") == 0, F.col("block") == 0).otherwise(last.isNotNull())
    node = over(F.col("prior"), "id", lambda a, b: a.bitwiseXOR(b))
    return grouped.where(real).select(
        node.alias("node"), node.bitwiseXOR(last["id"]).alias("parent"), (F.col("block") * WIDTH + F.col("width")).alias("depth"),
        F.coalesce(last["chars"], F.lit(0)).alias("chars"),
        (over(F.col("prior_chars"), "chars", lambda a, b: a + b) - F.coalesce(last["chars"], F.lit(0))).alias("chars_before"),
        *[s.split(" AS ")[1] for s in sums])


def trie_nodes(rows: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``rows``, the empty one included.

    Returns ``node`` (a hash), ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the subtree)
    and ``saved_chars``: text that is spared when every node of the subtree is kept once.
    Conversations without turns belong to the root only; without conversations there is no node.
    """
    checkpoint_root(rows.sparkSession)
    found = _per_prefix(rows, "min(conv_id) AS conv_id", "count(*) AS n_convs", "sum(all_chars) AS member_chars").checkpoint()
    children = found.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = found.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()

    owned = nodes.groupBy("conv_id").agg(
        F.sum("chars").alias("own_chars"), F.min("chars_before").alias("above"),
        (F.max_by("n_children", "depth") == 0).cast("long").alias("own_leaves"))
    shares = rows.join(owned, "conv_id", "left").na.fill(0, ["own_chars", "own_leaves"])
    totals = _per_prefix(shares, "sum(own_chars) AS own_chars", "sum(own_leaves) AS n_leaves").select(
        "node", "own_chars", "n_leaves")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    every = F.col("member_chars") - F.col("n_convs") * F.col("chars_before")
    once = F.col("own_chars") - (F.col("chars_before") - F.col("above"))
    return (nodes.join(totals, "node").join(owned.select("conv_id", "above"), "conv_id").join(parents, "parent", "left")
            .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (every - once).alias("saved_chars")))


def member_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end in each node, in order and joined by commas.

    Ids are listed by range first and each list is digested after the other, so a node in
    which very many conversations end takes neither a large group nor much memory.
    """
    listed = (rows.where("block = 0").groupBy(F.col("last_node").alias("node"), F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own == node:
                    state.update(b",")
                else:
                    done.append((node, state))
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        yield _digests([(node, state)])

    def _digests(done):
        done = [(node, state.hexdigest()) for node, state in done if state]
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())],
                                          ["node", "ends_sha256"])

    return listed.repartition("node").sortWithinPartitions("node", "range").mapInArrow(digest, "node long, ends_sha256 string")


def trie_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of ``trie_nodes``, each with a digest of the conversations that end there."""
    checkpoint_root(turns.sparkSession)
    rows = lay_out(turns, conversations).checkpoint()
    nodes = trie_nodes(rows).withColumnRenamed("saved_chars", "saved_tokens")
    return nodes.join(member_digests(rows), "node", "left").drop("node").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
