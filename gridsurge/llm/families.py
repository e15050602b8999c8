"""Links between similar sets of word shingles, inside families of candidates.

An index proposes which documents may be similar: sets that share one of its keys. This
module does the rest, whatever the index:

* sets that share a key are chained, not paired, and the connected components of these
  chains are families, which hold every link;
* families are cut into blocks of bounded size, which are units of work by themselves or in pairs;
* inside a unit, sets are compared in full unless they are already connected.

Documents with equal shingle sets are one node throughout, so copies cost nothing. Shingles
and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsurge.llm.words import SPACED, mix, sequence_hashes, word_slices
from gridsurge.operators.components import connected_components
from gridsurge.session import stored

#: A family is cut into this many blocks, unless they would exceed BLOCK_SETS or BLOCK_SHINGLES.
FAMILY_BLOCKS, LEAST_BLOCK, BLOCK_SETS, BLOCK_SHINGLES = 16, 128, 4096, 400_000
#: Size of the bitmap that tells which documents are in a family.
MEMBER_BITS = 26


@dataclass(frozen=True)
class SimilarityParams:
    """``words`` per shingle; documents link at ``percent`` overlap or more (over 50)."""

    words: int = 5
    percent: int = 80

    def allowed_difference(self, size):
        """Most shingles by which a set of this size can differ from a linked one."""
        return size * (100 - self.percent) // self.percent


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes per row, as (first row, values, row bounds) per slice.

    A text with fewer words than a shingle has one shingle, its whole sequence.
    """
    for part in word_slices(texts, SPACED):
        counts = part.counts()
        rows = part.row_of_word()
        last = part.bounds[1:][rows]
        at = np.arange(len(rows))
        full = at + words <= last
        values = [sequence_hashes(part.hashes, words)[full[:max(0, len(rows) - words + 1)]]]
        owners = [rows[full]]
        for short in range(1, words):
            own = np.flatnonzero(counts == short)
            if len(own):
                values.append(sequence_hashes(part.hashes, short)[part.bounds[own]])
                owners.append(own)
        values, owners = np.concatenate(values), np.concatenate(owners)
        order = np.lexsort((values, owners))
        values, owners = values[order], owners[order]
        fresh = np.ones(len(values), bool)
        fresh[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        values, owners = values[fresh], owners[fresh]
        yield part.first, values, np.searchsorted(owners, np.arange(part.rows + 1))


def set_hash(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Order-free hash of each set of shingles; 0 for an empty set."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values), out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def chains(index: DataFrame) -> DataFrame:
    """Edges between consecutive different sets that share an index key."""

    def scan(batches):
        key, node = None, None
        for batch in batches:
            keys, nodes = (np.asarray(c) for c in batch.columns)
            if not len(keys):
                continue
            if key is not None:
                keys, nodes = np.append(key, keys), np.append(node, nodes)
            same = (keys[1:] == keys[:-1]) & (nodes[1:] != nodes[:-1])
            edges = np.unique(np.stack([nodes[1:][same], nodes[:-1][same]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], ["a", "b"])
            key, node = keys[-1], nodes[-1]

    return (index.repartition("key").sortWithinPartitions("key", "set_id")
            .mapInArrow(scan, "a long, b long").distinct())


def work_units(members: DataFrame, params: SimilarityParams) -> DataFrame:
    """Deal the sets of each family into blocks and list each set once per pair of blocks.

    Linked sets differ in size by at most one class, so a family too large for one block
    is first split into overlapping ranges: range r holds the classes r - 1 and r. Ranges of
    only the smallest or only the largest class would repeat work of their neighbours.
    """
    size_class = F.floor(F.log(F.col("n_shingles")) / -math.log(params.percent / 100) + 1e-9)
    members = members.withColumn("class", size_class)
    sizes = members.groupBy("family").agg(
        F.count("*").alias("sets"), F.max("class").alias("last"),
        F.least(F.min("class") + 1, F.max("class")).alias("first"))
    ranges = F.when(F.col("sets") > LEAST_BLOCK, F.array_distinct(F.array(
        *[F.greatest("first", F.least("last", F.col("class") + step)) for step in (0, 1)])))
    ranges = F.coalesce(ranges, F.array(F.lit(0).cast("long")))
    split = (members.join(sizes, "family").withColumn("range", F.explode(ranges))
             .select("doc_id", "set_id", "n_shingles", F.xxhash64("family", "range").alias("range")).transform(stored))

    counts = split.groupBy("range").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    block_size = F.greatest(F.lit(LEAST_BLOCK), F.least(F.lit(BLOCK_SETS), F.ceil(F.col("sets") / FAMILY_BLOCKS)))
    return (split.join(counts.where("sets > 1"), "range")
            .withColumn("blocks", F.greatest(F.ceil(F.col("sets") / block_size),
                                             F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("doc_id", "set_id", "block",
                    F.xxhash64("range", F.least("block", "other"), F.greatest("block", "other")).alias("unit")))


def link_sets(sets: list[np.ndarray], sides: np.ndarray, labels: np.ndarray, params: SimilarityParams) -> np.ndarray:
    """Component label of each set under exact links, starting from known components in ``labels``.

    With two different ``sides`` only pairs across them are compared.
    """
    count, labels = len(sets), labels.copy()
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    shingles = np.concatenate(sets)
    histogram = np.bincount(owner * 256 + (shingles >> np.uint64(56)).astype(np.int64),
                            minlength=count * 256).reshape(count, 256).astype(np.int32)
    across = sides.min() != sides.max()
    for a in range(count):
        later = a + 1 + np.flatnonzero(labels[a + 1:] != labels[a])
        if across:
            later = later[sides[later] != sides[a]]
        if not len(later):
            continue
        apart = np.abs(histogram[later] - histogram[a]).sum(axis=1)
        near = apart <= params.allowed_difference(np.minimum(sizes[later], sizes[a]))
        for b in later[near][np.argsort(apart[near], kind="stable")]:
            if labels[b] == labels[a]:
                continue
            few, many = (sets[a], sets[b]) if sizes[a] <= sizes[b] else (sets[b], sets[a])
            at = np.minimum(np.searchsorted(many, few), len(many) - 1)
            shared = int((many[at] == few).sum())
            if 100 * shared >= params.percent * (sizes[a] + sizes[b] - shared):
                labels[labels == labels[b]] = labels[a]
    return labels


def texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Texts of all members, and of few other documents.

    A bitmap of hashed ids, of fixed size, spares most other texts the shuffle.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MEMBER_BITS)) + 1  # bitmaps begin at 1
    bits = np.zeros((1 << MEMBER_BITS) // 8, np.uint8)
    size = 4096  # bytes that one of Spark's bitmaps covers
    for r in (members.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()):
        bits[(r["bucket"] - 1) * size:r["bucket"] * size] = np.frombuffer(r["bits"], np.uint8)
    held = docs.sparkSession.sparkContext.broadcast(bits)

    def scan(batches):
        for batch in batches:
            at = batch.column("slot").to_numpy() - 1
            known = held.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
            yield batch.filter(pa.array(known.astype(bool))).select(["doc_id", "text"])

    return (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
            .withColumn("slot", slot).mapInArrow(scan, "doc_id long, text string"))


def _linked_in_units(units: DataFrame, docs: DataFrame, params: SimilarityParams) -> DataFrame:
    """Edges (a, b) that join what is linked within each unit and has different labels so far."""

    def scan(batches):
        for unit in whole_groups(batches, "unit"):
            ids, sides, known = (unit[c].to_numpy() for c in ("set_id", "side", "label"))
            sets = []
            for _, values, bounds in shingle_sets(unit["text"], params.words):
                sets += [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            own = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            keep = np.flatnonzero(own == ids)  # a repeated doc_id may bring another text
            if len(keep) < 2:
                continue
            _, first, back = np.unique(known[keep], return_index=True, return_inverse=True)
            before = first[back]
            after = link_sets([sets[i] for i in keep], sides[keep], before, params)
            new = after != before
            if new.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[keep][new]), pa.array(ids[keep][after[new]])], ["a", "b"])

    return (units.join(texts_of(docs, units.select("doc_id").distinct()), "doc_id").repartition("unit")
            .sortWithinPartitions("unit", "side", "set_id").mapInArrow(scan, "a long, b long"))


def _block_count() -> Column:
    """Blocks of bounded size that a group of sets needs."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(blocks)).cast("int")


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the component (``label``) that each set is in so far."""
    found = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), F.col("component").alias("label"))
    return members.join(found, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))


def exact_links(docs: DataFrame, members: DataFrame, params: SimilarityParams) -> DataFrame:
    """Edges that connect just the sets connected by true links, for the sets of all families.

    Each block of a family is solved by itself first. Then the family is dealt into other
    blocks, which joins the components of the first ones. In a family of near copies hardly
    anything is left apart by then, and only sets outside the largest component of their
    family are compared with all blocks. So most texts are moved a few times, however large
    their family is.
    """
    sizes = members.groupBy("family").agg(F.count("*").alias("sets"), _block_count().alias("blocks")).where("sets > 1")
    dealt = members.join(sizes, "family").withColumn("block", _block("blocks")).transform(stored)
    alone = dealt.select("doc_id", "set_id", F.lit(0).alias("side"), F.col("set_id").alias("label"),
                         F.xxhash64("family", "block").alias("unit"))
    links = _linked_in_units(alone, docs, params).transform(stored)

    cut = dealt.where("blocks > 1")
    if cut.isEmpty():
        return links
    again = _labelled(cut, links).select("doc_id", "set_id", F.lit(0).alias("side"), "label", F.xxhash64(
        "family", F.pmod(F.xxhash64("set_id", "blocks"), F.col("blocks")).cast("int")).alias("unit"))
    links = links.unionByName(_linked_in_units(again, docs, params)).transform(stored)
    cut = _labelled(cut, links).transform(stored)
    largest = cut.groupBy("family", "label").agg(F.count("*").alias("sets")).groupBy("family").agg(
        F.max_by("label", F.struct("sets", "label")).alias("largest"))
    apart = cut.join(largest, "family").where("label <> largest")
    parts = apart.groupBy("family").agg(_block_count().alias("parts"))

    def side(rows: DataFrame, number: int, own: Column, others: str) -> DataFrame:
        pair = (F.col("own"), F.col("other")) if number == 0 else (F.col("other"), F.col("own"))
        return (rows.join(parts, "family").withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
                .select("doc_id", "set_id", F.lit(number).alias("side"), "label", F.xxhash64("family", *pair).alias("unit")))

    across = side(apart, 0, _block("parts"), "blocks").unionByName(side(cut, 1, F.col("block"), "parts"))
    return links.unionByName(_linked_in_units(across, docs, params))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per value of ``key`` from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)] if len(values) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and held[0].column(key)[0].as_py() != values[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def named_components(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    ``rows`` has doc_id, n_shingles and set_id (null for an empty set), ``nodes`` one row per
    set with its smallest doc_id, ``links`` pairs (a, b) of linked sets. A component is named
    by the smallest doc_id in it.
    """
    linked = connected_components(links, "a", "b")
    named = nodes.join(linked, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("root"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "root").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
