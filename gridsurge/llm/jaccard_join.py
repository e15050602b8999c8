"""Similarity join of documents on the Jaccard overlap of their word shingles.

Two documents link when their sets of distinct shingles overlap by at least the
given percentage. No link is missed: if two sets overlap that much, they differ
in only a few shingles, so when the shingle space is cut into more segments than
that, at least one segment holds the same shingles in both (pigeonhole).

1. *Segments by size band.* A set's shingles are hashed into segments; the number
   of segments depends on the size band, so that a segment holds two or three
   shingles. Sets close to a band's lower edge are also indexed in the band below,
   where their smaller partners are.
2. *Cost-based allocation.* Of all segment subsets a set has, it indexes only as
   many as the pigeonhole argument needs, in one global order that puts subsets made of
   frequent shingles (common passages, licence lines) last, and before them those of a single
   shingle, which unrelated long texts often share. Very small sets are indexed whole, with
   every one-deletion neighbour.
3. *Families.* Sets that share an index key are chained, not paired, and the
   connected components of these chains bound where links can be.
4. *Profiles.* Passages that many documents share chain unrelated sets into large
   families. A histogram of 1,024 bytes per set rules out most pairs, so families are
   first split by what their histograms allow, before any text is moved.
5. *Exact check.* Inside what remains of a family, sets are compared in full unless they
   are already connected. Large families are cut into blocks. Each block is solved first,
   and only what is still apart is compared across blocks.

Documents with equal shingle sets are one node throughout, so copies cost nothing
after the first scan. Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsurge.llm.families import (
    SimilarityParams, chains, exact_links, named_components, set_hash, shingle_sets, signed, texts_of, whole_groups, work_units)
from gridsurge.llm.repeats import repeated_keys
from gridsurge.llm.words import mix
from gridsurge.operators.components import connected_components
from gridsurge.session import checkpoint_root, stored

#: Size of the smallest banded set; smaller ones are indexed whole.
SMALL_SET = 8
#: Each band's sets are at most this many times as large as its smallest.
BAND_GROWTH = 1.25
#: Segments of a band beyond what the pigeonhole argument needs, as a share of it. So many
#: that those with a single shingle can be left out.
SPARE_SEGMENTS = 0.2
#: Shingle frequencies are counted in 2**SLOT_BITS slots.
SLOT_BITS = 18
#: Cells of the histogram that stands for a set before it is compared in full.
PROFILE_CELLS = 1024


def _slot(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _frequent(counts: np.ndarray, mean: float) -> np.ndarray:
    """Slots well above the mean hold at least one frequent shingle."""
    return counts > 1.5 * mean + 5 * math.sqrt(mean)


_SET_SCHEMA = "doc_id long, n_shingles long, set_id long, slot int, slot_count long"


def _describe(docs: DataFrame, params: SimilarityParams) -> DataFrame:
    """Per document its set's size and hash; besides, counts of slots frequent in a task."""

    def scan(batches):
        slots, total = np.zeros(1 << SLOT_BITS, np.int64), 0
        for batch in batches:
            for first, values, bounds in shingle_sets(batch.column(1), params.words):
                slots += np.bincount(_slot(values), minlength=len(slots))
                total += len(values)
                sizes = np.diff(bounds)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sizes)), pa.array(sizes),
                    pa.array(set_hash(values, bounds).view(np.int64), mask=sizes == 0),
                    pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.int64())], names)
        found = np.flatnonzero(_frequent(slots, total / len(slots)))
        found, counts = np.append(found, -1), np.append(slots[found], total)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(found), pa.int64())] * 3 + [
            pa.array(found.astype(np.int32)), pa.array(counts)], names)

    names = ["doc_id", "n_shingles", "set_id", "slot", "slot_count"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _SET_SCHEMA)


def _slot_costs(described: DataFrame) -> np.ndarray:
    """Counts of the slots that are frequent over all documents, else 0."""
    found = (described.where("slot is not null").groupBy("slot").agg(F.sum("slot_count").alias("n"))
             .toPandas())
    costs = np.zeros(1 << SLOT_BITS, np.int64)
    slots, counts = found["slot"].to_numpy(), found["n"].to_numpy()
    mean = counts[slots == -1].sum() / len(costs)
    keep = (slots >= 0) & _frequent(counts, mean)
    costs[slots[keep]] = counts[keep]
    return costs


def index_keys(shingles: np.ndarray, costs: np.ndarray, params: SimilarityParams) -> np.ndarray:
    """Keys such that any two linked, different sets have one in common."""
    size = len(shingles)
    need = params.allowed_difference(size) + 1
    keys = []
    if params.allowed_difference(SMALL_SET - 1) > 1:
        raise ValueError("the small-set index covers a difference of one shingle")
    if params.percent * size < 100 * SMALL_SET and need > 1:
        whole = mix(shingles).sum(dtype=np.uint64)
        keys.append(mix(np.append(whole - mix(shingles), whole)))
    band = int(math.log(size / SMALL_SET, BAND_GROWTH)) if size >= SMALL_SET else -1
    while band >= 0 and params.percent * size < 100 * _band_top(band):
        keys.append(_segment_keys(shingles, band, costs, params))
        band -= 1
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _band_top(band: int) -> float:
    """Sets of a band are smaller than this."""
    return SMALL_SET * BAND_GROWTH ** (band + 1)


def _segment_keys(shingles: np.ndarray, band: int, costs: np.ndarray, params: SimilarityParams) -> np.ndarray:
    """The cheapest segment subsets of a set, in the order all sets share.

    Linked sets of which one lies in this band differ in fewer segments than are kept.
    """
    most = params.allowed_difference(math.ceil(_band_top(band)))
    need = min(most, params.allowed_difference(len(shingles))) + 1
    segments = int(most * (1 + SPARE_SEGMENTS)) + 3
    segment = (mix(shingles + np.uint64(band)) >> np.uint64(33)).astype(np.int64) % segments
    order = np.argsort(segment, kind="stable")
    segment, shingles = segment[order], shingles[order]
    starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
    keys = mix(np.add.reduceat(mix(shingles), starts) + (segment[starts] + (band << 32)).astype(np.uint64))
    price = np.minimum.reduceat(costs[_slot(shingles)], starts)
    single = np.diff(np.append(starts, len(shingles))) == 1
    chosen = keys[np.lexsort((keys, single, price))[:need]]
    if len(chosen) < need:  # empty segments agree in many sets, so they come last
        empty = np.setdiff1d(np.arange(segments), segment)[:need - len(chosen)]
        chosen = np.append(chosen, mix((empty + ((band + 1) << 40)).astype(np.uint64)))
    return chosen


def _indexed(docs: DataFrame, costs, params: SimilarityParams) -> DataFrame:
    """Rows (key, set_id) of the index, for keys that come up twice; copies read together are indexed once.

    Most keys belong to one set and link nothing, so they never leave the task that finds them.
    """

    def entries(batch):
        for _, values, bounds in shingle_sets(batch.column(0), params.words):
            ids, fresh = np.unique(set_hash(values, bounds), return_index=True)
            keys = [index_keys(values[a:b], costs.value, params) for a, b in zip(bounds[fresh], bounds[fresh + 1])]
            yield np.concatenate(keys), np.repeat(ids, [len(k) for k in keys])

    texts = docs.select("text")
    shared = docs.sparkSession.sparkContext.broadcast(repeated_keys(texts, lambda batch: (keys for keys, _ in entries(batch)), 2))

    def scan(batches):
        for batch in batches:
            for keys, ids in entries(batch):
                kept = shared.value.may_hold(keys)
                if kept.any():
                    yield pa.RecordBatch.from_arrays([signed(keys[kept]), signed(ids[kept])], ["key", "set_id"])

    return texts.mapInArrow(scan, "key long, set_id long")


def near_profiles(profiles: np.ndarray, sizes: np.ndarray, blocks: np.ndarray, params: SimilarityParams) -> np.ndarray:
    """Component label of each set when all pairs whose histograms allow a link are joined."""
    labels = np.arange(len(sizes))
    across = blocks.min() != blocks.max()
    for a in range(len(sizes)):
        later = a + 1 + np.flatnonzero(labels[a + 1:] != labels[a])
        if across:
            later = later[blocks[later] != blocks[a]]
        apart = np.abs(profiles[later] - profiles[a]).sum(axis=1, dtype=np.int64)
        near = later[apart <= params.allowed_difference(np.minimum(sizes[later], sizes[a]))]
        if len(near):
            labels[np.isin(labels, labels[near])] = labels[a]
    return labels


def _split_families(docs: DataFrame, members: DataFrame, params: SimilarityParams) -> DataFrame:
    """The members with smaller families, which still hold every link; sets left alone are gone.

    A profile counts a set's shingles by their first ten bits, up to 255 each, so profiles
    never differ by more than the sets do. So many cells tell even long texts apart: unrelated
    sets of n shingles differ by about the root of 1,024 n, linked ones by at most n / 4.
    """
    def profile(batches):
        for batch in batches:
            for first, values, bounds in shingle_sets(batch.column("text"), params.words):
                rows = len(bounds) - 1
                cells = np.repeat(np.arange(rows), np.diff(bounds)) * PROFILE_CELLS + (
                    values // np.uint64((1 << 64) // PROFILE_CELLS)).astype(np.int64)
                counts = np.minimum(np.bincount(cells, minlength=rows * PROFILE_CELLS), 255).astype(np.uint8).reshape(rows, -1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, rows), signed(set_hash(values, bounds)),
                    pa.array(np.diff(bounds)), pa.array([c.tobytes() for c in counts], pa.binary())],
                    ["doc_id", "set_id", "size", "profile"])

    def scan(batches):
        for unit in whole_groups(batches, "unit"):
            ids = unit["set_id"].to_numpy()
            profiles = np.frombuffer(b"".join(unit["profile"].to_pylist()), np.uint8).reshape(len(ids), -1).astype(np.int16)
            labels = near_profiles(profiles, unit["size"].to_numpy(), unit["block"].to_numpy(), params)
            joined = labels != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[labels[joined]])], ["a", "b"])

    profiles = texts_of(docs, members).mapInArrow(profile, "doc_id long, set_id long, size long, profile binary")
    units = work_units(members, params).join(profiles, ["doc_id", "set_id"])
    near = (units.repartition("unit").sortWithinPartitions("unit", "set_id")
            .mapInArrow(scan, "a long, b long"))
    families = connected_components(near, "a", "b").select(
        F.col("node").alias("set_id"), F.col("component").alias("family"))
    return members.drop("family").join(families, "set_id")


def similarity_components(docs: DataFrame, params: SimilarityParams = SimilarityParams()) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that are connected by similarity links.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles)
    and ``component_id``, the smallest doc_id reachable by links, itself included.
    Documents without words have no shingles and link with nothing. Rows with a
    null doc_id are described but lend no name to a component. Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    described = _describe(docs, params).transform(stored)
    costs = spark.sparkContext.broadcast(_slot_costs(described))
    families = connected_components(chains(_indexed(docs, costs, params)), "a", "b")

    rows = described.where("slot is null").select("doc_id", "n_shingles", "set_id")
    nodes = rows.where("set_id is not null").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    members = nodes.join(families.select(F.col("node").alias("set_id"), F.col("component").alias("family")), "set_id")
    members = _split_families(docs, members.transform(stored), params).transform(stored)
    links = exact_links(docs, members, params)
    return named_components(rows, nodes, links)


def drop_near_duplicates(docs: DataFrame, params: SimilarityParams = SimilarityParams()) -> DataFrame:
    """One document of each group of similar ones, the smallest doc_id, with all its columns.

    Rows that share a doc_id stay or go together; rows with a null doc_id stay.
    """
    repeats = similarity_components(docs, params).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)
