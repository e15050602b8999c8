"""Near duplicates by MinHash signatures.

1. *Signature.* A document's word shingles pass through 300 universal hash functions, and
   the minimum of each is kept. Two documents agree in a minimum with a probability equal
   to the Jaccard overlap of their shingle sets.
2. *Bands.* Six minima together make a key, fifty keys an index. Sets that overlap by 80%
   share no key at all in fewer than one case in a million; sets that overlap by 30%, such
   as texts around a common passage, share one in 4% of cases.
3. *Signature verification.* Among sets that are connected by keys, those stay together whose
   signatures agree in about as many minima as a link would need, with a wide margin for chance.
4. *Confirmation.* What remains is compared on full shingle sets.
5. *Components.* Links are joined by alternating large-star and small-star steps.

A signature is kept as the last byte of each minimum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsurge.llm.families import (
    SimilarityParams, chains, exact_links, named_components, set_hash, shingle_sets, whole_groups, work_units)
from gridsurge.llm.words import mix
from gridsurge.operators.components import connected_components
from gridsurge.session import checkpoint_root


@dataclass(frozen=True)
class MinHashParams:
    """Documents link when their sets of ``words``-word shingles overlap by ``percent`` or more."""

    words: int = 4
    percent: int = 80
    bands: int = 50
    rows: int = 6
    #: Standard deviations by which a signature may fall short of the overlap.
    margin: float = 6.0

    @property
    def similarity(self) -> SimilarityParams:
        return SimilarityParams(self.words, self.percent)

    @property
    def least_agreement(self) -> int:
        """Minima in which the signatures of linked sets agree, but for chances of about one in a billion."""
        size, share = self.bands * self.rows, self.percent / 100
        return int(size * share - self.margin * (size * share * (1 - share)) ** 0.5)

    def hash_functions(self) -> tuple[np.ndarray, np.ndarray]:
        """Factors and summands of the universal hash functions x -> (a x + b) >> 32 on 64-bit numbers."""
        numbers = np.random.default_rng(1).integers(0, 1 << 64, (2, self.bands * self.rows), dtype=np.uint64)
        return numbers[0] | np.uint64(1), numbers[1]


def minima(shingles: np.ndarray, starts: np.ndarray, params: MinHashParams) -> np.ndarray:
    """One row of hash minima per set; sets follow each other in ``shingles`` and none is empty."""
    found = np.empty((params.bands * params.rows, len(starts)), np.uint64)
    for i, (a, b) in enumerate(zip(*params.hash_functions())):
        found[i] = np.minimum.reduceat((shingles * a + b) >> np.uint64(32), starts)
    return found.T


def band_keys(signatures: np.ndarray, params: MinHashParams) -> np.ndarray:
    """The keys of each signature, one per band."""
    keys = np.broadcast_to(np.arange(params.bands, dtype=np.uint64), (len(signatures), params.bands))
    for i in range(params.rows):
        keys = mix(keys * np.uint64(1 << 32) ^ (keys >> np.uint64(32)) ^ signatures[:, i::params.rows])
    return keys


_SIGNED = "doc_id long, n_shingles long, set_id long, signature binary, keys array<long>"


def _signatures(docs: DataFrame, params: MinHashParams) -> DataFrame:
    """Per document its set's size and hash; with the first of equal sets in a batch also signature and keys."""

    def scan(batches):
        for batch in batches:
            known = np.zeros(0, np.int64)
            for first, values, bounds in shingle_sets(batch.column(1), params.words):
                sizes = np.diff(bounds)
                ids = set_hash(values, bounds).view(np.int64)
                fresh = np.zeros(len(ids), bool)
                fresh[np.unique(ids, return_index=True)[1]] = True
                fresh &= (sizes > 0) & ~np.isin(ids, known)
                known = np.append(known, ids[fresh])
                signatures, keys = [None] * len(ids), [None] * len(ids)
                if fresh.any():
                    own = values[np.repeat(fresh, sizes)]
                    found = minima(own, np.cumsum(sizes[fresh]) - sizes[fresh], params)
                    for row, signature, key in zip(np.flatnonzero(fresh), found.astype(np.uint8),
                                                   band_keys(found, params).view(np.int64)):
                        signatures[row], keys[row] = signature.tobytes(), key
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sizes)), pa.array(sizes), pa.array(ids, mask=sizes == 0),
                    pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "signature", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _SIGNED)


def near_signatures(signatures: np.ndarray, blocks: np.ndarray, least: int) -> np.ndarray:
    """Component label of each set when all pairs that agree in ``least`` minima are joined.

    Within one unit of two different blocks only pairs across them are compared.
    """
    labels = np.arange(len(signatures))
    across = blocks.min() != blocks.max()
    for a in range(len(signatures)):
        later = a + 1 + np.flatnonzero(labels[a + 1:] != labels[a])
        if across:
            later = later[blocks[later] != blocks[a]]
        near = later[np.count_nonzero(signatures[later] == signatures[a], axis=1) >= least]
        if len(near):
            labels[np.isin(labels, labels[near])] = labels[a]
    return labels


def _verified(members: DataFrame, described: DataFrame, params: MinHashParams) -> DataFrame:
    """The members with smaller families, joined by signatures that agree; sets left alone are gone."""

    def scan(batches):
        for unit in whole_groups(batches, "unit"):
            ids = unit["set_id"].to_numpy()
            signatures = np.frombuffer(b"".join(unit["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
            labels = near_signatures(signatures, unit["block"].to_numpy(), params.least_agreement)
            joined = labels != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[labels[joined]])], ["a", "b"])

    signatures = described.where("signature is not null").select("set_id", "signature")
    own = members.select("set_id").join(signatures, "set_id").groupBy("set_id").agg(F.first("signature").alias("signature"))
    near = (work_units(members, params.similarity).join(own, "set_id").repartition("unit")
            .sortWithinPartitions("unit", "set_id").mapInArrow(scan, "a long, b long"))
    families = connected_components(near, "a", "b").select(
        F.col("node").alias("set_id"), F.col("component").alias("family"))
    return members.drop("family").join(families, "set_id")


def near_duplicates(docs: DataFrame, params: MinHashParams = MinHashParams()) -> DataFrame:
    """Groups of near duplicates among documents (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest doc_id of the group) and ``kept``, true for that document.
    A text with fewer words than a shingle has its whole sequence as one shingle. Documents
    without words, nulls included, link with nothing and are kept. Rows with a null doc_id are
    described but lend no name to a group, and their ``kept`` is null. Other columns are
    ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    described = _signatures(docs, params).checkpoint()
    rows = described.select("doc_id", "n_shingles", "set_id")
    nodes = rows.where("set_id is not null").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    index = described.where("keys is not null").select(F.explode("keys").alias("key"), "set_id")
    families = connected_components(chains(index), "a", "b").select(
        F.col("node").alias("set_id"), F.col("component").alias("family"))
    members = _verified(nodes.join(families, "set_id").checkpoint(), described, params).checkpoint()
    links = exact_links(docs, members, params.similarity)
    return named_components(rows, nodes, links).withColumn("kept", F.col("doc_id") == F.col("component_id"))
