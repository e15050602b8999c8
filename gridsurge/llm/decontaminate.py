"""Find passages of benchmark items inside training documents by winnowing.

Every run of ``window`` consecutive words keeps one fingerprint, the smallest hash
among its ``gram``-word grams. Two equal runs keep equal fingerprints, so each
passage of at least ``window`` words that a document shares with an item is met
through a common fingerprint, although only about one gram in five is looked up.
A hit is then extended: the document's whole window must equal a window of an
item. Items shorter than a window are looked for as a whole.

Documents stream past the benchmark's index and are never shuffled. A benchmark
larger than ``block_words`` words is split into blocks of bounded size, and the
documents pass them one after another.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsurge.llm.words import ALPHANUMERIC, sequence_hashes, word_slices


@dataclass(frozen=True)
class OverlapParams:
    """``window`` words make a shared passage; ``gram`` words make a fingerprint.

    A document is contaminated if at least ``percent`` of its words are hit.
    ``block_words`` bounds the benchmark words held in memory at once.
    """

    window: int = 13
    gram: int = 5
    percent: int = 5
    block_words: int = 2_000_000


def _smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class _Windows:
    """Item windows by hash: ``items_at`` lists the items that hold a window."""

    def __init__(self, hashes: list[np.ndarray], items: list[np.ndarray]):
        hashes, items = np.concatenate(hashes), np.concatenate(items)
        order = np.lexsort((items, hashes))
        hashes, self.items = hashes[order], items[order]
        self.starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        self.keys = hashes[self.starts]
        self.ends = np.append(self.starts[1:], len(hashes))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash in ``keys``, -1 if absent."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


class BenchmarkIndex:
    """Fingerprints and windows of some benchmark items."""

    def __init__(self, items: pa.Table, params: OverlapParams):
        self.params = params
        self.item_ids = items["item_id"].to_pylist()
        by_length: dict[int, tuple[list, list]] = {}
        prints = []
        for part in word_slices(items["text"], ALPHANUMERIC):
            for row, count in enumerate(part.counts()):
                if not count:
                    continue
                length = min(int(count), params.window)
                words = part.hashes[part.bounds[row]:part.bounds[row + 1]]
                hashes, owners = by_length.setdefault(length, ([], []))
                hashes.append(sequence_hashes(words, length))
                owners.append(np.full(len(hashes[-1]), part.first + row))
                if length == params.window:
                    prints.append(self._fingerprints(words))
        self.windows = {n: _Windows(*found) for n, found in by_length.items()}
        self.prints = np.unique(np.concatenate(prints)) if prints else np.zeros(0, np.uint64)

    def _fingerprints(self, words: np.ndarray) -> np.ndarray:
        """Fingerprint of the window that starts at each word."""
        return _smallest_of(sequence_hashes(words, self.params.gram), self.params.window - self.params.gram + 1)

    def occurrences(self, words: np.ndarray, bounds: np.ndarray):
        """Yield (word positions, window length, items per position) of item windows in the rows."""
        row_end = np.repeat(bounds[1:], np.diff(bounds))
        for length, windows in self.windows.items():
            starts = len(words) - length + 1
            if starts <= 0:
                continue
            if length == self.params.window:
                prints = self._fingerprints(words)
                change = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
                at = np.minimum(np.searchsorted(self.prints, prints[change]), len(self.prints) - 1)
                known = np.repeat(self.prints[at] == prints[change], np.diff(np.append(change, len(prints))))
                at = np.flatnonzero(known)
            else:
                at = np.arange(starts)
            at = at[at + length <= row_end[at]]
            if not len(at):
                continue
            hashes = _hashes_at(words, at, length) if length == self.params.window else sequence_hashes(words, length)[at]
            found = windows.find(hashes)
            hit = found >= 0
            if hit.any():
                yield at[hit], length, windows, found[hit]


def _hashes_at(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """``sequence_hashes`` at some positions only."""
    if len(at) * 4 > len(words):
        return sequence_hashes(words, length)[at]
    return sequence_hashes(words[at[:, None] + np.arange(length)].ravel(), length)[::length]


def _match(index: BenchmarkIndex, texts: pa.Array, spans: list, items: list) -> list[int]:
    """Add one block's findings to each row's word spans and item sets; returns words per row."""
    totals: list[int] = []
    for part in word_slices(texts, ALPHANUMERIC):
        totals += part.counts().tolist()
        for at, length, windows, found in index.occurrences(part.hashes, part.bounds):
            rows = np.searchsorted(part.bounds, at, "right") - 1
            begins = np.flatnonzero(np.append(True, (at[1:] > at[:-1] + length) | (rows[1:] != rows[:-1])))
            lasts = np.append(begins[1:], len(at)) - 1
            for b, e in zip(begins, lasts):
                row = rows[b]
                spans[part.first + row].append((int(at[b] - part.bounds[row]), int(at[e] - part.bounds[row]) + length))
            for row, key in np.unique(np.stack([rows, found]), axis=1).T:
                held = windows.items[windows.starts[key]:windows.ends[key]]
                items[part.first + row].update(index.item_ids[i] for i in held)
    return totals


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Disjoint spans in order that cover the same words."""
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FOUND = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<long>"


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, params: OverlapParams = OverlapParams()) -> DataFrame:
    """Benchmark passages in documents (``doc_id``, ``text``), one row per input row.

    Returns ``doc_id``, ``n_words``, ``spans`` (word ranges covered by item windows,
    end exclusive), ``items`` (sorted ids of the items met), ``n_hit`` (words inside
    spans) and ``contaminated``. Items are ``item_id`` and ``text``; an item without an
    id still covers words, one without words matches nothing. A null text has no
    words. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    words = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    blocks = max(1, math.ceil(words / params.block_words))
    frame = docs.select(F.col("doc_id").cast("long"), "text", F.lit(None).cast("array<struct<start: long, end: long>>").alias("spans"),
                        F.lit(None).cast("array<long>").alias("items"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(BenchmarkIndex(own.toArrow(), params))
        frame = _pass_block(frame, index, last=block == blocks - 1)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return (frame.withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= params.percent * F.col("n_words"))))


def _pass_block(frame: DataFrame, index, last: bool) -> DataFrame:
    """Lead the documents past one block of the benchmark; the last one drops their texts."""

    def scan(batches):
        for batch in batches:
            spans = [[(s["start"], s["end"]) for s in row or ()] for row in batch.column("spans").to_pylist()]
            items = [set(row or ()) for row in batch.column("items").to_pylist()]
            totals = _match(index.value, batch.column("text"), spans, items)
            columns = {"doc_id": batch.column("doc_id"),
                       **({"n_words": pa.array(totals, pa.int64())} if last else {"text": batch.column("text")}),
                       "spans": pa.array([_merged(s) for s in spans], _SPANS),
                       "items": pa.array([sorted(s - {None}) for s in items], pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(columns)

    return frame.mapInArrow(scan, _FOUND if last else _FOUND.replace("n_words long", "text string"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, params: OverlapParams = OverlapParams()) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Rows that share a doc_id stay or go together; rows with a null doc_id stay.
    """
    found = benchmark_overlaps(docs, benchmark, params)
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
