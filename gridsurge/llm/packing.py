"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for a good packing, and there are no
more lengths than tokens in a sequence. So the corpus is counted by length, the
sequences are planned on these counts, and the plan is applied to all pieces in
parallel. Its size depends on the sequence length, not on the corpus.

The plan follows the linear grouping scheme: large lengths are cut into groups of
equal cardinality and rounded up to the largest in their group; configurations of the
few rounded sizes are chosen to fill sequences best; real pieces take the places of
the rounded ones; and small pieces go, longest first, to the tightest gap they fit.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsurge.llm.tokens import encoder
from gridsurge.session import checkpoint_root


@dataclass(frozen=True)
class PackParams:
    """``capacity`` tokens per sequence; pieces up to ``small`` tokens fill gaps.

    Longer pieces are rounded to ``groups`` sizes. ``end_id`` closes each document.
    """

    capacity: int = 2048
    small: int = 256
    groups: int = 96
    end_id: int = 0


@dataclass
class Placement:
    """Pieces of one length with ranks from ``rank`` on: ``each`` in every one of
    ``sequences`` sequences from ``first`` on, side by side from ``offset``."""

    length: int
    rank: int
    first: int
    sequences: int
    each: int
    offset: int


def plan_sequences(counts: np.ndarray, params: PackParams = PackParams()) -> list[Placement]:
    """Place ``counts[n]`` pieces of each length n; sequences are numbered from 0."""
    plan = _Plan(counts, params)
    plan.place_large()
    plan.place_small()
    return plan.placements


class _Plan:
    def __init__(self, counts: np.ndarray, params: PackParams):
        self.counts, self.params = counts, params
        self.placements: list[Placement] = []
        self.used = 0
        self.ranks = np.zeros(len(counts), np.int64)
        self.gaps: list[tuple[int, int, int]] = []  # (free tokens, first sequence, sequences), sorted

    def _put(self, length: int, first: int, sequences: int, each: int, free: int) -> None:
        self.placements.append(Placement(length, int(self.ranks[length]), first, sequences, each,
                                         self.params.capacity - free))
        self.ranks[length] += sequences * each

    def _groups(self) -> list[list[list[int]]]:
        """Large lengths, longest first, in groups of equal cardinality: [length, pieces] runs."""
        lengths = [n for n in range(len(self.counts) - 1, self.params.small, -1) if self.counts[n]]
        total = int(sum(self.counts[n] for n in lengths))
        size = max(1, -(-total // self.params.groups))
        groups: list[list[list[int]]] = []
        room = 0
        for length in lengths:
            left = int(self.counts[length])
            while left:
                if not room:
                    groups.append([])
                    room = size
                take = min(room, left)
                groups[-1].append([length, take])
                room, left = room - take, left - take
        return groups

    def place_large(self) -> None:
        groups = self._groups()
        sizes = [g[0][0] for g in groups]
        left = [sum(n for _, n in g) for g in groups]
        for largest in range(len(groups)):
            while left[largest]:
                chosen = _fullest(sizes, left, largest, self.params.capacity)
                times = min(left[g] // chosen.count(g) for g in set(chosen))
                for g in chosen:
                    left[g] -= times
                self._substitute([_take(groups[g], times) for g in chosen], times)

    def _substitute(self, slots: list[list[list[int]]], times: int) -> None:
        """Put real pieces in the places of a configuration used ``times`` times."""
        while times:
            same = min(slot[0][1] for slot in slots)
            free = self.params.capacity
            for slot in slots:
                length = slot[0][0]
                self._put(length, self.used, same, 1, free)
                free -= length
                slot[0][1] -= same
                if not slot[0][1]:
                    slot.pop(0)
            if free:
                insort(self.gaps, (free, self.used, same))
            self.used += same
            times -= same

    def place_small(self) -> None:
        for length in range(min(self.params.small, len(self.counts) - 1), 0, -1):
            left = int(self.counts[length])
            while left:
                at = bisect_left(self.gaps, (length, -1, -1))
                if at < len(self.gaps):
                    free, first, sequences = self.gaps.pop(at)
                else:
                    free, first = self.params.capacity, self.used
                    sequences = -(-left // (free // length))
                    self.used += sequences
                each = min(free // length, left)
                full = min(sequences, left // each)
                self._put(length, first, full, each, free)
                left -= full * each
                if free > each * length:
                    insort(self.gaps, (free - each * length, first, full))
                if full < sequences:
                    insort(self.gaps, (free, first + full, sequences - full))


def _take(group: list[list[int]], pieces: int) -> list[list[int]]:
    """Remove the first ``pieces`` pieces of a group's runs and return them."""
    out = []
    while pieces:
        run = group[0]
        taken = min(run[1], pieces)
        out.append([run[0], taken])
        run[1] -= taken
        pieces -= taken
        if not run[1]:
            group.pop(0)
    return out


def _fullest(sizes: list[int], left: list[int], largest: int, capacity: int) -> list[int]:
    """Groups whose rounded sizes, with the largest one left, fill a sequence best."""
    room = capacity - sizes[largest]
    reach, steps = 1, []  # bit s of reach: the sizes so far can sum to s
    mask = (1 << (room + 1)) - 1
    for g in range(largest, len(sizes)):
        for _ in range(min(left[g] - (g == largest), room // sizes[g])):
            steps.append((g, reach))
            reach |= (reach << sizes[g]) & mask
    total, chosen = reach.bit_length() - 1, [largest]
    for g, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(g)
            total -= sizes[g]
    return chosen


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, params: PackParams = PackParams(),
                 with_ids: bool = False) -> DataFrame:
    """Tokenize documents and cut those longer than a sequence into pieces.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, if asked
    for, ``ids``. All pieces but the first are full. A null text has only its end id.
    """
    capacity = params.capacity

    def scan(batches):
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            for first, ids, bounds in encode(batch.column(1)):
                rows, out, kept = len(bounds) - 1, [], []
                for row in range(rows):
                    own = np.append(ids[bounds[row]:bounds[row + 1]], np.uint32(params.end_id)).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        out.append((first + row, piece, a, b - a, zlib.crc32(own[a:b])))
                        if with_ids:
                            kept.append(own[a:b].astype(np.int32))
                row, piece, start, length, crc = np.array(out, np.int64).T
                columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                           pa.array(start), pa.array(length), pa.array(crc)]
                if with_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, _PIECES + ", ids array<int>" * with_ids)


def pack_pieces(pieces: DataFrame, params: PackParams = PackParams()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to the capacity.

    Sequences are filled without gaps from offset 0. Other columns are kept; an
    empty table gives an empty result.
    """
    checkpoint_root(pieces.sparkSession)
    dealt = pieces.withColumn("_part", F.spark_partition_id()).checkpoint()
    counted = dealt.groupBy("length", "_part").agg(F.count("*").alias("_pieces")).checkpoint()
    counts = np.zeros(params.capacity + 1, np.int64)
    for row in counted.groupBy("length").agg(F.sum("_pieces").alias("pieces")).collect():
        counts[row["length"]] = row["pieces"]
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("length", "_part", F.coalesce(F.sum("_pieces").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy(F.lit(0))
    ranked = (dealt.withColumn("_row", F.row_number().over(within))
              .join(starts, ["length", "_part"])
              .withColumn("_rank", F.col("_before") + F.col("_row") - 1).drop("_part", "_row", "_before"))
    placed = sorted(plan_sequences(counts, params), key=lambda p: (p.length, p.rank))
    table = pieces.sparkSession.sparkContext.broadcast(
        np.array([[p.length, p.rank, p.first, p.each, p.offset] for p in placed], np.int64).reshape(-1, 5).T)

    names = pieces.columns

    def place(batches):
        lengths, ranks, firsts, each, offsets = table.value
        keys = lengths << 48 | ranks
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted(keys, length << 48 | rank, "right") - 1
            nth = rank - ranks[at]
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(firsts[at] + nth // each[at]), pa.array(offsets[at] + nth % each[at] * length)],
                [*names, "sequence_id", "offset"])

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(place, schema)
