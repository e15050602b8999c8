"""Finds the keys that many rows have in common before any of them is moved.

Word runs and index keys are many, and most occur once. To tell which do not, every task
sends only 36 bits of each key, packed into one row per part of the key space. The repeated
ones make a filter that all tasks hold, so a second scan can leave out the rest at its source.
A filter never misses a key and lets few others pass, so exact counts follow as before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsurge.session import brief_shuffles, stored

#: A mark is the first PART_BITS + 24 bits of a key; marks with the same first PART_BITS form a part.
PART_BITS = 12
#: Keys that a task holds before it packs them.
HELD_KEYS = 1_000_000
_UNUSED = np.uint64(64 - PART_BITS - 24)


class KeyFilter:
    """Tells which 64-bit keys may be in a table: never misses one, and lets few others pass."""

    def __init__(self, table: DataFrame, most_bits: int = 29):
        self.size = table.count()
        self.bits = min(most_bits, max(10, (16 * self.size).bit_length()))
        place = F.shiftrightunsigned("key", 64 - self.bits)
        with brief_shuffles(table.sparkSession):
            found = table.groupBy(F.shiftright(place, 5).alias("at")).agg(
                F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(31).cast("int"))).alias("set")).toArrow()
        self.cells = np.zeros(1 << (self.bits - 5), np.uint32)
        self.cells[found["at"].to_numpy()] = found["set"].to_numpy().astype(np.uint32)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - self.bits)
        return (self.cells[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)


def _packed(keys: list[np.ndarray], least: int) -> pa.RecordBatch:
    """One row per part with its marks, three bytes each; a mark is kept ``least`` times at most."""
    marks = np.sort(np.concatenate(keys) >> _UNUSED)
    more = np.ones(len(marks), bool)
    more[least:] = marks[least:] != marks[:-least]
    marks = marks[more]
    parts, starts = np.unique(marks >> np.uint64(24), return_index=True)
    data = np.ascontiguousarray(marks.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3])
    offsets = (3 * np.append(starts, len(marks))).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), packed], ["part", "marks"])


def _unpacked(rows: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 3).astype(np.uint64)
    return data[:, 0] | data[:, 1] << np.uint64(8) | data[:, 2] << np.uint64(16)


def repeated_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int) -> KeyFilter:
    """Filter for the keys that come up ``least`` times or more over all ``rows``.

    ``keys_of`` gives the keys of a batch of rows as arrays of 64-bit hashes.
    """

    def scan(batches):
        held, count = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                count += len(keys)
                if count >= HELD_KEYS:
                    yield _packed(held, least)
                    held, count = [], 0
        if count:
            yield _packed(held, least)

    def repeated(part: int, packed: list[bytes]) -> pa.RecordBatch:
        marks = np.sort(_unpacked(packed))
        marks = np.unique(marks[least - 1:][marks[least - 1:] == marks[:max(0, len(marks) - least + 1)]])
        keys = (marks | np.uint64(part << 24)) << _UNUSED
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    def count(batches):
        part, packed = None, []
        for batch in batches:
            for own, marks in zip(*(c.to_pylist() for c in batch.columns)):
                if own != part and packed:
                    yield repeated(part, packed)
                    packed = []
                part = own
                packed.append(marks)
        if packed:
            yield repeated(part, packed)

    return KeyFilter(rows.mapInArrow(scan, "part int, marks binary").repartition("part").sortWithinPartitions("part")
                     .mapInArrow(count, "key long").transform(stored))
