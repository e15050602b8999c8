"""Cut a corpus into contiguous shards of nearly equal bytes.

The documents are put in one global order, by text hash and then id, so that equal
texts stand together. Every partition of that order reports its totals; prefix sums
over these few numbers give each partition its global byte and row offset, and each
then places its own documents. No task ever sees more than its partition.

A run of equal texts goes to one shard as a whole, unless it holds more bytes than the
largest document; then it may be cut. So shard sizes differ from the target by at most
about one large document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsurge.session import checkpoint_root


@dataclass
class _Cuts:
    """What a partition must know of the others, by partition number."""

    total: int
    largest: int
    offset: dict[int, int]
    run_start: dict[tuple[int, int], int]
    run_size: dict[tuple[int, int], int]


def byte_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard of every document (``doc_id``, ``text``).

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; a null text has no
    bytes), ``text_crc32`` (unsigned), ``shard`` (0 to ``shards`` - 1, contiguous in the
    global order) and ``slot`` (the document's place in its shard, gapless from 0).
    Repeated rows each get a slot of their own. Small inputs may leave shards empty.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    ordered = (docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                           F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("run"))
               .repartitionByRange("run", "doc_id").sortWithinPartitions("run", "doc_id")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    cuts = docs.sparkSession.sparkContext.broadcast(_cuts(ordered))
    placed = ordered.mapInArrow(_placer(cuts, shards), "doc_id long, size long, text_crc32 long, part int, row long, shard int").checkpoint()

    # Rows of each shard that lie in earlier partitions: one number per partition and shard it meets.
    held = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"), F.min("row").alias("first")).collect()
    before, seen = {}, [0] * shards
    for r in sorted(held, key=lambda r: r["part"]):
        before[r["part"], r["shard"]] = seen[r["shard"]] - r["first"]
        seen[r["shard"]] += r["rows"]
    shifts = docs.sparkSession.sparkContext.broadcast(before)

    def number(batches):
        for batch in batches:
            part, row, shard = (batch.column(c).to_numpy() for c in ("part", "row", "shard"))
            shift = np.zeros(len(row), np.int64)
            for own in np.unique(np.stack([part, shard]), axis=1).T:
                shift[(part == own[0]) & (shard == own[1])] = shifts.value[tuple(own.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "size", "text_crc32", "shard")), pa.array(row + shift)],
                ["doc_id", "size", "text_crc32", "shard", "slot"])

    return placed.mapInArrow(number, "doc_id long, size long, text_crc32 long, shard int, slot long")


def _cuts(ordered: DataFrame) -> _Cuts:
    """Prefix sums over the partitions' totals, and the runs that touch partition edges."""
    edges = ordered.groupBy("part").agg(F.sum("size").alias("size"), F.max("size").alias("largest"),
                                        F.min("run").alias("first"), F.max("run").alias("last"))
    parts = edges.collect()
    # Only the first and last run of a partition can go on in another one.
    at_edge = edges.select("part", F.explode(F.array_distinct(F.array("first", "last"))).alias("run"))
    runs = ordered.join(F.broadcast(at_edge), ["part", "run"]).groupBy("part", "run").agg(F.sum("size").alias("size")).collect()
    size = {(r["part"], r["run"]): r["size"] for r in runs}
    cuts = _Cuts(0, max((p["largest"] for p in parts), default=0), {}, {}, {})
    first_at: dict[int, int] = {}
    whole: dict[int, int] = {}
    for p in sorted(parts, key=lambda p: p["part"]):
        cuts.offset[p["part"]] = cuts.total
        cuts.total += p["size"]
        for run, start in ((p["first"], cuts.offset[p["part"]]), (p["last"], cuts.total - size[p["part"], p["last"]])):
            first_at.setdefault(run, start)
        for run in {p["first"], p["last"]}:
            whole[run] = whole.get(run, 0) + size[p["part"], run]
    for part, run in size:
        cuts.run_start[part, run], cuts.run_size[part, run] = first_at[run], whole[run]
    return cuts


def _placer(cuts, shards: int):
    """Gives each document the shard in which the middle of its run, or its own middle, lies."""

    def place(batches):
        # A partition's rows are small and few enough to hold: ids and numbers, no texts.
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        known = cuts.value
        part = table["part"][0].as_py()
        size, run = table["size"].to_numpy(), table["run"].to_numpy()
        start = known.offset[part] + np.cumsum(size) - size
        heads = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
        rows = np.diff(np.append(heads, len(run)))
        run_start, run_size = start[heads].copy(), np.add.reduceat(size, heads)
        for at in {0, len(heads) - 1}:
            run_start[at] = known.run_start[part, int(run[heads[at]])]
            run_size[at] = known.run_size[part, int(run[heads[at]])]
        together = np.repeat(run_size <= known.largest, rows)
        middle = np.where(together, np.repeat(2 * run_start + run_size, rows), 2 * start + size)
        shard = [min(shards - 1, int(m) * shards // (2 * known.total)) for m in middle.tolist()]
        yield pa.RecordBatch.from_arrays(
            [*(table[c].combine_chunks() for c in ("doc_id", "size", "text_crc32", "part")),
             pa.array(np.arange(len(run))), pa.array(shard, pa.int32())],
            ["doc_id", "size", "text_crc32", "part", "row", "shard"])

    return place
