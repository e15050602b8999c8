import time
from pathlib import Path

from pyspark.sql import functions as F

from gridsurge.session import packed, stored


def shuffle_blocks(spark):
    blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllBlocks().mkString(" ")
    return {b for b in blocks.split() if b.startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_blocks(spark)
    counts = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(100):  # they are removed in the background
        if not shuffle_blocks(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_blocks(spark) - before
    assert counts.agg(F.sum("count")).first()[0] == 1000 and counts.count() == 7


def test_a_packed_table_takes_less_disk_than_its_values(spark):
    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def used():
        return sum(f.stat().st_size for f in root.rglob("*") if f.is_file())

    before, rows = used(), 50_000
    table = packed(spark.range(rows).select("id", (F.col("id") % 7).alias("k")))
    assert used() - before < 16 * rows
    assert table.agg(F.count("*"), F.sum("id"), F.sum("k")).first()[:] == (rows, rows * (rows - 1) // 2, sum(i % 7 for i in range(rows)))
