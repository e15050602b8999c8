"""Session settings the engine relies on, and where it keeps scratch state.

Payloads may repeat a key; the job reads the last value, which Spark's JSON
variant parser only allows with ``spark.sql.variant.allowDuplicateKeys``.
All windows are defined in UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every query of the engine depends on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "gridsurge",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**RECOMMENDED_CONF, **REQUIRED_CONF}
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local-mode session without it gets a fresh private folder, so tests can run.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; the engine keeps "
                "stream checkpoints and intermediate tables there")
        root = tempfile.mkdtemp(prefix="gridsurge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of queries that are built inside as soon as they have run.

    Otherwise they stay on the executors' disks until the driver's garbage collector gets to them.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(frame: DataFrame) -> DataFrame:
    """A checkpoint of ``frame`` that leaves no shuffle files behind."""
    with brief_shuffles(frame.sparkSession):
        return frame.select("*").checkpoint()


def packed(frame: DataFrame) -> DataFrame:
    """Like ``stored``, for large tables: the checkpoint holds compressed Arrow batches, a fraction of the size of rows."""
    # Arrow's threads do not survive the fork that starts a Python worker.
    writing, reading = {"compression": "zstd", "use_threads": False}, {"use_threads": False}

    def pack(batches):
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(**writing)) as out:
                out.write_batch(batch)
            yield pa.RecordBatch.from_pydict({"data": [sink.getvalue().to_pybytes()]})

    def unpack(batches):
        for batch in batches:
            for data in batch.column(0):
                yield from pa.ipc.open_stream(data.as_buffer(), options=pa.ipc.IpcReadOptions(**reading))

    return stored(frame.mapInArrow(pack, "data binary")).mapInArrow(unpack, frame.schema)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for one run of one job, under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/gridsurge/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
