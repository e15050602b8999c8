import datetime as dt
import json
from collections import Counter

import pytest

from gridsurge.operators.archiving import archive_records, read_archive
from gridsurge.plans.archive import archive_topics
from gridsurge.plans.streams import land_archive_files
from gridsurge.sources.archive import archive_json_read

from . import reference as ref

START = dt.datetime(2025, 3, 11, 17)


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_every_record_is_archived_once(spark, request, tmp_path, name):
    tables = request.getfixturevalue(name)
    earliest = {}
    for table in ("driver_pings", "ride_requests"):
        for r in ref.load(tables, table):
            key = r["topic"], r["topic_partition"], r["record_offset"]
            if key not in earliest or r["arrival_ts"] < earliest[key][0]:
                earliest[key] = r["arrival_ts"], ref.payload_text(r["value"])
    expected = Counter((t.replace(minute=0, second=0, microsecond=0), *key, t.replace(microsecond=t.microsecond // 1000 * 1000), text)
                       for key, (t, text) in earliest.items())
    path = str(tmp_path / "archive")
    for _ in range(2):  # the second run finds nothing to add
        assert Counter(tuple(r) for r in archive_topics(spark, tables, path).collect()) == expected


def test_lines_survive_any_payload_and_a_partly_deleted_topic(spark, tmp_path):
    """Made-up records with line breaks, quotes, control and non-ASCII characters."""
    payloads = [b"a\nb\r\nc\rd", b'{"x": "\\"\\u2028"}', " \u0085\x00\x1b\U0001F525".encode(), b"", None, b"\xff{", b"  "]
    rows = [("topic=a/b c", 1, i, p, START + dt.timedelta(minutes=20 * i)) for i, p in enumerate(payloads)]
    frame = spark.createDataFrame(rows, "topic string, topic_partition int, record_offset long, value binary, arrival_ts timestamp")
    path = str(tmp_path / "archive")
    archive_records(frame.where("record_offset < 5"), path)
    archive_records(frame.where("record_offset > 3"), path)  # the first ones are gone from the topic
    archive_records(frame.limit(0), path)
    got = read_archive(spark, path).orderBy("record_offset").collect()
    assert all(r.ok for r in got) and [r.payload for r in got] == [ref.payload_text(p) for p in payloads]
    assert [r.folder_hour for r in got] == [r[4].replace(minute=0) for r in rows]
    files = list((tmp_path / "archive").rglob("part-*.txt"))
    assert sum(len(f.read_bytes().splitlines()) >= 1 for f in files) == len(files)
    assert {json.loads(line)["topic"] for f in files for line in f.read_text("utf-8").split("\n") if line} == {"topic=a/b c"}
    lines = spark.read.text(path).selectExpr("'f' as file_name", "0L as line_no", "value as line")
    assert archive_json_read(lines).count() == len(payloads)


def test_one_large_archive_file_is_landed_by_several_tasks(spark, tmp_path):
    """Made-up lines that one task reads; each part lands in order and none is lost."""
    lines = spark.range(1, 4001, numPartitions=1).selectExpr("'a' as file_name", "int(id) as line_no", "string(id) as line")
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8kb", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        land_archive_files(lines, str(tmp_path / "files"))
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    parts = [[int(n) for n in f.read_text().split()] for f in (tmp_path / "files").rglob("part-*")]
    assert len(parts) > 1 and all(part == sorted(part) for part in parts)
    assert sorted(n for part in parts for n in part) == list(range(1, 4001))
