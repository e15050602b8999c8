"""The queries that have a SQL statement, compared with DuckDB running it."""

import datetime as dt

import duckdb
import pytest
from gridsurge.plans import streams
from gridsurge.streaming.sources import DRIVER_SOURCE_SQL


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("driver_pings", "ride_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def test_driver_source_matches_duckdb(spark, data_root):
    tables = f"{data_root}/sf0.001"
    cols, expected = duck(tables, DRIVER_SOURCE_SQL)
    got = streams.driver_source(spark, tables)
    assert got.columns == cols
    def key(r):
        return (r[0], r[1], r[2], r[4], r[3] or b"")

    assert sorted((tuple(map(norm, r)) for r in got.collect()), key=key) == \
        sorted((tuple(map(norm, r)) for r in expected), key=key)
