"""Queries with a plain-SQL statement, compared with DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from roadpulse import jobs
from roadpulse.oracles import oracle_queries

TABLES = ["sensors", "sensor_messages", "lake_lines", "lake_files", "offset_commits"]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(oracle_queries()[name])
    want = sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=repr)
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == rel.columns
    got = sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)
    assert got == want
