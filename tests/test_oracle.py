"""Jobs against their reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pytest

from cobscope import jobs
from cobscope.oracle import ORACLE_SQL

TABLES = ["source_files", "source_records", "program_labels"]


def _duck(data_dir, sf, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{sf}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_dir, sf, name):
    cols, expected = _duck(data_dir, sf, ORACLE_SQL[name])
    got = getattr(jobs, f"{name}_job")(spark, f"{data_dir}/{sf}")
    assert got.columns == cols
    rows = sorted(tuple(_norm(v) for v in r) for r in got.collect())
    assert rows == sorted(tuple(_norm(v) for v in r) for r in expected)
