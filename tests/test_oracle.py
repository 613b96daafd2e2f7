"""Every query with an SQL statement of its result gives the same rows in Spark and DuckDB.

Both engines read the same Parquet tables; results are compared as
multisets with doubles rounded to 6 decimals.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from nightledger.plans import jobs
from nightledger.plans.oracle import ORACLE_SQL
from nightledger.sources.raw import RAW_SCHEMAS
from tests.conftest import data_dir, normalize_rows


def folders():
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        return []
    out = [f"{base}/sf0.01"]
    if os.path.isdir(f"{base}/odd"):
        out.append(f"{base}/odd")
    return out


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for table in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("folder", folders() or [None])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql_statement(spark, name, folder):
    if folder is None:
        data_dir()
    df = getattr(jobs, name)(spark, folder)
    expected, cols = duck_rows(folder, ORACLE_SQL[name])
    assert df.columns == cols
    got = normalize_rows(df.collect())
    want = normalize_rows(expected)
    assert len(got) == len(want)
    assert got == want
