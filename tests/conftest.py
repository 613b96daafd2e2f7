"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1
(and the small ``odd`` copy with nulls and repeats, when present).
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from nightledger.session import build_session


def data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path


def make_session():
    """A local session; its shared folder is the configured spark.checkpoint.dir,
    or a fresh scratch folder when none is configured."""
    session = build_session("local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def spark():
    session = make_session()
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows) -> list:
    """Rows as sorted tuples with floats rounded, for multiset comparison."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))
