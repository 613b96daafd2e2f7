"""Every job runs to completion on the smallest data folder."""

from __future__ import annotations

import inspect

import pytest

from nightledger.plans import jobs
from tests.conftest import data_dir

JOB_NAMES = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "base_dir"])


def test_every_job_is_listed():
    assert len(JOB_NAMES) >= 70


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_runs(spark, name):
    df = getattr(jobs, name)(spark, f"{data_dir()}/sf0.001")
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
