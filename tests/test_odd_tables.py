"""Every job runs over the odd tables (nulls, repeated rows, repeated keys)."""

import inspect
import os

import pytest

from souq import jobs
from tests.conftest import data_root

NAMES = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "souq.jobs" and not name.startswith("_")
)


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_tables(spark, name):
    odd = os.path.join(data_root(), "odd")
    df = getattr(jobs, name)(spark, odd)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
