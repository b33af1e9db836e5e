"""Plan shape: every job runs on JVM built-ins and equi-joins only.

No Python UDF evaluation, no nested-loop join and no cartesian product in
any job's plan (streams are checked through the batch jobs they mirror).
"""

import contextlib
import inspect
import io

import pytest

from souq import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "PythonUDF")

BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "souq.jobs" and not name.startswith("_") and not name.startswith("stream_")
)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_nested_loops(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    plan = buf.getvalue()
    found = [b for b in BANNED if b in plan]
    assert not found, f"{name}: {found}"
