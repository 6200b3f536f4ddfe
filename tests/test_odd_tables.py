"""Every job runs over the small tables with NULLs, repeated rows and repeated keys."""

import inspect
import os

import pytest

from costlens.plans import jobs

JOB_NAMES = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_runs_on_odd_tables(spark, data_dir, name):
    tables_dir = os.path.join(os.path.dirname(os.path.join(data_dir, "sf0.001")), "odd")
    if not os.path.isdir(tables_dir):
        pytest.skip("no odd tables next to the scale folders")
    df = getattr(jobs, name)(spark, tables_dir)
    rows = df.collect()
    assert all(len(r) == len(df.columns) for r in rows)
