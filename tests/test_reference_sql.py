"""Every job with a DuckDB reference statement matches it on the sf0.01 tables."""

import os

import pytest

from costlens.plans import jobs
from costlens.plans.reference_sql import reference_sql
from tests.compare import compare_rows, duckdb_rows

REFERENCES = reference_sql()
# Jobs whose output includes map columns (compared as sets of entries).
MAP_COLUMNS = {"usage_cost": ("custom_tags",), "remove_duplicates": ("custom_tags",),
               "distinct_usage_rows": ("custom_tags",), "list_duplicates": ("custom_tags",)}
# The sf0.01 tables, and the small tables with NULLs, repeated rows and keys.
SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCES))
def test_job_matches_reference(spark, data_dir, name, scale):
    tables_dir = os.path.join(data_dir, scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    df = getattr(jobs, name)(spark, tables_dir)
    columns, expected = duckdb_rows(tables_dir, REFERENCES[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns], (df.columns, columns)
    maps = [df.columns.index(c) for c in MAP_COLUMNS.get(name, ())]
    actual = [tuple(r) for r in df.collect()]
    problems = compare_rows(actual, expected, maps)
    assert not problems, "\n".join(problems)
