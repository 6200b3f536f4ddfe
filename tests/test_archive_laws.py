"""Archiving several tables, merging redelivered history, and the gaps that loading leaves."""

import datetime as dt
import json

import pytest

from costlens.operators import extract
from costlens.plans import jobs
from costlens.session import new_work_dir
from costlens.sources import loading
from costlens.sources.store import TableStore

UTC = dt.timezone.utc
HISTORY = "statement_id string, statement_text string, read_rows bigint, start_time timestamp"


def at(hour):
    return dt.datetime(2024, 7, 1, hour, tzinfo=UTC)


@pytest.fixture()
def store(spark):
    return TableStore(spark, new_work_dir(spark, "test-archive"))


def test_archives_report_what_the_cursor_left_behind(spark, store):
    schema = "k string, t timestamp, tags map<string,string>"
    store.replace("facts", spark.createDataFrame([("a", at(2), {"x": "1", "y": "2"}), ("gone", at(3), None)], schema))
    source = spark.createDataFrame([
        ("a", at(2), {"y": "2", "x": "1"}), ("a", at(2), {"x": "1", "y": "2"}), ("late", at(1), {}), ("late", at(1), None),
        ("new", at(4), None), ("new", at(4), None), ("undated", None, None)], schema)
    tables = {"facts": (source, "t"), "fresh": (source, "t")}
    first = {r.table_name: tuple(r[1:]) for r in loading.archive_tables(tables, store).collect()}
    naive = at(3).replace(tzinfo=None)
    # Of the two copies of "a" the archive has one; both late rows and the undated one are behind.
    assert first == {"facts": ("t", naive, 2, 2, 4, 4), "fresh": ("t", None, 0, 6, 6, 1)}
    second = {r.table_name: tuple(r[3:]) for r in loading.archive_tables(tables, store).collect()}
    assert second == {"facts": (4, 0, 4, 4), "fresh": (6, 0, 6, 1)}


def test_a_merge_never_changes_stored_statements(spark, data_dir, monkeypatch, store):
    def merge(rows):
        monkeypatch.setattr(jobs, "read_table", lambda *_: spark.createDataFrame(rows, HISTORY))
        return sorted(tuple(r)[:3] for r in jobs.merge_query_history(spark, "", warehouse=store.root).collect())

    assert merge([]) == [] and not store.exists("query_history")
    assert merge([("1", "one", None, at(1))]) == [("1", "one", None)]
    # A column that is NULL throughout the batch is not stored.
    assert store.read("query_history").columns == ["statement_id", "statement_text", "start_time"]
    batch = [("1", "changed", 5, at(1)), ("2", "two", 5, at(2)), ("2", "two", 5, at(2)), ("2", "other", 5, at(2))]
    merged = [("1", "one", None), ("2", "other", 5), ("2", "two", 5)]
    assert merge(batch) == merged and merge(batch) == merged


def _page(spark, hour, *runs):
    records = [{"run_id": i, "job_id": 9, "start_time": start, "state": {"life_cycle_state": "X", "result_state": result}}
               for i, start, result in runs]
    return ("https://ws-1.0.cloud.example.net/api/2.1/jobs/runs/list", at(hour), 200, json.dumps({"runs": records}))


def test_load_gaps(spark):
    pages = [
        _page(spark, 0, (1, 10, None), (2, 20, None), (3, 30, "SUCCESS"), (4, 100, None)),
        _page(spark, 1, (2, 20, "FAILED")),
        # Unfinished before; blank is no result; finished before; at the cursor; unseen below, at and above it.
        _page(spark, 3, (1, 10, " "), (2, 20, "SUCCESS"), (3, 30, "FAILED"), (4, 100, "SUCCESS"), (5, 99, None), (6, 100, "SUCCESS")),
        _page(spark, 4, (1, 10, "SUCCESS"), (7, 101, "SUCCESS"))]
    other = ("https://ws-2.0.cloud.example.net/api/2.1/jobs/runs/list", *pages[2][1:])
    found = []
    for copies in (1, 2):
        table = spark.createDataFrame((pages + [other]) * copies, "source_url string, fetched_at timestamp, status_code int, body string")
        found.append(sorted(tuple(r) for r in extract.run_load_gaps(table, at(2)).collect()))
    assert found[0] == [("1", 1, 9, "UNFINISHED", 10, "X", "SUCCESS"), ("1", 5, 9, "MISSING", 99, None, None)]
    assert found[0] == found[1]
