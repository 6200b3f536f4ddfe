"""Keyed loads append to the months of the batch and leave all stored files alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costlens.functions.columns import utc_date
from costlens.session import new_work_dir
from costlens.sources import loading
from costlens.sources.store import TableStore

SCHEMA = "id string, state string, start_time timestamp, snapshot_time timestamp"


def at(month):
    return dt.datetime(2024, month, 3, 12, tzinfo=dt.timezone.utc)


@pytest.fixture()
def load(spark):
    store = TableStore(spark, new_work_dir(spark, "test-months"))

    def load(rows, **options):
        batch = spark.createDataFrame([(i, s, start and at(start), at(seen)) for i, s, start, seen in rows], SCHEMA)
        table = loading.load_batch(batch, store, "runs", ["id"], month=utc_date(F.col("start_time")), **options)
        return sorted((r.id or "-", r.state) for r in table.collect())
    load.files = lambda: {(f.rsplit("/load_month=", 1)[1].split("/")[0], f) for f in store.read("runs").inputFiles()}
    return load


def test_a_load_writes_only_to_its_months(load):
    load([("a", "RUNNING", 1, 1), ("b", "SUCCESS", 2, 2), ("none", "SUCCESS", None, 2)])
    before = load.files()
    batch = [("b", "FAILED", 2, 3), ("c", "SUCCESS", 2, 3), ("d", "SUCCESS", 3, 3)]
    expected = [("a", "RUNNING"), ("b", "FAILED"), ("c", "SUCCESS"), ("d", "SUCCESS"), ("none", "SUCCESS")]
    assert load(batch) == expected
    after = load.files()
    assert before < after
    assert {month for month, _ in after - before} == {"2024-02", "2024-03"}
    # The same batch again writes nothing.
    assert load(batch) == expected and load.files() == after


def test_a_key_whose_time_moves_stays_single(load):
    load([("a", "PENDING", None, 1), ("b", "RUNNING", 1, 1), (None, "x", 1, 1)])
    assert load([("a", "RUNNING", 2, 2), ("b", "SUCCESS", 3, 2), (None, "y", 2, 2)]) == [
        ("-", "y"), ("a", "RUNNING"), ("b", "SUCCESS")]
    # An older snapshot that arrives late changes nothing.
    assert load([("a", "PENDING", None, 1)]) == [("-", "y"), ("a", "RUNNING"), ("b", "SUCCESS")]


def test_insert_only_keeps_present_keys(load):
    load([("a", "RUNNING", 1, 1)])
    assert load([("a", "SUCCESS", 1, 2), ("b", "SUCCESS", 1, 2)], mode="insert") == [("a", "RUNNING"), ("b", "SUCCESS")]
