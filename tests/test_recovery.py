"""Loads that stop halfway lose nothing once they run again."""

import pytest

from costlens.plans import ingest
from costlens.session import new_work_dir
from costlens.sources.store import TableStore
from costlens.sources.tables import read_table


@pytest.fixture()
def store(spark):
    return TableStore(spark, new_work_dir(spark, "test-recovery"))


def test_a_load_that_stops_between_its_tables_is_completed_by_the_next(spark, data_dir, store, monkeypatch):
    pages = read_table(spark, f"{data_dir}/sf0.001", "api_pages")
    whole = TableStore(spark, new_work_dir(spark, "test-recovery"))
    expected = [table.count() for table in ingest.load_runs_and_tasks(pages, whole)]
    written = []

    def stops_after_one(batch, store, name, key, **options):
        if written:
            raise RuntimeError("stopped")
        written.append(name)
        return load_batch(batch, store, name, key, **options)

    load_batch = ingest.load_batch
    monkeypatch.setattr(ingest, "load_batch", stops_after_one)
    with pytest.raises(RuntimeError):
        ingest.load_runs_and_tasks(pages, store)
    monkeypatch.undo()
    assert [table.count() for table in ingest.load_runs_and_tasks(pages, store)] == expected


def test_rows_of_an_unfinished_append_are_not_read(spark, store):
    first = spark.createDataFrame([(1, "a")], "id int, name string")
    store.append("t", first)
    store.append("t", spark.createDataFrame([(2, True)], "id int, extra boolean"))
    # What a writer that died before its commit leaves behind.
    first.write.parquet(f"{store.snapshots('t')[-1]}/_temporary/0/task_0")
    first.write.parquet(f"{store.snapshots('t')[-1]}/.spark-staging-0/load_id=0")
    assert sorted(tuple(r) for r in store.read("t").select("id", "name", "extra").collect()) == [
        (1, "a", None), (2, None, True)]
    store.append("t", first)
    assert store.read("t").count() == 3
