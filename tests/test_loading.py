"""Incremental archive, keyed loads, snapshot replacement and duplicate repair."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costlens.operators import quality
from costlens.sources import loading
from costlens.sources.store import TableStore
from costlens.streaming.archive import archive_stream, read_archive

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="costlens-store-"))


def test_archive_appends_only_above_watermark(spark, store):
    first = spark.createDataFrame([("a", ts(1)), ("b", ts(2))], "k string, t timestamp")
    loading.archive_incremental(first, store, "facts", "t")
    later = spark.createDataFrame([("b", ts(2)), ("late", ts(1, 5)), ("c", ts(3)), ("n", None)],
                                  "k string, t timestamp")
    archived = loading.archive_incremental(later, store, "facts", "t")
    assert sorted(r.k for r in archived.collect()) == ["a", "b", "c"]
    again = loading.archive_incremental(later, store, "facts", "t")
    assert again.count() == 3


def test_archive_adds_new_columns(spark, store):
    loading.archive_incremental(spark.createDataFrame([("a", ts(1))], "k string, t timestamp"),
                                store, "facts", "t")
    wider = spark.createDataFrame([("b", ts(2), 5)], "k string, t timestamp, extra int")
    archived = loading.archive_incremental(wider, store, "facts", "t")
    rows = {r.k: r.extra for r in archived.collect()}
    assert rows == {"a": None, "b": 5}


def test_load_batch_merges_newer_snapshot_and_is_idempotent(spark, store):
    first = spark.createDataFrame([("1", "RUNNING", ts(1)), ("2", "SUCCESS", ts(1))],
                                  "id string, state string, snapshot_time timestamp")
    loading.load_batch(first, store, "runs", ["id"])
    second = spark.createDataFrame([("1", "SUCCESS", ts(2)), ("3", "FAILED", ts(2))],
                                   "id string, state string, snapshot_time timestamp")
    table = loading.load_batch(second, store, "runs", ["id"])
    assert {r.id: r.state for r in table.collect()} == {"1": "SUCCESS", "2": "SUCCESS", "3": "FAILED"}
    again = loading.load_batch(second, store, "runs", ["id"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in table.collect())
    empty = spark.createDataFrame([], "id string, state string, snapshot_time timestamp")
    files = store.read("runs").inputFiles()
    loading.load_batch(empty, store, "runs", ["id"])
    assert store.read("runs").inputFiles() == files


def test_incremental_by_partition(spark):
    target = spark.createDataFrame([("w1", 10), ("w1", 20)], "workspace_id string, start_time bigint")
    batch = spark.createDataFrame([("w1", 19), ("w1", 20), ("w1", 25), ("w2", 1)],
                                  "workspace_id string, start_time bigint")
    inclusive = loading.incremental_by_partition(batch, target, "start_time")
    assert sorted(tuple(r) for r in inclusive.collect()) == [("w1", 20), ("w1", 25), ("w2", 1)]
    strict = loading.incremental_by_partition(batch, target, "start_time", inclusive=False)
    assert sorted(tuple(r) for r in strict.collect()) == [("w1", 25), ("w2", 1)]


def test_snapshot_replace_replaces_rows_and_schema(spark, store):
    loading.snapshot_replace(spark.createDataFrame([(1, "a")], "x int, y string"), store, "dim")
    table = loading.snapshot_replace(spark.createDataFrame([(2,)], "x int"), store, "dim")
    assert table.columns == ["x"] and [r.x for r in table.collect()] == [2]
    kept = loading.snapshot_replace(spark.createDataFrame([], "x int"), store, "dim", skip_empty=True)
    assert [r.x for r in kept.collect()] == [2]


USAGE = ("record_id string, usage_start_time timestamp, ingestion_date date, record_type string, "
         "usage_quantity decimal(14,4), custom_tags map<string,string>")


def usage_rows(spark):
    d = dt.date(2024, 1, 5)
    rows = [("r1", ts(1), d, "ORIGINAL", Decimal("1"), {"a": "1", "b": "2"}),
            ("r1", ts(1), d, "ORIGINAL", Decimal("1"), {"b": "2", "a": "1"}),
            ("r1", ts(1), dt.date(2024, 1, 9), "RESTATEMENT", Decimal("2"), None),
            ("r2", ts(2), d, "ORIGINAL", Decimal("3"), {}),
            (None, ts(3), d, "ORIGINAL", Decimal("4"), None),
            (None, ts(3), d, "ORIGINAL", Decimal("4"), None)]
    return spark.createDataFrame(rows, USAGE)


def test_duplicate_counts_and_listing(spark):
    df = usage_rows(spark)
    assert quality.count_duplicates(df, ["record_id"]).first().surplus_rows == 3
    listed = quality.list_duplicates(df, ["record_id"],
                                     ["ingestion_date", "usage_start_time", "record_type"])
    got = sorted((r.record_id or "-", r.record_type) for r in listed.collect())
    assert got == [("-", "ORIGINAL"), ("r1", "ORIGINAL"), ("r1", "RESTATEMENT")]


def test_remove_duplicates_drops_every_copy(spark):
    kept = quality.remove_duplicates(usage_rows(spark), ["record_id"]).collect()
    assert sorted((r.record_id or "-") for r in kept) == ["-", "-", "r2"]


def test_distinct_rows_compares_maps_as_sets(spark):
    rows = quality.distinct_rows(usage_rows(spark)).collect()
    assert len(rows) == 4
    counts = quality.row_counts(usage_rows(spark)).first()
    assert (counts.row_count, counts.distinct_rows, counts.distinct_rows_without_nulls) == (6, 4, 2)


def test_repeat_rows_emits_exact_copies(spark):
    df = spark.createDataFrame([("a", 3), ("b", 25001)], "k string, n bigint")
    out = quality.repeat_rows(df, "n", chunk=10000)
    assert {r.k: r.c for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()} == {"a": 3, "b": 25001}


def test_stream_archive_restarts_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="costlens-stream-")
    schema = "k string, t timestamp"
    rows = [(f"k{i}", ts(1 + i % 20)) for i in range(40)] + [("dup", ts(5)), ("dup", ts(5))]
    df = spark.createDataFrame(rows, schema)
    landing, target, checkpoint = (os.path.join(work, p) for p in ("landing", "archive", "checkpoint"))
    # Newer rows arrive first; older (late) rows arrive after a restart.
    df.where(F.col("t") >= F.lit(ts(10))).write.parquet(os.path.join(landing, "part1"))
    archive_stream(spark, os.path.join(landing, "*"), df.schema, target, checkpoint)
    df.where(F.col("t") < F.lit(ts(10))).write.parquet(os.path.join(landing, "part2"))
    archive_stream(spark, os.path.join(landing, "*"), df.schema, target, checkpoint)
    archive_stream(spark, os.path.join(landing, "*"), df.schema, target, checkpoint)
    got = sorted(tuple(r) for r in read_archive(spark, target).collect())
    assert got == sorted(tuple(r) for r in df.collect())


def test_store_skips_incomplete_snapshots(spark, store):
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    # A newer snapshot without its success marker, as a stopped write leaves it.
    unfinished = os.path.join(store.table_dir("t"), "snapshot=99990101-000000-000000", "load_id=1")
    spark.createDataFrame([(2,)], "x int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    assert [r.x for r in store.read("t").collect()] == [1]
    # A table may be replaced by rows computed from itself, and by none.
    store.replace("t", store.read("t").selectExpr("x + 2 as x"))
    assert [r.x for r in store.read("t").collect()] == [3]
    store.replace("t", store.read("t").limit(0))
    assert store.read("t").count() == 0


def test_run_and_task_loads_are_idempotent(spark, data_dir, store):
    from costlens.plans import ingest
    from costlens.sources.tables import SourceTables
    pages = SourceTables(spark, os.path.join(data_dir, "sf0.001")).api_pages
    runs1, tasks1 = ingest.load_runs_and_tasks(pages, store)
    first = (sorted(tuple(r) for r in runs1.collect()), sorted(tuple(r) for r in tasks1.collect()))
    runs2, tasks2 = ingest.load_runs_and_tasks(pages, store)
    second = (sorted(tuple(r) for r in runs2.collect()), sorted(tuple(r) for r in tasks2.collect()))
    assert first == second
    assert len({r[0] for r in first[0]}) == len(first[0])


def test_remove_duplicates_keeping_the_first(spark):
    kept = quality.remove_duplicates(usage_rows(spark), ["record_id"], keep="first",
                                     order=["ingestion_date", "usage_start_time"]).collect()
    got = sorted(((r.record_id or "-"), r.record_type) for r in kept)
    assert got == [("-", "ORIGINAL"), ("r1", "ORIGINAL"), ("r2", "ORIGINAL")]


def test_hot_key_duplicates_stay_exact(spark):
    # One record id holds a third of the rows, as exact copies and as variants.
    d = dt.date(2024, 1, 5)
    hot = [("hot", ts(1), d, "ORIGINAL", Decimal("1"), {"a": "1"})] * 3000
    hot += [("hot", ts(1 + i % 9), d, "RESTATEMENT", Decimal(i), None) for i in range(2000)]
    cold = [(f"r{i}", ts(2), d, "ORIGINAL", Decimal("1"), None) for i in range(10000)]
    df = spark.createDataFrame(hot + cold, USAGE)
    listed = quality.list_duplicates(df, ["record_id"], ["ingestion_date", "usage_start_time", "record_type"])
    assert listed.count() == 4999
    assert quality.remove_duplicates(df, ["record_id"]).count() == 10000
    counts = quality.row_counts(df).first()
    assert (counts.row_count, counts.distinct_rows) == (15000, 10000 + 1 + 2000)
