"""Extracting entities from saved listing pages built by the test.

The page bodies below are made up for the test; they mimic the shape of the
platform's listing responses.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from costlens.operators import extract
from costlens.sources.pages import read_pages, workspace_id_from_url

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 7, 1, 1, 0, tzinfo=UTC)
RUNS_URL = "https://ws-42.1.cloud.example.net/api/2.1/jobs/runs/list?limit=25"


def page(url, body, minutes=0, status=200):
    text = body if isinstance(body, str) else json.dumps(body)
    return (url, T0 + dt.timedelta(minutes=minutes), status, text)


@pytest.fixture(scope="module")
def pages(spark):
    run = {"job_id": 7, "run_id": 70, "creator_user_name": "user1", "start_time": 1704067200000,
           "execution_duration": 60000,
           "state": {"life_cycle_state": "TERMINATED", "result_state": "SUCCESS", "state_message": "",
                     "user_cancelled_or_timedout": False},
           "tasks": [{"task_key": "load", "run_id": 999, "attempt_number": 0, "start_time": 1704067200000,
                      "execution_duration": 60000, "cluster_instance": {"cluster_id": "c7"},
                      "state": {"result_state": "SUCCESS"}},
                     {"task_key": "load", "attempt_number": 1, "start_time": 1704067300000,
                      "execution_duration": 1000, "state": {"result_state": "FAILED", "state_message": "  "}}]}
    running = dict(run, state={"life_cycle_state": "RUNNING"}, tasks=[])
    no_tasks = {"job_id": 7, "run_id": 71, "start_time": 1704067200000}
    rows = [
        page(RUNS_URL, {"runs": [running, no_tasks]}, minutes=0),
        page(RUNS_URL, {"runs": [run]}, minutes=60),
        page(RUNS_URL, {"error_code": "REQUEST_LIMIT_EXCEEDED"}, minutes=61, status=429),
        page(RUNS_URL, "not json at all", minutes=62),
        page("https://ws-42.1.cloud.example.net/api/2.1/jobs/list",
             {"jobs": [{"job_id": 7, "creator_user_name": "user1",
                        "settings": {"name": "Nightly ", "max_concurrent_runs": 1,
                                     "schedule": {"quartz_cron_expression": "0 0 * * * ?"}, "tags": {}}}]}),
        page("https://ws-42.1.cloud.example.net/api/2.0/clusters/list",
             {"clusters": [{"cluster_id": "c7", "cluster_name": "shared-a", "state": "RUNNING",
                            "cloud_attributes": {"availability": "SPOT", "first_on_demand": 1,
                                                 "spot_bid_max_price": -1.0},
                            "autoscale": {"min_workers": 1, "max_workers": 4}}]}),
        page("https://ws-42.1.cloud.example.net/api/2.0/workspace/list?path=%2F",
             {"objects": [{"object_type": "DIRECTORY", "path": "/Users", "object_id": 1},
                          {"object_type": "FILE", "path": "/README", "object_id": 2, "modified_at": 5}]}),
        page("https://ws-42.1.cloud.example.net/api/2.0/workspace/list?path=%2FShared",
             {"objects": [{"object_type": "NOTEBOOK", "path": "/Shared/a", "object_id": 3},
                          {"object_type": "NOTEBOOK", "path": "/Shared/a/b", "object_id": 4}]}),
        page("https://ws-42.1.cloud.example.net/api/2.0/workspace/list?path=%2FUsers%2Fu",
             {"objects": [{"object_type": "NOTEBOOK", "path": "/Users/u/n", "object_id": 5},
                          {"object_type": "NOTEBOOK", "path": "/Users/u", "object_id": 6}]}),
    ]
    return spark.createDataFrame(rows, "source_url string, fetched_at timestamp, status_code int, body string")


def test_runs_keep_newest_snapshot(pages):
    runs = {r.run_id: r for r in extract.extract_job_runs(pages).collect()}
    assert set(runs) == {70, 71}
    newest = runs[70]
    assert newest.id == "42_70" and newest.workspace_id == "42"
    assert newest.life_cycle_state == "TERMINATED" and newest.result_state == "SUCCESS"
    assert newest.state_message is None
    assert newest.user_cancelled_or_timedout == "false"
    assert newest.snapshot_time == (T0 + dt.timedelta(minutes=60)).replace(tzinfo=None)


def test_tasks_take_parent_ids(pages):
    tasks = sorted(extract.extract_run_tasks(pages).collect(), key=lambda r: r.task_index)
    assert [t.task_id for t in tasks] == ["42_70_load_0", "42_70_load_1"]
    assert [t.task_index for t in tasks] == [1, 2]
    assert all(t.run_id == 70 and t.job_id == 7 for t in tasks)
    assert tasks[0].cluster_id == "c7" and tasks[1].cluster_id is None
    assert tasks[1].result_state == "FAILED" and tasks[1].state_message is None


def test_jobs_promote_settings(pages):
    job = extract.extract_jobs(pages).first()
    assert job.name == "Nightly " and job.max_concurrent_runs == 1
    assert json.loads(job.schedule) == {"quartz_cron_expression": "0 0 * * * ?"}
    assert job.tags == "{}"


def test_clusters_promote_cloud_attributes(pages):
    cluster = extract.extract_clusters(pages).first()
    assert cluster.availability == "SPOT" and cluster.first_on_demand == 1
    assert cluster.spot_bid_max_price == -1.0
    assert json.loads(cluster.autoscale) == {"min_workers": 1, "max_workers": 4}


def test_workspace_objects_two_levels(pages):
    ids = sorted(r.object_id for r in extract.extract_workspace_objects(pages).collect())
    assert ids == [2, 3, 5]


def test_read_pages_skips_non_json_and_missing_fields(pages):
    rows = read_pages(pages).collect()
    runs = [r for r in rows if r.record_field == "runs"]
    assert len(runs) == 3
    assert sorted(r.record_index for r in runs) == [0, 0, 1]
    assert all(r.endpoint == "/api/2.1/jobs/runs/list" for r in runs)


def test_workspace_id_from_url(spark):
    urls = [("https://ws-0012.x/api",), ("https://WS-12.x/api",), ("http://ws-12.x/api",),
            ("https://ws-abc.x/api",), (None,)]
    df = spark.createDataFrame(urls, "u string")
    got = [r.w for r in df.select(workspace_id_from_url(F.col("u")).alias("w")).collect()]
    assert got == ["0012", None, None, None, None]


def test_unify_page_schemas_widens_types(spark):
    rows = [page(RUNS_URL, {"runs": [{"run_id": 1, "x": 1, "y": "a"}]}),
            page(RUNS_URL, {"runs": [{"run_id": 2, "x": 2.5, "y": {"k": 1}, "z": True}]})]
    df = spark.createDataFrame(rows, "source_url string, fetched_at timestamp, status_code int, body string")
    out = extract.unify_page_schemas(df)
    types = dict(out.dtypes)
    assert types["x"] == "double" and types["y"] == "string" and types["run_id"] == "bigint"
    got = {r.run_id: r for r in out.collect()}
    assert got[2].z == "true" and json.loads(got[2].y) == {"k": 1} and got[1].z is None


def test_flatten_documents_discovers_and_promotes(spark):
    from costlens.functions.documents import flatten_documents
    # Made-up records: a promoted object whose child clashes with a later top-level key.
    docs = spark.createDataFrame([("d1", '{"a-b": 1, "o": {"x": "in", "y": true}, "x": "top"}'),
                                  ("d2", '{"a-b": 2.5, "z": "  "}')], "id string, doc string")
    out = flatten_documents(docs, "doc", promote=("o",), keep=("id",))
    rows = {r.id: r for r in out.collect()}
    assert dict(out.dtypes)["a_b"] == "double"
    assert rows["d1"].x == "top" and rows["d1"].y == "true"
    assert rows["d2"].z is None and rows["d2"].a_b == 2.5


def test_unify_frames_widens_types(spark):
    from costlens.functions.documents import unify_frames
    a = spark.createDataFrame([(1, 2)], "k bigint, v int")
    b = spark.createDataFrame([(2, 2.5, "x")], "k bigint, v double, w string")
    c = spark.createDataFrame([(3, [1, 2])], "k bigint, w array<int>")
    out = unify_frames([a, b, c])
    assert dict(out.dtypes) == {"k": "bigint", "v": "double", "w": "string"}
    assert {r.k: r.w for r in out.collect()} == {1: None, 2: "x", 3: "[1,2]"}


def test_normalize_values_and_names(spark):
    from costlens.functions.documents import normalize_values, sanitize_names
    df = spark.createDataFrame([(True, " ", float("nan"), "nan", [1])],
                               "`a flag` boolean, `b--text` string, c double, d string, e array<int>")
    row = normalize_values(sanitize_names(df), nan_text=True).first()
    assert tuple(row) == ("true", None, None, None, "[1]")
    assert sanitize_names(df).columns == ["a_flag", "b_text", "c", "d", "e"]


def test_dotted_keys_are_grouped(spark):
    from costlens.functions.documents import flatten_documents
    # Made-up record with dotted keys, as some listing APIs return them.
    docs = spark.createDataFrame([("d1", '{"id": 1, "spark.conf.x": "1", "spark.conf": "base", "a.b.c.d": 2}')],
                                 "id string, doc string")
    row = flatten_documents(docs, "doc", keep=("id",), group_dotted=True).first()
    assert json.loads(row.spark_conf) == {"x": "1", "": "base"}
    assert json.loads(row.a_b) == {"c.d": 2}
