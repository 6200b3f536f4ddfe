"""Node utilisation on made-up samples: spine, gaps, roles, ties and memory share."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costlens.operators import utilization

UTC = dt.timezone.utc
T = dt.datetime(2024, 1, 1, 10, 0, 30, tzinfo=UTC)
SCHEMA = ("workspace_id string, instance_id string, node_type string, driver boolean, "
          "start_time timestamp, network_sent_bytes bigint, network_received_bytes bigint, "
          "mem_used_percent double, cpu_user_percent double, cpu_system_percent double, "
          "cpu_wait_percent double")


@pytest.fixture(scope="module")
def samples(spark):
    def m(k):
        return T + dt.timedelta(minutes=k)

    rows = [("w1", "i1", "small", True, m(0), 1, 2, 50.0, 10.0, 1.0, 2.0),
            ("w1", "i1", "small", True, m(0), 1, 2, 70.0, None, 1.0, 4.0),   # two samples in a minute
            ("w1", "i2", "small", None, m(3), 5, 5, 10.0, 20.0, 2.0, 0.0),   # NULL driver flag
            ("w1", "i3", "unknown", False, m(3), 9, 9, 90.0, 90.0, 9.0, 9.0),  # unknown node type
            ("w2", "i9", "small", False, m(1), 7, 7, 25.0, 5.0, 1.0, 1.0)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def node_types(spark):
    return spark.createDataFrame([("small", 1000, 4.0)], "node_type string, memory_mb bigint, core_count double")


def test_minute_matrix_averages_and_sums(samples, node_types):
    rows = {(r.instance_id, r.metric_minute): r
            for r in utilization.usage_minute_matrix(samples, node_types).collect()}
    first = rows[("i1", 0)]
    assert first.network_sent_bytes == 2 and first.tot_memory_mb == 2000
    assert first.mem_used_percent == 60.0 and first.memory_mb_used == 600.0
    assert first.cpu_user_percent == 10.0 and first.cpu_user_cores_used == 0.4
    assert ("i3", 3) not in rows


def test_minute_spine_per_workspace(samples):
    spine = utilization.minute_spine(samples).groupBy("workspace_id").count().collect()
    assert {r.workspace_id: r["count"] for r in spine} == {"w1": 5, "w2": 2}


def test_fill_gaps_adds_empty_minutes_once(samples, node_types):
    filled = utilization.usage_minute_matrix(samples, node_types, fill_gaps=True)
    w1 = filled.where(F.col("workspace_id") == "w1").collect()
    assert sorted(r.metric_minute for r in w1 if r.instance_id is None) == [1, 2, 59]


def test_roles_and_peak_ties(samples):
    hours = {(r.worker_driver): r.num_instances for r in utilization.nodes_per_hour(samples).collect()}
    assert hours == {"driver": 1, "worker": 3}
    peak = {(r.worker_driver, r.machine_type) for r in utilization.peak_usage(samples).collect()}
    assert peak == {("worker", "small")}


def test_memory_share(samples, node_types):
    matrix = utilization.usage_minute_matrix(samples, node_types)
    rows = {r.metric_minute: r.perc_memory_used
            for r in utilization.memory_per_minute(matrix, "2024-01-01").collect()}
    assert rows[0] == pytest.approx(100 * 600.0 / 2000)


def test_minute_spine_ignores_session_time_zone(spark):
    # Samples either side of a daylight-saving change in the session's zone.
    rows = [("w1", "i1", "small", False, dt.datetime(2024, 3, 10, 9, 0, tzinfo=UTC), 0, 0, 1.0, 1.0, 1.0, 1.0),
            ("w1", "i1", "small", False, dt.datetime(2024, 3, 11, 11, 0, tzinfo=UTC), 0, 0, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        minutes = [r.time_metric_minute for r in utilization.minute_spine(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert len(minutes) == len(set(minutes)) == 26 * 60 + 2
