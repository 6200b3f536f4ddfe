"""Closing months, later corrections, cluster setups, idle cores and warehouse users, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from costlens.operators import apportion, closing, clusters

UTC = dt.timezone.utc
COST = "workspace_id string, cluster_id string, usage_date date, usage_start_time timestamp, est_dbu_cost decimal(38,12), est_total_cost decimal(38,16)"


def day(number, month=3):
    return dt.date(2024, month, number)


def at(number, hour=0, month=3):
    return dt.datetime(2024, month, number, hour, tzinfo=UTC)


def cost_rows(spark, rows):
    """(workspace, cluster, start, total) as usage cost, half of it DBU cost."""
    return spark.createDataFrame([(w, c, s.date(), s, Decimal(t) / 2, Decimal(t)) for w, c, s, t in rows], COST)


def test_a_closed_month_explains_its_cost(spark):
    cost = cost_rows(spark, [
        ("w", None, at(1), "1"), ("w", "gone", at(1), "2"), ("w", "c", at(1), "4"), ("w", "c", at(2), "8"), ("w", "c", at(2), "8"),
        ("w", "c", at(2), "-3"), ("v", "c", at(2), "16"), ("w", None, at(1, month=4), "0.0000000000000001")])
    known = spark.createDataFrame([("c",), ("c",), ("idle",)], "cluster_id string")
    tasks = spark.createDataFrame([("c", day(2))] * 3 + [(None, day(1))], "cluster_id string, usage_date date")
    runs = spark.createDataFrame([("w", day(2), Decimal("12.3456")), ("w", day(2), None), ("w", day(3), Decimal("0.5"))],
                                 "workspace_id string, usage_date date, total_cost decimal(38,4)")
    closed = closing.monthly_cost_close(cost, known, tasks, runs)
    expected = {(3, "w"): "20 1 2 4 12.8456 0.1544", (3, "v"): "16 0 0 0 0 16", (4, "w"): "1E-16 1E-16 0 0 0 0"}
    assert {(r.usage_month.month, r.workspace_id): tuple(r[2:]) for r in closed.collect()} == {
        month: tuple(map(Decimal, amounts.split())) for month, amounts in expected.items()}
    assert closing.unbalanced_months(closed).count() == 0
    assert closing.unbalanced_months(closed.withColumn("charged_cost", closed.charged_cost + 1)).count() == 3


def test_usage_takes_the_setup_in_force(spark):
    cost = cost_rows(spark, [
        ("w", "c", at(1, 5), "1"), ("w", "c", at(1, 6), "2"), ("v", "c", at(1, 6), "2"), ("w", "c", at(9), "4"),
        ("w", "d", at(9), "8"), ("w", "e", at(1), "16"), ("w", None, at(1), "32")])
    history = spark.createDataFrame([
        # Before its first change c has no known setup; of the two changes at 6 o'clock the greater counts.
        ("c", at(1, 6), "13", "big", None), ("c", at(1, 6), "13", "big", "USER"), ("c", at(1, 6), "12", "small", "X"),
        ("c", at(9, 1), "14", "big", "USER"), ("d", at(1), "13", "big", "USER"), ("d", at(1), "13", "big", "USER"),
        ("e", at(1), None, None, None)],
        "cluster_id string, change_time timestamp, dbr_version string, worker_node_type string, data_security_mode string")
    found = clusters.cost_by_cluster_setup(cost, history).collect()
    assert {tuple(r[1:6]): (float(r.est_dbu_cost), float(r.est_total_cost)) for r in found} == {
        (False, None, None, None, 1): (0.5, 1), (True, "13", "big", "USER", 2): (8, 16), (True, None, None, None, 1): (8, 16)}


def test_idle_cores_cost_money(spark):
    cost = cost_rows(spark, [("w", "c", at(1), "6"), ("v", "c", at(1, 5), "4"), ("w", "c", at(2), "1"), ("w", "z", at(1), "1")])
    samples = [("c", at(1, 1), "four", 50.0, 25.0), ("c", at(1, 2), "four", None, 25.0), ("c", at(1, 3), "eight", 0.0, 0.0),
               ("c", at(1, 3), "eight", 0.0, 0.0), ("c", at(1, 4), "unknown", 100.0, 0.0), ("z", at(1), "none", 9.0, 0.0),
               ("idle", at(1), "four", 1.0, 1.0)]
    samples = spark.createDataFrame(
        samples, "cluster_id string, start_time timestamp, node_type string, cpu_user_percent double, cpu_system_percent double")
    types = spark.createDataFrame([("four", 4.0), ("eight", 8.0), ("none", 0.0)], "node_type string, core_count double")
    found = clusters.unused_capacity_cost(cost, samples, types).collect()
    assert {(r.usage_date.day, r.cluster_id): tuple(r[3:]) for r in found} == {
        (1, "c"): (20, 3, pytest.approx(10 * 17 / 20)), (2, "c"): (None, None, None), (1, "z"): (0, 0, None)}


def test_corrections_are_booked_when_they_arrive(spark):
    rows = [(day(1), day(2), "ORIGINAL", "5"), (day(1), day(2), "ORIGINAL", "5"), (day(1), day(9, 5), "RETRACTION", "-5"),
            (day(1), day(9, 5), "RESTATEMENT", "3"), (day(30), day(1, 4), "ORIGINAL", "1"), (day(1, 4), day(1, 4), "original", "7")]
    cost = spark.createDataFrame([(*r[:3], Decimal(r[3])) for r in rows],
                                 "usage_date date, ingestion_date date, record_type string, est_total_cost decimal(38,16)")
    found = closing.cost_after_close(cost).collect()
    assert {(r.usage_month.month, r.ingestion_month.month): tuple(map(float, r[2:])) for r in found} == {
        (3, 3): (10, 0, 10), (3, 4): (1, 0, 11), (3, 5): (-2, -2, 9), (4, 4): (7, 7, 7)}


def test_warehouse_users_pay_by_their_time(spark):
    cost = [(day(1), "a", "7"), (day(1), "a", "3"), (day(2), "a", "0.00005"), (day(1), "b", "2"), (day(1), None, "9")]
    cost = spark.createDataFrame([(d, (w,), Decimal(t)) for d, w, t in cost],
                                 "usage_date date, usage_metadata struct<warehouse_id: string>, est_total_cost decimal(38,16)")
    statements = [("1", "ann", at(1), 10, "a", "x"), ("1", "ann", at(1), 10, "a", "x"), ("1", "ann", at(1), 10, "a", None),
                  ("2", "bob", at(1, 23), 40, "a", None), ("3", "cy", at(1), None, "a", None), ("4", "ann", at(1), 0, "b", None),
                  ("5", "ann", at(3), 5, "a", None)]
    statements = spark.createDataFrame(
        [(i, u, s, t, (w,), e) for i, u, s, t, w, e in statements],
        "statement_id string, executed_by string, start_time timestamp, total_duration_ms bigint, compute struct<warehouse_id: string>, error string")
    found = apportion.warehouse_chargeback(cost, statements).collect()
    assert {(r.usage_date.day, r.warehouse_id, r.executed_by): (r.statement_duration, str(r.user_cost)) for r in found} == {
        (1, "a", "ann"): (20, "3.3333"), (1, "a", "bob"): (40, "6.6667"), (1, "a", "cy"): (0, "0.0000"),
        (2, "a", None): (0, "0.0001"), (1, "b", None): (0, "2.0000")}


def test_an_unbalanced_month_is_refused(spark, data_dir, monkeypatch):
    from costlens.plans import jobs
    close = closing.monthly_cost_close
    monkeypatch.setattr(closing, "monthly_cost_close", lambda *views: close(*views).selectExpr(
        "* except (idle_cluster_cost)", "idle_cluster_cost + 1 as idle_cluster_cost"))
    with pytest.raises(ValueError, match="do not sum"):
        jobs.monthly_cost_close(spark, f"{data_dir}/sf0.001")
