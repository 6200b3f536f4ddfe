"""Cost apportionment on a hand-computed case.

One cluster on one day uses 100 units at a price of 0.50 with a 20%
discount and a 50% markup: list 50, discounted 40, infrastructure 20, total
60. Run 1 (user1) has attempts of 10 and 20 minutes, run 2 (user2) one
attempt of 10 minutes, so run 1 carries 3/4 of the day's cost.
"""

import datetime as dt
from decimal import Decimal

import pytest

from costlens.functions.rates import rate_schedule
from costlens.operators import apportion, pricing, reports

UTC = dt.timezone.utc
DAY_START = dt.datetime(2024, 1, 10, 8, tzinfo=UTC)
MS = int(DAY_START.timestamp() * 1000)
MINUTE = 60_000

USAGE_SCHEMA = ("record_id string, workspace_id string, sku_name string, cloud string, "
                "usage_start_time timestamp, usage_end_time timestamp, usage_date date, "
                "usage_quantity decimal(14,4), custom_tags map<string,string>, "
                "usage_metadata struct<cluster_id:string,job_id:string,job_run_id:string,"
                "warehouse_id:string,instance_pool_id:string,notebook_id:string,"
                "dlt_pipeline_id:string,endpoint_name:string>")


@pytest.fixture(scope="module")
def case(spark):
    meta = ("c1", None, None, None, None, None, None, None)
    usage = spark.createDataFrame(
        [("r1", "w1", "JOBS", "AWS", DAY_START, DAY_START + dt.timedelta(hours=1),
          DAY_START.date(), Decimal("100"), {"x_Owner": "team-a"}, meta)], USAGE_SCHEMA)
    prices = spark.createDataFrame(
        [("JOBS", "AWS", dt.datetime(2023, 1, 1, tzinfo=UTC), None, (Decimal("0.5000"),))],
        "sku_name string, cloud string, price_start_time timestamp, price_end_time timestamp, "
        "pricing struct<default:decimal(9,4)>")
    rates = rate_schedule(spark, {"01-2024": "0.20"}, {"01-2024": "0.50"})
    cost = pricing.usage_cost(usage, prices, rates)
    workspaces = spark.createDataFrame([("w1", "Workspace One")], "workspace_id string, workspace_name string")
    runs = spark.createDataFrame(
        [("w1_1", "w1", 1, 7, "job", "user1", MS, 0, "SUCCESS", None, DAY_START.date(), DAY_START),
         ("w1_2", "w1", 2, 7, "job", "user2", MS, 0, "SUCCESS", None, DAY_START.date(), DAY_START)],
        "id string, workspace_id string, run_id bigint, job_id bigint, job_name string, "
        "creator_user_name string, start_time bigint, execution_duration bigint, result_state string, "
        "state_message string, usage_date date, usage_ts timestamp")
    tasks = spark.createDataFrame(
        [("t1", "w1", 7, 1, 0, "c1", MS, 10 * MINUTE, DAY_START.date()),
         ("t2", "w1", 7, 1, 1, "c1", MS + 11 * MINUTE, 20 * MINUTE, DAY_START.date()),
         ("t3", "w1", 7, 2, 0, "c1", MS, 10 * MINUTE, DAY_START.date())],
        "task_id string, workspace_id string, job_id bigint, run_id bigint, attempt_number bigint, "
        "cluster_id string, start_time bigint, execution_duration bigint, usage_date date")
    clusters = spark.createDataFrame([("c1", "shared-1", "USER_ISOLATION", "UI")],
                                     "cluster_id string, cluster_name string, "
                                     "data_security_mode string, cluster_source string")
    run_duration = apportion.job_run_duration(tasks, runs, workspaces)
    day_costs = apportion.cluster_daily_cost(cost, tasks, clusters)
    return {"cost": cost, "run_duration": run_duration, "day_costs": day_costs}


def test_usage_cost_arithmetic(case):
    row = case["cost"].first()
    assert row.list_dbu_cost == Decimal("50")
    assert row.est_dbu_cost == Decimal("40")
    assert row.est_infra_cost == Decimal("20")
    assert row.est_total_cost == Decimal("60")


def test_run_costs_split_by_task_time(case):
    rows = {r.run_id: r for r in apportion.run_weighted_cost(case["run_duration"],
                                                              case["day_costs"]).collect()}
    assert rows[1].task_retries == 1 and rows[1].attempt_type == "RETRY"
    assert rows[2].task_retries == 0 and rows[2].attempt_type == "INITIAL"
    assert (rows[1].dbu_cost, rows[1].infra_cost, rows[1].total_cost) == (Decimal("30"), Decimal("15"), Decimal("45"))
    assert (rows[2].dbu_cost, rows[2].infra_cost, rows[2].total_cost) == (Decimal("10"), Decimal("5"), Decimal("15"))
    assert rows[1].cluster_day_exec_duration_mins == 30.0


def test_creator_daily_share(case):
    creators = apportion.creator_weighted_cost(apportion.creator_duration(case["run_duration"]),
                                               case["day_costs"])
    shares = {r.job_run_creator: r.daily_pct_cost
              for r in apportion.creator_daily_share(creators).collect()}
    assert shares == {"user1": 0.75, "user2": 0.25}
    charge = {r.job_run_creator: r for r in reports.chargeback(creators, "2024-01-01", "2024-01-31").collect()}
    assert charge["user1"].creator_cost == Decimal("45.00")
    assert charge["user1"].total_cluster_cost == Decimal("60.00")
    assert charge["user1"].pct_attribution == 0.75


def test_retry_cost_counts_the_whole_run(case):
    run_costs = apportion.run_weighted_cost(case["run_duration"], case["day_costs"])
    rows = reports.retry_cost(run_costs, "2024-01-01", "2024-01-31").collect()
    assert [(r.cluster_name, r.retry_cost) for r in rows] == [("shared-1", Decimal("45"))]


def test_apportioned_cost_is_conserved(case):
    run_costs = apportion.run_weighted_cost(case["run_duration"], case["day_costs"]).collect()
    assert sum(r.total_cost for r in run_costs) == Decimal("60")


def test_tag_share(case):
    rows = pricing.cost_by_tag_daily(case["cost"]).collect()
    assert [(r.tag_value, r.bu_cost, r.period_pct_cost) for r in rows] == [("team-a", Decimal("40"), 1.0)]
