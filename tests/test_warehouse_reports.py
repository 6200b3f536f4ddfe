"""Reports over a refreshed warehouse equal those over the source tables, and read no saved page."""

import datetime as dt

import pytest

from costlens.operators import utilization
from costlens.plans import jobs
from costlens.session import new_work_dir
from tests.compare import compare_rows


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    folder = new_work_dir(spark, "test-warehouse")
    counts = jobs.hourly_refresh(spark, f"{data_dir}/sf0.001", folder, {"query_history": "start_time"})
    assert "query_history" in {row.table_name for row in counts.collect()}
    return folder


@pytest.mark.parametrize("job", ["chargeback", "failures_by_cluster", "cost_by_cost_center_daily", "memory_per_minute"])
def test_both_ways_agree(spark, data_dir, warehouse, job):
    report = getattr(jobs, job)
    stored = report(spark, "no-such-folder", warehouse=warehouse)
    rows = [tuple(r) for r in stored.collect()]
    assert rows and not compare_rows(rows, [tuple(r) for r in report(spark, f"{data_dir}/sf0.001").collect()])
    assert "api_pages" not in stored._jdf.queryExecution().toString()


def test_every_view_is_registered(spark, warehouse):
    for view in ("v_dlt_pipelines", "v_dashboards_preview", "v_cost_by_tag_daily_apportionment",
                 "v_cost_by_job_creator_daily_apportionment", "v_nodes_per_hour", "v_peak_usage"):
        assert spark.table(view).count() > 0


def test_a_folder_without_tables_is_refused(spark):
    with pytest.raises(FileNotFoundError):
        jobs.chargeback(spark, "no-such-folder", warehouse=new_work_dir(spark, "test-warehouse"))


def test_one_day_reports_read_one_day(spark, data_dir):
    report = jobs.instances_per_minute(spark, f"{data_dir}/sf0.001", day="2024-03-05")
    pushed = [line for line in report._jdf.queryExecution().toString().splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(start_time,2024-03-05" in line for line in pushed)
    assert {r.metric_date for r in report.collect()} <= {dt.date(2024, 3, 5)}


def test_the_busiest_day_is_the_earliest_of_equals(spark):
    times = [dt.datetime(2024, 1, day, 23, 59, tzinfo=dt.timezone.utc) for day in (3, 2, 3, 2, 1)]
    samples = spark.createDataFrame([(t,) for t in [*times, None]], "start_time timestamp")
    assert utilization.busiest_day(samples) == "2024-01-02"
    assert utilization.samples_of_day(samples, "2024-01-02").count() == 2
    assert utilization.busiest_day(samples.limit(0)) is None
    assert utilization.samples_of_day(samples, None).count() == 0
