"""The scheduled refresh: loads every table, and its views equal the views over the sources."""

import os
import tempfile

from costlens.plans import jobs
from costlens.plans.views import CostViews
from tests.compare import compare_rows


def test_refresh_views_match_source_views_and_rerun_changes_nothing(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    warehouse = tempfile.mkdtemp(prefix="costlens-refresh-")
    counts = {r.table_name: r.row_count for r in jobs.hourly_refresh(spark, tables_dir, warehouse).collect()}
    assert {"billing_usage", "node_timeline", "job_runs", "job_runs_tasks", "jobs", "clusters_pinned",
            "sql_columns", "list_prices"} <= set(counts)
    refreshed = [tuple(r) for r in spark.table("v_job_creator_weighted_cost").collect()]
    direct = [tuple(r) for r in CostViews(spark, tables_dir).creator_weighted_cost.collect()]
    assert refreshed and not compare_rows(refreshed, direct)
    again = {r.table_name: r.row_count for r in jobs.hourly_refresh(spark, tables_dir, warehouse).collect()}
    assert again == counts
