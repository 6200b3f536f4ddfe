"""Reports on a few made-up rows with expected results worked out by hand."""

import datetime as dt
from decimal import Decimal

from costlens.operators import dimensions, lineage, pricing, quality, reports
from costlens.plans import jobs

DAY = dt.date(2024, 3, 1)


def test_quartiles_of_unnamed_jobs(spark):
    runs = spark.createDataFrame(
        [(None, s * 1000, "SUCCESS", DAY) for s in (10, 20, 30)] + [("a", 5000, "SUCCESS", DAY), ("a", 1, "FAILED", DAY)],
        "job_name string, execution_duration bigint, result_state string, usage_date date")
    rows = [tuple(row) for row in reports.duration_variance(runs, "2024-03-01", "2024-03-02").select(
        "job_name", "variance", "q1_duration", "median_duration", "q3_duration").collect()]
    assert rows == [(None, 100.0, 15.0, 20.0, 25.0), ("a", None, 5.0, 5.0, 5.0)]


def test_a_cluster_pinned_in_two_workspaces_is_one_row(spark):
    history = spark.createDataFrame(
        [("c1", "etl", dt.datetime(2024, 1, 1)), ("c1", "etl", dt.datetime(2024, 1, 2)), ("c2", None, dt.datetime(2024, 1, 1))],
        "cluster_id string, cluster_name string, change_time timestamp")
    pinned = spark.createDataFrame(
        [("c1", "w1", None, "UI", 5, dt.datetime(2024, 2, 2)), ("c1", "w2", "USER", "JOB", 9, dt.datetime(2024, 2, 1))],
        "cluster_id string, workspace_id string, data_security_mode string, cluster_source string,"
        "last_activity_time bigint, snapshot_time timestamp")
    for column in dimensions.CLUSTER_DETAIL_COLUMNS:
        if column not in pinned.columns:
            pinned = pinned.selectExpr("*", f"cast(null as string) as {column}")
    rows = dimensions.clusters_all(history, pinned).select(
        "cluster_id", "last_change_time", "data_security_mode", "cluster_source").orderBy("cluster_id").collect()
    assert [tuple(row) for row in rows] == [
        ("c1", dt.datetime(2024, 1, 2), "USER", "JOB"), ("c2", dt.datetime(2024, 1, 1), "", None)]


def test_columns_of_listed_tables_and_escaped_quotes(spark):
    statements = spark.createDataFrame([
        ("comma", "SELECT t.state, size FROM crm.ticket t, fleet.depot AS d WHERE size > 3"),
        ("escaped", r"SELECT state FROM crm.ticket WHERE note = 'it\'s from fleet.depot'"),
        ("order", "SELECT state FROM crm.ticket ORDER BY state, size"),
        ("broken", "SELECT state FROM crm.ticket WHERE note = 'open"),
    ], "statement_id string, statement_text string").selectExpr(
        "*", "'u' as executed_by", "timestamp'2024-01-01' as start_time", "timestamp'2024-01-01' as end_time")
    catalog = spark.createDataFrame(
        [("main", "crm", "ticket", "state"), ("main", "crm", "ticket", "note"), ("main", "fleet", "depot", "size")],
        "catalog_name string, schema_name string, table_name string, column_name string")
    found = lineage.column_usage(statements, catalog).select("statement_id", "table_name", "column_name").collect()
    assert sorted(tuple(row) for row in found) == [
        ("comma", "depot", "size"), ("comma", "ticket", "state"),
        ("escaped", "ticket", "note"), ("escaped", "ticket", "state"), ("order", "ticket", "state")]


def test_unpriced_usage_is_summed_per_reason_sku_and_month(spark):
    late = dt.datetime(2024, 3, 31, 23, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame(
        [("NO_SKU_PRICE", "s", late, Decimal("2.5")), ("NO_SKU_PRICE", "s", late, Decimal("-2.5")),
         ("NO_SKU_PRICE", "s", late + dt.timedelta(hours=1), Decimal("1"))],
        "reason string, sku_name string, usage_start_time timestamp, usage_quantity decimal(14,4)")
    summed = pricing.unpriced_usage_summary(rows).orderBy("usage_month").collect()
    assert [tuple(row) for row in summed] == [
        ("NO_SKU_PRICE", "s", dt.date(2024, 3, 1), 2, Decimal(0)), ("NO_SKU_PRICE", "s", dt.date(2024, 4, 1), 1, Decimal(1))]


def test_unpriced_summary_totals_equal_the_rows(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    total = jobs.unpriced_usage_summary(spark, tables).selectExpr("sum(usage_rows)", "sum(usage_quantity)").first()
    assert tuple(total) == tuple(jobs.unpriced_usage(spark, tables).selectExpr("count(*)", "sum(usage_quantity)").first())


def test_filled_ids_cover_all_usage(spark):
    usage = spark.sql("""select explode(array(
        named_struct('cluster_id', 'c', 'job_id', 'j'), named_struct('cluster_id', 'd', 'job_id', 'k'),
        named_struct('cluster_id', null, 'job_id', null), null)) as usage_metadata""")
    rows = quality.usage_metadata_filled(usage).collect()
    assert {row.filled_ids: row.usage_rows for row in rows} == {"cluster_id,job_id": 2, "": 2}
