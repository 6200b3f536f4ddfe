"""Named jobs: each takes a session and the folder of source tables and returns a DataFrame.

Report jobs are lazy: they return the plan and the caller collects or
writes it. Load jobs write to a table store - by default a fresh folder
below the session's ``spark.checkpoint.dir`` - and return the table they
loaded, read back. Report parameters default to the dashboards' defaults.
With ``warehouse`` a report reads the tables that ``hourly_refresh`` loaded
there instead of the source tables and saved pages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.documents import conform
from costlens.operators import (
    apportion, closing, clusters, extract, lineage, pricing, quality, reports, utilization)
from costlens.plans import ingest
from costlens.plans.views import CostViews
from costlens.session import cut_lineage, new_work_dir
from costlens.sources import loading
from costlens.sources.pages import read_pages as read_page_records
from costlens.sources.pages import workspace_id_from_url as url_workspace
from costlens.sources.store import TableStore
from costlens.sources.tables import SourceTables, read_table

# Default reporting period and filters of the dashboards.
PERIOD_START = "2024-02-01"
PERIOD_END = "2024-04-30"
REPORT_MONTH = "2024-03-15"
CLUSTER_PREFIX = "shared"
WORKSPACE_LIST = "finance-prod;FINANCE-DEV;qa-shared"


def _store(spark: SparkSession, warehouse: str | None) -> TableStore:
    return TableStore(spark, warehouse or new_work_dir(spark, "warehouse"))


def _views(spark: SparkSession, tables_dir: str, warehouse: str | None) -> CostViews:
    """The views over a refreshed warehouse if one is given, else over the source tables."""
    if warehouse:
        return CostViews.from_store(spark, TableStore(spark, warehouse))
    return CostViews(spark, tables_dir)


# --- pricing and cost roll-ups ------------------------------------------------

def price_usage(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Usage rows with the list price in effect for their cloud, SKU and interval, and their list cost."""
    t = _views(spark, tables_dir, warehouse).tables
    return pricing.price_usage(t.billing_usage, t.list_prices)


def unpriced_usage(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Usage rows that no price covers, with the reason: no price for the SKU, not
    started yet, or straddling a price change."""
    t = _views(spark, tables_dir, warehouse).tables
    return pricing.unpriced_usage(t.billing_usage, t.list_prices)


def unpriced_usage_summary(spark: SparkSession, tables_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """How much usage pricing drops: rows and quantity per reason, SKU and month."""
    return pricing.unpriced_usage_summary(unpriced_usage(spark, tables_dir, warehouse))


def usage_cost(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every priced usage row with list, discounted, infrastructure and total cost for its month's rates."""
    return _views(spark, tables_dir, warehouse).usage_cost


def cost_by_tag_daily(spark: SparkSession, tables_dir: str, tag: str = config.OWNER_TAG,
                      warehouse: str | None = None) -> DataFrame:
    """Discounted cost per owner-tag value and day, and each value's share of the day."""
    return pricing.cost_by_tag_daily(_views(spark, tables_dir, warehouse).usage_cost, tag)


def cost_by_cost_center_daily(spark: SparkSession, tables_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Discounted cost per cost-center tag value and day, and each value's share of the day."""
    return cost_by_tag_daily(spark, tables_dir, config.COST_CENTER_TAG, warehouse)


def cost_by_workspace(spark: SparkSession, tables_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    """Discounted, infrastructure and total cost per named workspace, day and SKU."""
    return _views(spark, tables_dir, warehouse).workspace_costs


def cost_by_cluster(spark: SparkSession, tables_dir: str,
                    warehouse: str | None = None) -> DataFrame:
    """Discounted, infrastructure and total cost per named workspace, day, SKU and known cluster."""
    return _views(spark, tables_dir, warehouse).cluster_costs


def monthly_workspace_cost(spark: SparkSession, tables_dir: str,
                           workspaces: str = WORKSPACE_LIST, month: str = reports.ALL,
                           warehouse: str | None = None) -> DataFrame:
    """Discounted and total cost per month for a ';'-separated list of workspace names."""
    return reports.monthly_workspace_cost(_views(spark, tables_dir, warehouse).workspace_costs,
                                          workspaces, month)


def monthly_cluster_cost(spark: SparkSession, tables_dir: str, workspaces: str = reports.ALL,
                         cluster_prefix: str = CLUSTER_PREFIX,
                         month: str = reports.ALL, warehouse: str | None = None) -> DataFrame:
    """Discounted and total cost per month for clusters whose name starts with a prefix."""
    return reports.monthly_cluster_cost(_views(spark, tables_dir, warehouse).cluster_costs, workspaces,
                                        cluster_prefix, month)


def commit_burn_down(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                     end: str = PERIOD_END, warehouse: str | None = None) -> DataFrame:
    """Monthly list and discounted cost of named workspaces over a period, with running totals."""
    v = _views(spark, tables_dir, warehouse)
    return reports.commit_burn_down(v.usage_cost, v.workspaces, start, end)


def usage_metadata_coverage(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """How many distinct runs, clusters, warehouses, pools, notebooks and flows priced usage refers to."""
    return quality.usage_metadata_coverage(_views(spark, tables_dir, warehouse).usage_cost)


def usage_metadata_filled(spark: SparkSession, tables_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """Priced usage rows per combination of ids that billing fills in."""
    return quality.usage_metadata_filled(_views(spark, tables_dir, warehouse).usage_cost)


def cost_by_cluster_setup(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Monthly cluster cost by the runtime version, worker type and security mode in force at the time."""
    v = _views(spark, tables_dir, warehouse)
    return clusters.cost_by_cluster_setup(v.usage_cost, v.tables.cluster_history)


def unused_capacity_cost(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Cost of the cores that each cluster paid for but left unused, per day."""
    v = _views(spark, tables_dir, warehouse)
    return clusters.unused_capacity_cost(v.usage_cost, v.tables.node_timeline, v.tables.node_types)


def cost_after_close(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """How each month's cost changed as late usage, retractions and restatements arrived."""
    v = _views(spark, tables_dir, warehouse)
    return closing.cost_after_close(pricing.usage_cost(
        v.tables.billing_usage, v.tables.list_prices, v.rates, carry=["ingestion_date", "record_type"]))


def monthly_cost_close(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Close each month: split every workspace's cost into what runs are charged and what nobody is.

    Loads new runs, tasks, jobs and clusters from the saved pages, and reports from
    the loaded tables. The result is stored as ``closed_months``; months whose parts
    do not add up are refused.
    """
    store, tables = _store(spark, warehouse), SourceTables(spark, tables_dir)
    ingest.load_cost_entities(tables.api_pages, store)
    v = CostViews.from_store(spark, store, tables=tables)
    closed = cut_lineage(closing.monthly_cost_close(v.usage_cost, v.clusters_latest, v.tasks_enriched, v.run_weighted_cost))
    wrong = closing.unbalanced_months(closed).first()
    if wrong:
        raise ValueError(f"the parts of a month do not sum to its total: {wrong}")
    store.replace("closed_months", closed)
    return store.read("closed_months")


def warehouse_chargeback(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each SQL warehouse's daily cost, charged to its users by their share of statement time."""
    v = _views(spark, tables_dir, warehouse)
    return apportion.warehouse_chargeback(v.usage_cost, v.tables.query_history)


# --- dimensions -----------------------------------------------------------------

def job_runs_enriched(spark: SparkSession, tables_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    """Runs of known jobs with the job name, start day and start second."""
    return _views(spark, tables_dir, warehouse).runs_enriched


def job_run_tasks_enriched(spark: SparkSession, tables_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Task attempts of known jobs with the job name, attempt type, start day and start second."""
    return _views(spark, tables_dir, warehouse).tasks_enriched


def clusters_all(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every (cluster id, name) pair of the cluster history with the cluster's pinned details."""
    return _views(spark, tables_dir, warehouse).clusters_all


def clusters_latest(spark: SparkSession, tables_dir: str,
                    warehouse: str | None = None) -> DataFrame:
    """One current row per cluster: its latest name with pinned details."""
    return _views(spark, tables_dir, warehouse).clusters_latest


# --- apportionment --------------------------------------------------------------

def job_run_duration(spark: SparkSession, tables_dir: str,
                     warehouse: str | None = None) -> DataFrame:
    """Task execution time per run, cluster and day, with the run's outcome, creator and retries."""
    return _views(spark, tables_dir, warehouse).run_duration


def job_duration(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run durations summed per job, outcome, retry class, creator, workspace, cluster and day."""
    return _views(spark, tables_dir, warehouse).job_duration


def creator_duration(spark: SparkSession, tables_dir: str,
                     warehouse: str | None = None) -> DataFrame:
    """Run durations summed per creator, outcome, retry class, workspace, cluster and day."""
    return _views(spark, tables_dir, warehouse).creator_duration


def cluster_daily_cost(spark: SparkSession, tables_dir: str,
                       warehouse: str | None = None) -> DataFrame:
    """Each cluster's cost per day and workspace with that day's task time on it and its labels."""
    return _views(spark, tables_dir, warehouse).cluster_daily_cost


def job_weighted_cost(spark: SparkSession, tables_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    """Each cluster-day's total cost apportioned to job-duration rows by task time."""
    return _views(spark, tables_dir, warehouse).job_weighted_cost


def run_weighted_cost(spark: SparkSession, tables_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    """Each cluster-day's infrastructure, discounted and total cost apportioned to runs by task time."""
    return _views(spark, tables_dir, warehouse).run_weighted_cost


def creator_weighted_cost(spark: SparkSession, tables_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """Each cluster-day's total cost apportioned to creator-duration rows by task time."""
    return _views(spark, tables_dir, warehouse).creator_weighted_cost


def creator_daily_share(spark: SparkSession, tables_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    """Apportioned cost per creator and day and its share of the day's attributed cost."""
    return apportion.creator_daily_share(_views(spark, tables_dir, warehouse).creator_weighted_cost)


# --- chargeback and shared-cluster reports --------------------------------------

def chargeback(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
               end: str = PERIOD_END, warehouse: str | None = None) -> DataFrame:
    """Shared-cluster cost charged back to job creators over a period, with each share of the total."""
    return reports.chargeback(_views(spark, tables_dir, warehouse).creator_weighted_cost, start, end)


def chargeback_by_period(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                         end: str = PERIOD_END, warehouse: str | None = None) -> DataFrame:
    """Chargeback per creator and day, each measured against the whole period's total."""
    return reports.chargeback_by_period(_views(spark, tables_dir, warehouse).creator_weighted_cost,
                                        start, end)


def chargeback_pivot(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                     end: str = PERIOD_END, warehouse: str | None = None) -> DataFrame:
    """Creator x month matrix of charged-back cost over a period."""
    return reports.chargeback_pivot(_views(spark, tables_dir, warehouse).creator_weighted_cost, start, end)


def shared_cluster_cost(spark: SparkSession, tables_dir: str, workspaces: str = reports.ALL,
                        cluster_prefix: str = reports.ALL, month: str = REPORT_MONTH,
                        warehouse: str | None = None) -> DataFrame:
    """Job-apportioned cost per cluster name, security mode and month."""
    return reports.shared_cluster_cost(_views(spark, tables_dir, warehouse).job_weighted_cost,
                                       workspaces, cluster_prefix, month)


def shared_cluster_job_cost(spark: SparkSession, tables_dir: str, workspaces: str = reports.ALL,
                            cluster_prefix: str = "SHARED",
                            month: str = REPORT_MONTH, warehouse: str | None = None) -> DataFrame:
    """Job-apportioned cost per cluster, job and workspace for clusters with a name prefix."""
    return reports.shared_cluster_job_cost(_views(spark, tables_dir, warehouse).job_weighted_cost,
                                           workspaces, cluster_prefix, month)


def job_cost_by_attempt(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                        end: str = PERIOD_END, warehouse: str | None = None) -> DataFrame:
    """Apportioned run cost and runs per job name and attempt type over a period."""
    return reports.job_cost_by_attempt(_views(spark, tables_dir, warehouse).run_weighted_cost, start, end)


def retry_cost(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
               end: str = PERIOD_END, warehouse: str | None = None) -> DataFrame:
    """Apportioned cost of runs that retried tasks, per cluster and job name."""
    return reports.retry_cost(_views(spark, tables_dir, warehouse).run_weighted_cost, start, end)


def retry_errors(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                 end: str = PERIOD_END, warehouse: str | None = None) -> DataFrame:
    """Retry cost per cluster, job, day, outcome and message."""
    return reports.retry_errors(_views(spark, tables_dir, warehouse).run_weighted_cost, start, end)


# --- reliability reports --------------------------------------------------------

def duration_variance(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                      end: str = PERIOD_END, top_n: int = 10, skip: int = 0,
                      warehouse: str | None = None) -> DataFrame:
    """The jobs whose successful runs vary most in duration: variance, range, mean and quartiles."""
    return reports.duration_variance(_views(spark, tables_dir, warehouse).runs_enriched, start, end,
                                     top_n, skip)


def job_timeline(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                 end: str = PERIOD_END, top_n: int = 50, warehouse: str | None = None) -> DataFrame:
    """Mean run seconds per job, day, start minute and outcome for the most-run jobs."""
    return reports.job_timeline(_views(spark, tables_dir, warehouse).runs_enriched, start, end, top_n)


def run_outcomes(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                 end: str = PERIOD_END, warehouse: str | None = None) -> DataFrame:
    """Distinct runs and jobs per run outcome over a period."""
    return reports.run_outcomes(_views(spark, tables_dir, warehouse).runs_enriched, start, end)


def failure_messages(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                     end: str = PERIOD_END, warehouse: str | None = None) -> DataFrame:
    """Distinct failed runs and jobs per failure message over a period."""
    return reports.failure_messages(_views(spark, tables_dir, warehouse).runs_enriched, start, end)


def failures_by_cluster(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                        end: str = PERIOD_END, warehouse: str | None = None) -> DataFrame:
    """Distinct failed task attempts, runs and jobs per cluster name and security mode."""
    v = _views(spark, tables_dir, warehouse)
    return reports.failures_by_cluster(v.tasks_enriched, v.clusters_latest, start, end)


def job_outages(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """When each job broke, how many runs failed in a row, and how long until one succeeded again."""
    v = _views(spark, tables_dir, warehouse)
    ends = v.runs.select("workspace_id", "run_id", "end_time")
    return reports.job_outages(v.runs_enriched.join(ends, ["workspace_id", "run_id"]))


def active_jobs(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct jobs that ran tasks, per workspace name."""
    return reports.active_jobs(_views(spark, tables_dir, warehouse).job_duration)


def active_jobs_overall(spark: SparkSession, tables_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    """Distinct (workspace, job) pairs that ran tasks."""
    return reports.active_jobs_overall(_views(spark, tables_dir, warehouse).job_duration)


def active_jobs_by_day(spark: SparkSession, tables_dir: str,
                       warehouse: str | None = None) -> DataFrame:
    """Distinct (workspace, job) pairs that ran tasks, per task start day."""
    return reports.active_jobs_by_day(_views(spark, tables_dir, warehouse).job_duration)


def job_status_by_day(spark: SparkSession, tables_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    """Distinct jobs per start day and run outcome."""
    return reports.job_status_by_day(_views(spark, tables_dir, warehouse).runs_enriched)


def job_run_log(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Day, outcome and job name of every run of a known job, newest first."""
    return reports.job_run_log(_views(spark, tables_dir, warehouse).runs_enriched)


def retries_by_attempt(spark: SparkSession, tables_dir: str,
                       warehouse: str | None = None) -> DataFrame:
    """Per retry attempt number: attempts, their natural log, and mean durations in seconds."""
    return reports.retries_by_attempt(_views(spark, tables_dir, warehouse).tasks)


def retried_tasks(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per job and task key, over retries only: attempts and longest durations."""
    return reports.retried_tasks(_views(spark, tables_dir, warehouse).tasks_enriched)


def job_task_detail(spark: SparkSession, tables_dir: str,
                    warehouse: str | None = None) -> DataFrame:
    """Every task attempt of every run of the most-run job."""
    v = _views(spark, tables_dir, warehouse)
    return reports.job_task_detail(v.runs_enriched, v.tasks_enriched,
                                   reports.most_run_job(v.runs_enriched))


def latest_attempt_detail(spark: SparkSession, tables_dir: str, attempt: int = 1,
                          warehouse: str | None = None) -> DataFrame:
    """All tasks of the run holding the most-run job's latest-starting task at one attempt number."""
    v = _views(spark, tables_dir, warehouse)
    return reports.latest_attempt_detail(v.tasks_enriched, reports.most_run_job(v.runs_enriched),
                                         attempt)


def cluster_inventory(spark: SparkSession, tables_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    """Clusters with name, kind, security mode, autoscale, version, state and init scripts."""
    return reports.cluster_inventory(_views(spark, tables_dir, warehouse).clusters_latest)


def cluster_node_samples(spark: SparkSession, tables_dir: str,
                         prefix: str = CLUSTER_PREFIX, warehouse: str | None = None) -> DataFrame:
    """Node samples of clusters whose name starts with a case-sensitive prefix."""
    t = _views(spark, tables_dir, warehouse).tables
    return reports.cluster_node_samples(t.cluster_history, t.node_timeline, prefix)


# --- utilisation ------------------------------------------------------------------

def nodes_per_hour(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct node instances per UTC date, hour and role."""
    return utilization.nodes_per_hour(_views(spark, tables_dir, warehouse).tables.node_timeline)


def peak_usage(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per hour, the role and node type with the most distinct instances, ties kept."""
    return utilization.peak_usage(_views(spark, tables_dir, warehouse).tables.node_timeline)


def minute_spine(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every minute per workspace from one minute before its first node sample to its last."""
    return utilization.minute_spine(_views(spark, tables_dir, warehouse).tables.node_timeline)


def usage_minute_matrix(spark: SparkSession, tables_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    """Network, CPU, memory and capacity per workspace, instance, node type and minute."""
    return _views(spark, tables_dir, warehouse).minute_matrix


def _day_matrix(spark: SparkSession, tables_dir: str, day: str | None, warehouse: str | None) -> DataFrame:
    tables = _views(spark, tables_dir, warehouse).tables
    day = day or utilization.busiest_day(tables.node_timeline)
    samples = utilization.samples_of_day(tables.node_timeline, day)
    return utilization.usage_minute_matrix(samples, tables.node_types)


def instances_per_minute(spark: SparkSession, tables_dir: str, day: str | None = None,
                         warehouse: str | None = None) -> DataFrame:
    """Distinct instances in each minute of one day (``yyyy-mm-dd``; by default the busiest)."""
    return utilization.instances_per_minute(_day_matrix(spark, tables_dir, day, warehouse))


def cpu_wait_per_minute(spark: SparkSession, tables_dir: str, day: str | None = None,
                        warehouse: str | None = None) -> DataFrame:
    """Mean CPU wait percentage in each minute of one day (``yyyy-mm-dd``; by default the busiest)."""
    return utilization.cpu_wait_per_minute(_day_matrix(spark, tables_dir, day, warehouse))


def memory_per_minute(spark: SparkSession, tables_dir: str, day: str | None = None,
                      warehouse: str | None = None) -> DataFrame:
    """Share of installed memory in use in each minute of one day (``yyyy-mm-dd``; by default the busiest)."""
    return utilization.memory_per_minute(_day_matrix(spark, tables_dir, day, warehouse))


def network_per_minute(spark: SparkSession, tables_dir: str, day: str | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Bytes sent and received in each minute of one day (``yyyy-mm-dd``; by default the busiest)."""
    return utilization.network_per_minute(_day_matrix(spark, tables_dir, day, warehouse))


# --- saved pages and extraction -----------------------------------------------------

def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved API pages as one JSON record per row, tagged with workspace, endpoint and position."""
    return read_page_records(SourceTables(spark, tables_dir).api_pages)


def workspace_id_from_url(spark: SparkSession, tables_dir: str,
                          prefix: str = config.WORKSPACE_URL_PREFIX) -> DataFrame:
    """The workspace id in each saved page's host name."""
    pages = SourceTables(spark, tables_dir).api_pages
    return (pages.select("source_url").distinct()
            .select("source_url", url_workspace(F.col("source_url"), prefix).alias("workspace_id")))


def unify_page_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run record as a row, each key a column of its widest observed type."""
    return extract.unify_page_schemas(SourceTables(spark, tables_dir).api_pages)


def extract_job_runs(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load runs from saved run-listing pages into the runs table (newest snapshot per run); returns it."""
    store = _store(spark, warehouse)
    runs, _ = ingest.load_runs_and_tasks(SourceTables(spark, tables_dir).api_pages, store)
    return runs


def extract_run_tasks(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the task attempts of the loaded runs into the tasks table; returns it."""
    store = _store(spark, warehouse)
    _, tasks = ingest.load_runs_and_tasks(SourceTables(spark, tables_dir).api_pages, store)
    return tasks


def run_load_gaps(spark: SparkSession, tables_dir: str,
                  loaded_until: dt.datetime = dt.datetime(2024, 7, 1, 2, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Runs left unfinished or unseen by a load at a given time, and passed over by the next."""
    return extract.run_load_gaps(SourceTables(spark, tables_dir).api_pages, loaded_until)


def _snapshot_job(spark: SparkSession, tables_dir: str, spec: extract.EntitySpec,
                  warehouse: str | None) -> DataFrame:
    table = ingest.load_snapshot(SourceTables(spark, tables_dir).api_pages,
                                 _store(spark, warehouse), spec)
    if table is None:
        return spark.createDataFrame([], ", ".join(f"`{k}` {t}" for k, t in spec.columns.items()))
    return table


def extract_jobs(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the jobs table with the job definitions on saved pages; returns it."""
    return _snapshot_job(spark, tables_dir, extract.JOBS, warehouse)


def extract_clusters(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the pinned-cluster table with cluster details on saved pages; returns it."""
    return _snapshot_job(spark, tables_dir, extract.CLUSTERS, warehouse)


def extract_dlt_inventory(spark: SparkSession, tables_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """Replace the flows table with the flows on saved pages; returns it."""
    return _snapshot_job(spark, tables_dir, extract.DLT_PIPELINES, warehouse)


def extract_instance_pools(spark: SparkSession, tables_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Replace the instance-pools table with the pools on saved pages; returns it."""
    return _snapshot_job(spark, tables_dir, extract.INSTANCE_POOLS, warehouse)


def extract_dashboards(spark: SparkSession, tables_dir: str,
                       warehouse: str | None = None) -> DataFrame:
    """Replace the dashboards table with the dashboards on saved pages; returns it."""
    return _snapshot_job(spark, tables_dir, extract.DASHBOARDS, warehouse)


def extract_warehouses(spark: SparkSession, tables_dir: str,
                       warehouse: str | None = None) -> DataFrame:
    """Replace the warehouses table with the SQL warehouses on saved pages; returns it."""
    return _snapshot_job(spark, tables_dir, extract.WAREHOUSES, warehouse)


def extract_workspace_objects(spark: SparkSession, tables_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Load the workspace object inventory (two levels deep) from saved listings; returns it."""
    table = ingest.load_workspace_objects(SourceTables(spark, tables_dir).api_pages,
                                          _store(spark, warehouse))
    return table if table is not None else conform(
        spark.createDataFrame([], "object_id bigint"), extract.WORKSPACE_OBJECTS.columns)


# --- archives ------------------------------------------------------------------------

SNAPSHOT_TABLES = ("list_prices", "cluster_history", "node_types")
INCREMENTAL_TABLES = {"billing_usage": "usage_start_time", "node_timeline": "start_time"}
ARCHIVED_TABLES = {**INCREMENTAL_TABLES, "query_history": "start_time"}


def replace_snapshots(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite the archived snapshot tables; returns the list-price copy."""
    t = SourceTables(spark, tables_dir)
    copies = loading.replace_snapshots({name: getattr(t, name) for name in SNAPSHOT_TABLES},
                                       _store(spark, warehouse))
    return copies["list_prices"]


def high_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest usage start time per workspace: the cursor of the next incremental load."""
    usage = SourceTables(spark, tables_dir).billing_usage
    return loading.high_watermark(usage, "usage_start_time", ["workspace_id"])


def remove_duplicates(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Archive billing usage, then rewrite the archive without any repeated record id."""
    store = _store(spark, warehouse)
    usage = SourceTables(spark, tables_dir).billing_usage
    archived = loading.archive_incremental(usage, store, "billing_usage", "usage_start_time")
    return quality_repair(store, "billing_usage", archived, ["record_id"])


def quality_repair(store: TableStore, name: str, table: DataFrame, key: list[str]) -> DataFrame:
    """Rewrite ``name`` without repeated keys; unchanged when nothing repeats."""
    repaired = quality.remove_duplicates(table, key)
    if quality.count_duplicates(table.where(F.col(key[0]).isNotNull()), key).first()[0] == 0:
        return table
    store.replace(name, repaired)
    return store.read(name)


def archive_tables(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                   cursors: Mapping[str, str] = ARCHIVED_TABLES) -> DataFrame:
    """Archive every listed table by its cursor column; reports what was appended and what was left behind."""
    sources = {name: (read_table(spark, tables_dir, name), cursor) for name, cursor in cursors.items()}
    return loading.archive_tables(sources, _store(spark, warehouse))


def merge_query_history(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Add the statements that the query-history archive lacks, changing none that it has; returns the archive."""
    history = read_table(spark, tables_dir, "query_history")
    merged = loading.load_batch(history, _store(spark, warehouse), "query_history", ["statement_id"], mode="insert",
                                drop_empty=True)
    return history if merged is None else conform(merged, {f.name: f.dataType.simpleString() for f in history.schema})


# --- duplicates and checks -------------------------------------------------------------

DUPLICATE_KEYS = {
    "billing_usage": ["record_id"],
    "cluster_history": ["cluster_id", "change_time"],
    "node_timeline": ["instance_id", "start_time"],
    "query_history": ["statement_id"],
}
COUNTED_TABLES = ("billing_usage", "cluster_history", "node_timeline", "query_history", "api_pages")


def count_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows per table and identifying key."""
    t = SourceTables(spark, tables_dir)
    return quality.surplus_by_table({name: (getattr(t, name), key)
                                     for name, key in DUPLICATE_KEYS.items()})


def list_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every billing usage row after the first for its record id."""
    usage = SourceTables(spark, tables_dir).billing_usage
    return quality.list_duplicates(usage, ["record_id"],
                                   ["ingestion_date", "usage_start_time", "record_type"])


def distinct_usage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing usage with whole-row duplicates removed, tag maps compared as sets."""
    return quality.distinct_rows(SourceTables(spark, tables_dir).billing_usage)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and distinct rows without NULLs per raw table."""
    t = SourceTables(spark, tables_dir)
    return quality.row_counts_by_table({name: getattr(t, name) for name in COUNTED_TABLES})


def referential_check(spark: SparkSession, tables_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    """Matched and unmatched counts for the links between usage, prices, runs, jobs, tasks and clusters."""
    v = _views(spark, tables_dir, warehouse)
    t = v.tables
    tasks_with_cluster = v.tasks.where(F.col("cluster_id").isNotNull())
    checks = [
        quality.usage_price_check(t.billing_usage, t.list_prices),
        quality.link_check("runs_to_jobs", v.runs, v.jobs, ["workspace_id", "job_id"]),
        quality.link_check("runs_to_tasks", v.runs, v.tasks, ["workspace_id", "run_id"]),
        quality.link_check("tasks_to_runs", v.tasks, v.runs, ["workspace_id", "run_id"]),
        quality.link_check("tasks_to_clusters", tasks_with_cluster, v.clusters_latest,
                           ["cluster_id"]),
    ]
    out = checks[0]
    for check in checks[1:]:
        out = out.unionByName(check)
    return out


# --- column usage ------------------------------------------------------------------------

def column_usage(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append the columns read by new SELECT statements to ``sql_columns``; returns the table."""
    t = SourceTables(spark, tables_dir)
    store = _store(spark, warehouse)
    return update_column_usage(store, t.query_history, t.column_catalog)


def update_column_usage(store: TableStore, history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Process the statements newer than the store's column-usage table and append their rows."""
    pending = lineage.pending_statements(history, store.read("sql_columns"))
    rows = conform(lineage.column_usage(pending, catalog), lineage.SQL_COLUMNS_SCHEMA)
    if not store.exists("sql_columns"):
        store.replace("sql_columns", rows)
    elif not rows.isEmpty():
        store.append("sql_columns", rows)
    return store.read("sql_columns")


# --- the scheduled refresh -----------------------------------------------------------------

def hourly_refresh(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                   more_archives: Mapping[str, str] | None = None) -> DataFrame:
    """Archive telemetry, extract entities, update column usage, rebuild the views.

    ``more_archives`` maps further source tables to archive to their cursor
    columns, beside ``INCREMENTAL_TABLES``.

    Returns one row per stored table with its row count after the refresh.
    The cost and reliability views are rebuilt over the stored tables and
    registered as ``v_*`` temp views.
    """
    t = SourceTables(spark, tables_dir)
    store = _store(spark, warehouse)
    archives = {**INCREMENTAL_TABLES, **(more_archives or {})}
    for name, cursor in archives.items():
        loading.archive_incremental(read_table(spark, tables_dir, name), store, name, cursor)
    loading.replace_snapshots({name: getattr(t, name) for name in SNAPSHOT_TABLES}, store)
    for name in ("workspaces", "column_catalog"):
        loading.snapshot_replace(getattr(t, name), store, name)
    pages = t.api_pages
    runs, tasks = ingest.load_runs_and_tasks(pages, store)
    for spec in (extract.JOBS, extract.CLUSTERS, *extract.INVENTORY_SPECS.values()):
        ingest.load_snapshot(pages, store, spec)
    ingest.load_workspace_objects(pages, store)
    update_column_usage(store, t.query_history, t.column_catalog)
    views = CostViews.from_store(spark, store)
    views.register_temp_views()
    tables = sorted({*archives, *SNAPSHOT_TABLES, "workspaces", "column_catalog",
                     extract.RUNS.table, "job_runs_tasks", extract.JOBS.table,
                     extract.CLUSTERS.table, extract.WORKSPACE_OBJECTS.table, "sql_columns",
                     *(s.table for s in extract.INVENTORY_SPECS.values())})
    counts = [ingest.read_loaded(store, name).agg(F.lit(name).alias("table_name"),
                                   F.count(F.lit(1)).alias("row_count"))
              for name in tables if store.exists(name)]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out

