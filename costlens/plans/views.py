"""The cost and reliability view stack over one folder of source tables.

Each property is a lazy DataFrame; nothing runs until a report is
collected or written, so Catalyst sees one plan from the Parquet scans to
the report and prunes columns and pushes filters through it.
:meth:`CostViews.register_temp_views` exposes the same stack to SQL users
under stable ``v_*`` names.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from costlens import config
from costlens.functions import rates as rate_fns
from costlens.functions.documents import conform
from costlens.operators import apportion, dimensions, extract, pricing, utilization
from costlens.plans import ingest
from costlens.sources.store import TableStore
from costlens.sources.tables import SourceTables


class StoreTables:
    """Source-table access over a table store, for views over archived copies."""

    def __init__(self, store: TableStore):
        self.store = store

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = self.store.read(name)
        if df is None:
            raise AttributeError(f"table {name!r} is not in the store")
        return df


class CostViews:
    def __init__(self, spark: SparkSession, tables_dir: str | None = None, tables=None,
                 discounts: dict[str, str] | None = None, markups: dict[str, str] | None = None):
        self.spark = spark
        self.tables = tables if tables is not None else SourceTables(spark, tables_dir)
        self._discounts = discounts
        self._markups = markups

    @classmethod
    def from_store(cls, spark: SparkSession, store: TableStore, tables=None, **rates) -> "CostViews":
        """Views over a refreshed store: archived tables and the loaded entity tables.

        An entity that no saved page has shown yet has no table; its view is empty.
        With ``tables`` only the entities come from the store.
        """
        if tables is None and not store.exists("workspaces"):
            raise FileNotFoundError(f"{store.root} holds no refreshed tables; run hourly_refresh on it first")
        views = cls(spark, tables=tables or StoreTables(store), **rates)
        loaded = {"runs": (extract.RUNS.table, extract.RUNS.columns),
                  "tasks": ("job_runs_tasks", extract.TASK_COLUMNS),
                  "jobs": (extract.JOBS.table, extract.JOBS.columns),
                  "pinned_clusters": (extract.CLUSTERS.table, extract.CLUSTERS.columns),
                  "flows": (extract.DLT_PIPELINES.table, extract.DLT_PIPELINES.columns),
                  "dashboards": (extract.DASHBOARDS.table, extract.DASHBOARDS.columns)}
        for attr, (table, columns) in loaded.items():
            df = ingest.read_loaded(store, table)
            if df is None:
                df = spark.createDataFrame([], ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))
            # Pre-set the cached property so the view uses the stored table.
            views.__dict__[attr] = conform(df, columns)
        return views

    # configuration and pricing
    @cached_property
    def rates(self) -> DataFrame:
        return rate_fns.rate_schedule(self.spark, self._discounts, self._markups)

    @cached_property
    def workspaces(self) -> DataFrame:
        return self.tables.workspaces

    @cached_property
    def usage_cost(self) -> DataFrame:
        return pricing.usage_cost(self.tables.billing_usage, self.tables.list_prices, self.rates)

    @cached_property
    def workspace_costs(self) -> DataFrame:
        return pricing.cost_by_workspace(self.usage_cost, self.workspaces)

    @cached_property
    def cluster_costs(self) -> DataFrame:
        return pricing.cost_by_cluster(self.usage_cost, self.workspaces, self.clusters_latest)

    @cached_property
    def tag_costs(self) -> DataFrame:
        return pricing.cost_by_tag_daily(self.usage_cost, config.OWNER_TAG)

    # entities from saved pages
    @cached_property
    def kept_runs(self) -> DataFrame:
        return extract.kept_runs(self.tables.api_pages)

    @cached_property
    def runs(self) -> DataFrame:
        return extract.runs_from_kept(self.kept_runs)

    @cached_property
    def tasks(self) -> DataFrame:
        return extract.tasks_from_kept(self.kept_runs)

    @cached_property
    def jobs(self) -> DataFrame:
        return extract.extract_jobs(self.tables.api_pages)

    @cached_property
    def pinned_clusters(self) -> DataFrame:
        return extract.extract_clusters(self.tables.api_pages)

    @cached_property
    def flows(self) -> DataFrame:
        return extract.extract_entities(self.tables.api_pages, extract.DLT_PIPELINES)

    @cached_property
    def dashboards(self) -> DataFrame:
        return extract.extract_entities(self.tables.api_pages, extract.DASHBOARDS)

    # conformed dimensions
    @cached_property
    def runs_enriched(self) -> DataFrame:
        return dimensions.job_runs_enriched(self.runs, self.jobs)

    @cached_property
    def tasks_enriched(self) -> DataFrame:
        return dimensions.job_run_tasks_enriched(self.tasks, self.jobs)

    @cached_property
    def clusters_all(self) -> DataFrame:
        return dimensions.clusters_all(self.tables.cluster_history, self.pinned_clusters)

    @cached_property
    def clusters_latest(self) -> DataFrame:
        return dimensions.clusters_latest(self.clusters_all)

    # apportionment
    @cached_property
    def run_duration(self) -> DataFrame:
        return apportion.job_run_duration(self.tasks_enriched, self.runs_enriched, self.workspaces)

    @cached_property
    def job_duration(self) -> DataFrame:
        return apportion.job_duration(self.run_duration)

    @cached_property
    def creator_duration(self) -> DataFrame:
        return apportion.creator_duration(self.run_duration)

    @cached_property
    def cluster_daily_cost(self) -> DataFrame:
        return apportion.cluster_daily_cost(self.usage_cost, self.tasks_enriched,
                                            self.clusters_latest)

    @cached_property
    def job_weighted_cost(self) -> DataFrame:
        return apportion.job_weighted_cost(self.job_duration, self.cluster_daily_cost)

    @cached_property
    def run_weighted_cost(self) -> DataFrame:
        return apportion.run_weighted_cost(self.run_duration, self.cluster_daily_cost)

    @cached_property
    def creator_weighted_cost(self) -> DataFrame:
        return apportion.creator_weighted_cost(self.creator_duration, self.cluster_daily_cost)

    @cached_property
    def creator_daily_share(self) -> DataFrame:
        return apportion.creator_daily_share(self.creator_weighted_cost)

    # utilisation
    @cached_property
    def nodes_per_hour(self) -> DataFrame:
        return utilization.nodes_per_hour(self.tables.node_timeline)

    @cached_property
    def peak_usage(self) -> DataFrame:
        return utilization.peak_usage(self.tables.node_timeline)

    @cached_property
    def minute_matrix(self) -> DataFrame:
        return utilization.usage_minute_matrix(self.tables.node_timeline, self.tables.node_types)

    VIEW_NAMES = {
        "v_workspaces": "workspaces", "v_jobs": "jobs", "v_job_runs": "runs_enriched",
        "v_job_runs_tasks": "tasks_enriched", "v_clusters_all": "clusters_all",
        "v_clusters": "clusters_latest", "v_system_usage_cost": "usage_cost",
        "v_job_run_duration": "run_duration", "v_job_duration": "job_duration",
        "v_job_creator_duration": "creator_duration", "v_cluster_cost": "cluster_daily_cost",
        "v_job_weighted_cost": "job_weighted_cost",
        "v_job_run_weighted_cost": "run_weighted_cost",
        "v_job_creator_weighted_cost": "creator_weighted_cost",
        "v_cost_by_workspace": "workspace_costs", "v_cost_by_cluster": "cluster_costs",
        "v_usage_minute_matrix": "minute_matrix", "v_nodes_per_hour": "nodes_per_hour",
        "v_peak_usage": "peak_usage", "v_dlt_pipelines": "flows", "v_dashboards_preview": "dashboards",
        "v_cost_by_tag_daily_apportionment": "tag_costs",
        "v_cost_by_job_creator_daily_apportionment": "creator_daily_share",
    }

    def register_temp_views(self) -> list[str]:
        """Register the stack as session temp views for SQL users; returns the names."""
        for view, attr in self.VIEW_NAMES.items():
            getattr(self, attr).createOrReplaceTempView(view)
        return list(self.VIEW_NAMES)
