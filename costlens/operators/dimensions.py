"""Conformed dimensions: enriched runs and tasks, and the cluster views.

Runs and tasks are joined to jobs on (workspace, job id), so a job id reused
in two workspaces never mixes them; runs and tasks of unknown jobs drop out.
Start instants (epoch milliseconds) become a UTC day and a whole-second
timestamp; a task counts wholly on the day it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import epoch_ms_to_seconds_ts, epoch_ms_utc_date

CLUSTER_DETAIL_COLUMNS = ("cluster_source", "kind", "spark_version", "state", "state_message",
                          "autoscale", "init_scripts", "start_time", "last_activity_time")


def _job_names(jobs: DataFrame) -> DataFrame:
    return jobs.select("workspace_id", "job_id", F.col("name").alias("job_name"))


def job_runs_enriched(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Runs of known jobs with ``job_name``, ``usage_date`` and ``usage_ts``."""
    return (runs.join(_job_names(jobs), ["workspace_id", "job_id"], "inner")
            .select("id", "workspace_id", "run_id", "job_id", "job_name", "creator_user_name",
                    "start_time", "execution_duration", "result_state", "state_message",
                    epoch_ms_utc_date(F.col("start_time")).alias("usage_date"),
                    epoch_ms_to_seconds_ts(F.col("start_time")).alias("usage_ts")))


def job_run_tasks_enriched(tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Tasks of known jobs with ``job_name``, ``attempt_type``, ``usage_date`` and ``usage_ts``.

    ``attempt_type`` is ``REPEAT`` for attempts above 0, else ``INITIAL``.
    """
    attempt_type = F.when(F.col("attempt_number") > 0, F.lit("REPEAT")).otherwise(F.lit("INITIAL"))
    return (tasks.join(_job_names(jobs), ["workspace_id", "job_id"], "inner")
            .select("task_id", "workspace_id", "job_id", "job_name", "run_id", "task_index",
                    "task_key", "attempt_number", attempt_type.alias("attempt_type"),
                    "cluster_id", "start_time", "execution_duration", "setup_duration",
                    "cleanup_duration", "result_state", "state_message",
                    epoch_ms_utc_date(F.col("start_time")).alias("usage_date"),
                    epoch_ms_to_seconds_ts(F.col("start_time")).alias("usage_ts")))


def clusters_all(history: DataFrame, pinned: DataFrame) -> DataFrame:
    """Every (cluster id, name) pair of the history with the cluster's pinned details.

    ``last_change_time`` is the pair's latest change; a missing security mode
    becomes ``''``. A cluster pinned in several workspaces takes the details of
    its latest activity, then of the latest snapshot. Both sides are reduced
    before the join.
    """
    pairs = (history.groupBy("cluster_id", "cluster_name")
             .agg(F.max("change_time").alias("last_change_time")))
    columns = ("data_security_mode", *CLUSTER_DETAIL_COLUMNS)
    details = pinned.groupBy("cluster_id").agg(F.max_by(
        F.struct(*columns), F.struct("last_activity_time", "snapshot_time", "workspace_id")).alias("d"))
    details = details.select("cluster_id", "d.*")
    return (pairs.join(details, "cluster_id", "left")
            .select("cluster_id", "cluster_name", "last_change_time",
                    F.coalesce(F.col("data_security_mode"), F.lit("")).alias("data_security_mode"),
                    *CLUSTER_DETAIL_COLUMNS))


def clusters_latest(all_clusters: DataFrame) -> DataFrame:
    """One row per cluster: greatest last activity (NULL last), then latest change, then name.

    A max over an ordered struct: an aggregate with partial aggregation
    rather than a sort of every cluster's revisions.
    """
    columns = [c for c in all_clusters.columns if c != "cluster_id"]
    order = F.struct("last_activity_time", "last_change_time", "cluster_name")
    best = all_clusters.groupBy("cluster_id").agg(
        F.max_by(F.struct(*columns), order).alias("_c"))
    return best.select("cluster_id", *[F.col(f"_c.{c}").alias(c) for c in columns])
