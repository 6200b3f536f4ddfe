"""Apportioning shared-cluster cost to runs, jobs and creators.

The rule: a group's cost on a cluster-day is that cluster-day's cost times
the group's task execution time over all task execution time on the cluster
that day, rounded half up to 4 decimals per output row. A task counts wholly
on the day it starts; idle cost is spread over the work that ran; a
cluster-day with cost but no tasks (or tasks but no cost) is not attributed.

Both sides are aggregated to the (cluster, day) grain before they meet, so a
busy shared cluster never fans out raw rows through a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import minutes_one_decimal, ratio_half_up, utc_date
from costlens.operators.quality import row_digest

RUN_ATTRIBUTES = ("job_id", "job_name", "result_state", "state_message", "job_run_creator")
DAY_COST_COLUMNS = ("day_cluster_est_infra_cost", "day_cluster_est_dbu_cost",
                    "day_cluster_est_total_cost", "day_cluster_task_exec_duration")
LABEL_COLUMNS = ("cluster_name", "cluster_data_security_mode", "cluster_source")
JOIN_KEYS = ["cluster_id", "usage_date", "workspace_id"]

JOB_DURATION_GRAIN = ("job_id", "job_name", "result_state", "state_message", "task_retries",
                      "attempt_type", "job_run_creator", "workspace_id", "workspace_name",
                      "cluster_id", "usage_date")
CREATOR_DURATION_GRAIN = ("result_state", "state_message", "task_retries", "attempt_type",
                          "job_run_creator", "workspace_id", "workspace_name", "cluster_id",
                          "usage_date")


def job_run_duration(tasks: DataFrame, runs: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Task execution time per run, task cluster and task start day.

    ``tasks`` and ``runs`` are the enriched tables. Tasks are summed per
    (workspace, run, cluster, day) first; the sums then take the run's job,
    outcome and creator and the workspace name (tasks without either drop
    out). ``task_retries`` counts attempts above 0; ``attempt_type`` is
    ``RETRY`` when there is any, else ``INITIAL``.
    """
    per_run = (tasks.groupBy("workspace_id", "run_id", "cluster_id", "usage_date")
               .agg(F.sum("execution_duration").alias("job_run_exec_duration"),
                    F.count_if(F.col("attempt_number") > 0).alias("task_retries")))
    run_info = runs.select("workspace_id", "run_id", "job_id", "job_name", "result_state",
                           "state_message", F.col("creator_user_name").alias("job_run_creator"))
    names = workspaces.select("workspace_id", "workspace_name")
    joined = per_run.join(run_info, ["workspace_id", "run_id"], "inner").join(
        names, "workspace_id", "inner")
    attempt_type = F.when(F.col("task_retries") > 0, F.lit("RETRY")).otherwise(F.lit("INITIAL"))
    return joined.select(
        "run_id", "job_id", "job_name", "result_state", "state_message", "job_run_creator",
        "workspace_id", "workspace_name", "cluster_id", "usage_date", "task_retries",
        attempt_type.alias("attempt_type"), "job_run_exec_duration")


def job_duration(run_duration: DataFrame) -> DataFrame:
    """Run durations summed per job, outcome, retry class, creator, workspace, cluster and day."""
    return (run_duration.groupBy(*JOB_DURATION_GRAIN)
            .agg(F.sum("job_run_exec_duration").alias("job_runs_exec_duration")))


def creator_duration(run_duration: DataFrame) -> DataFrame:
    """Run durations summed per creator, outcome, retry class, workspace, cluster and day."""
    return (run_duration.groupBy(*CREATOR_DURATION_GRAIN)
            .agg(F.sum("job_run_exec_duration").alias("job_creator_exec_duration")))


def cluster_daily_cost(cost: DataFrame, tasks: DataFrame, clusters_latest: DataFrame) -> DataFrame:
    """Cost per (day, cluster, workspace) with the day's task time on the cluster and its labels.

    ``cost`` is usage cost rows, ``tasks`` the enriched tasks (all
    workspaces count towards the day's task time). Rows exist only where
    cost, task time and labels all exist.
    """
    day_cost = (cost.where(F.col("cluster_id").isNotNull())
                .groupBy("usage_date", "cluster_id", "workspace_id")
                .agg(F.sum("est_infra_cost").alias("day_cluster_est_infra_cost"),
                     F.sum("est_dbu_cost").alias("day_cluster_est_dbu_cost"),
                     F.sum("est_total_cost").alias("day_cluster_est_total_cost")))
    day_time = (tasks.groupBy("cluster_id", "usage_date")
                .agg(F.sum("execution_duration").alias("day_cluster_task_exec_duration")))
    labels = clusters_latest.select(
        "cluster_id", "cluster_name",
        F.col("data_security_mode").alias("cluster_data_security_mode"), "cluster_source")
    return (day_cost.join(day_time, ["cluster_id", "usage_date"], "inner")
            .join(labels, "cluster_id", "inner")
            .select("usage_date", "cluster_id", "workspace_id", *DAY_COST_COLUMNS[:3],
                    "day_cluster_task_exec_duration", *LABEL_COLUMNS))


def weighted_share(day_cost: Column, duration: Column, day_duration: Column) -> Column:
    """``round(day_cost x duration / day_duration, 4)`` exactly; NULL for a zero denominator."""
    return ratio_half_up(day_cost, 16, day_duration, 0, 4, weight=duration)


def _with_cluster_day(durations: DataFrame, day_costs: DataFrame) -> DataFrame:
    return durations.join(day_costs, JOIN_KEYS, "inner")


def job_weighted_cost(job_durations: DataFrame, day_costs: DataFrame) -> DataFrame:
    """Job-duration rows with their share of the cluster-day's total cost."""
    joined = _with_cluster_day(job_durations, day_costs)
    return joined.select(
        *JOB_DURATION_GRAIN, "job_runs_exec_duration", *LABEL_COLUMNS,
        minutes_one_decimal(F.col("job_runs_exec_duration")).alias("cluster_day_exec_duration_mins"),
        weighted_share(F.col("day_cluster_est_total_cost").cast("decimal(38,16)"),
                       F.col("job_runs_exec_duration"),
                       F.col("day_cluster_task_exec_duration"))
        .alias("exec_duration_weighted_cluster_cost"))


def run_weighted_cost(run_durations: DataFrame, day_costs: DataFrame) -> DataFrame:
    """Run-duration rows with their share of the cluster-day's infra, DBU and total cost."""
    joined = _with_cluster_day(run_durations, day_costs)

    def share(cost_column: str, scale: int) -> Column:
        return ratio_half_up(F.col(cost_column), scale, F.col("day_cluster_task_exec_duration"),
                             0, 4, weight=F.col("job_run_exec_duration"))

    total = share("day_cluster_est_total_cost", 16)
    return joined.select(
        "run_id", "job_id", "job_name", "result_state", "state_message", "job_run_creator",
        "workspace_id", "workspace_name", "cluster_id", "usage_date", "task_retries",
        "attempt_type", "job_run_exec_duration", *DAY_COST_COLUMNS, *LABEL_COLUMNS,
        minutes_one_decimal(F.col("job_run_exec_duration")).alias("cluster_day_exec_duration_mins"),
        share("day_cluster_est_infra_cost", 16).alias("infra_cost"),
        share("day_cluster_est_dbu_cost", 12).alias("dbu_cost"),
        total.alias("total_cost"),
        total.alias("exec_duration_weighted_cluster_cost"))


def creator_weighted_cost(creator_durations: DataFrame, day_costs: DataFrame) -> DataFrame:
    """Creator-duration rows with their share of the cluster-day's total cost; additive."""
    joined = _with_cluster_day(creator_durations, day_costs)
    return joined.select(
        *CREATOR_DURATION_GRAIN, "job_creator_exec_duration", *DAY_COST_COLUMNS, *LABEL_COLUMNS,
        minutes_one_decimal(F.col("job_creator_exec_duration"))
        .alias("cluster_day_exec_duration_mins"),
        weighted_share(F.col("day_cluster_est_total_cost"), F.col("job_creator_exec_duration"),
                       F.col("day_cluster_task_exec_duration"))
        .alias("exec_duration_weighted_cluster_cost"))


def creator_daily_share(creator_costs: DataFrame) -> DataFrame:
    """Apportioned cost per creator and day, and its fraction of the day's attributed cost.

    The day total is a window over the (creator, day) aggregate, whose size
    is creators x days, not usage rows.
    """
    per_day = (creator_costs.groupBy("job_run_creator", "usage_date")
               .agg(F.sum("exec_duration_weighted_cluster_cost")
                    .alias("creator_exec_duration_weighted_cluster_cost")))
    day_total = F.sum("creator_exec_duration_weighted_cluster_cost").over(
        Window.partitionBy("usage_date"))
    return per_day.select(
        "job_run_creator", "usage_date", "creator_exec_duration_weighted_cluster_cost",
        ratio_half_up(F.col("creator_exec_duration_weighted_cluster_cost"), 4, day_total, 4, 4)
        .cast("double").alias("daily_pct_cost"))


def warehouse_chargeback(cost: DataFrame, statements: DataFrame) -> DataFrame:
    """Each SQL warehouse's daily cost, shared by the users who ran statements on it.

    A user pays by their share of the day's statement time. Statements delivered
    twice count once, and a missing duration is none. A day without statement time
    is one row without a user that holds the whole cost.

    Statements are told apart by a digest of the whole row, so their texts stay
    where they are, and are summed per user before they meet the cost.
    """
    days = cost.select("usage_date", F.col("usage_metadata")["warehouse_id"].alias("warehouse_id"), "est_total_cost").where(
        F.col("warehouse_id").isNotNull()).groupBy("usage_date", "warehouse_id").agg(
        F.sum("est_total_cost").alias("warehouse_cost"))
    ran = statements.select(
        utc_date(F.col("start_time")).alias("usage_date"), F.col("compute")["warehouse_id"].alias("warehouse_id"),
        "executed_by", F.coalesce("total_duration_ms", F.lit(0)).alias("duration"),
        row_digest(statements).alias("row")).where(F.col("warehouse_id").isNotNull()).distinct()
    users = ran.groupBy("usage_date", "warehouse_id", "executed_by").agg(F.sum("duration").alias("statement_duration"))
    everyone = F.sum("statement_duration").over(Window.partitionBy("usage_date", "warehouse_id"))
    users = users.withColumn("day_duration", everyone).where(F.col("day_duration") != 0)
    # The whole cost is a share of one in one.
    duration, day_duration = (F.coalesce(F.col(name), F.lit(1)) for name in ("statement_duration", "day_duration"))
    return days.join(users, ["usage_date", "warehouse_id"], "left").select(
        "usage_date", "warehouse_id", "executed_by",
        F.coalesce("statement_duration", F.lit(0)).cast("bigint").alias("statement_duration"), "warehouse_cost",
        weighted_share(F.col("warehouse_cost"), duration, day_duration).alias("user_cost"))
