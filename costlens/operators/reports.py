"""Dashboard reports over the priced, apportioned and extracted tables.

Date ranges are inclusive on ``usage_date`` and are applied to whole days,
so cluster-day denominators stay complete. Period totals are scalar
subqueries over an aggregate (a distributed sum folded to one value), never
a cross join. Top-k reports sort only the k rows they keep.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import (
    epoch_ms_to_seconds_ts, month_start, ratio_half_up, truncate_seconds)
from costlens.session import cut_lineage

ALL = "all"


def _in_range(date_col: str, start: str | None, end: str | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end).cast("date"))
    return cond


def scope_filter(df: DataFrame, workspaces: str = ALL, cluster_prefix: str = ALL,
                 month: str = ALL, workspace_col: str = "workspace_name",
                 cluster_col: str = "cluster_name", date_col: str = "usage_date") -> DataFrame:
    """The dashboards' three optional filters; ``'all'`` switches one off.

    ``workspaces``: ``;``-separated names, compared lower-cased and untrimmed.
    ``cluster_prefix``: case-insensitive name prefix. ``month``: any date;
    rows of the same calendar month are kept.
    """
    out = df
    if workspaces != ALL:
        items = [w.lower() for w in workspaces.split(";")]
        out = out.where(F.lower(F.col(workspace_col)).isin(items))
    if cluster_prefix != ALL:
        out = out.where(F.lower(F.col(cluster_col)).startswith(F.lit(cluster_prefix.lower())))
    if month != ALL:
        first = month_start(F.lit(month).cast("date"))
        out = out.where((F.col(date_col) >= first) & (F.col(date_col) < F.add_months(first, 1)))
    return out


def _distinct_pairs(*cols: str) -> Column:
    return F.count_distinct(F.struct(*cols))


# --- chargeback -------------------------------------------------------------

def _chargeback(creator_costs: DataFrame, start: str, end: str, grain: Sequence[str]) -> DataFrame:
    rows = creator_costs.where(_in_range("usage_date", start, end))
    # The per-creator aggregate is small (creators x days at most). It is
    # checkpointed to the shared checkpoint folder, so the apportionment
    # runs once and the period total is a scalar subquery over the
    # checkpoint rather than a second copy of the whole plan.
    groups = rows.groupBy(*grain).agg(
        F.sum("exec_duration_weighted_cluster_cost").alias("_cost"))
    groups = cut_lineage(groups)
    total = groups.agg(F.sum("_cost")).scalar()
    creator_cost = F.round(F.col("_cost"), 2).cast("decimal(38,2)")
    return groups.select(
        *grain,
        F.round(total, 2).cast("decimal(38,2)").alias("total_cluster_cost"),
        creator_cost.alias("creator_cost"),
        ratio_half_up(creator_cost, 2, total, 4, 2).cast("double").alias("pct_attribution"))


def chargeback(creator_costs: DataFrame, start: str, end: str) -> DataFrame:
    """Each creator's apportioned cost over a period and share of the period total.

    The share divides the creator cost already rounded to cents by the
    unrounded total.
    """
    return _chargeback(creator_costs, start, end, ["job_run_creator"])


def chargeback_by_period(creator_costs: DataFrame, start: str, end: str) -> DataFrame:
    """Chargeback per creator and day, each against the whole period's total."""
    return _chargeback(creator_costs, start, end, ["job_run_creator", "usage_date"])


def chargeback_pivot(creator_costs: DataFrame, start: str, end: str) -> DataFrame:
    """Creator x month matrix of apportioned cost over the period (cents, half up).

    The months are the calendar months of the range, computed from the
    parameters, so the pivot needs no extra pass to discover its columns.
    """
    first = dt.date.fromisoformat(start).replace(day=1)
    last = dt.date.fromisoformat(end)
    months = []
    while first <= last:
        months.append(first.strftime("%Y-%m"))
        first = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    rows = (creator_costs.where(_in_range("usage_date", start, end))
            .withColumn("_month", F.date_format("usage_date", "yyyy-MM")))
    return (rows.groupBy("job_run_creator").pivot("_month", months)
            .agg(F.round(F.sum("exec_duration_weighted_cluster_cost"), 2).cast("decimal(38,2)")))


# --- cost roll-ups ----------------------------------------------------------

def monthly_workspace_cost(workspace_costs: DataFrame, workspaces: str = ALL,
                           month: str = ALL) -> DataFrame:
    """Discounted and total cost per workspace name and ``MMM yyyy`` month label."""
    rows = scope_filter(workspace_costs, workspaces=workspaces, month=month)
    return (rows.groupBy("workspace_name",
                         F.date_format("usage_date", "MMM yyyy").alias("usage_month"))
            .agg(F.sum("est_tot_dbu_cost").alias("est_dbu_cost"),
                 F.sum("est_total_cost").alias("est_total_cost")))


def monthly_cluster_cost(cluster_costs: DataFrame, workspaces: str = ALL,
                         cluster_prefix: str = ALL, month: str = ALL) -> DataFrame:
    """Discounted and total cost per cluster name and month; same-named clusters add up."""
    rows = scope_filter(cluster_costs, workspaces, cluster_prefix, month)
    return (rows.groupBy("cluster_name", month_start(F.col("usage_date")).alias("usage_month"))
            .agg(F.sum("est_tot_dbu_cost").alias("est_dbu_cost"),
                 F.sum("est_total_cost").alias("est_total_cost")))


def shared_cluster_cost(job_costs: DataFrame, workspaces: str = ALL, cluster_prefix: str = ALL,
                        month: str = ALL) -> DataFrame:
    """Job-apportioned cost per cluster name, month and security mode."""
    rows = scope_filter(job_costs, workspaces, cluster_prefix, month)
    return (rows.groupBy("cluster_name", month_start(F.col("usage_date")).alias("usage_month"),
                         "cluster_data_security_mode")
            .agg(F.sum("exec_duration_weighted_cluster_cost").alias("est_tot_cost")))


def shared_cluster_job_cost(job_costs: DataFrame, workspaces: str = ALL,
                            cluster_prefix: str = ALL, month: str = ALL) -> DataFrame:
    """Job-apportioned cost per cluster, job, workspace, month and security mode."""
    rows = scope_filter(job_costs, workspaces, cluster_prefix, month)
    return (rows.groupBy("cluster_name", "job_name", "workspace_name",
                         month_start(F.col("usage_date")).alias("usage_month"),
                         "cluster_data_security_mode")
            .agg(F.sum("exec_duration_weighted_cluster_cost").alias("est_tot_cost")))


def commit_burn_down(cost: DataFrame, workspaces: DataFrame, start: str, end: str) -> DataFrame:
    """Monthly list and discounted cost of named workspaces, each with a running total.

    The running sum is a window over the monthly aggregate, whose size is
    the number of months in the range.
    """
    named = cost.join(workspaces.select("workspace_id"), "workspace_id", "left_semi")
    monthly = (named.where(_in_range("usage_date", start, end))
               .groupBy(month_start(F.col("usage_date")).alias("usage_month"))
               .agg(F.sum("list_dbu_cost").alias("list_dbu_cost"),
                    F.sum("est_dbu_cost").alias("est_dbu_cost")))
    running = Window.orderBy("usage_month").rangeBetween(Window.unboundedPreceding,
                                                         Window.currentRow)
    return monthly.select(
        "usage_month", "list_dbu_cost",
        F.sum("list_dbu_cost").over(running).alias("list_dbu_cost_running_total"),
        "est_dbu_cost",
        F.sum("est_dbu_cost").over(running).alias("est_dbu_cost_running_total"))


# --- failed and retried job cost --------------------------------------------

def job_cost_by_attempt(run_costs: DataFrame, start: str, end: str) -> DataFrame:
    """Apportioned run cost and distinct runs per job name and attempt type."""
    rows = run_costs.where(_in_range("usage_date", start, end))
    return (rows.groupBy("job_name", "attempt_type")
            .agg(F.sum("exec_duration_weighted_cluster_cost").alias("weighted_cost"),
                 _distinct_pairs("workspace_id", "run_id").alias("runs")))


def retry_cost(run_costs: DataFrame, start: str, end: str) -> DataFrame:
    """Cost of runs that retried tasks, per cluster and job name (first attempts included)."""
    rows = run_costs.where(_in_range("usage_date", start, end)
                           & (F.col("attempt_type") == "RETRY"))
    return (rows.groupBy("cluster_name", "job_name")
            .agg(F.sum("exec_duration_weighted_cluster_cost").alias("retry_cost")))


def retry_errors(run_costs: DataFrame, start: str, end: str) -> DataFrame:
    """Retry cost split by day, outcome and message."""
    rows = run_costs.where(_in_range("usage_date", start, end)
                           & (F.col("attempt_type") == "RETRY"))
    return (rows.groupBy("cluster_name", "job_name", "usage_date", "result_state", "state_message")
            .agg(F.sum("exec_duration_weighted_cluster_cost").alias("retry_cost")))


# --- run-time statistics ----------------------------------------------------

def exact_quantiles(df: DataFrame, group: Sequence[str], value: str,
                    probabilities: dict[str, float]) -> DataFrame:
    """Exact percentiles with linear interpolation at position ``p x (n - 1)``.

    Values are counted, first per value and then per range of values (ranges grow
    with the size of the value, by a third of a percent). The counts tell which
    ranges hold the wanted positions, and only the values of those are put in order.
    A group with most of the rows is thus spread over tasks, and none orders it whole.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_range", (F.signum(value) * F.floor(F.log2(1 + F.abs(value)) * 200)).cast("bigint")))
    below = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*group, "_range").agg(F.sum("_c").alias("_in")).select(
        *[F.col(g).alias(f"_group_{g}") for g in group], F.col("_range").alias("_wanted"), "_in",
        F.coalesce(F.sum("_in").over(below), F.lit(0)).alias("_before"), F.sum("_in").over(Window.partitionBy(*group)).alias("_n"))
    positions = F.array(*[at((F.col("_n") - 1) * F.lit(p)) for p in probabilities.values() for at in (F.floor, F.ceil)])
    ranges = ranges.where(F.exists(positions, lambda at: (at >= F.col("_before")) & (at < F.col("_before") + F.col("_in"))))
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_group_{g}")) for g in group], F.col("_range") == F.col("_wanted"))
    ordered = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(ranges, same).select(*group, value, "_n", (F.col("_before") + F.sum("_c").over(ordered)).alias("_hi"))

    def value_at(position: Column) -> Column:
        # The value covering a 0-based position is the smallest value whose
        # cumulative count exceeds it.
        return F.max(F.when(F.col("_hi") > position,
                            F.struct((F.lit(0) - F.col("_hi")).alias("k"),
                                     F.col(value).alias("v"))))["v"]

    def position(p: float) -> Column:
        return (F.col("_n") - 1) * F.lit(p)

    aggs = [F.max("_n").alias("_n")]
    for name, p in probabilities.items():
        aggs += [value_at(F.floor(position(p))).alias(f"_{name}_lo"),
                 value_at(F.ceil(position(p))).alias(f"_{name}_hi")]
    picked = ranked.groupBy(*group).agg(*aggs)
    outputs = []
    for name, p in probabilities.items():
        pos = position(p)
        low, high = F.floor(pos), F.ceil(pos)
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        # Same interpolation as Spark's exact percentile aggregate.
        outputs.append(F.when(low == high, lo_v)
                       .otherwise((high - pos) * lo_v + (pos - low) * hi_v).alias(name))
    return picked.select(*group, *outputs)


def duration_variance(runs: DataFrame, start: str, end: str, top_n: int = 10,
                      skip: int = 0) -> DataFrame:
    """Jobs whose successful runs vary most in duration, in seconds, paged by variance.

    Sample variance (NULL for a single run), range, mean and exact quartiles
    per job name; ordered by variance rounded to 6 decimals (NULL last),
    then job name.
    """
    rows = (runs.where(_in_range("usage_date", start, end)
                       & (F.col("result_state") == "SUCCESS"))
            .select("job_name", (F.col("execution_duration") / 1000).alias("s")))
    stats = rows.groupBy("job_name").agg(
        F.var_samp("s").alias("variance"), F.min("s").alias("min_duration"),
        F.max("s").alias("max_duration"), F.avg("s").alias("avg_duration"))
    quartiles = exact_quantiles(rows, ["job_name"], "s",
                                {"q1_duration": 0.25, "median_duration": 0.5,
                                 "q3_duration": 0.75})
    # Null-safe, so that runs of unnamed jobs keep their quartiles.
    named = quartiles.withColumnRenamed("job_name", "quartile_name")
    joined = stats.join(named, F.col("job_name").eqNullSafe(F.col("quartile_name")), "left").drop("quartile_name")
    ordered = joined.orderBy(F.round("variance", 6).desc_nulls_last(), F.col("job_name").asc())
    if skip:
        ordered = ordered.offset(skip)
    return ordered.limit(top_n).select(
        "job_name", "variance", "min_duration", "max_duration", "avg_duration",
        "q1_duration", "median_duration", "q3_duration")


def job_timeline(runs: DataFrame, start: str, end: str, top_n: int = 50) -> DataFrame:
    """Mean run seconds per job, day, start minute and outcome for the most-run jobs.

    Jobs are ranked by run rows in the range (ties: smaller job id); only the
    ``top_n`` ids are kept, a bounded set that is broadcast back.
    """
    rows = runs.where(_in_range("usage_date", start, end))
    per_job = rows.groupBy("job_id").agg(F.count(F.lit(1)).alias("_rows"),
                                         F.count_distinct("run_id").alias("num_runs"))
    top = per_job.orderBy(F.col("_rows").desc(), F.col("job_id").asc()).limit(top_n)
    kept = rows.join(F.broadcast(top.select("job_id", "num_runs")), "job_id", "inner")
    return (kept.groupBy("job_id", "job_name", "usage_date", "num_runs",
                         truncate_seconds(F.col("usage_ts"), 60).alias("usage_minute"),
                         "result_state")
            .agg(F.avg(F.col("execution_duration") / 1000).alias("duration_secs"))
            .select("job_id", "job_name", "usage_date", "num_runs", "usage_minute",
                    "result_state", "duration_secs"))


# --- outcomes and failures --------------------------------------------------

def run_outcomes(runs: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct runs and jobs per outcome; the concurrency limit reads ``MAX CONCURRENT``."""
    state = (F.when(F.col("result_state") == "MAXIMUM_CONCURRENT_RUNS_REACHED",
                    F.lit("MAX CONCURRENT")).otherwise(F.col("result_state")))
    rows = runs.where(_in_range("usage_date", start, end))
    return (rows.groupBy(state.alias("result_state"))
            .agg(_distinct_pairs("workspace_id", "run_id").alias("job_runs"),
                 _distinct_pairs("workspace_id", "job_id").alias("jobs")))


def failure_messages(runs: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct failed runs and jobs per exact failure message."""
    rows = runs.where(_in_range("usage_date", start, end) & (F.col("result_state") == "FAILED"))
    return (rows.groupBy("state_message")
            .agg(_distinct_pairs("workspace_id", "run_id").alias("job_runs"),
                 _distinct_pairs("workspace_id", "job_id").alias("jobs")))


def failures_by_cluster(tasks: DataFrame, clusters_latest: DataFrame, start: str,
                        end: str) -> DataFrame:
    """Distinct failed task attempts, runs and jobs per cluster name and security mode."""
    failed = tasks.where(_in_range("usage_date", start, end) & (F.col("result_state") == "FAILED"))
    labels = clusters_latest.select("cluster_id", "cluster_name", "data_security_mode")
    return (failed.join(labels, "cluster_id", "inner")
            .groupBy("cluster_name", "data_security_mode")
            .agg(F.count_distinct("task_id").alias("tasks"),
                 _distinct_pairs("workspace_id", "run_id").alias("job_runs"),
                 _distinct_pairs("workspace_id", "job_id").alias("jobs")))


def active_jobs(job_durations: DataFrame) -> DataFrame:
    """Distinct jobs that ran tasks, per workspace name."""
    return (job_durations.groupBy("workspace_name")
            .agg(F.count_distinct("job_id").alias("num_jobs")))


def active_jobs_overall(job_durations: DataFrame) -> DataFrame:
    """One row: distinct (workspace, job) pairs that ran tasks."""
    return job_durations.agg(_distinct_pairs("workspace_id", "job_id").alias("num_jobs"))


def active_jobs_by_day(job_durations: DataFrame) -> DataFrame:
    """Distinct (workspace, job) pairs that ran tasks, per task start day."""
    return (job_durations.groupBy(F.col("usage_date").alias("run_date"))
            .agg(_distinct_pairs("workspace_id", "job_id").alias("num_jobs")))


def job_status_by_day(runs: DataFrame) -> DataFrame:
    """Distinct jobs per start day and outcome (not additive across outcomes)."""
    return (runs.groupBy(F.col("usage_date").alias("day_date"), "result_state")
            .agg(_distinct_pairs("workspace_id", "job_id").alias("num_jobs")))


def job_run_log(runs: DataFrame) -> DataFrame:
    """Day, outcome and job name of every run of a known job."""
    return runs.select("id", "start_time", F.col("usage_date").alias("day_date"), "result_state", "job_name")


# --- retries and task detail ------------------------------------------------

def retries_by_attempt(tasks: DataFrame) -> DataFrame:
    """Per retry attempt number: attempts, their natural log, and mean durations in seconds."""
    retried = tasks.where(F.col("attempt_number") > 0)
    return (retried.groupBy("attempt_number")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.avg(F.col("execution_duration") / 1000).alias("execution_duration_secs"),
                 F.avg(F.col("setup_duration") / 1000).alias("setup_duration_secs"),
                 F.avg(F.col("cleanup_duration") / 1000).alias("cleanup_duration_secs"))
            .select("attempt_number", "runs", F.ln(F.col("runs").cast("double")).alias("log_runs"),
                    "execution_duration_secs", "setup_duration_secs", "cleanup_duration_secs"))


def retried_tasks(tasks: DataFrame) -> DataFrame:
    """Per job and task key, over retries only: attempts and longest durations in seconds."""
    retried = tasks.where(F.col("attempt_number") > 0)
    return (retried.groupBy("job_id", "job_name", "task_key")
            .agg(F.max("attempt_number").alias("max_attempts"),
                 F.avg("attempt_number").alias("avg_attempts"),
                 (F.max("execution_duration") / 1000).alias("max_duration_secs"),
                 (F.max("setup_duration") / 1000).alias("max_setup_secs"),
                 (F.max("cleanup_duration") / 1000).alias("max_cleanup_secs")))


def most_run_job(runs: DataFrame) -> DataFrame:
    """One row: the job id with the most runs (ties: the smallest id)."""
    return (runs.groupBy("job_id").agg(F.count(F.lit(1)).alias("_runs"))
            .orderBy(F.col("_runs").desc(), F.col("job_id").asc()).limit(1)
            .select("job_id"))


def job_task_detail(runs: DataFrame, tasks: DataFrame, job: DataFrame) -> DataFrame:
    """Every task attempt of every run of the job in the one-row ``job`` frame."""
    job_runs = runs.join(F.broadcast(job), "job_id", "left_semi").select("workspace_id", "run_id")
    return (tasks.join(job_runs, ["workspace_id", "run_id"], "left_semi")
            .select("task_id", "task_index", "job_id", "job_name", "run_id", "task_key",
                    "state_message", "start_time"))


def latest_attempt_detail(tasks: DataFrame, job: DataFrame, attempt: int = 1) -> DataFrame:
    """All tasks of the run(s) holding the job's latest-starting task at ``attempt``."""
    job_tasks = tasks.join(F.broadcast(job), "job_id", "left_semi")
    at_attempt = job_tasks.where(F.col("attempt_number") == attempt)
    latest = at_attempt.agg(F.max("start_time").alias("start_time"))
    chosen = (at_attempt.join(latest, "start_time", "left_semi")
              .select("workspace_id", "run_id").distinct())
    return (job_tasks.join(chosen, ["workspace_id", "run_id"], "left_semi")
            .select("task_id", "task_index", "job_id", "job_name", "run_id", "task_key",
                    "state_message", "start_time", "result_state",
                    (F.col("execution_duration") / 1000).alias("duration_secs")))


# --- clusters ---------------------------------------------------------------

def cluster_inventory(clusters_latest: DataFrame) -> DataFrame:
    """Name, kind, security mode, autoscale, version, state, start time and init scripts."""
    return clusters_latest.select(
        "cluster_id", "cluster_name", "kind", "data_security_mode", "autoscale",
        "spark_version", "state", "state_message",
        epoch_ms_to_seconds_ts(F.col("start_time")).alias("start_time"), "init_scripts")


def cluster_node_samples(history: DataFrame, timeline: DataFrame, prefix: str) -> DataFrame:
    """Node samples of clusters whose name starts with ``prefix`` (case-sensitive).

    One sample row per matching (cluster id, name) pair of the history, not
    per history revision.
    """
    pairs = (history.where(F.col("cluster_name").startswith(F.lit(prefix)))
             .select("cluster_id", "cluster_name").distinct())
    return (timeline.join(pairs, "cluster_id", "inner")
            .select("cluster_name", *timeline.columns))


def job_outages(runs: DataFrame) -> DataFrame:
    """When each job broke, how many runs failed in a row, and how long until one succeeded again.

    ``runs`` are enriched runs with their ``end_time``. Runs that neither failed nor
    succeeded are passed over; an outage that still lasts has no recovery.

    Each day of a job is put in order by itself. Outages inside a day are then
    complete, and only what touches the edges of a day is joined along the job's
    days, so a job with very many runs is spread over tasks.
    """
    job = ["workspace_id", "job_id", "job_name"]
    failed = F.col("result_state") == "FAILED"
    before = Window.partitionBy(*job, "usage_date").orderBy("start_time", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    events = runs.where(F.col("result_state").isin("FAILED", "SUCCESS") & F.col("start_time").isNotNull())
    events = events.withColumn("part", F.coalesce(F.count_if(~failed).over(before), F.lit(0)))
    parts = events.groupBy(*job, "usage_date", "part").agg(
        F.count_if(failed).alias("failed_runs"),
        F.min(F.when(failed, F.struct("start_time", "run_id"))).alias("first"),
        F.max(F.when(failed, F.struct("start_time", "run_id", "state_message"))).alias("last"),
        F.max(F.when(~failed, F.struct("start_time", "run_id", "end_time"))).alias("success"))
    at_edge = (F.col("part") == 0) | F.col("success").isNull()
    earlier = Window.partitionBy(*job).orderBy("usage_date", "part").rowsBetween(Window.unboundedPreceding, -1)
    joined = parts.where(at_edge).withColumn("outage", F.coalesce(F.count("success").over(earlier), F.lit(0))).groupBy(
        *job, "outage").agg(F.sum("failed_runs").alias("failed_runs"), F.min("first").alias("first"), F.max("last").alias("last"),
                            F.max("success").alias("success"))
    outages = parts.where(~at_edge).select(joined.drop("outage").columns).unionByName(joined.drop("outage"))
    started, recovered = F.col("first")["start_time"], F.col("success")["end_time"]
    return outages.where("failed_runs > 0").select(
        "workspace_id", F.col("first")["run_id"].alias("first_failed_run_id"), "job_id", "job_name", "failed_runs",
        F.col("last")["state_message"].alias("last_message"), started.alias("started_at"),
        F.col("success")["run_id"].alias("recovered_run_id"), recovered.alias("recovered_at"),
        (recovered - started).alias("outage_ms"))
