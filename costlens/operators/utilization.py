"""Node utilisation from per-minute node samples.

Samples are bucketed by UTC minute or hour with epoch arithmetic. The
per-instance minute matrix groups by (workspace, instance, node type,
minute), a fine grain on which a busy cluster does not skew. Percentages are
on a 0-100 scale; "used" cores and memory divide them by 100 before
multiplying by capacity, so used memory is in megabytes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import (
    truncate_seconds, utc_date, utc_hour, utc_minute)


def _role() -> Column:
    return (F.when(F.col("driver") == F.lit(True), F.lit("driver"))
            .otherwise(F.lit("worker")))


def _fraction(percent: str) -> Column:
    return F.col(percent) / 100


def nodes_per_hour(timeline: DataFrame) -> DataFrame:
    """Distinct instances per UTC date, hour and role (driver or worker)."""
    return (timeline.groupBy(utc_date(F.col("start_time")).alias("metric_date"),
                             utc_hour(F.col("start_time")).alias("metric_hour"),
                             _role().alias("worker_driver"))
            .agg(F.count_distinct("instance_id").alias("num_instances")))


def peak_usage(timeline: DataFrame) -> DataFrame:
    """Per hour, the (role, node type) groups with the most distinct instances, ties kept.

    The hourly maximum is a window over the (hour, role, type) aggregate.
    """
    hour = truncate_seconds(F.col("start_time"), 3600)
    groups = (timeline.groupBy(hour.alias("metric_date_hour"), _role().alias("worker_driver"),
                               F.col("node_type").alias("machine_type"))
              .agg(F.count_distinct("instance_id").alias("num_instances")))
    peak = F.max("num_instances").over(Window.partitionBy("metric_date_hour"))
    return (groups.withColumn("_peak", peak).where(F.col("num_instances") == F.col("_peak"))
            .select("metric_date_hour",
                    utc_date(F.col("metric_date_hour")).alias("metric_date"),
                    utc_hour(F.col("metric_date_hour")).alias("metric_hour"),
                    "worker_driver", "machine_type", "num_instances"))


def minute_spine(timeline: DataFrame) -> DataFrame:
    """Every minute per workspace, from one minute before its first sample to its last.

    Built day by day on epoch-minute numbers: days are exploded first and
    spread over tasks, then each day expands to at most 1,440 minutes, so no
    row holds a huge array. Integer minutes keep the spine independent of
    the session time zone (no daylight-saving days).
    """
    minute = F.floor(F.unix_seconds(F.col("start_time")) / 60)
    bounds = (timeline.groupBy("workspace_id")
              .agg((F.min(minute) - 1).alias("_first"), F.max(minute).alias("_last")))
    per_day = 1440
    days = bounds.select(
        "workspace_id", "_first", "_last",
        F.explode(F.sequence(F.floor(F.col("_first") / per_day),
                             F.floor(F.col("_last") / per_day))).alias("_day"))
    days = days.repartition("workspace_id", "_day")
    lo = F.greatest(F.col("_first"), F.col("_day") * per_day)
    hi = F.least(F.col("_last"), F.col("_day") * per_day + (per_day - 1))
    minutes = days.select("workspace_id", F.explode(F.sequence(lo, hi)).alias("_minute"))
    return minutes.select("workspace_id",
                          F.timestamp_seconds(F.col("_minute") * 60).alias("time_metric_minute"))


def usage_minute_matrix(timeline: DataFrame, node_types: DataFrame,
                        fill_gaps: bool = False) -> DataFrame:
    """Per workspace, instance, node type and minute: network, CPU, memory and capacity.

    Samples of node types missing from ``node_types`` are left out; repeated
    samples count each time. Minutes without samples give no rows, unless
    ``fill_gaps``: then every minute of the workspace's spine
    (:func:`minute_spine`) without a matrix row appears once, with NULL
    instance and measures.
    """
    matrix = _minute_matrix(timeline, node_types)
    if not fill_gaps:
        return matrix
    spine = minute_spine(timeline)
    empty = spine.join(matrix.select("workspace_id", "time_metric_minute"),
                       ["workspace_id", "time_metric_minute"], "left_anti")
    gaps = empty.select(
        "workspace_id", F.lit(None).cast("string").alias("instance_id"),
        F.lit(None).cast("string").alias("node_type"), "time_metric_minute",
        utc_date(F.col("time_metric_minute")).alias("metric_date"),
        utc_hour(F.col("time_metric_minute")).alias("metric_hour"),
        utc_minute(F.col("time_metric_minute")).alias("metric_minute"),
        *[F.lit(None).cast(t).alias(c) for c, t in matrix.dtypes[7:]])
    return matrix.unionByName(gaps)


def _minute_matrix(timeline: DataFrame, node_types: DataFrame) -> DataFrame:
    types = node_types.select("node_type", "memory_mb", "core_count")
    samples = timeline.join(types, "node_type", "inner")
    minute = truncate_seconds(F.col("start_time"), 60)
    return (samples.groupBy("workspace_id", "instance_id", "node_type",
                            minute.alias("time_metric_minute"))
            .agg(F.sum("network_received_bytes").alias("network_received_bytes"),
                 F.sum("network_sent_bytes").alias("network_sent_bytes"),
                 F.avg("mem_used_percent").alias("mem_used_percent"),
                 F.avg(_fraction("mem_used_percent") * F.col("memory_mb")).alias("memory_mb_used"),
                 F.avg("cpu_user_percent").alias("cpu_user_percent"),
                 F.avg("cpu_system_percent").alias("cpu_system_percent"),
                 F.avg("cpu_wait_percent").alias("cpu_wait_percent"),
                 F.avg(_fraction("cpu_user_percent") * F.col("core_count")).alias("cpu_user_cores_used"),
                 F.avg(_fraction("cpu_system_percent") * F.col("core_count"))
                 .alias("cpu_system_cores_used"),
                 F.avg(_fraction("cpu_wait_percent") * F.col("core_count")).alias("cpu_wait_cores_used"),
                 F.sum("memory_mb").alias("tot_memory_mb"),
                 F.sum("core_count").alias("tot_cpu_cores"))
            .select("workspace_id", "instance_id", "node_type", "time_metric_minute",
                    utc_date(F.col("time_metric_minute")).alias("metric_date"),
                    utc_hour(F.col("time_metric_minute")).alias("metric_hour"),
                    utc_minute(F.col("time_metric_minute")).alias("metric_minute"),
                    "network_received_bytes", "network_sent_bytes", "mem_used_percent",
                    "memory_mb_used", "cpu_user_percent", "cpu_system_percent",
                    "cpu_wait_percent", "cpu_user_cores_used", "cpu_system_cores_used",
                    "cpu_wait_cores_used", "tot_memory_mb", "tot_cpu_cores"))


def busiest_day(timeline: DataFrame) -> str | None:
    """The UTC day (``yyyy-mm-dd``) holding the most samples, the earliest of equals; None without samples."""
    per_day = timeline.where(F.col("start_time").isNotNull()).groupBy(
        utc_date(F.col("start_time")).alias("d")).agg(F.count(F.lit(1)).alias("n"))
    first = per_day.orderBy(F.col("n").desc(), F.col("d").asc()).first()
    return str(first["d"]) if first else None


def samples_of_day(timeline: DataFrame, day: str | None) -> DataFrame:
    """The samples of one UTC day; none for None.

    The day's bounds are literals, so the filter reaches the scan.
    """
    if day is None:
        return timeline.where(F.lit(False))
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return timeline.where((F.col("start_time") >= F.lit(start))
                          & (F.col("start_time") < F.lit(start + dt.timedelta(days=1))))


def _minutes_of(matrix: DataFrame, metric_date: str | None) -> DataFrame:
    return matrix if metric_date is None else matrix.where(F.col("metric_date") == F.lit(metric_date).cast("date"))


_MINUTE_KEYS = ("metric_date", "metric_hour", "metric_minute")


def instances_per_minute(matrix: DataFrame, metric_date: str | None = None) -> DataFrame:
    """Distinct instances in each minute of one day (or of the whole matrix), across workspaces."""
    return (_minutes_of(matrix, metric_date).groupBy(*_MINUTE_KEYS)
            .agg(F.count_distinct("instance_id").alias("num_instances")))


def cpu_wait_per_minute(matrix: DataFrame, metric_date: str | None = None) -> DataFrame:
    """Unweighted mean CPU wait percentage of the matrix rows in each minute of one day."""
    return (_minutes_of(matrix, metric_date).groupBy(*_MINUTE_KEYS)
            .agg(F.avg("cpu_wait_percent").alias("cpu_wait_percent")))


def memory_per_minute(matrix: DataFrame, metric_date: str | None = None) -> DataFrame:
    """Used memory over installed memory, 0-100, in each minute of one day."""
    rows = _minutes_of(matrix, metric_date).groupBy(*_MINUTE_KEYS).agg(
        F.sum("memory_mb_used").alias("_used"), F.sum("tot_memory_mb").alias("_total"))
    pct = F.when(F.col("_total") == 0, F.lit(None)).otherwise(
        F.lit(100.0) * F.col("_used") / F.col("_total"))
    return rows.select(*_MINUTE_KEYS, pct.cast("double").alias("perc_memory_used"))


def network_per_minute(matrix: DataFrame, metric_date: str | None = None) -> DataFrame:
    """Bytes sent and received by all instances in each minute of one day."""
    return (_minutes_of(matrix, metric_date).groupBy(*_MINUTE_KEYS)
            .agg(F.sum("network_sent_bytes").alias("network_sent_bytes"),
                 F.sum("network_received_bytes").alias("network_received_bytes")))
