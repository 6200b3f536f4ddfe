"""What clusters cost by their setup at the time, and what they paid for but left unused."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import month_start, utc_date

SETUP = ("dbr_version", "worker_node_type", "data_security_mode")


def cost_by_cluster_setup(cost: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly cost by the setup that was in force when the usage started.

    That is the cluster's latest change at or before the usage; of changes at the
    same time the one with the greatest ``SETUP``. Usage older than every change of
    its cluster counts as ``setup_known = false``.

    Usage and changes are laid out on one timeline per cluster, on which each hour
    of usage takes the last setup before it. Usage is summed per cluster and start
    time first, so a cluster's timeline is as long as its hours and changes,
    however many rows of usage it has.
    """
    hours = cost.where(F.col("cluster_id").isNotNull()).groupBy(
        "cluster_id", month_start(F.col("usage_date")).alias("usage_month"), F.col("usage_start_time").alias("at")).agg(
        F.sum("est_dbu_cost").alias("dbu_cost"), F.sum("est_total_cost").alias("total_cost"))
    changes = history.groupBy("cluster_id", F.col("change_time").alias("at")).agg(F.max(F.struct(*SETUP)).alias("setup"))
    timeline = hours.unionByName(changes, allowMissingColumns=True)
    # A change at the very start of an hour already counts for it.
    so_far = Window.partitionBy("cluster_id").orderBy("at", F.col("setup").isNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    placed = timeline.withColumn("setup", F.last("setup", ignorenulls=True).over(so_far)).where(
        F.col("usage_month").isNotNull())
    known = F.col("setup").isNotNull().alias("setup_known")
    per_cluster = placed.groupBy("usage_month", known, *[F.col("setup")[c].alias(c) for c in SETUP], "cluster_id").agg(
        F.sum("dbu_cost").alias("dbu_cost"), F.sum("total_cost").alias("total_cost"))
    return per_cluster.groupBy("usage_month", "setup_known", *SETUP).agg(
        F.count("cluster_id").alias("clusters"), F.sum("dbu_cost").cast("decimal(38,12)").alias("est_dbu_cost"),
        F.sum("total_cost").cast("decimal(38,16)").alias("est_total_cost"))


def unused_capacity_cost(cost: DataFrame, samples: DataFrame, node_types: DataFrame) -> DataFrame:
    """Cost of the cores that each cluster had but did not use, per day.

    A sample stands for one minute of its node. Cores count as used by the share of
    time in user and system code; waiting is not use. Samples without those shares
    or of unknown node types are left out; days without samples stay, with NULLs.
    Samples are summed per cluster, day and node type before they meet anything.
    """
    days = cost.where(F.col("cluster_id").isNotNull()).groupBy("usage_date", "cluster_id").agg(
        F.sum("est_total_cost").alias("est_total_cost"))
    busy = F.col("cpu_user_percent") + F.col("cpu_system_percent")
    minutes = samples.where(busy.isNotNull()).groupBy(
        "cluster_id", utc_date(F.col("start_time")).alias("usage_date"), "node_type").agg(
        F.count(F.lit(1)).alias("minutes"), F.sum(busy / 100).alias("busy_minutes"))
    cores = minutes.join(node_types.select("node_type", "core_count"), "node_type").groupBy("cluster_id", "usage_date").agg(
        F.sum(F.col("core_count") * F.col("minutes")).alias("core_minutes"),
        F.sum(F.col("core_count") * F.col("busy_minutes")).alias("used_core_minutes"))
    unused = F.when(F.col("core_minutes") != 0, F.col("est_total_cost").cast("double")
                    * (1 - F.col("used_core_minutes") / F.col("core_minutes")))
    return days.join(cores, ["cluster_id", "usage_date"], "left").select(
        "usage_date", "cluster_id", "est_total_cost", "core_minutes", "used_core_minutes", unused.alias("unused_cost"))
