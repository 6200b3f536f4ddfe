"""Closing a month's cost, and following how it changes afterwards.

Chargeback bills job runs for their share of a cluster's day. What nobody is
billed for must still be explained, or the chargeback never reconciles with the
bill. :func:`monthly_cost_close` therefore splits every workspace's cost into
parts that add up. Closed months keep changing, because usage arrives late and is
retracted or restated: :func:`cost_after_close` shows what to book afterwards.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import month_start

MONEY = "decimal(38,16)"
PARTS = ("no_cluster_cost", "unknown_cluster_cost", "idle_cluster_cost", "charged_cost", "uncharged_cost")


def _exact(name: str) -> Column:
    """An amount with room for sums and differences at its full scale."""
    return F.coalesce(F.col(name), F.lit(0)).cast("decimal(33,16)")


def monthly_cost_close(cost: DataFrame, clusters_latest: DataFrame, tasks: DataFrame, run_costs: DataFrame) -> DataFrame:
    """Each workspace's cost per month, split into disjoint parts that sum to ``total_cost``.

    ``no_cluster_cost`` is cost without a cluster, ``unknown_cluster_cost`` that of
    clusters without a current row, ``idle_cluster_cost`` that of days on which no
    task started on the cluster, ``charged_cost`` what runs are charged, and
    ``uncharged_cost`` the rest: task time of runs that run costs leave out, and
    rounding. ``cost`` is usage cost, ``tasks`` the enriched tasks.

    Cost is summed per cluster and day before it meets tasks and clusters.
    """
    days = cost.groupBy("workspace_id", "usage_date", "cluster_id").agg(F.sum("est_total_cost").alias("cost"))
    known = clusters_latest.select("cluster_id").distinct().withColumn("known", F.lit(True))
    busy = tasks.select("cluster_id", "usage_date").distinct().withColumn("busy", F.lit(True))
    days = days.join(known, "cluster_id", "left").join(busy, ["cluster_id", "usage_date"], "left")
    part = (F.when(F.col("cluster_id").isNull(), PARTS[0]).when(F.col("known").isNull(), PARTS[1])
            .when(F.col("busy").isNull(), PARTS[2]))
    by_month = [month_start(F.col("usage_date")).alias("usage_month"), "workspace_id"]
    months = days.withColumn("part", part).groupBy(*by_month).agg(
        F.sum("cost").alias("total_cost"),
        *[F.sum(F.when(F.col("part") == name, F.col("cost"))).alias(name) for name in PARTS[:3]])
    charged = run_costs.groupBy(*by_month).agg(F.sum("total_cost").alias("charged_cost"))
    closed = months.join(charged, ["usage_month", "workspace_id"], "left")
    rest = reduce(lambda left, name: (left - _exact(name)).cast("decimal(33,16)"), PARTS[:4], _exact("total_cost"))
    return closed.select(
        "usage_month", "workspace_id", F.col("total_cost").cast(MONEY).alias("total_cost"),
        *[F.coalesce(name, F.lit(0)).cast(MONEY).alias(name) for name in PARTS[:3]],
        F.coalesce("charged_cost", F.lit(0)).cast("decimal(38,4)").alias("charged_cost"),
        rest.cast(MONEY).alias("uncharged_cost"))


def unbalanced_months(closed: DataFrame) -> DataFrame:
    """Closed months whose parts do not sum to their total."""
    parts = reduce(add, [_exact(name) for name in PARTS])
    return closed.where(parts != _exact("total_cost"))


def cost_after_close(cost: DataFrame) -> DataFrame:
    """What arrived for each usage month in each month of arrival, and the cost known by then.

    ``cost`` is usage cost with the ``ingestion_date`` and ``record_type`` of its
    usage. ``correction_cost`` is the part that retracts or restates earlier usage.
    The running total walks the few months of arrival, not usage rows.
    """
    arrived = cost.groupBy(month_start(F.col("usage_date")).alias("usage_month"),
                           month_start(F.col("ingestion_date")).alias("ingestion_month")).agg(
        F.sum("est_total_cost").alias("arrived_cost"),
        F.sum(F.when(F.col("record_type") != "ORIGINAL", F.col("est_total_cost"))).alias("correction_cost"))
    so_far = Window.partitionBy("usage_month").orderBy("ingestion_month").rowsBetween(Window.unboundedPreceding, 0)
    return arrived.select(
        "usage_month", "ingestion_month", "arrived_cost",
        F.coalesce("correction_cost", F.lit(0)).cast(MONEY).alias("correction_cost"),
        F.sum("arrived_cost").over(so_far).cast(MONEY).alias("known_cost"))
