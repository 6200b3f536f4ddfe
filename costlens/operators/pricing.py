"""Pricing billable usage and rolling its cost up.

Usage meets its list price through an interval join: same cloud and SKU, the
price started at or before the usage started, and the usage ended at or
before the price ended (or the price is open). The month of the usage start
then picks the discount and markup. All money stays decimal and exact:

* ``list_dbu_cost  = price x quantity``                      decimal(38,8)
* ``est_dbu_cost   = list_dbu_cost x (1 - discount)``        decimal(38,12)
* ``est_infra_cost = est_dbu_cost x markup``                 decimal(38,16)
* ``est_total_cost = est_dbu_cost x (1 + markup)``           decimal(38,16)

Each product is computed at its natural precision (no scale is lost) before
being widened to the stored type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import month_start, ratio_half_up, utc_date

USAGE_METADATA_TYPE = ("struct<cluster_id:string,job_id:string,job_run_id:string,"
                       "warehouse_id:string,instance_pool_id:string,notebook_id:string,"
                       "dlt_pipeline_id:string,endpoint_name:string>")


def price_match(u: DataFrame, p: DataFrame) -> Column:
    return ((u["cloud"] == p["cloud"]) & (u["sku_name"] == p["sku_name"])
            & (p["price_start_time"] <= u["usage_start_time"])
            & (p["price_end_time"].isNull() | (u["usage_end_time"] <= p["price_end_time"])))


def price_columns(list_prices: DataFrame) -> DataFrame:
    # The price list is a small dimension (SKUs x clouds x price changes);
    # Spark broadcasts it when its measured size is under the broadcast
    # threshold and falls back to a shuffled join otherwise.
    return list_prices.select(
        "cloud", "sku_name", "price_start_time", "price_end_time",
        F.col("pricing")["default"].alias("est_dbu_price"))


def priced_usage(usage: DataFrame, list_prices: DataFrame) -> DataFrame:
    """Every usage column plus ``price_start_time``, ``est_dbu_price`` and ``list_dbu_cost``.

    One row per (usage row, matching price): repeated usage rows and
    overlapping prices both repeat rows; unmatched usage is dropped (see
    :func:`unpriced_usage`).
    """
    u = usage.alias("u")
    p = price_columns(list_prices).alias("p")
    joined = u.join(p, price_match(u, p), "inner")
    return joined.select(
        "u.*", "p.price_start_time", "p.est_dbu_price",
        (F.col("p.est_dbu_price") * F.col("u.usage_quantity")).cast("decimal(38,8)")
        .alias("list_dbu_cost"))


def price_usage(usage: DataFrame, list_prices: DataFrame) -> DataFrame:
    """Usage rows with their effective list price and list cost."""
    return priced_usage(usage, list_prices).select(
        "record_id", "workspace_id", "cloud", "sku_name", "usage_start_time",
        "usage_end_time", "usage_date", "usage_quantity", "record_type",
        F.col("usage_metadata")["cluster_id"].alias("cluster_id"),
        "price_start_time", "est_dbu_price", "list_dbu_cost")


def unpriced_usage(usage: DataFrame, list_prices: DataFrame) -> DataFrame:
    """Usage rows that pricing drops, each with the reason.

    ``NO_SKU_PRICE``: no price exists for the cloud and SKU;
    ``NOT_STARTED``: every such price starts after the usage starts;
    ``STRADDLES_CHANGE``: a price had started, but none covers the whole
    interval. Repeated usage rows stay repeated.
    """
    u = usage.alias("u")
    p = price_columns(list_prices).alias("p")
    unmatched = u.join(p, price_match(u, p), "left_anti")
    first_start = (list_prices.groupBy("cloud", "sku_name")
                   .agg(F.min("price_start_time").alias("first_price_start")))
    reason = (F.when(F.col("first_price_start").isNull(), F.lit("NO_SKU_PRICE"))
              .when(F.col("usage_start_time") < F.col("first_price_start"), F.lit("NOT_STARTED"))
              .otherwise(F.lit("STRADDLES_CHANGE")))
    return (unmatched.join(first_start, ["cloud", "sku_name"], "left")
            .select("record_id", "workspace_id", "cloud", "sku_name", "usage_start_time",
                    "usage_end_time", "usage_quantity", reason.alias("reason")))


def unpriced_usage_summary(unpriced: DataFrame) -> DataFrame:
    """Rows and quantity that pricing drops, per reason, SKU and UTC month of the usage's start."""
    return (unpriced.groupBy("reason", "sku_name", month_start(utc_date(F.col("usage_start_time"))).alias("usage_month"))
            .agg(F.count(F.lit(1)).alias("usage_rows"),
                 F.sum("usage_quantity").cast("decimal(38,4)").alias("usage_quantity")))


def usage_cost(usage: DataFrame, list_prices: DataFrame, rates: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Priced usage with discounted, infrastructure and total cost, and further usage columns to ``carry``.

    ``rates`` has ``month_date, discount, markup`` (see
    :func:`costlens.functions.rates.rate_schedule`); usage in months without
    rates is dropped. The rate calendar has one row per month, so it is
    broadcast.
    """
    priced = priced_usage(usage, list_prices).withColumn(
        "month_date", month_start(utc_date(F.col("usage_start_time"))))
    r = F.broadcast(rates.select(
        "month_date",
        (F.lit(1) - F.col("discount")).cast("decimal(5,4)").alias("_keep"),
        F.col("discount").cast("decimal(5,4)").alias("discount"),
        F.col("markup").cast("decimal(5,4)").alias("markup"),
        (F.lit(1) + F.col("markup")).cast("decimal(5,4)").alias("_gross")))
    joined = priced.join(r, "month_date", "inner")
    list_cost = F.col("list_dbu_cost").cast("decimal(24,8)")
    dbu = (list_cost * F.col("_keep")).cast("decimal(30,12)")
    return joined.select(
        "record_id", "workspace_id", "cloud", "sku_name", "usage_start_time",
        "usage_date", "month_date", "usage_quantity",
        F.col("usage_metadata")["cluster_id"].alias("cluster_id"),
        "custom_tags", "usage_metadata", "est_dbu_price", "list_dbu_cost",
        "discount", "markup",
        dbu.cast("decimal(38,12)").alias("est_dbu_cost"),
        (dbu * F.col("markup")).cast("decimal(38,16)").alias("est_infra_cost"),
        (dbu * F.col("_gross")).cast("decimal(38,16)").alias("est_total_cost"), *carry)


def cost_by_tag_daily(cost: DataFrame, tag: str = config.OWNER_TAG) -> DataFrame:
    """Discounted cost per tag value and day, with its share of the day's cost.

    Untagged usage (tag absent or no tags) is the NULL group. The day total
    is a window over the already aggregated (tag, day) rows.
    """
    per_tag = (cost.groupBy(F.try_element_at("custom_tags", F.lit(tag)).alias("tag_value"),
                            "usage_date")
               .agg(F.sum("est_dbu_cost").alias("bu_cost")))
    day = Window.partitionBy("usage_date")
    with_total = per_tag.withColumn("total_cost", F.sum("bu_cost").over(day))
    return with_total.select(
        "tag_value", "usage_date", "bu_cost", "total_cost",
        ratio_half_up(F.col("bu_cost"), 12, F.col("total_cost"), 12, 4)
        .cast("double").alias("period_pct_cost"))


def _cost_sums() -> list[Column]:
    return [F.sum("est_dbu_cost").alias("est_tot_dbu_cost"),
            F.sum("est_infra_cost").alias("est_tot_infra_cost"),
            F.sum("est_total_cost").alias("est_total_cost")]


def cost_by_workspace(cost: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Cost sums per named workspace, day and SKU (unnamed workspaces are left out).

    Usage is aggregated first; only the aggregate meets the workspace names.
    """
    sums = cost.groupBy("workspace_id", "usage_date", "sku_name").agg(*_cost_sums())
    names = workspaces.select("workspace_id", "workspace_name")
    return (sums.join(names, "workspace_id", "inner")
            .select("workspace_id", "workspace_name", "usage_date", "sku_name",
                    "est_tot_dbu_cost", "est_tot_infra_cost", "est_total_cost"))


def cost_by_cluster(cost: DataFrame, workspaces: DataFrame, clusters_latest: DataFrame) -> DataFrame:
    """Cost sums per named workspace, day, SKU and known cluster."""
    sums = (cost.where(F.col("cluster_id").isNotNull())
            .groupBy("workspace_id", "usage_date", "sku_name", "cluster_id").agg(*_cost_sums()))
    names = workspaces.select("workspace_id", "workspace_name")
    clusters = clusters_latest.select("cluster_id", "cluster_name")
    return (sums.join(names, "workspace_id", "inner").join(clusters, "cluster_id", "inner")
            .select("workspace_id", "workspace_name", "usage_date", "sku_name", "cluster_id",
                    "cluster_name", "est_tot_dbu_cost", "est_tot_infra_cost", "est_total_cost"))
