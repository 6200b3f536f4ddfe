"""Connected components of a graph of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` (bigint), the smallest node that each other node reaches.

    Returns ``node`` and ``component``; nodes that are the smallest of their
    component and nodes without links are left out. Each round hangs every
    node's larger neighbours, then its smaller ones, onto the smallest node
    near it, until all links are stars. The number of rounds grows with the
    logarithm of the longest chain, and each round is written down.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = cut_lineage(links)
    before = _state(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        nearest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(nearest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(moved.union(nearest.select("a", F.col("low").alias("b"))).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
