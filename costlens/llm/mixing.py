"""Mixing sources to target weights over a tree of groups.

The corpus is a tree, such as domain, language, source. Target weights share a
token budget out from the root. A branch cannot take more than its documents
give in the allowed number of epochs; what it leaves goes to its siblings, and
only when they are all full to the branches above. Each leaf then takes whole
epochs plus a prefix, up to its budget, of one more epoch in seeded order.

Documents are only ever summed: per leaf, then per slice of the seeded order.
The one slice in which a leaf's prefix ends is the only part that is sorted, so
a leaf may hold any share of all rows. Texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.text import word_count
from costlens.session import cut_lineage

MAX_EPOCHS = 2
# The seeded order is cut into 2 ** SLICE_BITS slices.
SLICE_BITS = 12
# Leaf tables up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_LEAVES = 100_000


def share_out(leaves: DataFrame, depth: int, budget: Column, weights: list[dict[str, float]],
              max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add each leaf's ``budget`` to a table of ``path`` (array of names from the root) and ``supply``.

    ``weights`` has one dictionary per level. A name that it lacks weighs as
    much as its share of its siblings' supply.
    """
    parents = leaves.select(F.slice("path", 1, 0).alias("parent"), "supply").groupBy("parent").agg(
        F.least(budget, F.sum("supply") * max_epochs).cast("double").alias("budget"))
    for level in range(1, depth + 1):
        nodes = leaves.groupBy(F.slice("path", 1, level).alias("path")).agg(F.sum("supply").alias("supply"))
        nodes = nodes.withColumn("parent", F.slice("path", 1, level - 1)).join(parents, "parent")
        family = Window.partitionBy("parent")
        share = F.try_divide(F.col("supply"), F.sum("supply").over(family))
        given = [F.when(F.col("path")[level - 1] == name, F.lit(float(w))) for name, w in weights[level - 1].items()]
        nodes = nodes.withColumn("weight", F.coalesce(*given, share, F.lit(0.0)))
        # Raise all siblings together in proportion to their weights: those that are full
        # first are the ones with the least capacity for their weight.
        nodes = nodes.withColumn("capacity", F.col("supply") * max_epochs).withColumn(
            "full_at", F.coalesce(F.try_divide("capacity", "weight"), F.lit(float("inf"))))
        order = family.orderBy("full_at", "path").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        above = F.sum("weight").over(family) - F.sum("weight").over(order) + F.col("weight")
        before = F.sum("capacity").over(order) - F.col("capacity")
        nodes = nodes.withColumn("full", (F.col("weight") > 0) & (
            before + F.col("full_at") * above <= F.col("budget") * (1 + 1e-12)))
        rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(family)
        open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(family)
        parents = nodes.select(F.col("path").alias("parent"), "supply", F.when(
            F.col("full"), F.col("capacity").cast("double")).otherwise(
            F.coalesce(F.try_divide(rest * F.col("weight"), open_weight), F.lit(0.0))).alias("budget"))
        leaf = parents
        parents = parents.select("parent", "budget")
    return leaf.withColumnRenamed("parent", "path")


def _joined(rows: DataFrame, leaves: DataFrame, count: int) -> DataFrame:
    return rows.join(F.broadcast(leaves) if count <= BROADCAST_LEAVES else leaves, "path")


def mix(docs: DataFrame, levels: list[Column], weights: list[dict[str, float]], budget: float = 1.0,
        max_epochs: int = MAX_EPOCHS, seed: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of the mixture, once per epoch that selects them, with the column ``epoch`` (from 1).

    ``levels`` name each document's branch from the root; null is a branch of
    its own. ``budget`` is the size of the mixture in words, as a multiple of the corpus. The
    document in which a budget ends is taken whole. Documents without words
    follow the order of their leaf at no cost; a leaf without any word gives
    nothing. Rows that repeat a ``doc_id`` are selected together.
    """
    path = F.array(*[level.cast("string") for level in levels]).alias("path")
    key = F.col(doc_id).cast("string").alias("key")
    sizes = cut_lineage(docs.select(key, path, word_count(text).alias("words")))
    leaves = sizes.groupBy("path").agg(F.sum("words").alias("supply"))
    leaves = share_out(leaves, len(levels), budget * F.sum("supply"), weights, max_epochs)
    leaves = cut_lineage(leaves.withColumn("epochs", F.coalesce(
        F.floor(F.try_divide(F.col("budget"), F.col("supply")) + 1e-9), F.lit(0)).cast("int")))
    count = leaves.count()

    place = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("key"))
    placed = _joined(sizes, leaves, count).withColumn("place", place).withColumn(
        "slice", F.shiftright("place", 64 - SLICE_BITS))
    slices = placed.groupBy("path", "slice").agg(
        F.sum("words").alias("words"), F.first(F.col("budget") - F.col("epochs") * F.col("supply")).alias("rest"))
    so_far = Window.partitionBy("path").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.withColumn("before", F.sum("words").over(so_far) - F.col("words"))
    last = slices.filter((F.col("before") < F.col("rest") - 0.5) & (
        F.col("before") + F.col("words") >= F.col("rest") - 0.5)).select("path", "slice", "before", "rest")
    in_slice = Window.partitionBy("path", "slice").orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ends = placed.select("path", "slice", "place", "words").join(last, ["path", "slice"]).withColumn(
        "before", F.col("before") + F.sum("words").over(in_slice) - F.col("words"))
    ends = ends.filter(F.col("before") < F.col("rest") - 0.5).groupBy("path").agg(F.max("place").alias("end"))
    chosen = cut_lineage(leaves.join(ends, "path", "left").select("path", "epochs", "end"))

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    rows = _joined(docs.select(row, key, path), chosen, count)
    copies = F.col("epochs") + F.coalesce((place <= F.col("end")).cast("int"), F.lit(0))
    rows = rows.withColumn("copies", copies).filter("copies > 0")
    rows = rows.select("document", F.explode(F.sequence(F.lit(1), "copies")).alias("epoch"))
    return rows.select(*[F.col(f"document.`{c}`").alias(c) for c in docs.columns if c != "epoch"], "epoch")
