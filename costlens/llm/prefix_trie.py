"""The prefix trie of conversations, with totals over every subtree.

Conversations that begin alike share the nodes of their common turns, so the
trie tells how much work a shared prefix saves. A node is known by a chained
128-bit hash of the turns that lead to it.

Totals roll up in bands of fixed height. Every node sends its own values to the
ancestors inside its band, all bands at once. Then, from the deepest band up,
the completed total of each band's top nodes goes to their ancestors in the band
above. A node is copied at most ``height`` times, and there are as many rounds
as bands, however many conversations share a node.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.session import cut_lineage

HEIGHT = 32
ROOT = bytes(16)
_TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def prefixes(turns: DataFrame, height: int = HEIGHT) -> DataFrame:
    """One row per turn of each conversation: the node its prefix ends in.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken
    by ``turn`` (nulls first), then role and text; null roles and texts count as
    empty. Returns ``conv_id``, ``depth``, ``node``, ``above`` (the ancestors up to
    the nearest top of a band, the lowest last) and ``size`` (UTF-8 bytes of the
    text). A conversation streams through its task: only one band of it is held.
    """
    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, depth, above = None, 0, [ROOT]
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(batch["conv_id"].tolist(), batch["role"].tolist(), batch["text"].tolist()):
                if conv_id != current:
                    current, depth, above = conv_id, 0, [ROOT]
                role, text = role.encode("utf-8", "replace"), text.encode("utf-8", "replace")
                depth += 1
                node = xxhash.xxh3_128_digest(above[-1] + len(role).to_bytes(8, "little") + role + text)
                rows.append((conv_id, depth, node, above, len(text)))
                above = [node] if depth % height == 0 else [*above, node]
            yield pd.DataFrame(rows, columns=["conv_id", "depth", "node", "above", "size"])

    texts = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    ordered = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *texts).filter("conv_id is not null")
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInPandas(
        chain, "conv_id bigint, depth bigint, node binary, above array<binary>, size bigint")


def build(turns: DataFrame, conversations: DataFrame, height: int = HEIGHT) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes and where each conversation ends in it.

    ``conversations`` lists every ``conv_id``, those without turns included (they
    end in the root). Repeated ids count once, null ids are left out.

    Nodes: ``node``, ``conv_id`` (the smallest that begins with it), ``depth``,
    ``parent_conv_id`` (the parent's, null for the root), ``n_convs``,
    ``n_children``, and over the subtree with its top ``n_leaves`` and
    ``saved_tokens`` (bytes of text that sharing each node saves). Ends:
    ``conv_id``, ``node``. Without conversations both are empty.
    """
    steps = cut_lineage(prefixes(turns, height))
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("length"))
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter("conv_id is not null").distinct()
    lengths = cut_lineage(ids.join(lengths, "conv_id", "left").fillna(0, ["length"]))
    roots = lengths.select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(ROOT).alias("node"),
                           F.array().cast("array<binary>").alias("above"), F.lit(0).cast("bigint").alias("size"))
    members = steps.union(roots).join(lengths, "conv_id")
    ends = members.filter("depth = length").select("conv_id", "node")
    # Members of a node share all that is taken from the first.
    nodes = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("above").alias("above"),
        F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("deepest"), F.first("size").alias("size"))
    nodes = cut_lineage(nodes.select(
        "node", "conv_id", "depth", "above", "n_convs", F.lit(0).cast("bigint").alias("n_children"),
        (F.col("deepest") == F.col("depth")).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    totals = _roll_up(nodes, height)
    named = nodes.select("node", "conv_id", "depth", "n_convs", F.try_element_at("above", F.lit(-1)).alias("parent")).join(
        parents, "parent", "left")
    return named.join(totals, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", *_TOTALS), ends


def _sent(nodes: DataFrame) -> DataFrame:
    """What the ancestors listed in ``above`` receive from these nodes."""
    parent = F.col("step") == F.size("above") - 1
    sent = nodes.select("above", "n_leaves", "saved_tokens", F.posexplode("above").alias("step", "node"))
    return sent.groupBy("node").agg(F.sum(parent.cast("bigint")).alias("n_children"),
                                    *[F.sum(name).alias(name) for name in _TOTALS[1:]])


def _added(nodes: DataFrame, received: DataFrame) -> DataFrame:
    """The nodes with their values raised by what they received."""
    received = received.select("node", *[F.col(name).alias(f"more_{name}") for name in _TOTALS])
    kept = [name for name in nodes.columns if name not in _TOTALS]
    return nodes.join(received, "node", "left").select(
        *kept, *[(F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in _TOTALS])


def _roll_up(nodes: DataFrame, height: int) -> DataFrame:
    """``n_children``, ``n_leaves`` and ``saved_tokens`` of every subtree."""
    is_top = F.col("depth") % height == 0
    inside = cut_lineage(_added(nodes, _sent(nodes.filter(~is_top))))
    tops = inside.filter(is_top & (F.col("depth") > 0))
    received = []
    for band in range((nodes.agg(F.max("depth")).first()[0] or 0) // height, 0, -1):
        complete = tops.filter(F.col("depth") == band * height)
        received.append(cut_lineage(_sent(_added(complete, received[-1]) if received else complete)))
    inside = inside.select("node", *_TOTALS)
    for more in received:
        inside = inside.union(more.select("node", *_TOTALS))
    return inside.groupBy("node").agg(*[F.sum(name).alias(name) for name in _TOTALS])
