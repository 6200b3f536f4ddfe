"""Packing documents into fixed-length training sequences by conflict-constrained best fit.

Sequences are ordered by the room they have left and carry bitmaps of the
sources and duplicate clusters they hold. A piece goes to the sequence with the
least sufficient room that holds neither its source nor its cluster; if that
one conflicts, the search goes on to the next larger room. So a sequence mixes
sources and never repeats a text.

Spark deals the pieces out evenly to groups of bounded size, each packed by one
task on its own. Only ids and lengths are moved, never texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.text import whole_text, word_count
from costlens.session import cut_lineage

CAPACITY = 2048
GROUP_PIECES = 5000


def _bits(names: np.ndarray, slots: np.ndarray) -> list[int]:
    """One bit per pair of name and slot; 0 for names that occur once and cannot conflict."""
    _, name, count = np.unique(names, return_inverse=True, return_counts=True)
    pairs, bit = np.unique(np.stack([name, slots]), axis=1, return_inverse=True)
    number = np.cumsum(count[pairs[0]] > 1)
    return [1 << int(number[b]) if count[n] > 1 else 0 for n, b in zip(name, bit.ravel())]


def _turn(names: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Deal the rows of each name out to that many slots in turn."""
    return pd.Series(names).groupby(names).cumcount().to_numpy() % allowed


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence number of each piece, longest pieces first.

    A source with more pieces than there are sequences cannot be spread one by
    one; it may fill as many places of a sequence as it needs to fit.
    """
    fewest = max(1, -(-int(lengths.sum()) // capacity))
    _, source, count = np.unique(sources, return_inverse=True, return_counts=True)
    source_bits = _bits(source, _turn(source, -(-count[source] // fewest)))
    cluster_bits = _bits(clusters, np.zeros(len(clusters), dtype=int))
    sequence = np.empty(len(lengths), dtype=np.int64)
    held: list[list[int]] = []
    with_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    for piece in np.argsort(-lengths, kind="stable"):
        length, bits = int(lengths[piece]), (source_bits[piece], cluster_bits[piece])
        found = None
        for at in range(bisect_left(rooms, length), len(rooms)):
            room = rooms[at]
            found = next((s for s in with_room[room]
                          if not held[s][0] & bits[0] and not held[s][1] & bits[1]), None)
            if found is not None:
                with_room[room].remove(found)
                if not with_room[room]:
                    del rooms[at], with_room[room]
                break
        else:
            room, found = capacity, len(held)
            held.append([0, 0])
        held[found][0] |= bits[0]
        held[found][1] |= bits[1]
        sequence[piece] = found
        if room - length not in with_room:
            insort(rooms, room - length)
            with_room[room - length] = []
        with_room[room - length].append(found)
    return sequence


def pack(docs: DataFrame, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text",
         source: str = "source", cluster: str | None = None, n_words: str | None = None) -> DataFrame:
    """One row per piece of a document: ``sequence``, ``doc_id``, ``start``, ``length`` (in words).

    Documents longer than ``capacity`` words are cut into pieces; together the
    pieces of a document cover it exactly. A document without words is one
    piece of length 0. ``cluster`` names a column of duplicate clusters; without
    it equal texts form a cluster. ``n_words`` names a column of word counts; with
    both, no text is needed. Null sources are one source. Repeated rows are packed
    as often as they occur.
    """
    words = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        (F.xxhash64(whole_text(text)) if cluster is None else F.xxhash64(cluster)).alias("cluster"),
        (word_count(text) if n_words is None else F.col(n_words)).alias("words"))
    number = F.explode(F.sequence(F.lit(0), F.floor((F.greatest("words", F.lit(1)) - 1) / capacity).cast("int")))
    pieces = cut_lineage(words.withColumn("number", number).select(
        "doc_id", F.xxhash64("source").alias("source"), "cluster", (F.col("number") * F.lit(capacity).cast("bigint")).alias("start"),
        F.least(F.lit(capacity), F.col("words") - F.col("number") * capacity).cast("bigint").alias("length")))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        sequence = best_fit(*(rows[c].to_numpy() for c in ("length", "source", "cluster")), capacity)
        return rows.assign(sequence=[f"{rows.group.iat[0]}-{s}" for s in sequence])[
            ["sequence", "doc_id", "start", "length"]]

    # The pieces are written down, so their running numbers are the same in every attempt.
    dealt = pieces.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    kind = dict(pieces.dtypes)["doc_id"]
    return dealt.groupBy("group").applyInPandas(
        pack_group, f"sequence string, doc_id {kind}, start bigint, length bigint")
