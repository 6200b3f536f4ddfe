"""Near-duplicate detection on SimHash fingerprints with a generalised pigeonhole search.

Two fingerprints within ``distance`` bits of each other are linked. To find all
such pairs without comparing everything, the 64 bits are split into parts, bits
that vary together in the same part, and each part gets its own threshold. As
long as the thresholds add up to ``distance - parts + 1``, a linked pair lies
within the threshold of at least one part. Dynamic programming picks the
thresholds that are cheapest by the number of candidates estimated from a
sample; the sample steers the cost only, never the result.

Equal fingerprints are folded into one before the search. Within a set of
candidates only links that connect it are returned, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.components import components
from costlens.llm.text import whole_text
from costlens.session import cut_lineage

SHINGLE = 4
DISTANCE = 4
SAMPLE = 20_000
# Shingles unpacked to bits at once, and the longest run of candidates compared by shifting.
_CHUNK = 65_536
_SHORT_RUN = 64
# A key that more fingerprints share is split by further bits.
MOST_SHARED = 50_000
# Relative cost of moving one row and of comparing one pair.
_ROW_COST, _PAIR_COST = 1.0, 0.02


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles.

    ASCII letters are lowered, words are split at ASCII blanks and joined by
    spaces. A text with fewer words than a shingle is one shingle, one without
    words has the fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    last = ends[min(shingle, len(words)) - 1:] - 1
    first = np.concatenate([[0], ends])[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: str, shingle: int = SHINGLE) -> Column:
    """The SimHash of every whole text as a bigint; null counts as empty."""
    @F.pandas_udf("bigint")
    def simhashes(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text, shingle) for text in texts], dtype=np.uint64).view(np.int64))
    return simhashes(whole_text(text))


def as_hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _bits(sample: np.ndarray) -> np.ndarray:
    return np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _grouped(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bit numbers into even parts, adding to each the bits most correlated with it."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    related = np.abs(centred.T @ centred) / np.outer(spread, spread)
    left, groups = set(range(64)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [max(left, key=lambda b: related[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: related[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def plan(sample: np.ndarray, count: int, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """The cheapest parts and thresholds for ``count`` fingerprints like those of the sample.

    Returns (bit numbers, threshold) for each part that is searched.
    """
    bits = _bits(sample).astype(np.float64) if len(sample) else np.full((1, 64), 0.5)
    share = np.clip(bits.mean(axis=0), 1 / (len(bits) + 2), 1 - 1 / (len(bits) + 2))
    equal = share ** 2 + (1 - share) ** 2
    best: tuple[float, list] = (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = _grouped(bits, parts)
        # Thresholds run from -1 (part not searched); states add up threshold + 1.
        states: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            after: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in states.items():
                for threshold in range(-1, min(3, distance + 1 - total)):
                    keys = comb(len(group), threshold) if threshold >= 0 else 0
                    # A key leaves out ``threshold`` bits; all others must agree.
                    agree = float(np.prod(np.sort(equal[group])[threshold:])) if threshold >= 0 else 0.0
                    here = cost + keys * count * (_ROW_COST + _PAIR_COST * count * agree / 2)
                    if here < after.get(total + threshold + 1, (float("inf"),))[0]:
                        after[total + threshold + 1] = (here, [*chosen, threshold])
            states = after
        if distance + 1 in states and states[distance + 1][0] < best[0]:
            cost, chosen = states[distance + 1]
            best = cost, [(group, t) for group, t in zip(groups, chosen) if t >= 0]
    return best[1]


def _masks(parts: list[tuple[list[int], int]]) -> list[int]:
    """For each key of a fingerprint, the bits that must agree (as signed 64-bit numbers)."""
    masks = [sum(1 << b for b in group if b not in left_out)
             for group, threshold in parts for left_out in combinations(group, threshold)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _connect(codes: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is linked within one large set of candidates, one per member."""
    left = np.arange(len(codes))
    while len(left):
        frontier, left, start = [left[0]], left[1:], left[0]
        while frontier and len(left):
            near = np.bitwise_count(codes[left] ^ codes[frontier.pop()]) <= distance
            if near.any():
                yield nodes[left[near]], np.full(near.sum(), nodes[start])
                frontier.extend(left[near])
                left = left[~near]


def _links(keys: np.ndarray, codes: np.ndarray, nodes: np.ndarray, distance: int) -> pd.DataFrame:
    """Links between rows that share a key; equal keys stand next to each other."""
    found = [(nodes[:0], nodes[:0])]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lengths = np.diff(np.append(starts, len(keys)))
    for start, length in zip(starts[lengths > _SHORT_RUN], lengths[lengths > _SHORT_RUN]):
        run = slice(start, start + length)
        found.extend(_connect(codes[run], nodes[run], distance))
    at = np.flatnonzero(np.repeat(lengths <= _SHORT_RUN, lengths))
    for shift in range(1, _SHORT_RUN):
        at = at[at + shift < len(keys)]
        at = at[keys[at] == keys[at + shift]]
        if not len(at):
            break
        near = at[np.bitwise_count(codes[at] ^ codes[at + shift]) <= distance]
        found.append((nodes[near], nodes[near + shift]))
    a, b = (np.concatenate(side) for side in zip(*found))
    return pd.DataFrame({"a": a, "b": b})


def _split(rows: DataFrame, distance: int) -> DataFrame:
    """Split the ``key`` of rows that very many fingerprints share, as long as that saves comparisons.

    The 64 bits are dealt into ``distance + 1`` hands. Fingerprints within the distance
    agree on all bits of at least one hand, so they still share a key afterwards. Each
    turn deals the bits differently. A crowd that is alike throughout stays together:
    splitting would only repeat it, and comparing it is quick as most of it links at once.
    """
    unsplit, before, turn = rows, float("inf"), 0
    while True:
        shared = cut_lineage(rows.groupBy("key").agg(F.count(F.lit(1)).alias("codes")).filter(F.col("codes") > MOST_SHARED))
        pairs = shared.agg(F.sum(F.col("codes").cast("double") * F.col("codes"))).first()[0] or 0.0
        if not pairs:
            return rows
        if pairs >= before:
            return unsplit
        hands = [[b for b in range(64) if b * (2 * turn + 1) % 64 % (distance + 1) == hand] for hand in range(distance + 1)]
        finer = F.array(*[F.xxhash64("key", F.lit(n), F.col("code").bitwiseAND(F.lit(mask)))
                          for n, mask in enumerate(_masks([(hand, 0) for hand in hands]))])
        unsplit, before, turn = rows, pairs, turn + 1
        rows = rows.join(shared, "key", "left").select(
            F.explode(F.when(F.col("codes").isNull(), F.array("key")).otherwise(finer)).alias("key"), "code", "node")


def links(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all rows (``code``, ``node``) within ``distance`` bits.

    ``codes`` must be written down (it is read several times) and hold each code once.
    """
    count = codes.count()
    share = min(1.0, 2 * SAMPLE / max(count, 1))
    sample = codes.select("code").filter(
        F.pmod(F.xxhash64("code"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(SAMPLE).toPandas()
    masks = _masks(plan(sample["code"].to_numpy(dtype=np.int64).view(np.uint64), count, distance))
    key = F.explode(F.array(*[F.xxhash64(F.lit(n), F.col("code").bitwiseAND(F.lit(mask)))
                              for n, mask in enumerate(masks)])).alias("key")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def compared() -> pd.DataFrame:
            rows = pd.concat(held)
            return _links(rows["key"].to_numpy(), rows["code"].to_numpy().view(np.uint64),
                          rows["node"].to_numpy(), distance)

        for batch in batches:
            if not len(batch):
                continue
            keys = batch["key"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            # The last key may go on in the next batch.
            if held and (last or held[-1]["key"].iat[-1] != keys[0]):
                held.append(batch[:last])
                yield compared()
                held = []
            elif last:
                held = [batch[:last]]
                yield compared()
                held = []
            held.append(batch[last:])
        if held:
            yield compared()

    rows = _split(codes.select(key, "code", "node"), distance).repartition("key").sortWithinPartitions("key")
    return rows.mapInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE,
                    doc_id: str = "doc_id", text: str = "text", keep: Sequence[Column] = ()) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (bigint), ``component_id`` and what ``keep`` adds.

    ``component_id`` is the smallest ``doc_id`` (bigint) reached over links, the
    document's own included. Texts without words share fingerprint 0 and are
    linked like any other. A null ``doc_id`` joins its group; it names one only
    if the group has no other id, and then ``component_id`` is null.
    """
    rows = cut_lineage(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                                   fingerprints(text, shingle).alias("fingerprint"), *keep))
    codes = cut_lineage(rows.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("node")))
    groups = components(links(codes.filter("node is not null"), distance))
    named = codes.join(groups, "node", "left").select(
        F.col("code").alias("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", *rows.columns[2:])


def keep_one(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Of rows that repeat an id one stays. Documents without an id all stay, as
    nothing tells them apart.
    """
    groups = near_duplicates(docs, shingle, distance, doc_id, text)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("first_id")).distinct()
    kept = docs.join(first, F.col(doc_id).cast("bigint") == F.col("first_id"), "left_semi").dropDuplicates([doc_id])
    return kept.unionByName(docs.filter(F.col(doc_id).isNull()))
