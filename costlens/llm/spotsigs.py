"""Document fingerprints from spot signatures.

Very common words ("anchors") mark the spots of a text that carry prose. Each
run of anchors and the chain of content words that follows it form one signature;
menus and lists, which have few anchors, count less. Where the chains of the
anchors leave words out, as in tables, code and other languages, the stretch
between two anchors is cut at words chosen by their hash, and each piece is a
signature. So every word of a text counts, and an edit changes only the
signatures next to it. Two texts are as alike as their signature sets (Jaccard).

Signatures are cut out of the text by patterns, so a text costs a few passes
of built-in string functions whatever its length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.text import spaced, whole_text, words
from costlens.session import cut_lineage

# The most frequent function words of English, French, German and Spanish.
ANCHORS = ["the", "of", "and", "to", "in", "is", "a", "de", "la", "le", "les", "et", "un",
           "die", "der", "und", "den", "el", "que", "los", "en", "y"]
CHAIN = 2
THRESHOLD = 0.8
# One word in so many, chosen by its hash, starts a new piece of a stretch without anchors.
PIECE = 8
# Signs around a word, such as quotes and full stops.
_SIGNS = r"[^\p{L}\p{M}\p{N} ]*+"


def signatures(text: str, anchors: list[str] | None = None, chain: int = CHAIN) -> Column:
    """The sorted set of hashed signatures of a text (array of bigint).

    Anchors count with signs around them too. The start of the text is an
    anchor and its end fills a cut chain, so every text has a signature. Null,
    empty and blank texts have the same single signature.
    """
    anchor = "(?:" + "|".join(anchors or ANCHORS) + ")"
    run = rf"(?:{anchor}(?= )|\^)(?: +{anchor}(?= ))*+"
    bare = F.regexp_replace(F.concat(F.lit(" "), spaced(F.lower(whole_text(text))), F.lit(" ")),
                            rf" {_SIGNS}({anchor}){_SIGNS}(?= )", " $1")
    # A match takes up its run, so runs of any length are passed once.
    found = F.regexp_extract_all(
        F.concat(F.lit("  ^ "), bare, F.lit(" $" * chain)),
        F.lit(rf" (?=({run}(?: +(?:{anchor} +)*+[^ ]++){{{chain}}})){run}"), F.lit(1))
    # Anchors between content words belong to the signature after this one.
    plain = F.regexp_replace(F.array_join(found, "\n"), rf"( +(?!{anchor} )[^ ]++) +(?:{anchor} +)*+", "$1 ")
    found = F.concat(F.split(plain, "\n"), _pieces(bare, anchor, chain))
    return F.sort_array(F.array_distinct(F.transform(found, lambda s: F.xxhash64(s))))


def _pieces(bare: Column, anchor: str, chain: int) -> Column:
    """The pieces of all stretches without anchors that are longer than a chain."""
    stretches = F.regexp_extract_all(
        bare, F.lit(rf"(?<! )(?: ++(?!{anchor} )[^ ]++){{{chain + 1},}}+"), F.lit(0))
    marked = F.transform(words(F.array_join(stretches, " \n")), lambda word: F.when(
        F.pmod(F.xxhash64(word), F.lit(PIECE)) == 0, F.concat(F.lit("\n"), word)).otherwise(word))
    return F.array_remove(F.split(F.array_join(marked, " "), " ?\n ?"), "")


def fingerprint(signature_set: str) -> Column:
    """A signature set as 32 hexadecimal digits; equal sets, and so equal texts, have equal ones."""
    halves = [F.xxhash64(F.lit(seed), F.col(signature_set)) for seed in (1, 2)]
    return F.lower(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in halves]))


def likeness(left: str, right: str) -> Column:
    """Jaccard similarity of two signature sets."""
    common = F.size(F.array_intersect(left, right))
    return common / (F.size(left) + F.size(right) - common)


def sign(docs: DataFrame, text: str = "text", signature_set: str = "signatures") -> DataFrame:
    """Add the signature set of every whole text."""
    return docs.withColumn(signature_set, signatures(text))


def similar(signed: DataFrame, threshold: float = THRESHOLD, doc_id: str = "doc_id",
            signature_set: str = "signatures") -> tuple[DataFrame, DataFrame]:
    """All pairs of different texts that are at least ``threshold`` alike, and who has which text.

    Documents with equal signature sets are one class, named by its smallest id.
    Returns the pairs ``a``, ``b``, ``likeness`` of classes, and the members
    ``doc_id``, ``class_id``. Documents without an id are left out.

    Two sets that are so alike differ little in length and share one of their
    rarest signatures. Classes therefore meet only inside partitions by length, each
    as wide as the threshold allows, over a rare signature. What is left is compared.
    """
    sets = signed.select(F.col(doc_id).alias("doc_id"), F.col(signature_set).alias("signatures")).where("doc_id is not null")
    classes = cut_lineage(sets.groupBy("signatures").agg(F.min("doc_id").alias("class_id")))
    members = sets.join(classes, "signatures").select("doc_id", "class_id")
    found = classes.select("class_id", F.explode("signatures").alias("signature"))
    counts = found.groupBy("signature").agg(F.count(F.lit(1)).alias("classes"))
    ranked = found.join(counts, "signature").groupBy("class_id").agg(
        F.sort_array(F.collect_list(F.struct("classes", "signature"))).getField("signature").alias("ranked"))
    size = F.size("ranked")
    # Of alike sets, at most this many signatures of either are not in the other; one more must be common.
    rare = F.slice("ranked", F.lit(1), (size - F.ceil(size * threshold - 1e-9) + 1).cast("int"))
    length = F.floor(F.log(size.cast("double")) / -math.log(threshold))
    rows = ranked.select("class_id", size.alias("size"), length.alias("length"), F.explode(rare).alias("signature"))
    shorter = rows.select("*", F.explode(F.array(F.col("length"), F.col("length") + 1)).alias("partition")).alias("a")
    longer = rows.withColumn("partition", F.col("length")).alias("b")
    pairs = shorter.join(longer, ["signature", "partition"]).where(
        (F.struct("a.size", "a.class_id") < F.struct("b.size", "b.class_id"))
        & (F.col("a.size") >= F.col("b.size") * threshold - 1e-9)).select(
        F.col("a.class_id").alias("a"), F.col("b.class_id").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("class_id").alias(side), F.col("signatures").alias(f"set_{side}")), side)
    pairs = pairs.select("a", "b", likeness("set_a", "set_b").alias("likeness"))
    return pairs.where(F.col("likeness") >= threshold), members
