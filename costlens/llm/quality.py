"""Quality rules: text measures plus cross-document line frequency.

A line that recurs in many documents of one host is page furniture, not
content. The rule hashes every normalised line, counts the distinct documents
of the host that hold it, removes the lines above the limit and rejects
documents that are depleted by that.

Everything is a built-in expression. Texts are never shuffled to judge them:
only line hashes and counts are, counted map-side first, so one host or one
line may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.text import spaced, whole_text, words

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
MAX_DOCUMENTS = 20
MAX_HOST_SHARE = 0.02
MIN_SHARE_LEFT = 0.3
MIN_CHARS_LEFT = 100

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and outer spaces."""
    return F.xxhash64(F.lower(F.trim(line)))


def _lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _joined(hashes: str, step: int) -> str:
    """SQL that hashes each element of an array together with the one ``step`` later."""
    length = f"greatest(size({hashes}) - {step}, 0)"
    return (f"zip_with(slice({hashes}, 1, {length}), slice({hashes}, {step + 1}, {length}), "
            "(a, b) -> xxhash64(a, b))")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every whole text as the struct column ``measures``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words inside 8-word windows that occur twice
    or more in the text). A null text has no words: all are 0.

    Windows of eight are built by hashing neighbours together three times (2,
    4, 8 words), which costs three passes over the words instead of eight.
    Only texts in which a window recurs are sorted to find which words it covers.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    step = docs.select(row, whole_text(text).alias("text"))
    step = step.select("row", "text", spaced(F.col("text")).alias("spaced"), _lines(F.col("text")).alias("lines"))
    step = step.select("row", "text", "spaced", "lines", words(F.col("spaced")).alias("words"))
    step = step.select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("w1"))
    kept = ["row", *MEASURES[:4]]
    for size in (1, 2, 4):
        step = step.select(*kept, F.expr(_joined(f"w{size}", size)).alias(f"w{2 * size}"))
    found = F.when(
        F.size(F.array_distinct(f"w{WINDOW}")) < F.size(f"w{WINDOW}"),
        F.sort_array(F.transform(f"w{WINDOW}", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
    step = step.select(*kept, found.alias("found"))
    starts = F.expr("""sort_array(transform(filter(found, (x, i) ->
        x.h <=> get(found, i - 1).h or x.h <=> get(found, i + 1).h), x -> x.at))""")
    step = step.select(*kept, starts.alias("starts"))
    covered = F.expr(f"""aggregate(
        zip_with(slice(starts, 2, size(starts)), slice(starts, 1, size(starts) - 1),
                 (later, earlier) -> least({WINDOW}, later - earlier)),
        {WINDOW}L, (total, words) -> total + words)""")
    step = step.select(*kept, F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))
    # Exploding an array of one keeps Spark from copying these long expressions into later filters.
    step = step.select("row", F.explode(F.array(F.struct(*MEASURES))).alias("measures"))
    return step.select("row.*", "measures")


def base_failed(measures: str = "measures") -> Column:
    """Whether a text is too short or mostly repeats itself."""
    n_words, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)


def _text_hash(text: str, host: str) -> Column:
    """Equal texts of one host share a hash and count once."""
    return F.xxhash64(F.col(host), whole_text(text))


def _text_key(text: str, host: str) -> Column:
    """The key under which ``repeated_lines`` lists a text."""
    return F.xxhash64(_text_hash(text, host))


def repeated_lines(docs: DataFrame, text: str = "text", host: str = "source",
                   max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_HOST_SHARE) -> DataFrame:
    """Lines to remove from each text: ``text_key``, their hashes ``removed``, and ``removed_chars``.

    A line goes if more than ``max_documents`` different texts of its host
    hold it, and more than ``max_share`` of them. Exact copies of a text count
    once. A null host is a host of its own.

    The key is hashed anew after the rows are grouped, so that a join with it deals both
    sides out itself and Spark can split the copies of one text over several tasks.
    """
    line = F.transform(_lines(whole_text(text)), lambda x: F.struct(
        _line_hash(x).alias("line"), F.length(x).alias("chars")))
    texts = docs.select(F.col(host).alias("host"), _text_hash(text, host).alias("text_hash"), line.alias("lines"))
    lines = texts.select("host", "text_hash", F.posexplode("lines").alias("at", "x")).select(
        "host", "text_hash", "at", "x.*")
    sizes = docs.select(F.col(host).alias("host"), _text_hash(text, host).alias("text_hash")).groupBy("host").agg(
        F.countDistinct("text_hash").alias("host_documents"))
    counts = lines.groupBy("host", "line").agg(F.countDistinct("text_hash").alias("documents"))
    common = counts.filter(F.col("documents") > max_documents).alias("c").join(
        sizes.alias("s"), F.col("c.host").eqNullSafe(F.col("s.host"))).filter(
        F.col("documents") > max_share * F.col("host_documents")).select("c.host", "line")
    hit = lines.alias("l").join(
        common.alias("c"),
        (F.col("l.line") == F.col("c.line")) & F.col("l.host").eqNullSafe(F.col("c.host")), "left_semi")
    # A set, because exact copies bring the same lines again.
    hit = hit.groupBy("text_hash").agg(F.collect_set(F.struct("at", "line", "chars")).alias("hit"))
    return hit.select(
        F.xxhash64("text_hash").alias("text_key"), F.array_distinct("hit.line").alias("removed"),
        F.aggregate("hit", F.lit(0).cast("bigint"), lambda total, x: total + x.chars).alias("removed_chars"))


def _passes() -> Column:
    """Whether a text passes the base rule and is not depleted by its removed lines."""
    gone = F.coalesce("removed_chars", F.lit(0))
    left = F.col("text_chars") - gone
    return ~base_failed() & ((gone == 0) | ((left >= MIN_CHARS_LEFT) & (left >= MIN_SHARE_LEFT * F.col("text_chars"))))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
          **limits) -> DataFrame:
    """One row per document with its measures, ``base_failed``, ``removed_chars`` and ``kept``.

    Documents without words fail the base rule. Repeated rows each get a row;
    equal texts of one host get equal verdicts. Columns other than the three
    named are ignored, so their names cannot clash.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.length(text).alias("text_chars"), _text_key(text, host).alias("text_key"))
    judged = measure(rows).select("doc_id", "text_key", "text_chars", "measures").join(
        repeated_lines(docs, text, host, **limits), "text_key", "left")
    return judged.select("doc_id", "measures.*", base_failed().alias("base_failed"), _passes().alias("kept"),
                         F.coalesce("removed_chars", F.lit(0)).alias("removed_chars"))


def clean(docs: DataFrame, text: str = "text", host: str = "source", **limits) -> DataFrame:
    """The documents that pass, without their removed lines; other columns stay as they are.

    ``n_chars``, if present, is updated where lines were removed.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    rows = docs.select(row, F.col(text).alias("text"), F.length(text).alias("text_chars"),
                       _text_key(text, host).alias("text_key"))
    passed = measure(rows).filter(~base_failed()).join(
        repeated_lines(docs, text, host, **limits), "text_key", "left").filter(_passes())
    left = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
        F.split("text", "\n"), lambda line: ~F.array_contains("removed", _line_hash(line))), "\n"))
    passed = passed.select("document", left.alias("left"))
    changed = {text: F.col("left"), "n_chars": F.when(
        F.col("left").eqNullSafe(F.col(f"document.`{text}`")), F.col("document.n_chars")).otherwise(F.length("left"))}
    return passed.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])
