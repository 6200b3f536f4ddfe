"""Exact phrase and proximity search with a distributed positional inverted index.

The index is a table of postings: each word of the training texts that a test
set also has, with its document and place. A phrase is searched from its rarest
word: the postings of that word, moved back by the word's offset, are the places
where the phrase could start. They are intersected with the postings of the
second rarest word, and the few that are left with those of all other words.
So the postings of common words are met only where rarer ones agree.

Postings are written where their documents are read, without a shuffle. Spark
splits them by document and place, so neither a frequent word, nor a passage
that many documents share, nor a long document falls to one task.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.text import whole_text
from costlens.session import cut_lineage, new_work_dir

# Runs of ASCII characters other than letters and digits part the words; every other character belongs to one.
# They are named one by one: Java then looks each character up in a table, where ranges are tried in turn.
SEPARATORS = "[" + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()) + "]+"
WINDOW = 10
# Test words, or phrases, are sent to every executor up to this number; beyond it Spark shuffles them.
BROADCAST_ROWS = 200_000
# Texts that may hold a phrase are sent to every executor as remainders by this number, so there are never more.
TEXT_MARKS = 1_000_000

_DOCUMENT = ["doc_id", "version"]


def terms(text: str) -> Column:
    """The words of a text in order, with only the letters A-Z lowered; null has none."""
    whole = whole_text(text)
    ascii_only = F.length(whole) == F.octet_length(whole)
    lowered = F.when(ascii_only, F.lower(whole)).otherwise(F.translate(whole, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _bounded(rows: DataFrame) -> DataFrame:
    """Broadcast a written table if it is small enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def phrases(items: DataFrame, item_id: str = "item_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """Every run of ``size`` words of each item: ``item_id``, ``phrase``, ``words``.

    ``phrase`` is the place of its first word in the item. A shorter item is one
    phrase, an item without words (null, empty) has none. Repeated items count once,
    those without an id are left out.
    """
    rows = items.select(F.col(item_id).alias("item_id"), terms(text).alias("words")).filter(
        F.col("item_id").isNotNull() & (F.size("words") > 0))
    last = F.greatest(F.size("words") - size, F.lit(0))
    rows = rows.distinct().select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("phrase"))
    return rows.select("item_id", "phrase", F.slice("words", F.col("phrase") + 1, size).alias("words"))


def build(docs: DataFrame, vocabulary: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the postings of every whole text and return them: ``term``, ``doc_id``, ``version``, ``at``.

    ``vocabulary`` names the words to index: ``word`` and its number ``term``.
    ``version`` tells apart texts that share an id (rows with equal id and text
    are one document). ``at`` counts words from 0. Each row of ``docs`` also has one
    posting without a ``term``, behind its last word: its ``at`` is the number of words.
    """
    words = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(whole_text(text)).alias("version"),
                        F.posexplode(F.array_append(terms(text), F.lit(""))).alias("at", "found"))
    end = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(None).cast("int").alias("term"))
    known = _bounded(vocabulary.select("word", "term").union(end).withColumn("code", F.xxhash64("word")))
    # Numbers are compared first and texts only where they agree.
    postings = words.join(known, (F.xxhash64("found") == F.col("code")) & (F.col("found") == F.col("word")))
    folder = new_work_dir(docs.sparkSession, "postings")
    postings.select("term", "doc_id", "version", "at").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _same_document(left: str, right: str) -> Column:
    return (F.col(f"{left}.version") == F.col(f"{right}.version")) & F.col(f"{left}.doc_id").eqNullSafe(
        F.col(f"{right}.doc_id"))


def search(postings: DataFrame, wanted: DataFrame, slack: int = 0) -> DataFrame:
    """Where phrases stand: ``doc_id``, ``version``, ``item_id``, ``phrase``, ``start``, ``size``.

    ``wanted`` has ``item_id``, ``phrase`` and the numbers of its words in order
    as ``terms``. With ``slack`` 0 the words must follow each other exactly. With
    more, each may stand up to so many places from where it would be if the
    phrase began at ``start``; every such start is returned.
    """
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    places = wanted.select("item_id", "phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    places = places.join(counts, "term", "left").fillna(0, ["count"])
    ranked = places.groupBy("item_id", "phrase", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias("ranked"))
    # A phrase with a word that no text has cannot occur.
    ranked = cut_lineage(ranked.filter(F.col("ranked")[0]["count"] > 0))
    moves = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))

    rarest = _bounded(ranked.select("*", F.col("ranked")[0]["term"].alias("term"), F.col("ranked")[0]["offset"].alias("offset")))
    found = postings.join(rarest, "term").select(
        *_DOCUMENT, "item_id", "phrase", "size", (F.col("at") - F.col("offset")).alias("origin"),
        F.get("ranked", F.lit(1)).alias("second"), moves.alias("move"))
    found = found.withColumn("start", F.col("origin") + F.col("move")).drop("origin", "move").distinct()

    # The second rarest word leaves hardly any start that is not a match.
    seconds = _bounded(cut_lineage(ranked.filter("size > 1").select(F.col("ranked")[1]["term"].alias("term")).distinct()))
    nearby = found.filter("second is not null").select("*", moves.alias("move")).select(
        "*", (F.col("start") + F.col("second.offset") + F.col("move")).alias("at")).alias("f")
    second = postings.join(seconds, "term", "left_semi").alias("p")
    left = nearby.join(second, _same_document("f", "p") & (F.col("f.at") == F.col("p.at"))
                       & (F.col("f.second.term") == F.col("p.term")), "left_semi")
    keys = [*_DOCUMENT, "item_id", "phrase", "size", "start"]
    left = cut_lineage(left.select(keys).union(found.filter("second is null").select(keys)).distinct())
    return _complete(postings, wanted, left, slack)


def _complete(postings: DataFrame, wanted: DataFrame, found: DataFrame, slack: int) -> DataFrame:
    """The starts at which every word of the phrase stands in its place.

    Phrases of one item that overlap at the same place of a document ask for
    each word once.
    """
    items = wanted.select("item_id", F.posexplode("terms").alias("offset", "term"), "phrase").select(
        "item_id", (F.col("phrase") + F.col("offset")).alias("word"), "term").distinct()
    shift = (F.col("start") - F.col("phrase")).alias("shift")
    runs = found.groupBy(*_DOCUMENT, "item_id", shift).agg(F.collect_set(F.struct("phrase", "size")).alias("runs"))
    asked = F.array_distinct(F.flatten(F.transform(
        "runs", lambda run: F.sequence(run.phrase, run.phrase + run.size - 1))))
    asked = runs.select(*_DOCUMENT, "item_id", "shift", F.explode(asked).alias("word")).join(_bounded(items), ["item_id", "word"])
    asked = asked.select("*", F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("move")).select(
        "*", (F.col("word") + F.col("shift") + F.col("move")).alias("at")).alias("a")
    # Few texts are left, so the postings of most others need no shuffle.
    mark = F.pmod("version", F.lit(TEXT_MARKS))
    near = postings.join(F.broadcast(found.select(mark.alias("mark")).distinct()), mark == F.col("mark"), "left_semi")
    met = asked.join(near.alias("p"), _same_document("a", "p") & (F.col("a.at") == F.col("p.at"))
                     & (F.col("a.term") == F.col("p.term")), "left_semi")
    met = met.groupBy(*_DOCUMENT, "item_id", "shift").agg(F.collect_set("word").alias("met")).alias("m")
    whole = runs.alias("r").join(met, _same_document("r", "m") & (F.col("r.item_id") == F.col("m.item_id"))
                                 & (F.col("r.shift") == F.col("m.shift"))).select("r.*", "met")
    complete = F.filter("runs", lambda run: F.size(F.array_except(
        F.sequence(run.phrase, run.phrase + run.size - 1), "met")) == 0)
    return whole.select(*_DOCUMENT, "item_id", "shift", F.explode(complete).alias("run")).select(
        *_DOCUMENT, "item_id", "run.phrase", (F.col("run.phrase") + F.col("shift")).alias("start"), "run.size")


def numbered_phrases(items: DataFrame, item_id: str = "item_id", text: str = "text",
                     size: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """The vocabulary of a test set, as ``build`` takes it, and its phrases, as ``search`` takes them."""
    found = cut_lineage(phrases(items, item_id, text, size))
    words = found.select(F.explode("words").alias("word")).distinct()
    # The test set is the small side: its words are numbered in one task.
    vocabulary = cut_lineage(words.select("word", F.row_number().over(Window.orderBy("word")).alias("term")))
    numbered = found.select("item_id", "phrase", F.posexplode("words").alias("offset", "word")).join(vocabulary, "word")
    wanted = cut_lineage(numbered.groupBy("item_id", "phrase").agg(
        F.sort_array(F.collect_list(F.struct("offset", "term"))).getField("term").alias("terms")))
    return vocabulary, wanted


def matches(docs: DataFrame, items: DataFrame, size: int = WINDOW, slack: int = 0, doc_id: str = "doc_id",
            text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Index ``docs`` for the words of ``items`` and search every run of ``size`` words of each item."""
    vocabulary, wanted = numbered_phrases(items, item_id, item_text, size)
    return search(build(docs, vocabulary, doc_id, text), wanted, slack)


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """How much of each document stands in a test set.

    One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    phrase of an item), ``items`` (sorted ids, as text, of the items with such a
    phrase). Null and empty texts have no words. Repeated rows each get a row.
    """
    vocabulary, wanted = numbered_phrases(items, size=size)
    postings = build(docs, vocabulary, doc_id, text)
    found = cut_lineage(search(postings, wanted))
    hits = found.select(*_DOCUMENT, F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("at"))
    hits = hits.distinct().groupBy(*_DOCUMENT).agg(F.count(F.lit(1)).alias("n_hit"))
    items_hit = found.groupBy(*_DOCUMENT).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    both = hits.alias("h").join(items_hit.alias("i"), _same_document("h", "i")).select("h.*", "items")
    rows = postings.filter("term is null").select(*_DOCUMENT, F.col("at").cast("bigint").alias("n_words"))
    return rows.alias("d").join(both.alias("b"), _same_document("d", "b"), "left").select(
        "d.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
