"""The text operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns its operator's result
for every row of ``documents`` or ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import (credentials, html_text, language, mixing, near_duplicates, packing, phrase_index, quality,
                          sharding, token_shards)
from costlens.llm.text import word_count
from costlens.session import new_work_dir
from costlens.sources.tables import read_table

SHARDS = [f"shard-{number:04}" for number in range(256)]
MIX_WEIGHTS: list[dict[str, float]] = [{}, {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}, {}]
# The mixture is larger than the corpus, so that small languages are repeated rather than large ones cut.
MIX_BUDGET = 1.25


def mix_levels() -> list[Column]:
    """Documents belong to a domain (the source's name without its number), a language and a source."""
    return [F.regexp_extract("source", "^[^0-9]*", 0), F.col("lang"), F.col("source")]


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, by lookup in a permutation-filled table."""
    documents = read_table(spark, tables_dir, "documents")
    return sharding.place(spark, documents.select("doc_id"), SHARDS)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials left in documents: where they stand and how sure the forest is."""
    documents = read_table(spark, tables_dir, "documents")
    judge = credentials.train(credentials.starter_findings(spark), credentials.common_words(documents))
    return credentials.scan(documents, judge)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, by id, is held out of training."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.predict(model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", html_text.extract(html_text.train(spark)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of fixed length, near duplicates in different ones."""
    documents = near_duplicates.near_duplicates(
        read_table(spark, tables_dir, "documents"), keep=[F.col("source"), word_count("text").alias("n_words")])
    # A group in which no document has an id goes by its fingerprint.
    documents = documents.withColumn("cluster", F.coalesce("component_id", "fingerprint"))
    return packing.pack(documents, cluster="cluster", n_words="n_words")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token positions and checksums of every document, read back from written shards."""
    folder = new_work_dir(spark, "token-shards")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_shards.write(read_table(spark, tables_dir, "documents"), folder, tokenizer)
    return token_shards.read(spark, folder)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", near_duplicates.as_hex("fingerprint").alias("fingerprint"), "component_id")


def training_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mixture with target shares per language, once per epoch that takes them."""
    documents = read_table(spark, tables_dir, "documents")
    mixture = mixing.mix(documents, mix_levels(), MIX_WEIGHTS, MIX_BUDGET)
    return mixture.select("doc_id", "lang", "source", "epoch")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in a benchmark, and in which of its items."""
    documents, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = phrase_index.contamination(documents, benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
