"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)``
and works on everything its predecessor kept; all but the last return documents
with the columns they got. ``run`` writes each stage's result as Parquet and
starts the next from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.llm import credentials, mixing, near_duplicates, packing, quality
from costlens.llm.queries import MIX_BUDGET, MIX_WEIGHTS, mix_levels
from costlens.session import new_work_dir
from costlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop poor documents and the lines that a host repeats everywhere."""
    return quality.clean(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove credentials from the texts."""
    judge = credentials.train(credentials.starter_findings(spark), credentials.common_words(docs))
    return credentials.redact(docs, judge)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring languages and sources to their target weights; a document repeats once per epoch."""
    return mixing.mix(docs, mix_levels(), MIX_WEIGHTS, MIX_BUDGET).select(docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", simhash_near_dedup),
    ("secret scans", secret_scans),
    ("mixing sources to target weights", source_mixing),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences.

    Texts that are null or empty fail the quality rules. Null sources and languages are
    values of their own. Of rows that repeat an id one stays; an empty table gives no
    sequences. Further columns travel along, whatever their names.
    """
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
