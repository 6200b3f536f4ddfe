"""The whole corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string"
WORDS = ["".join(random.Random(n).choices("abcdefghijklmnop", k=6)) for n in range(500)]


def _text(seed, words=80):
    return " ".join(random.Random(seed).choices(WORDS, k=words)) + "."


def _run(spark, folder, rows):
    docs = spark.createDataFrame([(i, text, lang, source, len(text or ""), "w") for i, text, lang, source in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_from_documents_to_sequences(spark, tmp_path):
    secret = _text(3) + " password=9f3a77c21be04d5a1c6e"
    rows = [(i, _text(i), "en", f"site{i % 3}") for i in range(10, 60)]
    rows += [(1, _text(10), "en", "site1"), (2, _text(2), None, None), (3, secret, "en", "site1"), (3, secret, "en", "site1"),
             (4, None, "en", "site1"), (5, "", "en", "site1"), (6, "too short", "en", "site1"), (7, "again " * 100, "en", "site1")]
    packed = _run(spark, tmp_path, rows)
    placed = {row.doc_id for row in packed.select("doc_id").collect()}
    # Poor documents go, and of copies the one with the smallest id stays.
    assert placed == {1, 2, 3, *range(11, 60)}


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    rows = [(i, _text(i) + " token = 'q7Rz2LmX9vTb4KpW8sNd'", "en", "site1") for i in range(5)]
    docs = spark.createDataFrame([(i, t, lang, s, len(t), "w") for i, t, lang, s in rows], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")], name
    assert {row.doc_id for row in docs.collect()} == set(range(5))
    assert all("[removed]" in row.text and row.n_chars == len(row.text) for row in docs.collect())


def test_an_empty_table(spark, tmp_path):
    assert _run(spark, tmp_path, []).collect() == []
