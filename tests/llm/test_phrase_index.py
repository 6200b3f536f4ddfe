"""Phrase and proximity search against brute force on small rows."""

import random
import re

import pytest

from costlens.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWERED = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _words(text):
    return WORD.findall((text or "").translate(LOWERED))


def _expected(texts, items, size):
    """Per text: number of words, words inside a phrase of an item, and those items."""
    found = []
    for text in texts:
        words, hit, ids = _words(text), set(), set()
        for item_id, item in items:
            item = _words(item)
            for phrase in {tuple(item[s:s + size]) for s in range(max(1, len(item) - size + 1))} - {()}:
                for start in range(len(words) - len(phrase) + 1):
                    if tuple(words[start:start + len(phrase)]) == phrase:
                        hit.update(range(start, start + len(phrase)))
                        ids.add(str(item_id))
        found.append((len(words), len(hit), sorted(ids)))
    return found


# Three words only, so that every phrase is made of frequent words and many overlap.
def _chatter(seed, words):
    return " ".join(random.Random(seed).choices(["the", "of", "Élan"], k=words))


ITEMS = [(1, _chatter(1, 9)), (2, "Short item"), (10, "the the the the the"), (11, None), (12, "..."), (2, "Short item"),
         (None, "no id")]
TEXTS = [None, "", "!?", "the", "A short; ITEM, short item", "the " * 400, "short\x00item", "no id", "short ítem",
         *[_chatter(seed, 60) for seed in range(25)], _chatter(1, 9), _chatter(1, 9) + " of"]


@pytest.mark.parametrize("size", [1, 2, 5])
def test_contamination_equals_brute_force(spark, size):
    # Two texts share the id 0, and one has none; "items" and "at" are names the search uses itself.
    ids = [0, 0, None, *range(3, len(TEXTS))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, TEXTS)], "doc_id bigint, text string, items string, at int")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    rows = phrase_index.contamination(docs, items, size).collect()
    expected = _expected(TEXTS, [item for item in ITEMS if item[0] is not None], size)
    assert sorted((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in rows) == sorted(
        (i or -1, *e) for i, e in zip(ids, expected))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert phrase_index.contamination(docs.limit(0), items).collect() == []
    assert [(r.n_words, r.n_hit, r["items"]) for r in phrase_index.contamination(docs, items.limit(0)).collect()] == [(2, 0, [])]


def test_texts_are_split_once(spark):
    # Words are counted while the index is written; searching each text again for them took half of all the time.
    docs = spark.createDataFrame([(1, "One, two; THREE"), (1, "One, two; THREE"), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "two three")], "item_id bigint, text string")
    found = phrase_index.contamination(docs, items)
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in found.collect()) == [(1, 3, 2), (1, 3, 2), (2, 0, 0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan and "split(" not in plan


def test_search_without_broadcasts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, _chatter(i, 40)) for i in range(9)], "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    usual = sorted(phrase_index.contamination(docs, items, 4).collect())
    monkeypatch.setattr(phrase_index, "BROADCAST_ROWS", -1)
    assert usual == sorted(phrase_index.contamination(docs, items, 4).collect())


@pytest.mark.parametrize("slack", [1, 2])
def test_proximity_equals_brute_force(spark, slack):
    texts = [" ".join(random.Random(seed).choices("abcdefg", k=30)) for seed in range(12)]
    phrase = ["a", "b", "a", "c"]
    expected = set()
    for doc_id, text in enumerate(texts):
        words = text.split()
        for start in range(-slack - 3, len(words) + slack):
            if all(word in words[max(start + n - slack, 0):max(start + n + slack + 1, 0)] for n, word in enumerate(phrase)):
                expected.add((doc_id, start))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(phrase))], "item_id bigint, text string")
    found = phrase_index.matches(docs, items, slack=slack).collect()
    assert len(found) == len(expected) and {(r.doc_id, r.start) for r in found} == expected
