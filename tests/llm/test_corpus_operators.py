"""The text operators against brute force, exact round trips and held-out accuracy on small rows."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlens.llm import (credentials, html_text, language, mixing, near_duplicates, packing, quality, queries,
                          sharding, spotsigs, token_shards)
from costlens.session import new_work_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, epoch string"


def _documents(spark, rows):
    """Documents with the extra columns ``words`` and ``epoch``, whose names operators use too."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "w", "e") for i, t, lang, source in rows], SCHEMA)


def _text(seed: int, words: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long, repeated and tied rows."""
    return _documents(spark, [
        (1, None, "en", "a"), (2, "", "en", None), (3, " \n\t ", None, "a"), (4, _text(4), "en", "a"),
        (5, _text(4), "de", "b"), (6, "word " * 30_000, "en", "a"), (7, _text(7), None, "a"),
        (7, _text(7), None, "a"), (8, "one two", "en", "a"), (9, _text(4).replace("a", "A"), "en", "a")])


@pytest.fixture(scope="module")
def forest(spark):
    return credentials.train(credentials.starter_findings(spark))


def _measures(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(n - 1 for n in lines.values()), len(covered))


def test_quality_measures_equal_a_direct_count(spark, odd):
    extra = "a b c d e f g h # a b c d e f g h a b c d e f g h\nx|y\nx|y\r\nx|y z"
    docs = odd.union(_documents(spark, [(10, extra, "en", "a")]))
    for row in docs.select("doc_id", "text").distinct().join(quality.judge(docs).distinct(), "doc_id").collect():
        assert tuple(row[m] for m in quality.MEASURES) == _measures(row.text), row.doc_id
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_lines_that_a_host_repeats_are_removed_and_depleted_documents_rejected(spark):
    footer = "All offers end on Sunday at the latest, see the terms of our house for more."
    rows = [(i, f"{_text(i)}\n{footer}", "en", "shop") for i in range(30)]
    rows += [(100, "\n".join([footer] * 3), "en", "shop"), (101, f"{_text(101)}\n{footer}", "en", "other")]
    docs = _documents(spark, rows)
    kept = {row.doc_id: row for row in quality.clean(docs).collect()}
    assert set(kept) == {*range(30), 101}
    assert kept[3].text == _text(3) and kept[3].n_chars == len(_text(3)) and kept[3].words == "w"
    assert kept[101].text.endswith(footer)


def test_exact_copies_do_not_make_their_lines_furniture(spark):
    docs = _documents(spark, [(i, _text(1), "en", "a") for i in range(50)])
    assert quality.clean(docs).count() == 50


def test_copies_of_other_texts_do_not_hide_furniture(spark):
    footer = "All offers end on Sunday at the latest, see the terms of our house for more."
    rows = [(i, f"{_text(i)}\n{footer}", "en", "shop") for i in range(30)]
    docs = _documents(spark, rows + [(i, _text(99), "en", "shop") for i in range(100, 2100)])
    assert quality.clean(docs).filter(F.col("text").contains(footer)).count() == 0


def test_spot_signatures(spark):
    rows = spotsigs.sign(_documents(spark, [
        (1, "The quick brown fox and the lazy dog", "en", "a"), (2, "the quick  brown fox\nand the lazy dog", "en", "a"),
        (3, None, "en", "a"), (4, "", "en", "a"), (5, "the " * 50_000, "en", "a")]))
    rows = rows.withColumn("print", spotsigs.fingerprint("signatures"))
    prints = {row.doc_id: row.print for row in rows.collect()}
    assert prints[1] == prints[2] != prints[3] == prints[4]
    a, b = rows.filter("doc_id = 1").alias("a"), rows.filter("doc_id = 3").alias("b")
    pair = a.crossJoin(b).select(spotsigs.likeness("a.signatures", "a.signatures"),
                                 spotsigs.likeness("a.signatures", "b.signatures")).first()
    assert tuple(pair) == (1.0, 0.0)


def test_likeness_of_sets_of_very_different_lengths(spark):
    sets = spark.createDataFrame([([1], list(range(40)))], "a array<bigint>, b array<bigint>")
    assert sets.select(spotsigs.likeness("a", "b")).first()[0] == 1 / 40


@pytest.mark.parametrize("start, end, other", [
    ("price!! list%% of%%% the", "der!! rote Hund, to%%% market; \"und\" weiter", "der!! rote Hund, to%%% market; \"und\" immer"),
    ("x1 = y1 + 7 " * 9, "x2 = y2 + 8", "x2 = y2 - 8"), ("yksi kaksi kolme", "viisi", "kuusi"),
    ("the house and the garden of a friend", "| 17 | 18 | 19 | 20 |", "| 17 | 18 | 19 | 21 |")])
def test_every_part_of_a_text_counts_in_its_signatures(spark, start, end, other):
    rows = spotsigs.sign(_documents(spark, [(1, f"{start} {end}", "en", "a"), (2, f"{start} {other}", "en", "a")]))
    assert rows.select(spotsigs.fingerprint("signatures")).distinct().count() == 2


def test_anchors_count_with_signs_around_them(spark):
    texts = ["see the red house", "see (the) red house", "see \"the!! red house"]
    rows = spotsigs.sign(_documents(spark, [(i, text, "en", "a") for i, text in enumerate(texts)]))
    assert rows.select("signatures").distinct().count() == 1


def test_an_edit_changes_few_signatures_of_a_text_without_anchors(spark):
    text = _text(5, 2000)
    a, b = (row.signatures for row in spotsigs.sign(_documents(
        spark, [(1, text, "en", "a"), (2, f"new {text[:6000]} new {text[6000:]}", "en", "a")])).collect())
    assert len(a) > 100 and len({*a} & {*b}) > 0.9 * len(a)


def test_near_duplicates_equal_all_pairs(spark, odd):
    words = _text(0, 80).split()
    edited = [(100 + i, " ".join(words[:i] + ["edited"] + words[i + 1:]), "en", "a") for i in range(80)]
    docs = odd.union(_documents(spark, edited))
    rows = near_duplicates.near_duplicates(docs).collect()
    group = {row.doc_id: row.doc_id for row in rows}
    codes = {row.doc_id: row.fingerprint & (1 << 64) - 1 for row in rows}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if group[a] > group[b] and (codes[a] ^ codes[b]).bit_count() <= 4:
                    group[a], changed = group[b], True
    assert {row.doc_id: row.component_id for row in rows} == group
    assert len(rows) == docs.count() and codes[1] == codes[2] == codes[3] == 0
    kept = near_duplicates.keep_one(docs)
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == docs.columns


def test_large_candidate_sets_are_connected_without_all_pairs():
    codes = np.array([1 << n % 64 for n in range(64)] + [(1 << 40) - 1], dtype=np.uint64)
    codes = np.concatenate([codes, codes ^ np.uint64(1 << 50)])
    links = near_duplicates._links(np.zeros(len(codes), dtype=np.int64), codes, np.arange(len(codes)), 4)
    assert len(links) < len(codes)
    assert {64, 129} in [set(pair) for pair in links.to_numpy().tolist()]


def test_thresholds_find_every_close_pair():
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 1 << 63, 500).astype(np.uint64)
    for count in (100, 10**7, 10**11):
        parts = near_duplicates.plan(sample, count)
        masks = [m & (1 << 64) - 1 for m in near_duplicates._masks(parts)]
        for _ in range(200):
            flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(not flips & mask for mask in masks)


# The credentials below are made up for the test.
def test_credentials_are_found_and_removed(spark, forest, odd):
    secret = "see password=9f3a77c21be04d5a1c for the rest and commit 3f786850e387550fdab836ed7e6dc881de23001b"
    docs = odd.union(_documents(spark, [(20, secret, "en", "src"), (21, "order 4111111111111111 is due", "en", "src")]))
    found = credentials.scan(docs, forest).collect()
    assert [(row.doc_id, row.start, row.length) for row in found] == [(20, 5, 27)]
    redacted = credentials.redact(docs, forest)
    changed = redacted.exceptAll(docs).collect()
    assert [row.text for row in changed] == [secret.replace("9f3a77c21be04d5a1c", "[removed]")]
    assert redacted.columns == docs.columns and redacted.count() == docs.count()


def test_a_credential_is_found_at_each_of_its_places(spark, forest):
    value = "token = \"9f3a77c21be04d5a1c86e0b2d4f7a9135c7e2b60"
    text = f"é😀 {value}\" and then {value}\" again, {value}\""
    found = credentials.scan(_documents(spark, [(1, text, "en", "src")]), forest).collect()
    assert sorted((row.start, row.length) for row in found) == [
        (match.start() + 1, len(value)) for match in re.finditer(re.escape(value), text)]


def test_forest_on_findings_it_has_not_seen(spark):
    rows = credentials.starter_findings(spark, 6000).withColumn("n", F.monotonically_increasing_id())
    forest = credentials.train(rows.filter("n % 5 <> 0"))
    # The finding stands in a text of its own, after the words that come before it.
    held = rows.filter("n % 5 = 0").select(F.col("n").alias("doc_id"), F.concat("before", "found").alias("text"),
                                           F.col("path").alias("source"), "is_secret")
    called = {row.doc_id for row in credentials.scan(held, forest).collect()}
    right = [(row.doc_id in called) == row.is_secret for row in held.collect()]
    assert np.mean(right) > 0.9


def test_language_of_held_out_texts(spark):
    common = {"en": "the of and with this that which", "fr": "les des une dans pour avec être", "de": "der die und nicht für über ein"}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(common[lang].split(), 12)), lang, "a") for i, lang in enumerate(list(common) * 40)]
    docs = _documents(spark, rows)
    model = language.train(docs.filter("doc_id % 5 <> 0"))
    held = docs.filter("doc_id % 5 = 0").select("lang", language.predict(model).alias("p")).collect()
    assert all(row.lang == row.p.lang_pred and 0 <= row.p.score <= 1 for row in held)
    odd = _documents(spark, [(1, None, "en", "a"), (2, "", "en", "a"), (3, "12 + 3 = 15", "en", "a")])
    assert {tuple(row.p) for row in odd.select(language.predict(model).alias("p")).collect()} == {("und", 0.0)}


def test_main_text_of_pages(spark):
    tree = html_text.train(spark)
    long = "Words that make up a paragraph of the article " * 5
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site <b>name</b></header>
        <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on this site.</div>
        <article><h1>Head&amp;line</h1><p>{long}<p>Short.</p><script>var x = "</p>";</script>
        <form>Your mail <input></form></article><aside>More stories to read for you today</aside>
        <section id="comments"><p>I liked this article a lot, thank you for it.</p></section>
        <footer>&copy; Site</footer></body></html>"""
    assert html_text.main_text(page, tree) == f"Head&line\n{long.strip()}\nShort."
    plain = f"<div><a href=/>Home</a></div><div><a href=/a>About</a></div><div>{long}</div><div>{long}</div>"
    assert html_text.main_text(plain, tree) == f"{long.strip()}\n{long.strip()}"
    assert [html_text.main_text(text, tree) for text in ("", "<div", "<p></p>")] == ["", "", ""]


def test_packing_covers_documents_and_avoids_conflicts(spark, odd):
    many = _documents(spark, [(100 + i, _text(i % 40, 5 + i % 40), "en", f"s{i % 9}") for i in range(300)])
    docs = odd.union(many)
    rows = packing.pack(docs, capacity=64).toPandas()
    assert rows.groupby("sequence")["length"].sum().max() <= 64
    sizes = {row.doc_id: len((row.text or "").split()) for row in docs.collect()}
    assert rows.groupby("doc_id")["length"].sum().drop(7).to_dict() == {i: n for i, n in sizes.items() if i != 7}
    long = rows[rows.doc_id == 6].sort_values("start")
    assert (long.start.to_numpy() == np.arange(len(long)) * 64).all()
    cluster = {row.doc_id: row.text for row in many.collect()}
    texts = rows[rows.doc_id >= 100].assign(text=lambda r: r.doc_id.map(cluster))
    assert not texts.duplicated(["sequence", "text"]).any()


def test_near_duplicates_are_packed_into_different_sequences(spark):
    words = _text(0, 400).split()
    texts = [" ".join(words[:i] + ["edited"] + words[i + 1:]) for i in range(0, 400, 40)]
    folder = new_work_dir(spark, "test-packing")
    docs = _documents(spark, [(i, text, "en", f"s{i}") for i, text in enumerate(texts)] + [
        (7, _text(1), "en", "x"), (7, _text(2), "en", "y"), (None, _text(3), "en", "z"), (None, _text(4), "en", "v")])
    docs.write.parquet(f"{folder}/documents.parquet")
    groups = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(docs.filter("n_chars > 1000")).collect()}
    rows = queries.packed_sequences(spark, folder).toPandas()
    assert len(rows) == docs.count() and rows["length"].sum() == 10 * 400 + 4 * 60
    near = rows[rows["length"] == 400].assign(group=lambda r: r.doc_id.map(groups))
    assert near.duplicated("group").any() and not near.duplicated(["sequence", "group"]).any()


def test_best_fit_takes_the_tightest_compatible_sequence():
    lengths, sources = np.array([7, 6, 3, 3]), np.array([1, 2, 1, 3])
    packed = packing.best_fit(lengths, sources, np.arange(4), 10)
    assert packed[2] == packed[1] and packed[3] == packed[0]


def test_shards_are_even_and_few_rows_move(spark):
    names = [f"s{n}" for n in range(20)]
    before = sharding.lookup_table(names)
    after = sharding.lookup_table(names[:-1])
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != "s19")
    assert moved < 0.1 * len(before)
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (None, "z")], "doc_id bigint, shard string")
    placed = sharding.place(spark, rows, names).collect()
    assert len(placed) == 4 and len({row.shard for row in placed if row.doc_id is None}) == 1


def test_wavelet_matrix_answers_like_an_array():
    ids = np.random.default_rng(5).integers(0, 900, 3000).astype(np.uint16)
    matrix = token_shards.WaveletMatrix.from_bytes(token_shards.WaveletMatrix.build(ids).to_bytes())
    assert (matrix.to_array() == ids).all()
    assert [matrix[i] for i in range(0, 3000, 97)] == ids[::97].tolist()
    for value in (int(ids[0]), int(ids[-1]), 899, 5000):
        places = np.flatnonzero(ids == value).tolist()
        assert matrix.count(value) == len(places)
        assert [matrix.find(value, n) for n in range(len(places) + 1)] == [*places, -1]


def test_token_shards_round_trip(spark, odd):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = odd.union(_documents(spark, [(30, "It's 10,5 % — École... <|endoftext|> A.B, c.,", "en", "a")]))
    folder = new_work_dir(spark, "test-shards")
    token_shards.write(docs, folder, file, shard_tokens=500)
    from tokenizers import Tokenizer
    tokenizer, start = Tokenizer.from_file(file), 0
    texts = sorted((row.doc_id, row.text or "") for row in docs.collect())
    for (doc_id, text), row in zip(texts, token_shards.read(spark, folder).orderBy("start").collect(), strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_mixture_meets_its_weights(spark, odd):
    rows = [(i, _text(i, 20), "en" if i % 4 else "fr", f"s{i % 3}") for i in range(400)]
    docs = _documents(spark, rows)
    levels = [F.col("lang"), F.col("source")]
    mixed = mixing.mix(docs, levels, [{"en": 0.5, "fr": 0.5}, {}]).toPandas()
    # 200 texts' worth of French is asked for, and 100 texts in two epochs give just that.
    assert mixed.groupby("lang").size().to_dict() == {"en": pytest.approx(200, abs=3), "fr": 200}
    assert mixed.groupby(["doc_id", "epoch"]).size().max() == 1
    assert mixing.mix(odd, levels, [{}, {}]).count() >= 5


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([(["x", "a"], 10), (["x", "b"], 100), (["y", "c"], 100)],
                                   "path array<string>, supply bigint")
    shared = mixing.share_out(leaves, 2, F.lit(100), [{"x": 0.5, "y": 0.5}, {"a": 0.5, "b": 0.5}], max_epochs=1)
    assert {row.path[-1]: round(row.budget) for row in shared.collect()} == {"a": 10, "b": 40, "c": 50}


def test_empty_tables(spark, forest):
    none = spark.createDataFrame([], SCHEMA)
    model = language.train(none)
    results = [
        quality.judge(none), quality.clean(none), spotsigs.sign(none), near_duplicates.near_duplicates(none),
        near_duplicates.keep_one(none), credentials.scan(none, forest), credentials.redact(none, forest),
        none.select(language.predict(model)), packing.pack(none), sharding.place(spark, none, ["s"]),
        mixing.mix(none, [F.col("lang")], [{}])]
    assert [result.count() for result in results] == [0] * len(results)
