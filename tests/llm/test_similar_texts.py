"""The search for similar signature sets against all pairs."""

import random

import pytest

from costlens.llm import spotsigs


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0 - 1e-6])
def test_pairs_equal_those_of_all_comparisons(spark, threshold):
    pick, sets = random.Random(2), []
    for _ in range(60):
        base = pick.sample(range(200), pick.choice([1, 2, 5, 10, 40]))
        # Copies, near copies of many lengths, and sets that share only common signatures.
        sets += [base, base, base[:-1] or base, base + [300], base[: len(base) * 4 // 5] or base]
    sets = [tuple(sorted({*found, 1000})) for found in sets]
    rows = spark.createDataFrame([(i, list(s), "x") for i, s in enumerate(sets)] + [(None, [1], "x")],
                                 "doc_id bigint, signatures array<bigint>, size string")
    pairs, members = spotsigs.similar(rows, threshold)
    assert {r.doc_id: r.class_id for r in members.collect()} == {i: sets.index(s) for i, s in enumerate(sets)}
    classes = sorted({sets.index(s) for s in sets})
    expected = {}
    for n, a in enumerate(classes):
        for b in classes[n + 1:]:
            alike = len({*sets[a]} & {*sets[b]}) / len({*sets[a]} | {*sets[b]})
            if alike >= threshold:
                expected[frozenset((a, b))] = alike
    found = pairs.collect()
    assert len(found) == len(expected) and {frozenset((r.a, r.b)): r.likeness for r in found} == expected
