"""Cheapest repairs of conversations against an exhaustive search. All turns are made up for the test."""

import itertools
import re

import pytest

from costlens.llm import conversation_repair
from costlens.llm.conversation_repair import lightest

LEGAL = re.compile("(s?(ua)+)?")


def _exhaustive(turns, inserts):
    """(cost, audit) of the cheapest edits, trying all with up to so many insertions."""
    best = None
    for count in range(inserts + 1):
        for places in itertools.combinations(range(len(turns) + count), count):
            choices, rest = [], iter(turns)
            for at in range(len(turns) + count):
                if at in places:
                    choices.append([(2, "I", "u"), (2, "I", "a")])
                    continue
                turn = next(rest)
                extra = turn.isupper()
                kept = [(extra, "K", turn.lower()), (2 + extra, "R", "u"), (2 + extra, "R", "a")] if turn != "-" else []
                choices.append([(3, "D", ""), *kept])
            for edits in itertools.product(*choices):
                if LEGAL.fullmatch("".join(role for *_, role in edits)):
                    found = (sum(cost for cost, *_ in edits), "".join(letter for _, letter, _ in edits))
                    best = min(best or found, found)
    return best


@pytest.mark.parametrize("length", range(5))
def test_cheapest_edits(length):
    # Each turn costs at most 3, so more insertions than this never pay.
    for turns in itertools.product("suaU-x" if length < 4 else "suA-", repeat=length):
        assert lightest("".join(turns))[:2] == _exhaustive(turns, 2), turns


def test_long_conversations():
    assert lightest("ua" * 20_000)[:2] == (0, "K" * 40_000)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello"), (1, 3, "assistant", "Hello"),
        (1, 6, "user", " \n"), (1, 7, "user", "Bye!"),
        (2, None, "assistant", "First?"), (2, 5, None, None),
        (3, None, "tool", "x" * 100_000 + "."),
        (4, 1, "user", "One. "), (4, 2, "assistant", "Two."), (4, 2, "assistant", "Two."),
    ]
    table = spark.createDataFrame([(*row, "c") for row in rows], "conv_id bigint, turn bigint, role string, text string, audit string")
    found = {row.conv_id: row for row in conversation_repair.repair(table).collect()}
    assert {i: tuple(row)[1:8] for i, row in found.items()} == {
        1: (3, 1, 1, 1, 2, 6 + 1 + 2, "KKKDDKI"), 2: (0, 1, 0, 0, 1, 5, "IKD"), 3: (0, 0, 0, 0, 0, 3, "D"),
        4: (0, 0, 1, 0, 1, 3, "KKD")}
    assert [tuple(turn) for turn in found[1].repaired] == [
        ("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello"), ("user", "Bye!"), ("assistant", "")]
    assert found[3].repaired == []
    assert conversation_repair.repair(table.limit(0)).collect() == []
