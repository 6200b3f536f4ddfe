"""Repairing the turns of conversations with the cheapest edits.

A conversation must read: an optional system turn, then user and assistant in
turn, each user turn answered. The repair is a lightest derivation: an item says
that the last so many turns are repaired and which role they now begin with. Each
edit derives a longer item from a shorter one. An agenda pops items by cost, then
turns repaired, then audit (the edits' initials); edits are put in front, so a
derived item never comes before the one it is derived from, and the first whole
conversation that is popped is the cheapest, with the least audit among equals.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
TRUNCATED = 1
_BLANKS = " \t\n\v\f\r"
_ROLES = {"u": "user", "a": "assistant"}
# The role that turns begin with, before and after a turn of some role is put in front. "" is no turn yet.
_GRAMMAR = {("", "a"): "a", ("a", "u"): "u", ("u", "a"): "a", ("u", "s"): "s"}


@lru_cache(maxsize=100_000)
def lightest(turns: str) -> tuple[int, str, str]:
    """The cheapest repair: its cost, its audit and the role that each edit sets.

    Each turn is a letter: the initial of its role (``x`` for roles that are none
    of the three), in upper case if it is truncated, or ``-`` if it must go. A
    role is ``u``, ``a``, or a space where the edit sets none.
    """
    # Audits are compared by their first edit and the rank of the rest: ranks grow in the order of popping.
    agenda = [(0, 0, "", 0, "", "", None)]
    final, rank, last = set(), 0, None
    while agenda:
        cost, done, edit, rest, first, role, tail = heapq.heappop(agenda)
        if (done, first) in final:
            continue
        final.add((done, first))
        if (cost, done, edit, rest) != last:
            rank, last = rank + 1, (cost, done, edit, rest)
        here = (edit, role, tail)
        if done == len(turns) and first != "a":
            break
        steps = [(INSERT, 0, "I", new, new) for new in "ua"]
        if done < len(turns):
            turn = turns[-1 - done]
            steps.append((DELETE, 1, "D", None, " "))
            if turn != "-":
                extra = TRUNCATED if turn.isupper() else 0
                steps.append((KEEP + extra, 1, "K", turn.lower(), " "))
                steps.extend((REROLE + extra, 1, "R", new, new) for new in "ua")
        for price, taken, letter, new, sets in steps:
            begins = first if new is None else _GRAMMAR.get((first, new))
            if begins is not None:
                heapq.heappush(agenda, (cost + price, done + taken, letter, rank, begins, sets, here))
    audit, roles = [], []
    while here[2] is not None:
        audit.append(here[0])
        roles.append(here[1])
        here = here[2]
    return cost, "".join(audit), "".join(roles)


def examine(turns: list[tuple[str, str]]) -> dict:
    """Faults of a conversation's (role, text) turns, and its repair."""
    seen, letters = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        words = text.strip(_BLANKS)
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters.append("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        if fault:
            faults[fault] += 1
    pairs = zip(turns, turns[1:])
    illegal = sum((a[0][:1], b[0][:1]) not in (("s", "u"), ("u", "a"), ("a", "u")) for a, b in pairs)
    cost, audit, roles = lightest("".join(letters))
    edits, at = [], 0
    for edit, role in zip(audit, roles):
        if edit != "D":
            edits.append({"turn": None if edit == "I" else at, "role": _ROLES.get(role)})
        at += edit != "I"
    return faults | {"illegal": illegal, "cost": cost, "audit": audit, "edits": edits}


def repair(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are taken by ``turn`` (nulls first), then role and text; null
    roles and texts count as empty. A turn counts for its first fault: ``blank``
    (no word), ``duplicate`` (role and text seen earlier) or ``truncated`` (no full
    stop, exclamation or question mark at the end). The first two must go.

    ``gaps`` is the number of missing turn numbers, ``illegal`` of adjacent roles
    that may not follow each other, ``cost`` and ``audit`` tell the edits (Keep,
    Rerole, Delete, Insert), and ``repaired`` holds the turns (role, text) that
    result. A conversation is one row: its texts together must fit into one.
    """
    texts = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    span = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    grouped = conversations.select("conv_id", "turn", *texts).groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    @F.pandas_udf("blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
                  "edits array<struct<turn: int, role: string>>")
    def examined(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([examine(list(zip(*turns))) for turns in zip(roles, texts)])

    found = grouped.select("conv_id", "gaps", "turns", examined("turns.role", "turns.text").alias("found"))
    repaired = F.expr("""transform(found.edits, edit -> struct(
        if(edit.role is null, turns[edit.turn].role, edit.role) as role,
        if(edit.turn is null, '', turns[edit.turn].text) as text))""")
    return found.select("conv_id", "gaps", *[f"found.{name}" for name in ("blank", "duplicate", "truncated", "illegal",
                                                                          "cost", "audit")], repaired.alias("repaired"))
