"""Column expressions that several text operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than these: space, tab, line feed,
# vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
_OTHER_BLANKS = ["\t", "\n", "\x0b", "\f", "\r"]


def whole_text(text: str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str) -> Column:
    """Number of words in a text (bigint)."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("bigint")


def spaced(text: Column) -> Column:
    """The text with every blank as a space. Byte searches do this far faster than a pattern."""
    return reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit(" ")), _OTHER_BLANKS, text)


def words(spaced_text: Column) -> Column:
    """The words of a text whose blanks are spaces, in order."""
    return F.array_remove(F.split(spaced_text, " "), "")
