"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters between words: space and the ASCII controls tab to carriage return.
WORD_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The runs of characters between spaces, tabs and line ends, in order; none for a null text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WORD_SPACE, " " * len(WORD_SPACE))
    return F.array_remove(F.split(spaced, " "), "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    others = "[^" + "".join(f"\\x{ord(c):02X}" for c in characters) + "]+"
    return F.char_length(F.regexp_replace(text, others, "")).cast("long")
