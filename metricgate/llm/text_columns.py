"""Column expressions on texts, built from Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# These characters separate words; the last five also stand inside texts as line and page breaks.
SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def without(text: Column, characters: str, instead: str = "") -> Column:
    """The text with each of ``characters`` removed, or replaced by ``instead``."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(instead))
    return text


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(without(F.coalesce(text, F.lit("")), SPACES[1:], " "), " "), "")


def hashed(items: Column) -> Column:
    """A 64-bit hash of each item of an array."""
    return F.transform(items, lambda item: F.xxhash64(item))


def over_runs(items: Column, size: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` over every run of ``size`` neighbouring items; fewer items, but at least one, are one run.

    A run is joined from two shorter ones that may overlap, so each item is handled a few times only.
    """
    def longer(done: Column, length: int) -> Column:
        if length >= size:
            return F.slice(done, 1, F.greatest(F.size(done) - (size - 1), F.lit(1)))
        step = min(length, size - length)
        # Past the end of the array stands null.
        return let(F.zip_with(done, F.slice(done, step + 1, F.size(done)), join),
                   lambda wider: longer(wider, length + step))

    return let(items, lambda first: longer(first, 1))


def runs(items: Column, size: int) -> Column:
    """A hash of every run of ``size`` neighbouring hashes."""
    return over_runs(items, size, lambda a, b: F.when(b.isNull(), a).otherwise(F.xxhash64(a, b)))
