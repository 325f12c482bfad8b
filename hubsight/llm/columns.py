"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A character of a word; words are runs of anything but ASCII white space.
WORD_CHARACTER = r"[^\t-\r ]"


def others(df: DataFrame, names: list[str]) -> list[Column]:
    """The columns of ``df`` whose names differ from ``names``, whatever their case.

    An operator selects these beside the columns it adds, so that an input
    column named like a result gives way to the result.
    """
    taken = {n.lower() for n in names}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null or blank text."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def bits_apart(a: Column, b: Column) -> Column:
    """Number of bits in which two 64-bit fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))
