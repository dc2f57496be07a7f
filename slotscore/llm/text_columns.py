"""Column expressions over whole texts, evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but the ASCII space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often
    ``body`` refers to it, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def same_row(id_column: str, key_column: str) -> Column:
    """Whether ``doc_id`` and the hash of ``text`` equal these columns, nulls
    included."""
    return F.col("doc_id").eqNullSafe(F.col(id_column)) & F.xxhash64("text").eqNullSafe(F.col(key_column))


def words(text: Column) -> Column:
    """The words of a text in order; empty for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def characters_removed(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``; 0 for null."""
    left = F.length(F.translate(text, characters, ""))
    return F.coalesce(F.length(text) - left, F.lit(0)).cast("long")
