"""Column expressions shared by the jobs.

Every helper returns a built-in Spark ``Column``; nothing here runs Python per
row.  Regex helpers switch on Java's UNIX_LINES mode (``(?d)``) so that ``.`` and
``$`` treat characters such as U+0085 as ordinary text: lines never hold LF
once they are split, so LF is the only terminator left to care about.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _java(pattern: str) -> str:
    return "(?d)" + pattern


def rx(col: Column | str, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` in ``col``, group ``group``; null on a miss."""
    return F.nullif(F.regexp_extract(_c(col), _java(pattern), group), F.lit(""))


def has(col: Column | str, pattern: str) -> Column:
    """True when ``pattern`` occurs in ``col`` (null stays null)."""
    return _c(col).rlike(_java(pattern))


def sub(col: Column | str, pattern: str, replacement: str = "") -> Column:
    """Replace every match of ``pattern`` in ``col``."""
    return F.regexp_replace(_c(col), _java(pattern), replacement)


def all_matches(col: Column | str, pattern: str, group: int = 1) -> Column:
    """Array of group ``group`` of every match, in text order."""
    return F.regexp_extract_all(_c(col), F.lit(_java(pattern)), F.lit(group))


def trim_blanks(col: Column | str) -> Column:
    """Trim spaces and tabs at both ends."""
    return F.trim(_c(col), F.lit(" \t"))


def drop_words(col: Column | str, words: Iterable[str]) -> Column:
    """Remove whole space-separated words and join the rest with single spaces."""
    banned = F.array(*[F.lit(w) for w in words])
    tokens = F.split(trim_blanks(col), " +")
    kept = F.filter(tokens, lambda w: (w != F.lit("")) & ~F.array_contains(banned, w))
    return F.array_join(kept, " ")


def is_true(col: Column) -> Column:
    """Null-safe truth test: null counts as false."""
    return F.coalesce(col, F.lit(False))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint."""
    return F.count(F.when(cond, F.lit(1)))


def first_by_line(value: Column | str, order: Column | str = "line_no") -> Column:
    """Aggregate: the first non-null ``value`` in ``order``."""
    v = _c(value)
    return F.min_by(v, F.when(v.isNotNull(), _c(order)))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
