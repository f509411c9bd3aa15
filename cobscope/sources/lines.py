"""Numbered line table of a source corpus.

``source_lines`` turns ``sources(source_id, text[, layout])`` into one row per
line with the raw ``content``, the program text ``code`` and the normalized
statement text ``stmt`` that every extractor matches.  Lines are produced by
``posexplode`` of the split text, so numbering needs no shuffle and never
depends on partitioning or on other sources.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobscope.functions import patterns as P
from cobscope.functions.columns import sub, trim_blanks


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text``.

    Lines end at CRLF, CR or LF; a final line end adds no line; empty or null
    text gives no lines.
    """
    # One kind of line end first: a search for a single character is far faster than one for alternatives.
    unix = F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    return F.when(text.isNull() | (text == ""), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(unix, "\\n\\z", ""), "\n", -1)
    )


def layout_of(lines: Column) -> Column:
    """'fixed' when no line has anything but digits or spaces in columns 1-6."""
    free = F.exists(lines, lambda l: F.substring(l, 1, 6).rlike("[^0-9 ]"))
    return F.when(free, F.lit("free")).otherwise(F.lit("fixed"))


def comment_flag(content: Column, layout: Column) -> Column:
    """Comment line: '*' or '/' in column 7 (fixed), or '*>' after blanks (free)."""
    fixed_comment = F.substring(content, 7, 1).isin("*", "/")
    free_comment = F.ltrim(content, F.lit(" \t")).startswith("*>")
    return F.when(layout == "fixed", fixed_comment).otherwise(free_comment)


def code_text(content: Column, layout: Column) -> Column:
    """Program text of a line: columns 8-72 (fixed) or the whole line (free), trimmed."""
    area = F.when(layout == "fixed", F.substring(content, 8, 65)).otherwise(content)
    trimmed = F.when(content.contains("\t"), trim_blanks(area)).otherwise(F.trim(area))
    return F.when(comment_flag(content, layout), F.lit("")).otherwise(trimmed)


def with_stmt(df: DataFrame, code: str = "code", out: str = "stmt") -> DataFrame:
    """Add the normalized statement text of ``code``: literals masked, inline
    comments cut, blanks collapsed, trimmed and upper-cased.

    Only lines with a quote or a note go through the replacements for those, behind
    one test: a test for each step would make the generated code of the stages that
    read ``stmt`` grow past the JVM's method limit.
    """
    c = F.col(code)
    marked = reduce(or_, [c.contains(mark) for mark in ("'", '"', "*>", "--")])
    plain = F.when(marked, sub(sub(c, P.LITERAL, "''"), P.INLINE_NOTE, "")).otherwise(c)
    spaced = sub(F.replace(plain, F.lit("\t"), F.lit(" ")), P.SPACES, " ")
    return df.withColumn(out, F.upper(F.trim(spaced)))


def numbered_lines(sources: DataFrame) -> DataFrame:
    """One row per line of every source: ``source_id, layout, line_no, content``.

    A ``layout`` column ('fixed' or 'free') is used when present and derived
    from the text otherwise.
    """
    with_arr = sources.select(
        "source_id",
        *(["layout"] if "layout" in sources.columns else []),
        split_lines(F.col("text")).alias("arr"),
    )
    if "layout" not in sources.columns:
        with_arr = with_arr.withColumn("layout", layout_of(F.col("arr")))
    return with_arr.select("source_id", "layout", F.posexplode("arr").alias("line_no", "content"))


def normalized_lines(numbered: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Add ``code`` and ``stmt`` to numbered lines."""
    layout = ["layout"] if keep_layout else []
    out = with_stmt(numbered.select("source_id", "line_no", "content", code_text(F.col("content"), F.col("layout")).alias("code"), *layout))
    return out.select("source_id", "line_no", "content", "code", "stmt", *layout)


def source_lines(sources: DataFrame, keep_layout: bool = False) -> DataFrame:
    """One row per line of every source: ``source_id, line_no, content, code, stmt``."""
    return normalized_lines(numbered_lines(sources), keep_layout)
