"""Structural checks on the corpus: malformed sources, long lines, sequence numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cobscope.functions.columns import trim_blanks
from cobscope.operators.blocks import annotate
from cobscope.operators.catalogs import program_catalog
from cobscope.operators.segments import division_spans
from cobscope.sources.lines import comment_flag

# Division order of a well-formed program.
DIVISION_ORDER = ["IDENTIFICATION", "ENVIRONMENT", "DATA", "PROCEDURE"]
# Longest identification tag expected in columns 73-80.
TAG_WIDTH = 8


def long_line_check(lines_with_layout: DataFrame) -> DataFrame:
    """Fixed-layout code lines with text past column 72 beyond a short tag."""
    fixed = lines_with_layout.where(
        (F.col("layout") == "fixed") & ~comment_flag(F.col("content"), F.col("layout"))
    )
    overflow = trim_blanks(F.substr("content", F.lit(73)))
    rows = fixed.select("source_id", "line_no", overflow.alias("overflow_text"))
    return rows.where(
        (F.length("overflow_text") > TAG_WIDTH) | F.col("overflow_text").rlike("[ \t]")
    )


def sequence_number_check(lines_with_layout: DataFrame) -> DataFrame:
    """Numbered fixed-layout lines whose number does not exceed the previous numbered line's."""
    numbered = lines_with_layout.where(
        (F.col("layout") == "fixed") & F.substring("content", 1, 6).rlike("^[0-9]{6}$")
    ).select("source_id", "line_no", F.substring("content", 1, 6).cast("int").alias("seq_number"))
    order = Window.partitionBy("source_id").orderBy("line_no")
    prev = numbered.withColumn("prev_line", F.lag("line_no").over(order)).withColumn(
        "prev_number", F.lag("seq_number").over(order)
    )
    return prev.where(F.col("seq_number") <= F.col("prev_number")).select(
        "source_id", "line_no", "seq_number", "prev_line", "prev_number"
    )


def malformed_sources(corpus: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per source and structural issue, with the issue's count."""
    lines = annotate(lines)
    per_source = lines.groupBy("source_id").agg(F.count(F.lit(1)).alias("n_lines"))
    spans = division_spans(lines)
    rank = F.array_position(F.array(*[F.lit(d) for d in DIVISION_ORDER]), F.col("division"))
    divs = spans.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_div"),
        F.sort_array(F.collect_list(F.struct("start_line", rank.alias("rank")))).alias("by_start"),
        F.max(F.when(F.col("division") == "IDENTIFICATION", 1)).alias("has_id"),
    )
    ordered = F.transform("by_start", lambda s: s.getField("rank"))
    in_order = F.col("by_start").isNull() | (ordered == F.array_sort(ordered))
    progs = program_catalog(lines).select("source_id").distinct().withColumn("has_prog", F.lit(1))
    annotated = annotate(lines)
    unclosed = []
    for kind, issue in (("exec", "unclosed_exec"), ("eval", "unclosed_evaluate")):
        blk = f"{kind}_block"
        closed = (
            annotated.where(F.col(blk).isNotNull())
            .groupBy("source_id", blk)
            .agg(F.max(f"{kind}_closed").alias("closed"))
        )
        unclosed.append(
            closed.where(~F.col("closed"))
            .groupBy("source_id")
            .agg(F.count(F.lit(1)).alias("issue_count"))
            .select("source_id", F.lit(issue).alias("issue"), "issue_count")
        )
    base = (
        corpus.select("source_id")
        .join(per_source, "source_id", "left")
        .join(divs, "source_id", "left")
        .join(progs, "source_id", "left")
    )
    n_lines = F.coalesce("n_lines", F.lit(0))
    n_div = F.coalesce("n_div", F.lit(0))
    issues = F.array(
        F.when(n_lines == 0, F.struct(F.lit("empty").alias("issue"), F.lit(1).alias("issue_count"))),
        F.when(
            (n_lines > 0) & (n_div == 0), F.struct(F.lit("no_division").alias("issue"), F.lit(1).alias("issue_count"))
        ),
        F.when(
            (n_div > 0) & (n_div < 4),
            F.struct(F.lit("missing_division").alias("issue"), (4 - n_div).alias("issue_count")),
        ),
        F.when(
            (n_div > 0) & ~in_order, F.struct(F.lit("division_order").alias("issue"), F.lit(1).alias("issue_count"))
        ),
        F.when(
            (F.col("has_id") == 1) & F.col("has_prog").isNull(),
            F.struct(F.lit("no_program_id").alias("issue"), F.lit(1).alias("issue_count")),
        ),
    )
    structural = base.select("source_id", F.inline(F.filter(issues, lambda s: s.isNotNull())))
    out = structural.unionByName(unclosed[0]).unionByName(unclosed[1])
    return out.select("source_id", "issue", F.col("issue_count").cast("bigint").alias("issue_count"))
