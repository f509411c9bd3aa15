"""EXEC and EVALUATE blocks, and embedded-SQL declare sections.

A block starts on a line that opens one outside any other and ends where its
depth returns to 0; blocks inside it belong to it.  A period ends every open
block, so an unclosed one cannot swallow the rest of the source; it ends with its
sentence and does not count as closed.  Blocks are numbered per source from 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobscope.functions import patterns as P
from cobscope.functions.columns import has
from cobscope.operators.chunks import KINDS, block_labels, chunk_events, chunk_labels, value_at, with_chunk
from cobscope.operators.segments import division_labels
from cobscope.session import work_dir


def annotate(lines: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Add divisions, DATA sections, declare-section state and both kinds of blocks.

    ``<kind>_block`` is the number of the block that a line belongs to, and
    ``<kind>_closed`` whether the line closes it.  ``labels`` are the chunks'
    labels if they are known already.  Idempotent: an already annotated table
    is returned unchanged.
    """
    if "declare_state" in lines.columns:
        return lines
    lines = lines.drop("division", "section")
    placed = with_chunk(lines).join(chunk_labels(lines) if labels is None else labels, ["source_id", "chunk"])
    blocks = [c for kind in KINDS for c in block_labels(kind)]
    return placed.select(*lines.columns, *division_labels(), value_at("declares").alias("declare_state"), *blocks)


def store_labelled(lines: DataFrame, often: bool = False) -> DataFrame:
    """Write numbered lines and their chunks' labels once, and return the annotated lines as they read back.

    Jobs that combine several extractors then decode, number and label the
    corpus once, and each extractor reads only the columns it needs.  Lines meet
    their labels in a join whenever they are read; with ``often`` that happens once,
    and the annotated lines are written too, for jobs that read them many times.
    """
    spark = lines.sparkSession
    out = work_dir(spark, "labelled-lines")
    lines.write.parquet(f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    chunk_events(stored).write.parquet(f"{out}/events")
    chunk_labels(stored, spark.read.parquet(f"{out}/events")).write.parquet(f"{out}/labels")
    annotated = annotate(stored, spark.read.parquet(f"{out}/labels"))
    if not often:
        return annotated
    annotated.write.parquet(f"{out}/annotated")
    return spark.read.parquet(f"{out}/annotated")


def holds_marker() -> Column:
    """True for a line with EXEC or END-EXEC."""
    return has("stmt", P.EXEC_OPEN) | has("stmt", P.EXEC_CLOSE)


def exec_blocks(lines: DataFrame) -> DataFrame:
    """``source_id, block_no, division, start_line, end_line, closed`` per EXEC block."""
    inside = annotate(lines).where(F.col("exec_block").isNotNull())
    return inside.groupBy("source_id", F.col("exec_block").alias("block_no")).agg(
        F.min_by("division", "line_no").alias("division"),
        F.min("line_no").alias("start_line"),
        F.max("line_no").alias("end_line"),
        F.max("exec_closed").alias("closed"),
    )


def evaluate_blocks(lines: DataFrame) -> DataFrame:
    """Each outermost EVALUATE block with its text, both ends included, LF-joined."""
    inside = annotate(lines).where(F.col("eval_block").isNotNull())
    grouped = inside.groupBy("source_id", F.col("eval_block").alias("block_no")).agg(
        F.min("line_no").alias("start_line"),
        F.max("line_no").alias("end_line"),
        F.max("eval_closed").alias("closed"),
        F.sort_array(F.collect_list(F.struct("line_no", "content"))).alias("body"),
    )
    return grouped.select(
        "source_id",
        "block_no",
        "start_line",
        "end_line",
        "closed",
        F.array_join(F.transform("body", lambda r: r.getField("content")), "\n").alias("block_text"),
    )


def declare_section_lines(lines: DataFrame) -> DataFrame:
    """Lines between BEGIN and END DECLARE SECTION markers, outside EXEC blocks."""
    annotated = annotate(lines)
    return annotated.where(
        (F.col("declare_state") == "BEGIN") & F.col("exec_block").isNull()
    ).select("source_id", "line_no", "content")


def unclosed_blocks(lines: DataFrame) -> DataFrame:
    """EXEC and EVALUATE blocks not closed before their sentence ends."""
    annotated = annotate(lines)
    parts = []
    for kind, label in (("exec", "EXEC"), ("eval", "EVALUATE")):
        blk = f"{kind}_block"
        parts.append(
            annotated.where(F.col(blk).isNotNull())
            .groupBy("source_id", blk)
            .agg(
                F.min("line_no").alias("start_line"),
                F.max("line_no").alias("end_line"),
                F.max(f"{kind}_closed").alias("closed"),
                F.min_by("content", "line_no").alias("first_content"),
            )
            .where(~F.col("closed"))
            .select(
                "source_id",
                F.lit(label).alias("kind"),
                F.col(blk).alias("block_no"),
                "start_line",
                "end_line",
                "first_content",
            )
        )
    return parts[0].unionByName(parts[1])
