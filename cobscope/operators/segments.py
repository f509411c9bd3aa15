"""Division and section labels, line spans, marker search and line ranges.

Labels are forward fills over each source's lines in ``line_no`` order: a line
belongs to the division (or DATA section) of the last header at or before it.
They are found chunk by chunk (see ``chunks.py``), never for a whole source at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cobscope.functions.columns import count_if
from cobscope.operators.chunks import chunk_labels, value_at, with_chunk


def by_line():
    """Each source's lines in order."""
    return Window.partitionBy("source_id").orderBy("line_no")


def up_to_here():
    """Running frame: the source's lines up to and including the current one."""
    return by_line().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_here():
    """Running frame: the source's lines strictly before the current one."""
    return by_line().rowsBetween(Window.unboundedPreceding, -1)


# Markers in one group of ``marker_lines``.
MARKER_GROUP = 10_000
# Lines per bucket in the range join of ``line_ranges``.
RANGE_BUCKET = 1024


def with_divisions(lines: DataFrame) -> DataFrame:
    """Add ``division`` (null before the first header) and ``section`` (DATA only).

    A table that already carries the labels is returned unchanged, so jobs
    that combine several extractors label their lines once.
    """
    if "division" in lines.columns and "section" in lines.columns:
        return lines
    labels = chunk_labels(lines).select("source_id", "chunk", "divisions", "sections")
    placed = with_chunk(lines).join(labels, ["source_id", "chunk"])
    return placed.select(*lines.columns, *division_labels())


def division_labels() -> list:
    """``division`` and ``section`` of a line that is joined to its chunk's labels."""
    division = value_at("divisions")
    section = F.when(division == "DATA", value_at("sections"))
    return [division.alias("division"), section.alias("section")]


def spans(labelled: DataFrame, label: str) -> DataFrame:
    return (
        labelled.where(F.col(label).isNotNull())
        .groupBy("source_id", label)
        .agg(F.min("line_no").alias("start_line"), F.max("line_no").alias("end_line"))
    )


def division_spans(lines: DataFrame) -> DataFrame:
    """``source_id, division, start_line, end_line`` for each division present."""
    return spans(with_divisions(lines), "division")


def data_section_spans(lines: DataFrame) -> DataFrame:
    """``source_id, section, start_line, end_line`` for each named DATA section."""
    return spans(with_divisions(lines), "section")


def division_line_counts(lines_with_layout: DataFrame) -> DataFrame:
    """Lines, code lines and comment lines per source and division (null included)."""
    from cobscope.sources.lines import comment_flag

    labelled = with_divisions(lines_with_layout)
    return labelled.groupBy("source_id", "division").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("code") != "").alias("code_lines"),
        count_if(comment_flag(F.col("content"), F.col("layout"))).alias("comment_lines"),
    )


def marker_lines(lines: DataFrame, markers: DataFrame, group: int = MARKER_GROUP) -> DataFrame:
    """Every line whose raw content contains a marker substring (case-sensitive).

    Markers are packed into groups of about ``group`` by a hash of their id.
    Every line meets each group once, as one row, and is tested against it there, so
    no broadcast row grows with the marker table and lines are never shuffled.
    """
    groups = max(1, -(-markers.count() // group))
    packed = markers.select(F.col("marker_id").cast("int").alias("marker_id"), "marker", F.pmod(F.xxhash64("marker_id"), F.lit(groups)).cast("int").alias("marker_group"))
    packed = packed.groupBy("marker_group").agg(F.collect_list(F.struct("marker_id", "marker")).alias("markers"))
    met = lines.withColumn("marker_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(F.broadcast(packed), "marker_group")
    found = F.filter("markers", lambda m: F.contains(F.col("content"), m["marker"]))
    return met.select("source_id", "line_no", "content", F.inline(found)).select("source_id", "line_no", "marker_id", "marker", "content")


def line_ranges(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Lines of each requested source inside the request's inclusive range.

    A range join: requests are clipped to their source's line count, cut into
    fixed buckets of line numbers and equi-joined with the lines on
    ``(source_id, bucket)``, so the work is proportional to the rows returned
    rather than to lines times requests of a source.
    """
    last_line = lines.groupBy("source_id").agg(F.max("line_no").alias("last_line"))
    req = ranges.join(last_line, "source_id").select(
        "request_id",
        "source_id",
        "range_id",
        F.greatest(F.coalesce("start_line", F.lit(0)), F.lit(0)).alias("lo"),
        F.least(F.coalesce("end_line", F.col("last_line")), F.col("last_line")).alias("hi"),
    ).where(F.col("lo") <= F.col("hi"))
    req = req.withColumn(
        "bucket",
        F.explode(
            F.sequence(
                F.floor(F.col("lo") / RANGE_BUCKET).cast("int"),
                F.floor(F.col("hi") / RANGE_BUCKET).cast("int"),
            )
        ),
    )
    bucketed = lines.select(
        "source_id",
        "line_no",
        "content",
        F.floor(F.col("line_no") / RANGE_BUCKET).cast("int").alias("bucket"),
    )
    joined = req.join(bucketed, ["source_id", "bucket"]).where(
        F.col("line_no").between(F.col("lo"), F.col("hi"))
    )
    return joined.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        "source_id",
        "range_id",
        "line_no",
        "content",
    )
