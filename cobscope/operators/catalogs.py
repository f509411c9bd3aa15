"""Program and file catalogs from the IDENTIFICATION and ENVIRONMENT divisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobscope.functions import patterns as P
from cobscope.functions.columns import first_by_line, has, rx
from cobscope.operators.segments import up_to_here, with_divisions


def program_catalog(lines: DataFrame) -> DataFrame:
    """``source_id, line_no, program_name`` for each PROGRAM-ID line in IDENTIFICATION."""
    labelled = with_divisions(lines).where(F.col("division") == "IDENTIFICATION")
    named = labelled.select("source_id", "line_no", rx("stmt", P.PROGRAM_ID).alias("program_name"))
    return named.where(F.col("program_name").isNotNull())


def file_catalog(lines: DataFrame) -> DataFrame:
    """One row per SELECT entry of ENVIRONMENT with its clauses.

    An entry runs from its SELECT line to the line before the next SELECT or
    the end of ENVIRONMENT; each clause is its first match on the entry's
    lines.  Only lines of ENVIRONMENT are numbered by entry.
    """
    env = with_divisions(lines).where(F.col("division") == "ENVIRONMENT")
    entries = env.withColumn("select_name", rx("stmt", P.SELECT)).withColumn("entry", F.count("select_name").over(up_to_here()))
    in_entry = entries.where(F.col("entry") > 0)
    key = F.when(~has("stmt", P.ALTERNATE_WORD), rx("stmt", P.RECORD_KEY))
    clauses = in_entry.select(
        "source_id",
        "entry",
        "line_no",
        "select_name",
        rx("stmt", P.ORGANIZATION).alias("organization"),
        rx("stmt", P.ACCESS_MODE).alias("access_mode"),
        rx("stmt", P.FILE_STATUS).alias("file_status"),
        key.alias("record_key"),
    )
    grouped = clauses.groupBy("source_id", "entry").agg(
        F.min("line_no").alias("line_no"),
        first_by_line("select_name").alias("file_name"),
        first_by_line("organization").alias("organization"),
        first_by_line("access_mode").alias("access_mode"),
        first_by_line("file_status").alias("file_status"),
        first_by_line("record_key").alias("record_key"),
    )
    return grouped.select(
        "source_id", "line_no", "file_name", "organization", "access_mode", "file_status", "record_key"
    )


def stored_name(source_id, origin):
    """Member name for library sources; file name up to its last dot for files."""
    member = F.regexp_extract(source_id, r"\(([^()]*)\)$", 1)
    last = F.element_at(F.split(source_id, "/"), -1)
    stem = F.when(last.contains("."), F.regexp_extract(last, r"^(.*)\.[^.]*$", 1)).otherwise(last)
    return F.upper(F.when(origin == "library", member).otherwise(stem))


def program_id_mismatch(lines: DataFrame, corpus: DataFrame) -> DataFrame:
    """PROGRAM-ID lines whose name differs from the member or file name."""
    cat = program_catalog(lines)
    names = corpus.select("source_id", stored_name(F.col("source_id"), F.col("origin")).alias("stored_name"))
    joined = cat.join(names, "source_id")
    return joined.where(F.upper("program_name") != F.col("stored_name")).select(
        "source_id", "line_no", "program_name", "stored_name"
    )


def duplicate_program_ids(lines: DataFrame) -> DataFrame:
    """Program names declared by two or more distinct sources."""
    pairs = program_catalog(lines).select("program_name", "source_id").distinct()
    grouped = pairs.groupBy("program_name").agg(
        F.count(F.lit(1)).alias("sources"),
        F.sort_array(F.collect_list("source_id")).alias("source_ids"),
    )
    return grouped.where(F.col("sources") >= 2).select(
        "program_name", F.col("sources").cast("bigint").alias("sources"), "source_ids"
    )
