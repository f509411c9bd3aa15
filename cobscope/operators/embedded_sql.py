"""Embedded SQL: declarations, cursors, statement text, INTO targets and usage.

Every ``EXEC ... END-EXEC`` block counts, not only ``EXEC SQL``.  Blocks whose
first line is in DATA carry declarations; blocks in PROCEDURE carry the SQL the
program runs.  Block texts are assembled per block (a block never outlives its
sentence), never per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cobscope.functions import patterns as P
from cobscope.functions.columns import all_matches, rx, sub, trim_blanks
from cobscope.operators.blocks import annotate, holds_marker
from cobscope.operators.catalogs import stored_name


def block_lines(lines: DataFrame, division: str | None = None) -> DataFrame:
    """Lines inside EXEC blocks with ``block_no`` and ``block_division`` (first line's)."""
    annotated = annotate(lines).where(F.col("exec_block").isNotNull())
    per_block = Window.partitionBy("source_id", "exec_block")
    out = annotated.withColumn("block_division", F.min_by("division", "line_no").over(per_block)).withColumnRenamed(
        "exec_block", "block_no"
    )
    if division is not None:
        out = out.where(F.col("block_division") == division)
    return out


def block_texts(lines: DataFrame, division: str | None = None) -> DataFrame:
    """``source_id, block_no, text``: a block's non-empty stmt values joined by spaces."""
    bl = block_lines(lines, division).where(F.col("stmt") != "")
    grouped = bl.groupBy("source_id", "block_no").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "stmt"))).alias("parts")
    )
    return grouped.select(
        "source_id",
        "block_no",
        F.array_join(F.transform("parts", lambda p: p.getField("stmt")), " ").alias("text"),
    )


def sql_declarations(lines: DataFrame) -> DataFrame:
    """``source_id, block_no, line_no, kind, name`` for INCLUDE and DECLARE in DATA blocks."""
    bl = block_lines(lines, "DATA")
    kind = rx("stmt", P.SQL_DECLARATION, 1)
    name = rx("stmt", P.SQL_DECLARATION, 2)
    rows = bl.select("source_id", "block_no", "line_no", kind.alias("kind"), name.alias("name"))
    return rows.where(F.col("kind").isNotNull() & (F.col("name") != "SECTION"))


def sql_cursors(lines: DataFrame) -> DataFrame:
    """``source_id, block_no, line_no, cursor_name, content`` for cursor declarations."""
    bl = block_lines(lines, "DATA")
    rows = bl.select(
        "source_id", "block_no", "line_no", rx("stmt", P.CURSOR_DECLARATION).alias("cursor_name"), "content"
    )
    return rows.where(F.col("cursor_name").isNotNull())


def text_without_markers() -> Column:
    """The code of a line in an EXEC block without EXEC, its following word and END-EXEC."""
    return trim_blanks(F.when(holds_marker(), sub("code", P.EXEC_STRIP, "")).otherwise(F.col("code")))


def sql_statements(lines: DataFrame) -> DataFrame:
    """``source_id, block_no, line_no, sql_text`` for PROCEDURE blocks, markers removed."""
    rows = block_lines(lines, "PROCEDURE").select("source_id", "block_no", "line_no", text_without_markers().alias("sql_text"))
    return rows.where(F.col("sql_text") != "")


def sql_into_targets(lines: DataFrame) -> DataFrame:
    """``source_id, block_no, ordinal, target`` for each INTO target of PROCEDURE blocks."""
    texts = block_texts(lines, "PROCEDURE")
    lists = all_matches("text", P.INTO_TARGETS, 1)
    targets = F.flatten(
        F.transform(lists, lambda l: F.transform(F.split(l, ","), lambda t: F.trim(t)))
    )
    return texts.select(
        "source_id", "block_no", F.posexplode(targets).alias("ordinal", "target")
    ).select("source_id", "block_no", F.col("ordinal").cast("int").alias("ordinal"), "target")


def exec_summary(lines: DataFrame) -> DataFrame:
    """Declared names, procedure SQL text and INTO targets as keyed rows."""
    lines = annotate(lines)
    decl = sql_declarations(lines).select(
        "source_id", "block_no", "kind", "line_no", F.lit(None).cast("int").alias("own"), F.col("name").alias("item")
    )
    body = sql_statements(lines).select(
        "source_id", "block_no", F.lit("BODY").alias("kind"), "line_no", F.lit(None).cast("int").alias("own"),
        F.col("sql_text").alias("item"),
    )
    into = sql_into_targets(lines).select(
        "source_id", "block_no", F.lit("INTO").alias("kind"), F.lit(None).cast("int").alias("line_no"),
        F.col("ordinal").alias("own"), F.col("target").alias("item"),
    )
    rows = decl.unionByName(body).unionByName(into)
    order = Window.partitionBy("source_id", "block_no", "kind").orderBy("line_no")
    ordinal = F.coalesce(F.col("own"), (F.row_number().over(order) - 1).cast("int"))
    return rows.select("source_id", "block_no", "kind", ordinal.alias("ordinal"), "item")


def sql_table_references(lines: DataFrame) -> DataFrame:
    """Tables each program reads or changes through embedded SQL, by operation."""
    texts = block_texts(lines)
    keywords = all_matches("text", P.TABLE_REFERENCE, 1)
    names = all_matches("text", P.TABLE_REFERENCE, 2)
    refs = texts.select("source_id", "block_no", F.inline(F.arrays_zip(keywords.alias("kw"), names.alias("table_name"))))
    op = (
        F.when(F.col("kw") == "DELETE FROM", F.lit("DELETE"))
        .when(F.col("kw") == "INSERT INTO", F.lit("INSERT"))
        .when(F.col("kw") == "UPDATE", F.lit("UPDATE"))
        .otherwise(F.lit("SELECT"))
    )
    return refs.groupBy("source_id", "table_name", op.alias("operation")).agg(
        F.count_distinct("block_no").cast("bigint").alias("blocks"),
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
    )


CURSOR_VERB = r"(?:^| )(OPEN|FETCH|CLOSE) ([\w-]+)(?= |$)"


def cursor_usage(lines: DataFrame) -> DataFrame:
    """Per cursor: declared or not, and the PROCEDURE blocks opening, fetching, closing it."""
    lines = annotate(lines)
    texts = block_texts(lines, "PROCEDURE")
    uses = texts.select(
        "source_id",
        "block_no",
        F.inline(
            F.arrays_zip(
                all_matches("text", CURSOR_VERB, 1).alias("verb"),
                all_matches("text", CURSOR_VERB, 2).alias("cursor_name"),
            )
        ),
    )
    used = uses.groupBy("source_id", "cursor_name").agg(
        F.count_distinct(F.when(F.col("verb") == "OPEN", F.col("block_no"))).alias("opens"),
        F.count_distinct(F.when(F.col("verb") == "FETCH", F.col("block_no"))).alias("fetches"),
        F.count_distinct(F.when(F.col("verb") == "CLOSE", F.col("block_no"))).alias("closes"),
    )
    declared = sql_cursors(lines).select("source_id", "cursor_name").distinct().withColumn("declared", F.lit(True))
    out = declared.join(used, ["source_id", "cursor_name"], "full_outer")
    return out.select(
        "source_id",
        "cursor_name",
        F.coalesce("declared", F.lit(False)).alias("declared"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("opens", "fetches", "closes")],
    )


def host_variable_usage(lines: DataFrame) -> DataFrame:
    """For each host variable, INTO targets that fill it and references in procedure SQL."""
    lines = annotate(lines)
    from cobscope.operators.fields import host_variables

    hv = host_variables(lines).select("source_id", "line_no", "name")
    first_var = F.regexp_extract("target", r"^(:[\w.:-]+)", 1)
    into = (
        sql_into_targets(lines)
        .select("source_id", F.substr(first_var, F.lit(2)).alias("name"))
        .where(F.col("name") != "")
        .groupBy("source_id", "name")
        .agg(F.count(F.lit(1)).alias("into_uses"))
    )
    texts = block_texts(lines, "PROCEDURE")
    refs = (
        texts.select("source_id", F.explode(all_matches("text", r":([\w-]+)", 1)).alias("name"))
        .groupBy("source_id", "name")
        .agg(F.count(F.lit(1)).alias("refs"))
    )
    out = hv.join(into, ["source_id", "name"], "left").join(refs, ["source_id", "name"], "left")
    return out.select(
        "source_id",
        "line_no",
        "name",
        F.coalesce("into_uses", F.lit(0)).cast("bigint").alias("into_uses"),
        F.coalesce("refs", F.lit(0)).cast("bigint").alias("refs"),
    )


def copybook_usage(lines: DataFrame, corpus: DataFrame) -> DataFrame:
    """Members included through embedded SQL, ranked by use, and whether the corpus holds them."""
    lines = annotate(lines)
    inc = sql_declarations(lines).where(F.col("kind") == "INCLUDE").select(
        "source_id", F.upper("name").alias("name")
    )
    usage = inc.groupBy("name").agg(
        F.count_distinct("source_id").cast("bigint").alias("programs"),
        F.count(F.lit(1)).cast("bigint").alias("includes"),
    )
    held = corpus.select(stored_name(F.col("source_id"), F.col("origin")).alias("name")).distinct().withColumn(
        "found", F.lit(True)
    )
    out = usage.join(held, "name", "left")
    return out.select("name", "programs", "includes", F.coalesce("found", F.lit(False)).alias("found"))

