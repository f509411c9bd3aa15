"""Transfers of control other than PERFORM: jumps inside a program, and calls of other programs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cobscope.functions import patterns as P
from cobscope.functions.columns import all_matches, has, rx, sub, trim_blanks
from cobscope.operators.catalogs import program_catalog
from cobscope.operators.control_flow import paragraph_catalog, procedure_lines_with_owner
from cobscope.operators.segments import before_here, with_divisions


def goto_targets(lines: DataFrame) -> DataFrame:
    """One row per target of every GO TO, with the name it depends on and the paragraph it stands in.

    A jump may run over several lines but never past a period, so only the lines
    of one sentence are joined, and only where the sentence has a GO.
    """
    lines = with_divisions(lines)
    proc = procedure_lines_with_owner(lines).where(F.col("stmt") != "").select("source_id", "line_no", "stmt", "from_name")
    ends = has("stmt", P.SENTENCE_END).cast("int")
    numbered = proc.withColumn("sentence", F.coalesce(F.sum(ends).over(before_here()), F.lit(0)))
    whole = Window.partitionBy("source_id", "sentence")
    jumping = numbered.withColumn("jumps", F.max(has("stmt", P.GO)).over(whole)).where("jumps")
    marked = F.regexp_replace("stmt", F.lit(P.GO), F.concat(F.lit("$1GO\u0001"), F.col("line_no").cast("string")))
    sentences = jumping.groupBy("source_id", "sentence").agg(
        F.sort_array(F.collect_list(F.struct("line_no", marked.alias("stmt")))).alias("parts"),
        F.min_by("from_name", "line_no").alias("from_name"),
    )
    text = F.array_join(F.transform("parts", lambda p: p["stmt"]), " ")
    found = sentences.select("source_id", "from_name", F.posexplode(all_matches(text, P.JUMP, 0)).alias("place", "found")).select(
        "source_id",
        "from_name",
        "place",
        rx("found", P.JUMP_PARTS, 1).cast("int").alias("line_no"),
        F.filter(F.split(rx("found", P.JUMP_PARTS, 2), "[ ,]+"), lambda t: t != "").alias("targets"),
        rx("found", P.JUMP_PARTS, 3).alias("depending_on"),
    )
    same_line = Window.partitionBy("source_id", "line_no").orderBy("place")
    rows = found.withColumn("jump", F.row_number().over(same_line)).select("*", F.posexplode("targets").alias("pos", "target"))
    known = paragraph_catalog(lines).select("source_id", F.col("name").alias("target"), F.lit(True).alias("known")).distinct()
    return rows.join(known, ["source_id", "target"], "left").select(
        "source_id",
        "line_no",
        "jump",
        (F.col("pos") + 1).alias("ordinal"),
        "target",
        "depending_on",
        "from_name",
        F.coalesce("known", F.lit(False)).alias("resolved"),
    )


def static_calls(lines: DataFrame) -> DataFrame:
    """``source_id, line_no, called``: one row per CALL of a literal on a PROCEDURE line.

    ``stmt`` masks each literal as two quotes, so its n-th pair of quotes stands
    for the n-th literal of ``code``.
    """
    rows = with_divisions(lines).where((F.col("division") == "PROCEDURE") & F.col("stmt").contains("CALL ''"))
    before = F.split("stmt", "''", -1)
    literals = all_matches("code", P.LITERAL, 0)

    def called(literal, i):
        text = F.get("before", i)
        is_call = F.when(i == 0, has(text, P.CALL_FIRST)).otherwise(has(text, P.CALL_LATER))
        return F.when(is_call, F.upper(trim_blanks(sub(literal, r"^.|.$", ""))))

    staged = rows.select("source_id", "line_no", before.alias("before"), literals.alias("literals"))
    names = F.filter(F.transform("literals", called), lambda name: name.isNotNull())
    return staged.select("source_id", "line_no", F.explode(names).alias("called"))


def call_graph(lines: DataFrame) -> DataFrame:
    """Which programs each source calls by name, how often, and the sources that declare them."""
    lines = with_divisions(lines)
    calls = static_calls(lines).groupBy("source_id", "called").agg(
        F.count(F.lit(1)).alias("calls"), F.min("line_no").alias("first_line")
    )
    declared = program_catalog(lines).groupBy(F.col("program_name").alias("called")).agg(
        F.array_sort(F.collect_set("source_id")).alias("target_ids")
    )
    return calls.join(declared, "called", "left").select(
        "source_id",
        "called",
        "calls",
        "first_line",
        F.coalesce("target_ids", F.array().cast("array<string>")).alias("target_ids"),
        F.col("target_ids").isNotNull().alias("resolved"),
    )
