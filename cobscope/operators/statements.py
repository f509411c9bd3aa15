"""PROCEDURE statements: arithmetic and I/O operands, PERFORM targets and the
file-usage reports built on them.

Each verb is tested on its own, so a line gives one row per verb it holds.
The verbs are generated as an array of structs and exploded with ``inline``,
one projection for all verbs instead of one pass per verb.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cobscope.functions import patterns as P
from cobscope.functions.columns import count_if, drop_words, rx, sub
from cobscope.operators.blocks import annotate
from cobscope.operators.segments import with_divisions

# Words of an OPEN statement that set the open mode of the files after them.
OPEN_MODES = ["INPUT", "OUTPUT", "I-O", "EXTEND"]
# Words of a CLOSE statement that are options, not file names.
CLOSE_OPTIONS = ["WITH", "LOCK", "NO", "REWIND", "REEL", "UNIT"]


def _procedure(lines: DataFrame, annotated: bool = False) -> DataFrame:
    labelled = annotate(lines) if annotated else with_divisions(lines)
    return labelled.where(F.col("division") == "PROCEDURE")


def with_verb_parts(df: DataFrame) -> DataFrame:
    """Add each verb's rest-of-line as a column (``_rest_<VERB>``), computed once.

    The statement tails are dropped first (one regex per family), then each
    verb's pattern runs once; the operand expressions below only read these
    columns, so no regex is evaluated twice for a line.
    """
    if "_rest_ADD" in df.columns:
        return df
    df = df.withColumn("_arith_body", sub("stmt", P.ARITHMETIC_TAIL, "")).withColumn(
        "_io_body", sub("stmt", P.IO_TAIL, "")
    )
    for verb in P.ARITHMETIC_VERBS:
        df = df.withColumn(f"_rest_{verb}", rx("_arith_body", P.verb_pattern(verb)))
    for verb in P.IO_VERBS:
        df = df.withColumn(f"_rest_io_{verb}", rx("_io_body", P.verb_pattern(verb)))
    return df.drop("_arith_body", "_io_body")


def _arithmetic_struct(verb: str, connectives: list[str]):
    rest = F.col(f"_rest_{verb}")
    has_giving = F.instr(rest, " GIVING ") > 0
    giving = F.when(has_giving, F.regexp_extract(rest, r"(?d)^.*? GIVING (.*)$", 1))
    before = F.when(has_giving, F.substring_index(rest, " GIVING ", 1)).otherwise(rest)
    return F.when(
        rest.isNotNull(),
        F.struct(
            F.lit(verb).alias("verb"),
            drop_words(before, connectives).alias("operands"),
            giving.alias("giving"),
        ),
    )


def arithmetic_hits():
    """Array of ``(verb, operands, giving)`` for every arithmetic verb on the line.

    Reads the columns added by :func:`with_verb_parts`.
    """
    return F.filter(
        F.array(*[_arithmetic_struct(v, c) for v, c in P.ARITHMETIC_VERBS.items()]),
        lambda s: s.isNotNull(),
    )


def arithmetic_statements(lines: DataFrame) -> DataFrame:
    """``source_id, line_no, verb, operands, giving`` for ADD/SUBTRACT/MULTIPLY/DIVIDE/COMPUTE."""
    proc = with_verb_parts(_procedure(lines))
    return proc.select("source_id", "line_no", F.inline(arithmetic_hits()))


def _io_struct(verb: str):
    rest = F.col(f"_rest_io_{verb}")
    if verb == "READ":
        operands = rx(rest, P.READ_OPERANDS, 1)
        into = rx(rest, P.READ_OPERANDS, 2)
    else:
        operands = rest
        into = F.lit(None).cast("string")
    return F.when(
        rest.isNotNull(),
        F.struct(F.lit(verb).alias("verb"), operands.alias("operands"), into.alias("into_target")),
    )


def io_hits():
    """Array of ``(verb, operands, into_target)`` for every I/O verb on the line.

    Reads the columns added by :func:`with_verb_parts`.
    """
    return F.filter(F.array(*[_io_struct(v) for v in P.IO_VERBS]), lambda s: s.isNotNull())


def io_statements(lines: DataFrame) -> DataFrame:
    """``source_id, line_no, verb, operands, into_target, in_exec`` for the I/O verbs."""
    proc = with_verb_parts(_procedure(lines, annotated=True))
    return proc.select(
        "source_id",
        "line_no",
        F.inline(io_hits()),
        F.col("exec_block").isNotNull().alias("in_exec"),
    ).select("source_id", "line_no", "verb", "operands", "into_target", "in_exec")


def with_perform(df: DataFrame) -> DataFrame:
    """Add ``perform_target`` and ``perform_thru``: the PERFORM of a named paragraph
    on the line, if any (inline loops and 'n TIMES' excluded)."""
    if "perform_target" in df.columns:
        return df
    has_perform = F.col("stmt").contains("PERFORM")
    for name, group in (("_target", 1), ("_times", 2), ("_thru", 3)):
        df = df.withColumn(name, F.when(has_perform, rx("stmt", P.PERFORM, group)))
    ok = F.col("_times").isNull() & ~F.col("_target").isin(*P.PERFORM_LOOP_WORDS)
    return (
        df.withColumn("perform_target", F.when(ok, F.col("_target")))
        .withColumn("perform_thru", F.when(ok, F.col("_thru")))
        .drop("_target", "_times", "_thru")
    )


def perform_targets(lines: DataFrame) -> DataFrame:
    """``source_id, line_no, target, thru`` for each PERFORM of a named paragraph."""
    rows = with_perform(lines).select(
        "source_id", "line_no", F.col("perform_target").alias("target"), F.col("perform_thru").alias("thru")
    )
    return rows.where(F.col("target").isNotNull())


SUMMARY_VERBS = list(P.ARITHMETIC_VERBS) + P.IO_VERBS


def procedure_summary(lines: DataFrame) -> DataFrame:
    """One row per PROCEDURE line with any arithmetic or I/O verb, one operand column per verb."""
    lines = annotate(lines)
    arith = arithmetic_statements(lines).select("source_id", "line_no", "verb", "operands")
    io = io_statements(lines).select("source_id", "line_no", "verb", "operands")
    both = arith.unionByName(io)
    aggs = [
        F.max(F.when(F.col("verb") == v, F.col("operands"))).alias(f"{v.lower()}_operands")
        for v in SUMMARY_VERBS
    ]
    return both.groupBy("source_id", "line_no").agg(*aggs)


def corpus_verb_frequency(lines: DataFrame) -> DataFrame:
    """Rows, sources and in-EXEC rows per extracted verb across the corpus."""
    lines = annotate(lines)
    arith = arithmetic_statements(lines).select("source_id", "verb", F.lit(False).alias("in_exec"))
    io = io_statements(lines).select("source_id", "verb", "in_exec")
    perf = perform_targets(lines).select("source_id", F.lit("PERFORM").alias("verb"), F.lit(False).alias("in_exec"))
    allv = arith.unionByName(io).unionByName(perf)
    return allv.groupBy("verb").agg(
        F.count(F.lit(1)).cast("bigint").alias("statements"),
        F.count_distinct("source_id").cast("bigint").alias("sources"),
        count_if(F.col("in_exec")).cast("bigint").alias("in_exec"),
    )


def top_performed_paragraphs(lines: DataFrame, top: int = 3) -> DataFrame:
    """Per source, the ``top`` most performed targets (ties by name)."""
    counts = perform_targets(lines).groupBy("source_id", "target").agg(F.count(F.lit(1)).alias("performs"))
    rank = F.row_number().over(
        Window.partitionBy("source_id").orderBy(F.desc("performs"), F.asc("target"))
    )
    ranked = counts.withColumn("rank_no", rank.cast("int"))
    return ranked.where(F.col("rank_no") <= top).select(
        "source_id", "rank_no", "target", F.col("performs").cast("bigint").alias("performs")
    )


def _file_io(lines: DataFrame) -> DataFrame:
    return io_statements(lines).where(~F.col("in_exec"))


def open_mode_rows(lines: DataFrame) -> DataFrame:
    """One row per file named by a non-SQL OPEN, with the mode set before it."""
    opens = _file_io(lines).where(F.col("verb") == "OPEN")
    words = opens.select(
        "source_id",
        "line_no",
        F.posexplode(F.split("operands", " ")).alias("pos", "word"),
    ).where(F.col("word") != "")
    mode_word = F.when(F.col("word").isin(*OPEN_MODES), F.col("word"))
    w = Window.partitionBy("source_id", "line_no").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    moded = words.withColumn("mode", F.last(mode_word, ignorenulls=True).over(w))
    return moded.where(~F.col("word").isin(*OPEN_MODES)).select(
        "source_id", "line_no", F.col("word").alias("file_name"), "mode"
    )


def file_open_modes(lines: DataFrame) -> DataFrame:
    """For each SELECT entry, how often the program opens the file in each mode."""
    lines = annotate(lines)
    from cobscope.operators.catalogs import file_catalog

    cat = file_catalog(lines).select("source_id", "line_no", "file_name")
    counts = open_mode_rows(lines).groupBy("source_id", "file_name").agg(
        count_if(F.col("mode") == "INPUT").alias("input_opens"),
        count_if(F.col("mode") == "OUTPUT").alias("output_opens"),
        count_if(F.col("mode") == "I-O").alias("io_opens"),
        count_if(F.col("mode") == "EXTEND").alias("extend_opens"),
        count_if(F.col("mode").isNull()).alias("modeless_opens"),
    )
    out = cat.join(counts, ["source_id", "file_name"], "left")
    cols = ["input_opens", "output_opens", "io_opens", "extend_opens", "modeless_opens"]
    return out.select(
        "source_id",
        "line_no",
        "file_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols],
    )


def unused_files(lines: DataFrame) -> DataFrame:
    """SELECT entries whose file the program never opens."""
    lines = annotate(lines)
    modes = file_open_modes(lines)
    total = sum(F.col(c) for c in ["input_opens", "output_opens", "io_opens", "extend_opens", "modeless_opens"])
    return modes.where(total == 0).select("source_id", "line_no", "file_name")


def undeclared_file_io(lines: DataFrame) -> DataFrame:
    """File I/O statements naming a file that no SELECT of the source declares."""
    lines = annotate(lines)
    from cobscope.operators.catalogs import file_catalog

    io = _file_io(lines).where(F.col("verb").isin("OPEN", "CLOSE", "READ", "DELETE"))
    words = F.filter(F.split("operands", " "), lambda w: w != "")
    named = (
        F.when(F.col("verb") == "OPEN", F.filter(words, lambda w: ~w.isin(*OPEN_MODES)))
        .when(F.col("verb") == "CLOSE", F.filter(words, lambda w: ~w.isin(*CLOSE_OPTIONS)))
        .otherwise(F.slice(words, 1, 1))
    )
    files = io.select("source_id", "line_no", "verb", F.explode(F.array_distinct(named)).alias("file_name"))
    declared = file_catalog(lines).select("source_id", "file_name").distinct()
    return files.join(declared, ["source_id", "file_name"], "left_anti").select(
        "source_id", "line_no", "verb", "file_name"
    )


def fd_records(lines: DataFrame) -> DataFrame:
    """``source_id, file_name, record`` for the level-01 records under each FD."""
    from cobscope.operators.fields import item_level, item_name

    labelled = with_divisions(lines).where(F.col("section") == "FILE")
    fd = rx("stmt", r"^FD ([\w-]+)")
    w = Window.partitionBy("source_id").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A new FD line (or any FD-like header) starts a new group; lines before
    # the first FD belong to none.
    tagged = labelled.withColumn("fd_name", F.last(fd, ignorenulls=True).over(w)).withColumn(
        "fd_seen", F.count(fd).over(w)
    )
    recs = tagged.where((F.col("fd_seen") > 0) & (item_level() == 1)).select(
        "source_id", F.col("fd_name").alias("file_name"), item_name().alias("record")
    )
    return recs


def file_io_crossref(lines: DataFrame) -> DataFrame:
    """For each SELECT entry, the non-SQL I/O statements naming the file or its records."""
    lines = annotate(lines)
    from cobscope.operators.catalogs import file_catalog

    cat = file_catalog(lines).select("source_id", "line_no", "file_name")
    io = _file_io(lines).select("source_id", F.col("line_no").alias("stmt_line"), "verb", "operands")
    words = io.select(
        "source_id", "stmt_line", "verb", F.explode(F.array_distinct(F.split("operands", " "))).alias("word")
    ).where(F.col("word") != "")
    by_file = words.where(F.col("verb").isin("OPEN", "CLOSE", "READ", "DELETE")).groupBy(
        "source_id", F.col("word").alias("file_name")
    ).agg(
        count_if(F.col("verb") == "OPEN").alias("opens"),
        count_if(F.col("verb") == "CLOSE").alias("closes"),
        count_if(F.col("verb") == "READ").alias("reads"),
        count_if(F.col("verb") == "DELETE").alias("deletes"),
    )
    recs = fd_records(lines).select("source_id", "file_name", F.col("record").alias("word")).distinct()
    rec_words = (
        words.where(F.col("verb").isin("WRITE", "REWRITE"))
        .join(recs, ["source_id", "word"])
        .select("source_id", "stmt_line", "verb", "file_name")
        .distinct()
    )
    by_record = rec_words.groupBy("source_id", "file_name").agg(
        count_if(F.col("verb") == "WRITE").alias("writes"),
        count_if(F.col("verb") == "REWRITE").alias("rewrites"),
    )
    out = cat.join(by_file, ["source_id", "file_name"], "left").join(by_record, ["source_id", "file_name"], "left")
    cols = ["opens", "closes", "reads", "writes", "rewrites", "deletes"]
    return out.select(
        "source_id",
        "line_no",
        "file_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols],
    )

