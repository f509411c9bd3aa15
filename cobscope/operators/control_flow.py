"""PROCEDURE control flow: paragraphs, the PERFORM graph, reachability and cycles.

Lines become a small table of headers and PERFORM ranges first.  Of these, each
program's graph is one row of numbers, and tasks search many such rows, so the
number of jobs does not depend on how deeply paragraphs perform each other.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cobscope.functions import patterns as P
from cobscope.operators.blocks import annotate
from cobscope.functions.columns import has, rx
from cobscope.operators.chunks import carry_forward
from cobscope.operators.graphs import components, shortest_cycles, steps_from_entry
from cobscope.operators.segments import with_divisions
from cobscope.operators.statements import with_perform
from cobscope.session import cut_lineage


def _procedure_lines(lines: DataFrame) -> DataFrame:
    return with_divisions(lines).where(F.col("division") == "PROCEDURE")


def _header_columns(df: DataFrame) -> DataFrame:
    para = rx("stmt", P.PARAGRAPH_HEADER)
    sect = rx("stmt", P.SECTION_HEADER)
    para, sect = (F.when(~has(name, P.STATEMENT_WORDS), name) for name in (para, sect))
    return df.withColumn("hdr_name", F.coalesce(sect, para)).withColumn(
        "hdr_kind",
        F.when(sect.isNotNull(), F.lit("SECTION")).when(para.isNotNull(), F.lit("PARAGRAPH")),
    )


def paragraph_catalog(lines: DataFrame) -> DataFrame:
    """``source_id, line_no, name, kind, end_line, ordinal`` for each PROCEDURE header."""
    proc = _header_columns(_procedure_lines(lines))
    last_line = proc.groupBy("source_id").agg(F.max("line_no").alias("last_proc_line"))
    headers = proc.where(F.col("hdr_name").isNotNull()).select(
        "source_id", "line_no", F.col("hdr_name").alias("name"), F.col("hdr_kind").alias("kind")
    )
    order = Window.partitionBy("source_id").orderBy("line_no")
    with_next = headers.withColumn("next_line", F.lead("line_no").over(order)).withColumn(
        "ordinal", (F.row_number().over(order) - 1).cast("int")
    )
    out = with_next.join(last_line, "source_id")
    return out.select(
        "source_id",
        "line_no",
        "name",
        "kind",
        F.coalesce(F.col("next_line") - 1, F.col("last_proc_line")).cast("int").alias("end_line"),
        "ordinal",
    )


def procedure_lines_with_owner(lines: DataFrame) -> DataFrame:
    """PROCEDURE lines with ``from_line`` and ``from_name`` of the header that owns each; null before the first."""
    proc = _header_columns(_procedure_lines(lines))
    owned = carry_forward(proc, "if(hdr_name is not null, struct(line_no, hdr_name), null)", "_header")
    return (
        owned.withColumn("from_line", F.col("_header.line_no"))
        .withColumn("from_name", F.col("_header.hdr_name"))
        .drop("_header", "hdr_name", "hdr_kind")
    )


def _marks(lines: DataFrame) -> DataFrame:
    """PROCEDURE lines that are a header, perform something or end the run, with the header that owns each.

    Stored, since all that follows needs these few lines only.
    """
    proc = with_perform(_header_columns(_procedure_lines(lines).select("source_id", "line_no", "stmt")))
    marks = proc.withColumn("stops", has("stmt", P.RUN_STOP)).drop("stmt")
    marks = cut_lineage(marks.where(F.col("hdr_name").isNotNull() | F.col("perform_target").isNotNull() | F.col("stops")))
    owned = carry_forward(marks, "if(hdr_name is not null, struct(line_no, hdr_name), null)", "_header")
    return cut_lineage(owned.withColumn("from_line", F.col("_header.line_no")).withColumn("from_name", F.col("_header.hdr_name")).drop("_header"))


def _performs(marks: DataFrame) -> DataFrame:
    """PERFORM rows with the header that owns the line."""
    target, thru = F.col("perform_target").alias("target"), F.col("perform_thru").alias("thru")
    return marks.where(F.col("perform_target").isNotNull()).select("source_id", "line_no", "from_line", "from_name", target, thru)


def perform_graph_edges(lines: DataFrame) -> DataFrame:
    """Who performs whom: one row per source, from_name, target and thru, with counts."""
    marks = _marks(lines)
    performs = _performs(marks)
    names = marks.where(F.col("hdr_name").isNotNull()).select("source_id", F.col("hdr_name").alias("name")).distinct()
    grouped = performs.groupBy("source_id", "from_name", "target", "thru").agg(
        F.count(F.lit(1)).cast("bigint").alias("performs")
    )
    t = names.select("source_id", F.col("name").alias("target"), F.lit(True).alias("resolved"))
    h = names.select("source_id", F.col("name").alias("thru"), F.lit(True).alias("thru_known"))
    out = grouped.join(t, ["source_id", "target"], "left").join(h, ["source_id", "thru"], "left")
    return out.select(
        "source_id",
        "from_name",
        "target",
        "thru",
        "performs",
        F.coalesce("resolved", F.lit(False)).alias("resolved"),
        (F.col("thru").isNull() | F.coalesce("thru_known", F.lit(False))).alias("thru_resolved"),
    )


def _nodes(marks: DataFrame) -> DataFrame:
    """Headers with ordinal, kind, the end of their section and fall-through stop flag."""
    order = Window.partitionBy("source_id").orderBy("line_no")
    headers = marks.where(F.col("hdr_name").isNotNull()).select(
        "source_id", "line_no", F.col("hdr_name").alias("name"), F.col("hdr_kind").alias("kind"), (F.row_number().over(order) - 1).alias("ordinal")
    )
    stops = marks.where(F.col("stops") & F.col("from_line").isNotNull()).select("source_id", F.col("from_line").alias("line_no"), F.lit(True).alias("stops"))
    nodes = headers.join(stops.distinct(), ["source_id", "line_no"], "left").withColumn("stops", F.coalesce("stops", F.lit(False)))
    # End ordinal of a section: the header before the next SECTION header.
    by_ord = Window.partitionBy("source_id").orderBy(F.desc("ordinal")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_section = F.min(F.when(F.col("kind") == "SECTION", F.col("ordinal"))).over(by_ord)
    last_ord = F.max("ordinal").over(Window.partitionBy("source_id"))
    return nodes.withColumn(
        "section_end", F.coalesce(next_section - 1, last_ord)
    ).withColumn("last_ord", last_ord)


def _perform_ranges(marks: DataFrame, nodes: DataFrame) -> DataFrame:
    """``source_id, src, first, last``: the ordinals that each PERFORM joins, ``first`` to ``last`` being its range.

    The ranges start at the header that owns the line, also where its name is
    repeated; a target or thru name means the first header so named.  A section
    named as target or as the end of a range runs to its last paragraph.
    """
    performs = _performs(marks).where(F.col("from_line").isNotNull())
    end = F.when(F.col("kind") == "SECTION", F.col("section_end")).otherwise(F.col("ordinal"))
    first = nodes.groupBy("source_id", "name").agg(F.min(F.struct("ordinal", end.alias("end"))).alias("n"))
    src = nodes.select("source_id", F.col("line_no").alias("from_line"), F.col("ordinal").alias("src"))
    tgt = first.select("source_id", F.col("name").alias("target"), F.col("n").alias("t"))
    thr = first.select("source_id", F.col("name").alias("thru"), F.col("n").alias("h"))
    e = performs.join(src, ["source_id", "from_line"]).join(tgt, ["source_id", "target"]).join(thr, ["source_id", "thru"], "left")
    last = F.when(F.col("h.ordinal") > F.col("t.ordinal"), F.greatest("h.end", "t.end")).otherwise(F.col("t.end"))
    return e.select("source_id", "src", F.col("t.ordinal").alias("first"), last.alias("last")).distinct()


def _by_program(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """One row for each source: the given whole numbers of all its rows, one after another."""
    numbers = F.array(*[F.col(c).cast("int") for c in columns])
    return rows.groupBy("source_id").agg(F.flatten(F.collect_list(numbers)).alias(name))


def _pairs(*names: str) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in names]))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _steps(headers: pd.Series, chain_end: pd.Series, ranges: pd.Series) -> pd.Series:
    found = [steps_from_entry(n, k, [] if r is None else r.reshape(-1, 3).tolist()) for n, k, r in zip(headers, chain_end, ranges, strict=True)]
    return pd.Series(found, dtype=object)


@F.pandas_udf(_pairs("src", "dst"))
def _on_cycles(edges: pd.Series) -> pd.Series:
    def kept(pairs: list[list[int]]) -> list[dict[str, int]]:
        part = components(pairs)
        return [{"src": a, "dst": b} for a, b in pairs if part[a] == part[b]]

    return pd.Series([kept(e.reshape(-1, 2).tolist()) for e in edges], dtype=object)


@F.pandas_udf(_pairs("ordinal", "cycle_length"))
def _cycles(edges: pd.Series) -> pd.Series:
    found = [shortest_cycles(e.reshape(-1, 2).tolist()) for e in edges]
    return pd.Series([[{"ordinal": a, "cycle_length": n} for a, n in f.items()] for f in found], dtype=object)


def _shortest_from_entry(nodes: DataFrame, ranges: DataFrame) -> DataFrame:
    """``source_id, ordinal, dist`` for headers reachable from ordinal 0.

    Control falls through from the entry up to the first header that ends the run.
    """
    first_stop = F.min(F.when(F.col("stops"), F.col("ordinal")))
    programs = nodes.groupBy("source_id").agg(F.count(F.lit(1)).cast("int").alias("headers"), F.coalesce(first_stop, F.max("ordinal")).alias("chain_end"))
    graphs = programs.join(_by_program(ranges, ["src", "first", "last"], "ranges"), "source_id", "left")
    steps = graphs.select("source_id", F.posexplode(_steps("headers", "chain_end", "ranges")).alias("ordinal", "dist"))
    return steps.where(F.col("dist").isNotNull())


def paragraph_reachability(lines: DataFrame) -> DataFrame:
    """Whether each header can run from the entry paragraph, and in how few steps."""
    return _reachability(_marks(lines))


def _reachability(marks: DataFrame) -> DataFrame:
    nodes = cut_lineage(_nodes(marks))
    dist = _shortest_from_entry(nodes, _perform_ranges(marks, nodes))
    out = nodes.join(dist, ["source_id", "ordinal"], "left")
    return out.select(
        "source_id",
        "line_no",
        "name",
        F.col("dist").isNotNull().alias("reachable"),
        F.col("dist").cast("int").alias("distance"),
    )


def dead_paragraphs(lines: DataFrame) -> DataFrame:
    """Headers that can never run, whether some PERFORM still names them, and their size."""
    lines = annotate(lines)
    marks = _marks(lines)
    reach = _reachability(marks).where(~F.col("reachable"))
    cat = paragraph_catalog(lines).select("source_id", "line_no", "end_line")
    pt = _performs(marks)
    named = pt.select("source_id", F.col("target").alias("name")).unionByName(
        pt.where(F.col("thru").isNotNull()).select("source_id", F.col("thru").alias("name"))
    ).distinct().withColumn("performed", F.lit(True))
    out = reach.join(cat, ["source_id", "line_no"]).join(named, ["source_id", "name"], "left")
    return out.select(
        "source_id",
        "line_no",
        "name",
        F.coalesce("performed", F.lit(False)).alias("performed"),
        (F.col("end_line") - F.col("line_no") + 1).cast("int").alias("lines"),
    )


def edges_on_cycles(edges: DataFrame) -> DataFrame:
    """The edges ``source_id, src, dst`` that lie on a cycle: those inside a strongly connected component."""
    return _by_program(edges, ["src", "dst"], "edges").select("source_id", F.inline(_on_cycles("edges")))


def perform_cycles(lines: DataFrame) -> DataFrame:
    """Headers that perform themselves directly or through others, with the shortest cycle.

    Only PERFORM edges on cycles are searched (no fall-through), breadth first
    from every header.
    """
    marks = _marks(lines)
    nodes = cut_lineage(_nodes(marks))
    ranges = _perform_ranges(marks, nodes)
    edges = ranges.select("source_id", "src", F.explode(F.sequence("first", "last")).alias("dst")).distinct()
    cycles = _by_program(edges_on_cycles(edges), ["src", "dst"], "edges").select("source_id", F.inline(_cycles("edges")))
    return cycles.join(nodes.select("source_id", "ordinal", "line_no", "name"), ["source_id", "ordinal"]).select(
        "source_id", "line_no", "name", "cycle_length"
    )
