"""Line labels by a two-level scan: one summary for each chunk of lines, then the lines by themselves.

A label such as the division depends on all lines before.  Each chunk of a
source is summarized on its own: its headers, and what its lines do to the
nesting of blocks.  A window over those summaries, one row for each chunk, then
says in which state every chunk begins, and a line finds its labels among the
few changes inside its chunk.  No row or window holds the lines of a whole
source, so the largest program spreads over many tasks.

Store a large table of lines before labelling it (see ``blocks.store_labelled``),
since the summaries and the lines read it separately.

The nesting of blocks sums up well, because a period ends every open block.  If
a chunk has a period, it always ends at the same depth.  If not, it turns depth
``d`` into ``max(depth from 0, d + opens - closes)``, and such steps add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobscope.functions import patterns as P
from cobscope.functions.columns import has, is_true, rx

#: Lines in a chunk.  Each line searches all changes of its chunk, so short chunks are faster to read.
CHUNK = 128
#: Opening and closing words of the kinds of blocks.
KINDS = {
    "exec": ("EXEC", P.EXEC_OPEN, P.EXEC_CLOSE),
    "eval": ("EVALUATE", P.EVALUATE_OPEN, P.EVALUATE_CLOSE),
}
ENDS_TYPE = "array<struct<line_no:int,closed:boolean>>"


def with_chunk(lines: DataFrame) -> DataFrame:
    """Add ``chunk``, the number of the chunk that a line belongs to."""
    return lines.withColumn("chunk", F.expr(f"cast(line_no div {CHUNK} as int)"))


def division_header(stmt: Column | str = "stmt") -> Column:
    """The division word of a header line (ID reported as IDENTIFICATION), else null."""
    return F.regexp_replace(rx(stmt, P.DIVISION), "^ID$", "IDENTIFICATION")


def _changes(value: str) -> Column:
    """Aggregate: the lines of a chunk where ``value`` is not null, in order."""
    return F.expr(f"sort_array(collect_list(if({value} is not null, struct(line_no, {value} as value), null)))")


def _at(changes: str, line: str) -> str:
    """SQL for the value of the last change at or before a line; null if there is none."""
    return f"try_element_at(filter({changes}, x -> x.line_no <= {line}), -1).value"


def value_at(changes: str, line: str = "line_no") -> Column:
    """The value of the last change at or before a line; null if there is none."""
    return F.expr(_at(changes, line))


def chunk_events(lines: DataFrame) -> DataFrame:
    """One row for each chunk: its last line, its headers and markers, and the lines that open, close or end blocks."""
    stmt = F.col("stmt")
    steps = []
    for kind, (word, opener, closer) in KINDS.items():
        found = stmt.contains(word)
        steps += [is_true(found & has("stmt", p)).cast("int").alias(f"{kind}_{step}") for p, step in ((opener, "opens"), (closer, "closes"))]
    staged = with_chunk(lines).select(
        "source_id",
        "chunk",
        "line_no",
        F.when(stmt.contains(" DIVISION"), division_header()).alias("division"),
        F.when(stmt.contains(" SECTION"), rx("stmt", P.SECTION)).alias("section"),
        F.when(stmt.contains(" DECLARE SECTION"), rx("stmt", P.DECLARE_MARKER)).alias("marker"),
        is_true(stmt.endswith(".")).alias("ends"),
        *steps,
    )
    names = ", ".join(f"{kind}_{step}" for kind in KINDS for step in ("opens", "closes"))
    return staged.groupBy("source_id", "chunk").agg(
        F.max("line_no").alias("last_line"),
        *[_changes(c).alias(f"{c}s") for c in ("division", "section", "marker")],
        F.expr(f"sort_array(collect_list(if(ends or greatest({names}) > 0, struct(line_no, ends, {names}), null)))").alias("events"),
    )


def _after(kind: str, depth: str) -> str:
    """SQL for the depth of blocks after event ``e``, not regarding a period."""
    return f"greatest(0, {depth} + e.{kind}_opens - e.{kind}_closes)"


def _states(events: DataFrame) -> DataFrame:
    """In which division, section, declare state and depth of blocks every chunk begins, and whether it is the last."""
    before = "over (partition by source_id order by chunk rows between unbounded preceding and 1 preceding)"
    so_far = "over (partition by source_id order by chunk rows between unbounded preceding and current row)"
    in_order = "over (partition by source_id order by chunk)"
    # Sections count in DATA only: those before the chunk's first division header depend on where the chunk begins.
    rows = events.selectExpr(
        "source_id",
        "chunk",
        "last_line",
        "try_element_at(divisions, -1).value as division",
        "try_element_at(markers, -1).value as marker",
        "try_element_at(filter(sections, s -> s.line_no < coalesce(try_element_at(divisions, 1).line_no, s.line_no + 1)), -1).value as early",
        f"try_element_at(filter(sections, s -> {_at('divisions', 's.line_no')} = 'DATA'), -1).value as known",
        "cast(exists(events, e -> e.ends) as int) as ends",
        *[f"aggregate(events, 0, (depth, e) -> if(e.ends, 0, {_after(kind, 'depth')})) as {kind}_after" for kind in KINDS],
        *[f"aggregate(events, 0, (depth, e) -> depth + e.{kind}_opens - e.{kind}_closes) as {kind}_change" for kind in KINDS],
    )
    rows = rows.selectExpr(
        "*",
        f"last(division, true) {before} as division_in",
        f"last(marker, true) {before} as declare_in",
        f"lead(last_line) {in_order} is null as is_last",
        f"sum(ends) {so_far} as sentences",
        *[f"sum({kind}_change) {so_far} as {kind}_sum" for kind in KINDS],
    )
    # The greatest pair so far belongs to the chunks since the last one with a period, as these have the greatest count.
    rows = rows.selectExpr(
        "*",
        f"last(coalesce(known, if(division_in = 'DATA', early, null)), true) {before} as section_in",
        *[f"{kind}_sum + (max(struct(sentences, {kind}_after - {kind}_sum as rise)) {so_far}).rise as {kind}_out" for kind in KINDS],
    )
    depths = [f"cast(lag({kind}_out, 1, 0L) {in_order} as int) as {kind}_in" for kind in KINDS]
    return rows.selectExpr("source_id", "chunk", "division_in", "section_in", "declare_in", "is_last", *depths)


def _blocks(kind: str) -> str:
    """SQL for where blocks start and end in a chunk: ``depth, starts, ends``, folded from its events."""
    starts = f"if(e.{kind}_opens = 1 and b.depth = 0, concat(b.starts, array(e.line_no)), b.starts)"
    end = f"array(struct(e.line_no as line_no, {_after(kind, 'b.depth')} = 0 as closed))"
    over = f"(e.{kind}_opens = 1 or b.depth > 0) and (e.ends or {_after(kind, 'b.depth')} = 0)"
    depth = f"if(e.ends, 0, {_after(kind, 'b.depth')})"
    empty = f"struct({kind}_in as depth, cast(array() as array<int>) as starts, cast(array() as {ENDS_TYPE}) as ends)"
    return f"aggregate(events, {empty}, (b, e) -> struct({depth} as depth, {starts} as starts, if({over}, concat(b.ends, {end}), b.ends) as ends))"


def chunk_labels(lines: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """One row for each chunk with all that its lines need to find their labels.

    ``divisions``, ``sections`` and ``declares`` list the changes, the state at
    the chunk's start first.  For each kind of block, ``starts`` and ``ends`` list
    the lines where blocks start and end, ``before`` counts the blocks that
    started earlier, and ``inside`` is 1 if the chunk begins within a block.
    ``events`` are those of ``chunk_events`` if they are stored already; they are read twice.
    """
    events = chunk_events(lines) if events is None else events
    begin = "concat(array(struct(-1 as line_no, {} as value)), {})"
    chunks = events.join(_states(events), ["source_id", "chunk"]).withColumn("divisions", F.expr(begin.format("division_in", "divisions")))
    in_data = f"filter(sections, s -> {_at('divisions', 's.line_no')} = 'DATA')"
    labels = chunks.selectExpr(
        "source_id",
        "chunk",
        "last_line",
        "is_last",
        "divisions",
        begin.format("section_in", in_data) + " as sections",
        begin.format("declare_in", "markers") + " as declares",
        *[f"{kind}_in" for kind in KINDS],
        *[f"{_blocks(kind)} as {kind}" for kind in KINDS],
    )
    before = "over (partition by source_id order by chunk rows between unbounded preceding and 1 preceding)"
    # A block still open on the source's last line ends there.
    last_end = f"if(is_last and {{0}}.depth > 0, array(struct(last_line as line_no, false as closed)), cast(array() as {ENDS_TYPE}))"
    block = f"struct({{0}}.starts, concat({{0}}.ends, {last_end}) as ends, cast(coalesce(sum(size({{0}}.starts)) {before}, 0) as int) as before, cast({{0}}_in > 0 as int) as inside) as {{0}}"
    return labels.selectExpr("source_id", "chunk", "divisions", "sections", "declares", *[block.format(kind) for kind in KINDS])


def block_labels(kind: str) -> list[Column]:
    """``<kind>_block``, the number of a line's block per source from 1 (null outside), and ``<kind>_closed``, whether the line closes it."""
    started, ended = f"size(filter({kind}.starts, s -> s <= line_no))", f"size(filter({kind}.ends, e -> e.line_no < line_no))"
    number = f"if({kind}.inside + {started} > {ended}, {kind}.before + {started}, null) as {kind}_block"
    return [F.expr(number), F.expr(f"exists({kind}.ends, e -> e.line_no = line_no and e.closed) as {kind}_closed")]


def carry_forward(lines: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the last ``value`` that is not null at or before each line, found chunk by chunk."""
    placed = with_chunk(lines)
    changes = placed.groupBy("source_id", "chunk").agg(_changes(value).alias("_changes"))
    before = "over (partition by source_id order by chunk rows between unbounded preceding and 1 preceding)"
    changes = changes.selectExpr("*", f"last(try_element_at(_changes, -1).value, true) {before} as _carried")
    found = F.coalesce(value_at("_changes"), "_carried")
    return placed.join(changes, ["source_id", "chunk"]).withColumn(name, found).select(*lines.columns, name)
