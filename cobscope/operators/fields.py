"""Data items of the DATA division: fields, arrays, hierarchy and references.

An item line's stmt starts with a 1-2 digit level and a word.  A *field* is an
item with a picture or a usage.  All attributes are read from the item's own
line by built-in regex functions in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cobscope.functions import patterns as P
from cobscope.functions.columns import has, rx
from cobscope.operators.blocks import annotate
from cobscope.operators.segments import with_divisions

FIELD_COLUMNS = [
    "source_id",
    "line_no",
    "section",
    "level",
    "name",
    "picture",
    "category",
    "usage",
    "value",
]

# Picture category by its first symbol.
CATEGORY_BY_SYMBOL = {"9": "Numeric", "A": "Alphabet", "S": "Sign", "X": "Alphanumeric", "Z": "Zeros"}
# Storage form by COMP suffix; COMP, COMP-4 and COMP-5 are binary.
USAGE_FORMS = {"1": "FLOATING FORM", "2": "HEXA DECIMAL FORM", "3": "PACKED DECIMAL FORM"}
BINARY_FORM = "BINARY FORM"


def item_level(stmt: Column | str = "stmt") -> Column:
    return rx(stmt, P.ITEM, 1).cast("int")


def item_name(stmt: Column | str = "stmt") -> Column:
    word = rx(stmt, P.ITEM, 2)
    return F.when(has(word, P.UNNAMED_WORD), F.lit("FILLER")).otherwise(word)


def category_of(picture: Column) -> Column:
    first = F.substring(picture, 1, 1)
    expr = None
    for symbol, label in CATEGORY_BY_SYMBOL.items():
        expr = (F.when if expr is None else expr.when)(first == symbol, F.lit(label))
    return expr


def item_attributes(df: DataFrame) -> DataFrame:
    """Add the item attributes of each line: ``level, name, picture, category, usage, value``.

    Nulls where a line is no item.  Each regex runs once per line, behind a
    substring test for its keyword, and its result is a staged column that
    the label expressions read.
    """
    if "picture" in df.columns:
        return df
    stmt = F.col("stmt")
    df = (
        df.withColumn("_item_level", rx(stmt, P.ITEM, 1))
        .withColumn("_item_word", F.when(F.col("_item_level").isNotNull(), rx(stmt, P.ITEM, 2)))
        .withColumn("_pic", F.when(stmt.contains("PIC"), rx(stmt, P.PICTURE)))
        .withColumn("_usage_word", F.when(stmt.contains("COMP"), rx(stmt, P.USAGE)))
        .withColumn("_has_value", stmt.contains("VALUE") & has(stmt, P.VALUE_WORD))
    )
    word = F.col("_item_word")
    suffix = F.regexp_extract(F.col("_usage_word"), r"-([1-5])$", 1)
    df = df.withColumn("_usage_suffix", F.when(F.col("_usage_word").isNotNull(), suffix))
    usage = F.when(F.col("_usage_word").isNull(), F.lit(None).cast("string"))
    for digit, label in USAGE_FORMS.items():
        usage = usage.when(F.col("_usage_suffix") == digit, F.lit(label))
    usage = usage.otherwise(F.lit(BINARY_FORM))
    df = (
        df.withColumn("level", F.col("_item_level").cast("int"))
        .withColumn("name", F.when(has(word, P.UNNAMED_WORD), F.lit("FILLER")).otherwise(word))
        .withColumn("picture", F.nullif(F.regexp_replace("_pic", r"\.$", ""), F.lit("")))
        .withColumn("usage", usage)
        .withColumn("value", F.when(F.col("_has_value"), rx("code", P.VALUE_CLAUSE)))
    )
    df = df.withColumn("category", category_of(F.col("picture")))
    return df.drop("_item_level", "_item_word", "_pic", "_usage_word", "_has_value", "_usage_suffix")


def _fields(df: DataFrame) -> DataFrame:
    attrs = item_attributes(df)
    is_field = F.col("level").isNotNull() & (
        F.col("picture").isNotNull() | F.col("usage").isNotNull()
    )
    return attrs.where(is_field).select(*FIELD_COLUMNS)


def file_fields(lines: DataFrame) -> DataFrame:
    """Fields of each source's FILE SECTION."""
    return _fields(with_divisions(lines).where(F.col("section") == "FILE"))


def working_storage_fields(lines: DataFrame) -> DataFrame:
    """Fields of every named DATA section other than FILE, host variables included."""
    labelled = with_divisions(lines)
    return _fields(labelled.where(F.col("section").isNotNull() & (F.col("section") != "FILE")))


def host_variables(lines: DataFrame) -> DataFrame:
    """Fields declared between BEGIN and END DECLARE SECTION, outside EXEC blocks."""
    annotated = annotate(lines)
    inside = annotated.where((F.col("declare_state") == "BEGIN") & F.col("exec_block").isNull())
    return _fields(inside)


def data_dictionary(lines: DataFrame) -> DataFrame:
    """File (FD), working-storage (WS) and host-variable (DB2) fields as one table.

    One pass over the annotated lines: each field line is exploded into the
    scopes it belongs to, so a host variable appears under WS and DB2.
    """
    annotated = annotate(lines)
    fields = item_attributes(annotated).where(
        F.col("level").isNotNull() & (F.col("picture").isNotNull() | F.col("usage").isNotNull())
    )
    in_declare = (F.col("declare_state") == "BEGIN") & F.col("exec_block").isNull()
    scopes = F.filter(
        F.array(
            F.when(F.col("section") == "FILE", F.lit("FD")),
            F.when(F.col("section").isNotNull() & (F.col("section") != "FILE"), F.lit("WS")),
            F.when(in_declare, F.lit("DB2")),
        ),
        lambda s: s.isNotNull(),
    )
    return fields.select(F.explode(scopes).alias("scope"), *FIELD_COLUMNS).select(
        "source_id", "scope", *FIELD_COLUMNS[1:]
    )


def occurs_tables(lines: DataFrame) -> DataFrame:
    """OCCURS count and INDEXED BY name of each DATA line that declares an array."""
    data = with_divisions(lines).where(F.col("division") == "DATA")
    occurs = rx("stmt", P.OCCURS).try_cast("int")
    out = data.where(has("stmt", P.OCCURS)).select(
        "source_id",
        "line_no",
        F.when(item_level().isNotNull(), item_name()).alias("name"),
        occurs.alias("occurs"),
        rx("stmt", P.INDEXED_BY).alias("indexed_by"),
    )
    return out


def declared_names(lines: DataFrame) -> DataFrame:
    """Names of file and working-storage fields other than FILLER, with section."""
    return (
        file_fields(lines)
        .unionByName(working_storage_fields(lines))
        .where(F.col("name") != "FILLER")
        .select("source_id", "name", "line_no", "section")
    )


def field_references(lines: DataFrame) -> DataFrame:
    """For each declared data name, the PROCEDURE lines that mention it.

    A mention is the name with no letter, digit, underscore or hyphen on
    either side.  Words are extracted from each PROCEDURE line once and joined
    to the declared names on ``(source_id, name)``; no line is tested against
    every name of its program.
    """
    lines = annotate(lines)
    names = declared_names(lines).groupBy("source_id", "name").agg(
        F.count(F.lit(1)).alias("declarations"), F.min("line_no").alias("first_line")
    )
    proc = with_divisions(lines).where(F.col("division") == "PROCEDURE")
    words = proc.select(
        "source_id",
        "line_no",
        F.explode(F.array_distinct(F.regexp_extract_all(F.col("stmt"), F.lit(r"([\w-]+)"), F.lit(1)))).alias(
            "name"
        ),
    )
    refs = words.groupBy("source_id", "name").agg(F.count(F.lit(1)).alias("lines_referencing"))
    out = names.join(refs, ["source_id", "name"], "left")
    return out.select(
        "source_id",
        "name",
        F.col("declarations").cast("bigint").alias("declarations"),
        F.col("first_line").cast("int").alias("first_line"),
        F.coalesce("lines_referencing", F.lit(0)).cast("bigint").alias("lines_referencing"),
    )


def unused_fields(lines: DataFrame) -> DataFrame:
    """Working-storage names that no PROCEDURE line mentions."""
    lines = annotate(lines)
    refs = field_references(lines).where(F.col("lines_referencing") == 0)
    ws = working_storage_fields(lines).where(F.col("name") != "FILLER")
    first_ws = ws.groupBy("source_id", "name").agg(F.min_by("section", "line_no").alias("section"))
    return refs.join(first_ws, ["source_id", "name"]).select("source_id", "name", "section", "first_line")


def picture_profile(lines: DataFrame) -> DataFrame:
    """Fields per (category, usage) across the estate, with sources and pictures."""
    lines = annotate(lines)
    dd = data_dictionary(lines).where(F.col("scope").isin("FD", "WS"))
    return dd.groupBy("category", "usage").agg(
        F.count(F.lit(1)).cast("bigint").alias("fields"),
        F.count_distinct("source_id").cast("bigint").alias("sources"),
        F.count_distinct("picture").cast("bigint").alias("pictures"),
    )


def item_tree(lines: DataFrame) -> DataFrame:
    """``source_id, section, line_no, level, name, chain`` of every DATA item, ``chain`` being its groups from the record down.

    A node's parent is the nearest earlier node of the same section with a
    smaller level, not looking past the nearest earlier root (01 or 77).  For
    each level 1-49 a running maximum records the line of its latest node, all
    in one window pass; the ancestors of a node are then the levels below its
    own whose latest line increases with the level (a prefix-maximum scan over
    at most 49 entries).  No group of lines is ever collected.
    """
    data = with_divisions(lines).where(F.col("division") == "DATA")
    nodes = data.select(
        "source_id", "section", "line_no", item_level().alias("level"), item_name().alias("name")
    ).where(F.col("level").between(1, 49) | (F.col("level") == 77))
    w = (
        Window.partitionBy("source_id", "section")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_root = F.col("level").isin(1, 77)
    root_line = F.max(F.when(is_root, F.col("line_no"))).over(w)
    latest = [
        F.max(F.when(F.col("level") == lvl, F.struct("line_no", "name"))).over(w).alias(f"l{lvl}")
        for lvl in range(1, 50)
    ]
    scanned = nodes.select("*", root_line.alias("root_line"), *latest)
    candidates = F.array(
        *[
            F.when(
                (F.lit(lvl) < F.col("level"))
                & ~F.col("level").isin(1, 77)
                & (F.col("root_line").isNull() | (F.col(f"l{lvl}.line_no") >= F.col("root_line"))),
                F.struct(F.col(f"l{lvl}.line_no").alias("line"), F.col(f"l{lvl}.name").alias("name")),
            )
            for lvl in range(1, 50)
        ]
    )
    start = F.struct(F.lit(-1).alias("top"), F.array().cast("array<struct<line:int,name:string>>").alias("chain"))
    chain = F.aggregate(
        F.filter(candidates, lambda c: c.isNotNull()),
        start,
        lambda acc, c: F.when(
            c.getField("line") > acc.getField("top"),
            F.struct(c.getField("line").alias("top"), F.concat(acc.getField("chain"), F.array(c)).alias("chain")),
        ).otherwise(acc),
    ).getField("chain")
    return scanned.select("source_id", "section", "line_no", "level", "name", chain.alias("chain"))


def field_hierarchy(lines: DataFrame) -> DataFrame:
    """Parent, depth and qualified path of every DATA item by level number."""
    return item_tree(lines).select(
        "source_id",
        "line_no",
        "level",
        "name",
        F.try_element_at(F.col("chain"), F.lit(-1)).getField("line").alias("parent_line"),
        F.size("chain").cast("int").alias("depth"),
        F.array_join(
            F.concat(F.transform("chain", lambda c: c.getField("name")), F.array(F.col("name"))), "."
        ).alias("path"),
    )
