"""Library members unloaded as 80-column card records.

A member's source is its cards in ``record_no`` order.  Loads can be re-sent
(exact repeats), corrected (same record number, later ``loaded_at``) or arrive
late; the kept card of a record number is the one with the greatest
``loaded_at``, ties going to the greatest card with null lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cobscope.functions import patterns as P
from cobscope.sources.lines import layout_of, split_lines

# Record numbers in a chunk of ``member_lines``.
CHUNK = 4096


def kept_records(records: DataFrame) -> DataFrame:
    """One row per (library, member, record_no): the winning card.

    ``max`` of ``struct(loaded_at, card)`` orders by load time, then card, with
    null cards lowest.  The key is fine-grained, so a member holding a large
    share of all records still spreads over many tasks.  Records are shuffled
    before they are compared, since each comparison sorts what its task holds: the
    shuffle's partitions stay small, a file to read may be large.
    """
    key = ["library", "member", "record_no"]
    return (
        records.repartition(*key)
        .groupBy(*key)
        .agg(F.max(F.struct("loaded_at", "card")).alias("k"))
        .select(
            "library",
            "member",
            "record_no",
            F.col("k.loaded_at").alias("loaded_at"),
            F.col("k.card").alias("card"),
        )
    )


def member_source_id(library, member):
    return F.concat(library, F.lit("("), member, F.lit(")"))


def records_to_sources(records: DataFrame) -> DataFrame:
    """Assemble one source text per member from its kept cards.

    The text joins the cards in ascending ``record_no`` with LF (no final LF);
    a null card gives an empty line and gaps in numbering add no lines.
    """
    kept = kept_records(records)
    members = kept.groupBy("library", "member").agg(
        F.sort_array(
            F.collect_list(F.struct("record_no", F.coalesce("card", F.lit("")).alias("card")))
        ).alias("cards_in_order"),
        F.count(F.lit(1)).alias("cards"),
        F.min("record_no").alias("first_record"),
        F.max("record_no").alias("last_record"),
        F.max("loaded_at").alias("loaded_at"),
    )
    return members.select(
        member_source_id(F.col("library"), F.col("member")).alias("source_id"),
        "library",
        "member",
        F.array_join(F.transform("cards_in_order", lambda c: c.getField("card")), "\n").alias("text"),
        F.col("cards").cast("bigint").alias("cards"),
        F.col("first_record").cast("bigint").alias("first_record"),
        F.col("last_record").cast("bigint").alias("last_record"),
        "loaded_at",
    )


def member_lines(records: DataFrame) -> DataFrame:
    """``source_id, layout, line_no, content`` of every member, as if its text were assembled and split.

    Cards are kept, split and counted in chunks of record numbers.  A window over
    one row for each chunk says at which line it starts, so no row or window
    holds a whole member.  A card is one line, or more where it holds line breaks
    itself; a member's empty last card adds none.
    """
    member = ["library", "member"]
    # Rows without a key belong to no member.  Dropping them here lets both uses of the cards share one shuffle.
    known = " and ".join(f"{c} is not null" for c in (*member, "chunk"))
    placed = records.withColumn("chunk", F.expr(f"record_no div {CHUNK}")).where(known).repartition(*member, "chunk")
    kept = placed.groupBy(*member, "chunk", "record_no").agg(F.max(F.struct("loaded_at", "card")).alias("k"))
    # A card's own line end and the one between cards are one if they make up CR LF.
    card = F.coalesce("k.card", F.lit(""))
    cards = kept.select(*member, "chunk", "record_no", card.alias("card"))
    broken = F.split(F.regexp_replace("card", "\\r\\z", ""), P.LINE_BREAK, -1)
    cards = cards.withColumn("parts", F.when(F.col("card").contains("\r") | F.col("card").contains("\n"), broken).otherwise(F.array("card")))
    chunks = cards.groupBy(*member, "chunk").agg(
        F.sum(F.size("parts")).alias("n_lines"), F.max("record_no").alias("last_record"), F.max(layout_of(F.col("parts"))).alias("layout")
    )
    in_order = Window.partitionBy(*member).orderBy("chunk")
    starts = chunks.select(
        *member,
        "chunk",
        F.coalesce(F.sum("n_lines").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("chunk_line"),
        F.when(F.lead("chunk").over(in_order).isNull(), F.col("last_record")).alias("last_record"),
        # 'free' is the greater of the two layouts, and one free line makes a member free.
        F.max("layout").over(Window.partitionBy(*member)).alias("layout"),
    )
    earlier = Window.partitionBy(*member, "chunk").orderBy("record_no").rowsBetween(Window.unboundedPreceding, -1)
    counted = cards.withColumn("card_line", F.coalesce(F.sum(F.size("parts")).over(earlier), F.lit(0)))
    joined = counted.join(starts, [*member, "chunk"])
    parts = F.when(F.col("record_no") == F.col("last_record"), split_lines(F.col("card"))).otherwise(F.col("parts"))
    lines = joined.select(member_source_id(F.col("library"), F.col("member")).alias("source_id"), "layout", (F.col("chunk_line") + F.col("card_line")).alias("first"), F.posexplode(parts).alias("at", "content"))
    return lines.select("source_id", "layout", (F.col("first") + F.col("at")).cast("int").alias("line_no"), "content")


def record_gaps(records: DataFrame) -> DataFrame:
    """Per member: missing record numbers, corrected records, repeats and null cards."""
    per_record = records.groupBy("library", "member", "record_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("card", "loaded_at")).alias("distinct_rows"),
        (F.count_distinct("card") + F.max(F.col("card").isNull().cast("int"))).alias("card_values"),
        F.max(F.struct("loaded_at", "card")).alias("k"),
    )
    loads = records.groupBy("library", "member").agg(F.count_distinct("loaded_at").alias("loads"))
    members = per_record.groupBy("library", "member").agg(
        F.min("record_no").alias("first_record"),
        F.max("record_no").alias("last_record"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.when(F.col("card_values") >= 2, 1)).alias("corrected"),
        F.count(F.when(F.col("k.card").isNull(), 1)).alias("null_cards"),
    )
    out = members.join(loads, ["library", "member"])
    return out.select(
        "library",
        "member",
        F.col("first_record").cast("bigint").alias("first_record"),
        F.col("last_record").cast("bigint").alias("last_record"),
        F.col("distinct_records").cast("bigint").alias("distinct_records"),
        (F.col("last_record") - F.col("first_record") + 1 - F.col("distinct_records"))
        .cast("bigint")
        .alias("missing"),
        F.col("corrected").cast("bigint").alias("corrected"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("null_cards").cast("bigint").alias("null_cards"),
        (F.col("loads") - 1).cast("bigint").alias("late_loads"),
    )


# Reference SQL (DuckDB) for the tests: the kept card per record number is the
# latest load, then the greatest card, nulls lowest.
KEPT_RECORDS_SQL = """
SELECT library, member, record_no, card, loaded_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY library, member, record_no ORDER BY loaded_at DESC, card DESC NULLS LAST) AS rn
  FROM source_records) WHERE rn = 1
"""

RECORDS_TO_SOURCES_SQL = f"""
WITH kept AS ({KEPT_RECORDS_SQL})
SELECT library || '(' || member || ')' AS source_id, library, member,
       string_agg(coalesce(card, ''), chr(10) ORDER BY record_no) AS text,
       count(*)::BIGINT AS cards, min(record_no)::BIGINT AS first_record,
       max(record_no)::BIGINT AS last_record, max(loaded_at) AS loaded_at
FROM kept GROUP BY library, member
"""

RECORD_GAPS_SQL = f"""
WITH kept AS ({KEPT_RECORDS_SQL}),
per_record AS (
  SELECT library, member, record_no, count(*) AS n,
         count(DISTINCT card) + max(CASE WHEN card IS NULL THEN 1 ELSE 0 END) AS card_values
  FROM source_records GROUP BY library, member, record_no),
distinct_rows AS (
  SELECT library, member, count(*) AS d FROM (SELECT DISTINCT * FROM source_records) GROUP BY library, member),
loads AS (SELECT library, member, count(DISTINCT loaded_at) AS l FROM source_records GROUP BY library, member),
nulls AS (SELECT library, member, count(*) FILTER (WHERE card IS NULL) AS z FROM kept GROUP BY library, member),
members AS (
  SELECT library, member, min(record_no) AS lo, max(record_no) AS hi, count(*) AS k, sum(n) AS n,
         count(*) FILTER (WHERE card_values >= 2) AS corrected
  FROM per_record GROUP BY library, member)
SELECT m.library, m.member, m.lo::BIGINT AS first_record, m.hi::BIGINT AS last_record,
       m.k::BIGINT AS distinct_records, (m.hi - m.lo + 1 - m.k)::BIGINT AS missing,
       m.corrected::BIGINT AS corrected, (m.n - d.d)::BIGINT AS repeated_rows,
       z.z::BIGINT AS null_cards, (l.l - 1)::BIGINT AS late_loads
FROM members m JOIN distinct_rows d USING (library, member) JOIN loads l USING (library, member)
JOIN nulls z USING (library, member)
"""
