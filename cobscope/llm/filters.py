"""What each of five text filters removes, in every order in which they could run."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobscope.llm.blocks import spread_hot

#: Too short, repetitive, shouting, odd characters, copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")


def failure_bits(text: Column, words: Column) -> Column:
    """The filters that a text fails by itself, as bits: A is 1, B is 2, C is 4 and D is 8."""
    count = F.size(words).cast("long")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    fails = [
        count < 100,
        100 * F.size(F.array_distinct(words)).cast("long") < 80 * count,
        100 * capitals > 10 * F.char_length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    ]
    bits = [F.when(f, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(fails)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def later_copies(rows: DataFrame) -> DataFrame:
    """The rows whose ``text`` some row with a smaller ``id`` has too.

    A left-semi join on the text's hash, the text itself and a smaller id.  Its
    right side holds one row for each text that occurs more than once, folded in
    every task before the shuffle, and texts with very many copies are spread.
    """
    texts = rows.groupBy("print", "text").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    left, right = spread_hot(rows, texts, "id")
    left, right = left.alias("l"), right.alias("r")
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("print", "part", "text")]
    return left.join(right, [*same, F.col("r.least") < F.col("l.id")], "left_semi")


def filter_audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Count, for every order of the filters and every step, what the step's filter removes.

    Returns one row per value of ``part_col`` (null: empty string), order and step:
    ``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley``, zeros included.  ``labels`` has the id, ``quality`` and ``toxic``.

    Every text is tested once.  What counts is only how many documents fail
    which combination of filters, and those few combinations are then played
    through all orders.

    A null text counts as empty.  Every row counts, also where rows repeat an id;
    a row with a null id has no earlier copy and no label.  Of labels that
    repeat an id the greatest values count.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part_of"), F.xxhash64(text).alias("print"), text.alias("text"))
    words = F.filter(F.split("text", r"[ \x09-\x0D]+"), lambda w: w != "")
    tested = rows.withColumn("words", words).select("id", "part_of", "print", failure_bits(F.col("text"), F.col("words")).alias("bits"), F.lit(1).alias("docs"))
    copies = later_copies(rows).select("id", "part_of", "print", F.lit(COPY).alias("bits"), F.lit(0).alias("docs"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    single = tested.unionAll(copies).join(marks, "id", "left").groupBy("id", "part_of", "print")
    single = single.agg(F.bit_or("bits").alias("bits"), F.sum("docs").alias("docs"), F.max("good").alias("good"), F.max("toxic").alias("toxic"))

    def total(condition: Column, count: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(F.lit(0))).cast("long")

    kinds = single.groupBy("part_of", "bits").agg(total(F.lit(True)).alias("docs"), total(F.col("good")).alias("good"), total(F.col("toxic")).alias("toxic"))
    letters = [F.when(F.col("bits").bitwiseAND(1 << i) != 0, F.lit(f)).otherwise(F.lit("")) for i, f in enumerate(FILTERS)]
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    played = kinds.withColumn("fails", F.concat(*letters)).withColumn("filter_order", F.explode(orders))
    # The step that removes these documents; 0 where none does.  The hyphen keeps the set from being empty.
    played = played.withColumn("falls", F.regexp_instr("filter_order", F.concat(F.lit("["), F.col("fails"), F.lit("-]"))))
    played = played.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))).withColumn("own", F.substr("filter_order", F.col("step"), F.lit(1)))
    falls, step, here = F.col("falls"), F.col("step"), F.col("falls") == F.col("step")
    counts = played.groupBy("part_of", "filter_order", "step", "own").agg(
        total((falls == 0) | (falls > step)).alias("kept"),
        total(here).alias("removed"),
        total(F.contains("fails", "own") & (falls < step)).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part_of", "own"))
    return counts.withColumn("shapley", shapley).withColumnRenamed("part_of", "part").drop("own")


# Reference SQL (DuckDB) over documents and labels.
FILTER_AUDIT_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
counted AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first_id FROM texts),
failing AS (
  SELECT doc_id, part,
         (CASE WHEN len(words) < 100 THEN 'A' ELSE '' END) ||
         (CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' ELSE '' END) ||
         (CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]+', '', 'g')) > 10 * length(text) THEN 'C' ELSE '' END) ||
         (CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END) ||
         (CASE WHEN first_id < doc_id THEN 'E' ELSE '' END) AS fails
  FROM counted),
kinds AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (WHERE quality = 1) AS good, count(*) FILTER (WHERE toxic = 1) AS toxic
  FROM failing LEFT JOIN labels USING (doc_id) GROUP BY part, fails),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS o FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT o, s::INT AS step, o[s:s] AS own, o[1:s - 1] AS before FROM orders, range(1, 6) r(s)),
played AS (
  SELECT *, contains(fails, own) AS hit, len(list_intersect(string_split(fails, ''), string_split(before, ''))) > 0 AS gone
  FROM (SELECT * FROM kinds, steps) WHERE true),
totals AS (
  SELECT part, o AS filter_order, step, own,
         sum(n) FILTER (WHERE NOT hit AND (before = '' OR fails = '' OR NOT gone)) AS kept,
         sum(n) FILTER (WHERE hit AND (before = '' OR NOT gone)) AS removed,
         sum(n) FILTER (WHERE hit AND before <> '' AND gone) AS redundant,
         sum(n) FILTER (WHERE fails = own) AS unique_fails,
         sum(good) FILTER (WHERE hit AND (before = '' OR NOT gone)) AS good_lost,
         sum(toxic) FILTER (WHERE hit AND (before = '' OR NOT gone)) AS toxic_lost
  FROM played GROUP BY ALL)
SELECT part, filter_order, step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       sum(coalesce(removed, 0)) OVER (PARTITION BY part, own)::BIGINT AS shapley
FROM totals
"""
