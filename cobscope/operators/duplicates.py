"""Exact and near duplicate programs across libraries and repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sources need this many distinct statements to take part in near-duplicate search.
MIN_STATEMENTS = 20
# Reported pairs have at least this Jaccard similarity (checked exactly).
SIMILARITY_THRESHOLD = 0.8
# MinHash signature: BANDS bands of ROWS_PER_BAND hash values.  With 20 x 5,
# pairs at J = 0.8 become candidates with probability 0.9996 and pairs at
# J = 0.9 with probability above 0.99999.
BANDS = 20
ROWS_PER_BAND = 5


def exact_duplicate_sources(lines: DataFrame) -> DataFrame:
    """Groups of sources whose normalized statement text is identical.

    The normalized text is the source's non-empty stmt values in line order
    joined by LF; comments, blank lines, sequence numbers, spacing and case
    are already gone from stmt.
    """
    stmts = lines.where(F.col("stmt") != "")
    per_source = stmts.groupBy("source_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "stmt"))).alias("parts"),
        F.count(F.lit(1)).alias("lines"),
    )
    fingerprinted = per_source.select(
        "source_id",
        "lines",
        F.sha2(F.array_join(F.transform("parts", lambda p: p.getField("stmt")), "\n"), 256).alias("fingerprint"),
    )
    groups = fingerprinted.groupBy("fingerprint").agg(
        F.count(F.lit(1)).cast("bigint").alias("sources"),
        F.sort_array(F.collect_list("source_id")).alias("source_ids"),
        F.max("lines").cast("bigint").alias("lines"),
    )
    return groups.where(F.col("sources") >= 2).select("fingerprint", "sources", "source_ids", "lines")


def statement_sets(lines: DataFrame) -> DataFrame:
    """``source_id, h``: hashed distinct non-empty statements of sources with enough of them."""
    hashed = lines.where(F.col("stmt") != "").select(
        "source_id", F.xxhash64("stmt").alias("h")
    ).distinct()
    sizes = hashed.groupBy("source_id").agg(F.count(F.lit(1)).alias("set_size"))
    big = sizes.where(F.col("set_size") >= MIN_STATEMENTS)
    return hashed.join(big, "source_id")


def near_duplicate_programs(lines: DataFrame) -> DataFrame:
    """Pairs of programs whose statement sets have Jaccard similarity of at least 0.8.

    MinHash signatures are computed with a distributive ``min`` per source
    (map-side combined), bucketed by LSH bands, and only pairs that share a
    band bucket are verified with an exact set intersection, computed by a
    join on (pair, statement hash).  Reported similarities are exact.
    """
    sets = statement_sets(lines)
    n_hash = BANDS * ROWS_PER_BAND
    seeds = F.array(*[F.lit(i) for i in range(n_hash)])
    signed = sets.select(
        "source_id",
        F.transform(seeds, lambda s: F.xxhash64(F.col("h"), s)).alias("hv"),
    )
    sig = signed.groupBy("source_id").agg(
        F.array(*[F.min(F.col("hv")[i]) for i in range(n_hash)]).alias("sig")
    )
    bands = sig.select(
        "source_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(BANDS - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * ROWS_PER_BAND + 1, ROWS_PER_BAND)),
            )
        ).alias("band", "bucket"),
    )
    a = bands.select(F.col("source_id").alias("source_a"), "band", "bucket")
    b = bands.select(F.col("source_id").alias("source_b"), "band", "bucket")
    candidates = (
        a.join(b, ["band", "bucket"]).where(F.col("source_a") < F.col("source_b")).select("source_a", "source_b").distinct()
    )
    sa = sets.select(F.col("source_id").alias("source_a"), "h", F.col("set_size").alias("size_a"))
    sb = sets.select(F.col("source_id").alias("source_b"), "h")
    shared = (
        candidates.join(sa, "source_a")
        .join(sb, ["source_b", "h"])
        .groupBy("source_a", "source_b", "size_a")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    size_b = sets.select(F.col("source_id").alias("source_b"), F.col("set_size").alias("size_b")).distinct()
    scored = shared.join(size_b, "source_b").select(
        "source_a",
        "source_b",
        (F.col("inter") / (F.col("size_a") + F.col("size_b") - F.col("inter"))).alias("similarity"),
    )
    return scored.where(F.col("similarity") >= SIMILARITY_THRESHOLD).select("source_a", "source_b", "similarity")
