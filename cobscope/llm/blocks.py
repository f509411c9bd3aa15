"""Spreading skewed rows: blocks of neighbouring rows, and joins in which a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key counts as hot from this share of all rows on, so there are at most ``HOT`` of them.
HOT = 1000
#: Parts into which the rows of a hot key are dealt.
PARTS = 64


def finite(vector: Column) -> Column:
    """True for a vector that is not null and holds neither null nor non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def in_blocks(rows: DataFrame, keys: list[str], order: list[str], size: int) -> DataFrame:
    """Gather rows with equal ``keys`` that are neighbours in ``order`` into blocks of at most ``size``, a power of two.

    Returns the keys, the least and greatest value of ``order[0]`` as ``low`` and
    ``high``, a number ``block`` and the rows as an array of structs.  ``order``
    ends in a unique column, so a repeated task deals its rows in the same way
    and equal values do not gather in one task.
    """
    if size & (size - 1):
        raise ValueError(f"size must be a power of two, not {size}")
    along = [*keys, *order]
    placed = rows.repartitionByRange(*along).sortWithinPartitions(*along).withColumn("place", F.monotonically_increasing_id())
    low, high = F.min(order[0]).alias("low"), F.max(order[0]).alias("high")
    members = F.collect_list(F.struct(*[c for c in rows.columns if c not in keys])).alias("rows")
    found = placed.groupBy(*keys, F.expr(f"place div {size}").alias("at")).agg(low, high, F.min("place").alias("block"), members)
    return found.drop("at")


def spread_hot(rows: DataFrame, groups: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
    """Add a column ``part`` to both sides of a join on ``print``, so that no task gets all rows of a hot key.

    ``groups`` has few rows for each ``print``.  Rows of hot keys are dealt by
    column ``by``, and their groups are repeated for every part.  Only hot keys are broadcast.
    """
    counts = rows.groupBy("print").agg(F.count(F.lit(1)).alias("copies"))
    hot = F.broadcast(counts.where(F.col("copies") * HOT > rows.count()).select("print", F.lit(PARTS).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(hot, "print", "left").withColumn("part", F.pmod(F.xxhash64(by), parts).cast("int"))
    repeated = groups.join(hot, "print", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("parts"), repeated.drop("parts")
