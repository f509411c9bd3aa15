"""Stable shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers.
SLICE_ROWS = 50_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard from 0 to ``shards - 1`` of a key, by jump consistent hashing.

    A key jumps upwards through the shard numbers; its last landing place below
    ``shards`` is its shard.  Each jump draws its random number from the key and
    the place it starts at, so with one more shard a key either stays or moves
    to the new shard, which about one key in ``shards + 1`` does.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        draw = F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1  # 1 to 2^31
        beyond = F.floor((at + 1) * (F.lit(float(1 << 31)) / draw)).cast("long")
        return F.when(at < shards, F.struct(at.alias("at"), beyond.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["at"].cast("int"))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Place every row in a shard by its id and number the rows of each shard.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``: ``size`` is
    the text's UTF-8 bytes plus 1, ``slot`` counts from 0 without gaps inside a
    shard, and ``grown_shard`` is where the row goes with one more shard.

    Numbering is split: ids are hashed to slices of about ``slice_rows`` rows,
    slices are numbered on their own, and each starts where the slices before it
    end.  No task holds a whole shard.

    A null text counts as empty.  All rows with a null id, like all rows that
    repeat an id, share a shard.  Other columns are ignored.
    """
    slices = max(1, -(-docs.count() // (slice_rows * shards)))
    doc_id, text = F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        doc_id.alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shard(doc_id, shards).alias("shard"),
        jump_shard(doc_id, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("slice"), doc_id), F.lit(slices)).alias("slice"),
    )
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "slice")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    )
    inside = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "slice"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard")
    )
