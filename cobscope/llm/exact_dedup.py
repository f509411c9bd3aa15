"""Exact de-duplication of texts by 128-bit digest, with the texts themselves compared."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def md5_bytes(text: Column) -> Column:
    """The 128-bit MD5 digest of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    digest: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Say for every row which row of its group of identical texts stays.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  ``keep`` is ``smallest`` or ``largest`` and names the id
    that stays.

    Texts are grouped by digest and by the text itself, so two texts that share
    a digest are still told apart.  Each task first folds its copies of a text
    into one row; a text that fills a third of the corpus therefore crosses the
    network once per task, not once per copy.

    A null text counts as empty, and empty texts form one group.  Rows that
    repeat an id share its fate.  Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("digest", digest(F.col("text")))
    groups = (
        rows.groupBy("digest", "text")
        .agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["digest", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
