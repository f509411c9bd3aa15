"""Landed source files: a binary-file listing of deliveries, possibly repeated.

A listing has one row per delivery with ``path``, ``modified_at``, ``length`` and
``content`` (bytes), the shape of Spark's ``binaryFile`` source.  A path may be
delivered several times; its *current* delivery has the greatest
``modified_at``, ties going to the greatest content in unsigned byte order
(Spark's own ordering of binary values).  Exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cobscope.functions.encodings import (
    decode_text,
    encoding_of,
    rejection_reason,
    utf8_with_replacement,
)
from cobscope.sources.lines import split_lines


def read_landing(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read a landing folder (recursively) as a delivery listing."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(
        F.col("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )


def current_deliveries(listing: DataFrame) -> DataFrame:
    """One row per path: its current delivery.

    ``max`` of a struct orders by ``modified_at`` first and by content bytes on
    ties, so one partially-aggregated ``groupBy`` replaces a window: repeated
    deliveries of a hot path collapse on the map side before the shuffle.
    """
    best = F.max(F.struct("modified_at", "content", "length")).alias("d")
    return listing.groupBy("path").agg(best).select(
        F.col("path"),
        F.col("d.modified_at").alias("modified_at"),
        F.col("d.content").alias("content"),
        F.col("d.length").alias("length"),
    )


def source_ingest(listing: DataFrame) -> DataFrame:
    """Decode the current delivery of every path into a source text.

    Paths whose current delivery is rejected (see :func:`quarantine_report`)
    have no row, even when an older delivery was good.
    """
    current = current_deliveries(listing).where(rejection_reason(F.col("content")).isNull())
    encoding = encoding_of(F.col("content"))
    return current.select(
        F.col("path").alias("source_id"),
        F.col("content"),
        encoding.alias("encoding"),
        F.col("modified_at"),
        F.col("length"),
    ).select(
        "source_id",
        decode_text(F.col("content"), F.col("encoding")).alias("text"),
        "encoding",
        "modified_at",
        "length",
    )


def quarantine_report(listing: DataFrame) -> DataFrame:
    """Every distinct rejected delivery with its reason and copy count.

    ``is_current`` tells whether the delivery is its path's current one, which
    is what keeps the path out of the sources table.
    """
    reason = rejection_reason(F.col("content"))
    rejected = (
        listing.where(reason.isNotNull())
        .groupBy("path", "modified_at", "content")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("length").alias("length"))
    )
    current = current_deliveries(listing).select(
        F.col("path"), F.col("modified_at").alias("cur_at"), F.col("content").alias("cur_content")
    )
    joined = rejected.join(current, "path", "left")
    is_current = F.coalesce(
        (F.col("modified_at") == F.col("cur_at")) & (F.col("content") == F.col("cur_content")),
        F.lit(False),
    )
    return joined.select(
        F.col("path").alias("source_id"),
        "modified_at",
        F.sha2(F.col("content"), 256).alias("content_sha256"),
        F.col("length").cast("bigint").alias("length"),
        rejection_reason(F.col("content")).alias("reason"),
        F.col("copies").cast("bigint").alias("copies"),
        is_current.alias("is_current"),
    )


def write_sources(listing: DataFrame, sources_dir: str, quarantine_dir: str) -> None:
    """Write the decoded sources and the quarantine report to two new folders."""
    source_ingest(listing).write.parquet(sources_dir)
    quarantine_report(listing).write.parquet(quarantine_dir)


def glob_regex(glob: str) -> str:
    """Java regex for a file-name glob: '*' any run of characters, '?' one."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
    return "(?s)^" + "".join(out) + "$"


def source_scan(listing: DataFrame, glob: str) -> DataFrame:
    """Current deliveries whose file name matches ``glob``, read as UTF-8 text.

    The glob is matched case-sensitively against the last path component.
    Invalid UTF-8 byte sequences become U+FFFD; nothing else is cleaned.
    """
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    matching = listing.where(name.rlike(glob_regex(glob)))
    return current_deliveries(matching).select(
        F.col("path").alias("source_id"),
        utf8_with_replacement(F.col("content")).alias("text"),
    )


def scan_text_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Read matching files under ``path`` as whole texts, one row per file."""
    return source_scan(read_landing(spark, path), glob)


def source_versions(listing: DataFrame) -> DataFrame:
    """Delivery history per path: rows, distinct deliveries and contents, current size."""
    per_path = listing.groupBy("path").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("modified_at", F.sha2("content", 256)).alias("deliveries"),
        F.count_distinct(F.sha2("content", 256)).alias("contents"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
        F.max(F.struct("modified_at", "content", "length")).alias("cur"),
    )
    return per_path.select(
        F.col("path").alias("source_id"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("contents").cast("bigint").alias("contents"),
        "first_modified",
        "last_modified",
        F.col("cur.length").cast("bigint").alias("current_length"),
        rejection_reason(F.col("cur.content")).isNotNull().alias("current_rejected"),
    )


def source_diff_lines(listing: DataFrame) -> DataFrame:
    """Lines added and removed by each accepted delivery of a path versus the one before.

    Line multisets are compared with a shuffle on (path, version, line) rather
    than by holding both versions in one task, so a long history or a large
    file never has to fit in memory at once.  Each line counts for its own version
    and against the next; lines that no comparison needs, such as those of a path
    with one version, are not shuffled.
    """
    accepted = (
        listing.where(rejection_reason(F.col("content")).isNull())
        .select("path", "modified_at", "content")
        .dropDuplicates(["path", "modified_at", "content"])
    )
    order = Window.partitionBy("path").orderBy("modified_at", "content")
    versions = (
        accepted.withColumn("version", F.row_number().over(order))
        .withColumn("content_sha256", F.sha2("content", 256))
        .withColumn("prev_modified_at", F.lag("modified_at").over(order))
        .withColumn("is_last", F.lead(F.lit(True)).over(order).isNull())
    )
    enc = encoding_of(F.col("content"))
    lines = versions.where((F.col("version") > 1) | ~F.col("is_last")).select(
        "path",
        "version",
        "is_last",
        F.explode(split_lines(decode_text(F.col("content"), enc))).alias("line"),
    )
    uses = F.expr("filter(array(struct(version, 1 as n), struct(version + 1 as version, -1 as n)), u -> u.version > 1 and (u.n = 1 or not is_last))")
    # Without this shuffle, all lines of a path would be counted in the task that numbers its versions.
    used = lines.select("path", "line", F.inline(uses)).repartition("path", "version", "line")
    diff = used.groupBy("path", "version", "line").agg(F.sum("n").alias("more"), F.count_if(F.col("n") == 1).alias("after"))
    per_version = diff.groupBy("path", "version").agg(
        F.sum(F.greatest("more", F.lit(0))).alias("lines_added"),
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("lines_removed"),
        F.sum("after").alias("lines_after"),
    )
    later = versions.where(F.col("version") > 1).select(
        "path", "version", "modified_at", "content_sha256", "prev_modified_at"
    )
    return later.join(per_version, ["path", "version"], "left").select(
        F.col("path").alias("source_id"),
        "modified_at",
        "content_sha256",
        F.col("prev_modified_at").alias("previous_modified_at"),
        F.coalesce("lines_added", F.lit(0)).cast("bigint").alias("lines_added"),
        F.coalesce("lines_removed", F.lit(0)).cast("bigint").alias("lines_removed"),
        F.coalesce("lines_after", F.lit(0)).cast("bigint").alias("lines_after"),
    )



# Reference SQL (DuckDB) for the tests.  A delivery is rejected when it is
# empty or holds a 0x00 byte (a "00" pair at an even offset of its hex form).
CURRENT_DELIVERY_SQL = """
SELECT path, modified_at, length, content FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, content DESC) AS rn
  FROM source_files) WHERE rn = 1
"""

REJECTED_SQL = "(octet_length({c}) = 0 OR regexp_matches(hex({c}), '^(?:[0-9A-F]{{2}})*?00'))"

SOURCE_VERSIONS_SQL = f"""
WITH cur AS ({CURRENT_DELIVERY_SQL}),
d AS (SELECT path, count(*) AS deliveries FROM (SELECT DISTINCT path, modified_at, content FROM source_files)
      GROUP BY path)
SELECT s.path AS source_id, count(*)::BIGINT AS row_count, any_value(d.deliveries)::BIGINT AS deliveries,
       count(DISTINCT s.content)::BIGINT AS contents, min(s.modified_at) AS first_modified,
       max(s.modified_at) AS last_modified, any_value(c.length)::BIGINT AS current_length,
       any_value({REJECTED_SQL.format(c="c.content")}) AS current_rejected
FROM source_files s JOIN cur c USING (path) JOIN d USING (path)
GROUP BY s.path
"""

QUARANTINE_REPORT_SQL = f"""
WITH cur AS ({CURRENT_DELIVERY_SQL}),
bad AS (SELECT path, modified_at, content, count(*) AS copies, max(length) AS length
        FROM source_files WHERE {REJECTED_SQL.format(c="content")} GROUP BY path, modified_at, content)
SELECT b.path AS source_id, b.modified_at, sha256(b.content) AS content_sha256, b.length::BIGINT AS length,
       CASE WHEN octet_length(b.content) = 0 THEN 'empty' ELSE 'binary' END AS reason,
       b.copies::BIGINT AS copies,
       coalesce(b.modified_at = c.modified_at AND b.content = c.content, false) AS is_current
FROM bad b LEFT JOIN cur c USING (path)
"""
