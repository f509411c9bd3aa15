"""Reading the estate's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobscope.sources.corpus import corpus_sources
from cobscope.sources.landing import source_ingest
from cobscope.sources.lines import normalized_lines, numbered_lines
from cobscope.sources.records import member_lines, member_source_id


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed deliveries: ``path, modified_at, length, content``."""
    return table(spark, base_dir, "source_files")


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Library card records: ``library, member, record_no, card, loaded_at``."""
    return table(spark, base_dir, "source_records")


def all_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card records of the batch and the online libraries."""
    return records(spark, base_dir).unionByName(table(spark, base_dir, "online_records"))


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unified corpus of decoded files and assembled members."""
    return corpus_sources(listing(spark, base_dir), records(spark, base_dir))


def _numbered(listing: DataFrame, records: DataFrame, keep_layout: bool = False) -> DataFrame:
    files = numbered_lines(source_ingest(listing).select("source_id", "text"))
    return normalized_lines(files.unionByName(member_lines(records)), keep_layout)


def corpus_lines(spark: SparkSession, base_dir: str, keep_layout: bool = False) -> DataFrame:
    """Numbered lines of the whole corpus; card records become lines without being assembled into texts."""
    return _numbered(listing(spark, base_dir), records(spark, base_dir), keep_layout)


def online_corpus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered lines of the whole corpus with the members of the online libraries."""
    return _numbered(listing(spark, base_dir), all_records(spark, base_dir))


def _names(listing: DataFrame, records: DataFrame) -> DataFrame:
    files = source_ingest(listing).select("source_id", F.lit("file").alias("origin"))
    members = records.select(member_source_id(F.col("library"), F.col("member")).alias("source_id")).distinct()
    return files.unionByName(members.withColumn("origin", F.lit("library")))


def corpus_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source_id, origin`` of every source in the corpus, without assembling texts."""
    return _names(listing(spark, base_dir), records(spark, base_dir))


def online_corpus_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source_id, origin`` of every source in the corpus with the online libraries, without assembling texts."""
    return _names(listing(spark, base_dir), all_records(spark, base_dir))
