"""One job per operator over a folder of Parquet tables; each takes ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobscope.llm import bpe, exact_dedup, filters, htmltext, lm, packing, quality, sharding, simhash, suffixes, topk, vectordups

SHARDS = 8
#: Documents that score less count as poor.
MIN_QUALITY = 0.3


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with nearly the same wording."""
    found = simhash.near_duplicates(_table(spark, base, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = packing.Tokenizer(f.read())
    pieces = packing.pack_documents(_table(spark, base, "documents"), tokenizer, width=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies of documents and the one of each group that stays."""
    return exact_dedup.exact_duplicates(_table(spark, base, "documents"), keep="largest")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document's ids and of what they decode to."""
    codec = bpe.Codec(bpe.read_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    decoded = bpe.decode_ids(bpe.encode_texts(_table(spark, base, "documents"), codec), codec)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document, now and with one more shard."""
    placed = sharding.assign_shards(_table(spark, base, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = quality.hash_fold("doc_id", 5) == 0
    model = quality.train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    found = htmltext.main_texts(_table(spark, base, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten best inner products of every hundredth vector among all others."""
    vectors = _table(spark, base, "embeddings")
    return topk.top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10, scale=1024)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    found = suffixes.remove_repeats(_table(spark, base, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is under a language model of six sevenths of them."""
    held_out = quality.hash_fold("doc_id", 7) == 2
    docs = _table(spark, base, "documents")
    found = lm.score_texts(docs, learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Vectors that nearly equal others with the same label, and the one of each group that stays."""
    return vectordups.near_duplicate_vectors(_table(spark, base, "embeddings"), threshold=0.93)


def filter_order_audit(spark: SparkSession, base: str) -> DataFrame:
    """What five text filters remove in each language, in every order in which they could run."""
    return filters.filter_audit(_table(spark, base, "documents"), _table(spark, base, "labels"))
