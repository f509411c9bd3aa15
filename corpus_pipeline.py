"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, base)`` and reads what its predecessor kept.
Every stage decides on single rows, which the first stage gives a unique key, so
ids may repeat or be null.  All columns of ``docs`` come through to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobscope.llm import exact_dedup, packing, quality, simhash, suffixes
from cobscope.llm.queries import MIN_QUALITY, tokenizer_file
from cobscope.session import work_dir


#: The column that tells rows apart, whatever their ids; longer where the documents have such a column themselves.
ROW = "row_key"
#: Bytes that fifty words take at the least in running text.  Shorter passages may repeat.
PASSAGE = 240


def row_key(docs: DataFrame) -> str | None:
    """The name of the column that holds the rows' keys."""
    return max((c for c in docs.columns if c.lower().startswith(ROW)), key=len, default=None)


def _without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the rows that ``decisions(doc_id, kept)`` does not keep; ``doc_id`` is a struct that holds the row's key."""
    key = row_key(docs)
    gone = decisions.where(~F.col("kept")).select(F.col("doc_id")[key].alias(key))
    return docs.join(gone, key, "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that resemble those labelled as poor, and give each row that stays its key."""
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs, labels)
    good = docs.where(quality.quality_score(spark, model, F.col("text")) >= MIN_QUALITY)
    taken = row_key(docs)
    return good.withColumn(f"{taken}_" if taken else ROW, F.monotonically_increasing_id())


def keep_one_copy(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group of identical texts: the largest id, a null one only if there is no other."""
    rows = docs.select(F.struct("doc_id", row_key(docs)).alias("row"), "text")
    return _without(docs, exact_dedup.exact_duplicates(rows, id_col="row", keep="largest"))


def keep_one_version(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the smallest id, a null one only if there is no other."""
    rows = docs.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row_key(docs)).alias("row"), "text")
    found = simhash.near_duplicates(rows, shingle=4, distance=4, id_col="row")
    return _without(docs, found.select("doc_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove passages of some fifty words and more that occur more than once, and characters that a cut leaves incomplete."""
    found = suffixes.remove_repeats(docs, length=PASSAGE, carry=tuple(docs.columns))
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    new = {"text": F.when(F.col("n_removed") > 0, text).otherwise(F.col("carried.text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length(text)).otherwise(F.col("carried.n_chars"))
    return found.select(*[new.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        return packing.pack_documents(docs, packing.Tokenizer(f.read()), width=2048, end_id=1)


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_version),
    ("repeated passages", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages over the documents, each result written and read again."""
    out = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
