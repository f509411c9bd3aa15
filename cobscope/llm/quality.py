"""Text quality by the votes of the most similar labelled texts in a latent-semantic space."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobscope.llm.units import chunks

#: Characters that count as themselves; all others fall into a few kinds.
OWN_KIND = b"abcdefghijklmnopqrstuvwxyz \n.,;:!?'\"()-|/#%&*$@+=_<>"
KINDS = 64
#: Terms are pairs of neighbouring kinds, then words that repeat the word before them.
TERMS = KINDS * KINDS + 1
#: A repeated word says more about a text than any one pair of characters.
REPEAT_WEIGHT = 10


def _kinds() -> np.ndarray:
    kind = np.full(256, 0, np.uint16)
    kind[list(OWN_KIND)] = np.arange(1, len(OWN_KIND) + 1)
    top = len(OWN_KIND) + 1
    kind[ord("A") : ord("Z") + 1], kind[ord("0") : ord("9") + 1] = top, top + 1
    kind[0x80:0xC0], kind[0xC0:] = top + 2, top + 3
    return kind


KIND = _kinds()


def term_counts(text: str) -> np.ndarray:
    """How often each term occurs in a whole text."""
    data = text.encode()
    counts = np.zeros(TERMS, np.float32)
    kinds = KIND[np.frombuffer(data, np.uint8)]
    if len(kinds) > 1:
        counts[:-1] = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=TERMS - 1)
    words = data.split()
    counts[-1] = sum(map(operator.eq, words, words[1:]))
    return counts


@dataclass
class Neighbours:
    """Labelled texts as unit vectors in the latent space, and how to bring other texts there."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float
    nearest: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        vectors = (np.log1p(counts) * self.weights) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest labelled texts, weighted by cosine; texts without terms get the labels' mean."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        alike = self.project(counts) @ self.vectors.T
        near = np.argpartition(alike, -self.nearest, axis=1)[:, -self.nearest :] if alike.shape[1] > self.nearest else np.tile(np.arange(alike.shape[1]), (len(alike), 1))
        votes = np.maximum(np.take_along_axis(alike, near, axis=1), 0) ** 8
        total = votes.sum(axis=1)
        return np.where(total > 1e-12, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), self.prior)


def fit(counts: np.ndarray, labels: np.ndarray, dimensions: int = 48, nearest: int = 15) -> Neighbours:
    """Weigh terms by rarity and find the latent axes of the labelled texts.  Works inside ``counts``, to hold one such table only."""
    rarity = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
    rarity[-1] *= REPEAT_WEIGHT
    terms = np.log1p(counts, out=counts)
    terms *= rarity
    _, vectors = np.linalg.eigh((terms.T @ terms) if len(terms) >= TERMS else (terms @ terms.T))
    top = vectors[:, ::-1][:, :dimensions].astype(np.float32)
    axes = top if len(terms) >= TERMS else terms.T @ top
    axes = axes / np.maximum(np.linalg.norm(axes, axis=0), 1e-9)
    vectors = terms @ axes
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return Neighbours(rarity, axes, vectors, labels.astype(np.float32), float(labels.mean()), nearest)


def train(docs: DataFrame, labels: DataFrame, sample: int = 2500, id_col: str = "doc_id", text_col: str = "text") -> Neighbours:
    """Fit on at most ``sample`` labelled texts, chosen by a hash of their ids.

    ``labels`` has the id and a 0/1 ``label``; rows without either, and ids that
    no text has, are left out.  Only the terms that occur in the sample's texts reach
    the driver, with their counts.  Without any labelled text, every text scores 0.5.
    """
    chosen = labels.select(F.col(id_col).alias("doc_id"), F.col("label").cast("float").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in chunks(batch, 1):
                found = [term_counts(t) for t in own]
                places = [np.flatnonzero(c).astype(np.int32) for c in found]
                values = [c[at] for c, at in zip(found, places, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(places, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], names=["label", "terms", "counts"])

    rows = texts.join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(count, "label float, terms array<int>, counts array<float>").toArrow()
    labels = rows["label"].to_numpy()
    if not len(labels):
        return Neighbours(np.ones(TERMS), np.empty((TERMS, 0)), np.empty((0, 0)), labels, 0.5, 0)
    counts = np.zeros((len(labels), TERMS), np.float32)
    for own, places, values in zip(counts, rows["terms"], rows["counts"], strict=True):
        own[places.values.to_numpy()] = values.values.to_numpy()
    return fit(counts, labels)


def quality_score(spark: SparkSession, model: Neighbours, text: Column) -> Column:
    """The weighted share of label 1 among a text's nearest labelled texts, from 0 to 1.

    Each task compares its whole texts, in blocks, with all labelled vectors.
    Those are broadcast; their number is bounded by the training sample.  A null
    or empty text gets the labels' mean.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = (texts.iloc[i : i + 256] for i in range(0, len(texts), 256))
        found = [shared.value.score(np.array([term_counts(t) for t in block])) for block in blocks]
        return pd.Series(np.clip(np.concatenate(found or [np.empty(0)]).astype(np.float64), 0, 1))

    return score(F.coalesce(text, F.lit("")))


def hash_fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from 0, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(folds))
