"""Log-probability of whole texts under a recurrent language model learned from the corpus itself."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobscope.llm import gru
from cobscope.llm.units import chunks
from cobscope.session import cut_lineage

#: Words whose counts every task knows; the counts of all others are joined.
KNOWN_WORDS = 1 << 16
#: Last characters that tell kinds of rare words apart, besides whether a word is plain ASCII.
LAST = b".,!%&*$#?"


def words(text: str) -> list[bytes]:
    """Lower-case A-Z and split at ASCII white space."""
    return text.encode().lower().split()


def kind(word: bytes) -> int:
    """The class of a word that is not among the most frequent ones."""
    return 2 * (LAST.find(word[-1:]) + 1) + (not word.isascii())


@dataclass
class Vocabulary:
    """Counts of the most frequent words, and totals over all words."""

    counts: dict[bytes, int]
    texts: int
    tokens: int
    distinct: int
    kind_totals: np.ndarray  # by kind: tokens and distinct words that are not among the most frequent

    def __post_init__(self) -> None:
        top = list(self.counts)[: gru.FREQUENT - 1]
        self.numbers = {w: i + 1 for i, w in enumerate(top)}
        self.numbers |= {w: gru.FREQUENT + kind(w) for w in list(self.counts)[gru.FREQUENT - 1 :]}
        self.frequent_counts = np.zeros(gru.FREQUENT)
        self.frequent_counts[: len(top) + 1] = [self.texts, *(self.counts[w] for w in top)]

    def token_numbers(self, own: list[bytes]) -> np.ndarray:
        """The network's numbers of a text's words and its end."""
        get = self.numbers.get
        return np.array([*(get(w) or gru.FREQUENT + kind(w) for w in own), gru.END], np.int32)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in column ``text``; returns ``word, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, own in chunks(batch, 0):
                found: Counter[bytes] = Counter()
                for text in own:
                    found.update(words(text))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Gather the bounded part of the word counts that every task needs.

    Words are first counted by the number of binary digits of their frequency.
    That tells from which frequency on there are enough words, so only those are
    ranked, and the ranking task does not get a share of rare words from every other.
    """
    digits = counts.groupBy(F.length(F.bin("n")).alias("digits")).agg(F.count(F.lit(1)).alias("words")).collect()
    least, found = 0, 0
    for row in sorted(digits, reverse=True):
        found += row.words
        if found >= KNOWN_WORDS:
            least = 1 << (row.digits - 1)
            break
    top = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    known = dict(zip(top["word"].to_pylist(), top["n"].to_pylist(), strict=True))
    last = F.substring("word", -1, 1)
    group = F.lit(0)
    for i, c in enumerate(LAST):
        group = F.when(last == F.lit(bytes([c])), 2 * (i + 1)).otherwise(group)
    ascii_only = ~F.hex("word").rlike("^(?:..)*[89A-F]")
    totals = np.zeros((gru.KINDS, 2))
    for row in counts.groupBy((group + F.when(ascii_only, 0).otherwise(1)).alias("kind")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        totals[row.kind] = row.n, row.words
    tokens, distinct = int(totals[:, 0].sum()) + texts, int(totals[:, 1].sum()) + bool(texts)
    for word in list(known)[: gru.FREQUENT - 1]:
        totals[kind(word)] -= known[word], 1
    return Vocabulary(known, texts, tokens, distinct, totals)


def train_network(texts: DataFrame, vocabulary: Vocabulary) -> gru.Parameters:
    """Train a network on every partition of column ``text`` and average them by the tokens each has read.

    All start from the same unigram model.  Weights are averaged in Spark, one
    row per weight, so the driver sees one network however many were trained.
    """
    start = gru.start_parameters(vocabulary.frequent_counts, vocabulary.kind_totals[:, 0])
    shared = texts.sparkSession.sparkContext.broadcast((start, vocabulary))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, known = shared.value
        network = {k: v.copy() for k, v in first.items()}
        steps, tokens = gru.Adam(network), 0
        for batch in batches:
            for _, own in chunks(batch, 0, 2_000_000):
                numbers = [known.token_numbers(words(t)) for t in own]
                tokens += sum(map(len, numbers))
                gru.train(numbers, steps)
        if tokens:
            values = gru.flatten(network).astype(np.float64)
            columns = [pa.array(np.arange(len(values))), pa.array(values * tokens), pa.array(np.full(len(values), float(tokens)))]
            yield pa.RecordBatch.from_arrays(columns, names=["weight", "total", "tokens"])

    trained = texts.select("text").mapInArrow(train, "weight long, total double, tokens double")
    means = trained.groupBy("weight").agg((F.sum("total") / F.sum("tokens")).alias("mean")).toArrow()
    if not means.num_rows:
        return start
    values = np.empty(means.num_rows)
    values[means["weight"].to_numpy()] = means["mean"].to_numpy()
    return gru.unflatten(values, start)


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows where ``learn_from`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, scores
    being base-10 log-probabilities of the text's words and its end.  The base is
    a unigram model with add-one smoothing.  The other is a recurrent network that
    predicts the next word's class, then the word: frequent words by the network,
    rare ones by their smoothed share of the class.

    Word counts and the network's weights are learned from all those rows.  Counts
    of rare words are joined to the texts that hold them, so no task needs the
    whole vocabulary.

    A null text counts as empty and consists of its end.  Rows that repeat an id
    are scored one by one.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    learning = docs.where(learn_from).select(text.alias("text"))
    counts = cut_lineage(count_words(learning))
    vocabulary = learn_vocabulary(counts, learning.count())
    network = train_network(learning, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((network, vocabulary))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, known = shared.value
        logs = {w: float(np.log10(n + 1)) for w, n in known.counts.items()}
        spread = np.log10(known.kind_totals.sum(axis=1) + 1)
        everything, end = np.log10(known.tokens + known.distinct + 1), np.log10(known.texts + 1)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part, own in chunks(batch, 1):
                split = [words(t) for t in own]
                numbers = [known.token_numbers(w) for w in split]
                sizes = np.array([len(x) for x in numbers])
                scores = np.zeros(len(own))
                for texts, found, _ in gru.run(network, numbers):
                    scores += np.bincount(texts, found, len(own))
                scores /= np.log(10)
                base, rare, seen = end - sizes * everything, [], sizes.copy()
                for i, (own_words, own_numbers) in enumerate(zip(split, numbers, strict=True)):
                    found = list(map(logs.get, own_words))
                    base[i] += sum(filter(None, found))
                    rare.append([w for w, x in zip(own_words, found, strict=True) if x is None])
                    others = own_numbers >= gru.FREQUENT
                    kinds = own_numbers[others] - gru.FREQUENT
                    inside = [x or 0.0 for x, other in zip(found, others.tolist(), strict=False) if other]
                    scores[i] += sum(inside) - spread[kinds].sum()
                    seen[i] -= len(rare[-1]) + (not known.texts)
                columns = [part.column(0), pa.array(row + np.arange(len(own))), pa.array(sizes), pa.array(seen), pa.array(base), pa.array(scores), pa.array(rare, pa.list_(pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "n_tokens", "seen", "base", "own", "rare"])
                row += len(own)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = cut_lineage(rows.mapInArrow(score, f"doc_id {id_type}, row long, n_tokens long, seen long, base double, own double, rare array<binary>"))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    more = rare.groupBy("row").agg(F.count(F.lit(1)).alias("rare_seen"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    add = F.coalesce("rare_log", F.lit(0.0))
    return scored.drop("rare").join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("seen") + F.coalesce("rare_seen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + add).alias("base_score"),
        (F.col("own") + add).alias("score"),
    )
