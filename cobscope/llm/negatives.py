"""Hard negatives: vectors of other labels that score high with an anchor, but clearly below its positives."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobscope.llm.blocks import finite, in_blocks
from cobscope.session import cut_lineage

#: Vectors in a bucket, and anchors in a block.
BUCKET, ANCHORS = 4096, 512
#: Coordinates of an anchor whose feasible ranges are intersected.
FOCUS = 3
#: Blocks of anchors whose best rows so far a task holds back.
HELD = 16
LONG = (-(2**63), 2**63 - 1)


class Bucket:
    """Whole-number vectors of about the same length, with a sorted list of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.greatest = float(np.abs(vectors).max(initial=0))
        lengths = np.linalg.norm(vectors, axis=1)
        self.shortest, self.longest = float(lengths.min()), float(lengths.max())
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def coordinate(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows in order of one coordinate, and its sorted values."""
        if place not in self.lists:
            order = np.argsort(self.directions[:, place])
            self.lists[place] = order, self.directions[order, place]
        return self.lists[place]

    def candidates(self, anchor: np.ndarray, floor: float) -> np.ndarray:
        """Rows whose product with ``anchor`` may reach ``floor``.

        The floor and the bucket's lengths give a least cosine.  An anchor's
        coordinate and that cosine bound the same coordinate of every row that
        reaches it; only rows in range on all focus coordinates remain.
        """
        length = float(np.linalg.norm(anchor))
        bound = length * (self.longest if floor > 0 else self.shortest)
        if floor > bound * (1 + 1e-9):
            return np.empty(0, np.int64)
        if floor <= -bound:
            return np.arange(len(self.ids))
        angle = np.arccos(np.clip(floor / bound, -1, 1))
        hits = np.zeros(len(self.ids), np.int8)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        for place in focus.tolist():
            own = np.arccos(np.clip(anchor[place] / length, -1, 1))
            order, values = self.coordinate(place)
            low, high = np.cos(min(np.pi, own + angle)) - 1e-7, np.cos(max(0.0, own - angle)) + 1e-7
            hits[order[np.searchsorted(values, low) : np.searchsorted(values, high, "right")]] += 1
        return np.flatnonzero(hits == len(focus))


def whole_products(vectors: np.ndarray, anchor: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of whole numbers; beyond what doubles hold exactly, they are computed as integers and cut to a long."""
    if exact:
        return (vectors @ anchor).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(vectors) @ whole(anchor), *LONG).astype(np.int64)


def add_best(bucket: Bucket, anchor_id: int, label: int, anchor: np.ndarray, ranges: list[dict], best: list[list[tuple[int, int]]], k: int, same: bool) -> None:
    """Bring ``best``, the ``k`` best ``(score, -id)`` found so far in every range of scores, up to date with a bucket."""
    open_ranges = [(n, max(r["low"], best[n][-1][0]) if len(best[n]) == k else r["low"], r["high"]) for n, r in enumerate(ranges)]
    open_ranges = [r for r in open_ranges if r[1] <= r[2]]
    if not open_ranges:
        return
    exact = len(anchor) * bucket.greatest * float(np.abs(anchor).max(initial=0)) < 2**53
    floor = min(low for _, low, _ in open_ranges)
    rows = bucket.candidates(anchor, floor) if exact and len(anchor) else np.arange(len(bucket.ids))
    rows = rows[((bucket.labels[rows] == label) == same) & (bucket.ids[rows] != anchor_id)]
    scores = whole_products(bucket.vectors[rows], anchor, exact)
    for n, low, high in open_ranges:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        if len(inside) > k:
            least = np.partition(scores[inside], -k)[-k]
            inside = inside[scores[inside] >= least]
        inside = inside[np.lexsort((bucket.ids[rows[inside]], ~scores[inside]))][:k]
        best[n] = heapq.nlargest(k, best[n] + list(zip(scores[inside].tolist(), (-bucket.ids[rows[inside]]).tolist(), strict=True)))


def _members(rows: pa.ListScalar, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and whole-number vectors of a block."""
    ids, labels, lists = (rows.values.field(c) for c in ("id", "label", "v"))
    values = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    return ids.to_numpy(), labels.to_numpy(), np.floor(np.clip(values, -1e150, 1e150) * scale)


def _search(anchors: DataFrame, buckets: DataFrame, k: int, same: bool, scale: int) -> DataFrame:
    """The ``k`` best rows for every range of every anchor; returns ``anchor_id, key, key_score, id, score``.

    Every block of anchors meets every bucket.  Buckets are dealt over as many
    parts as there are shuffle partitions, and each part gets all blocks of anchors.
    """

    def results(held: list[tuple[int, list[dict], list]]) -> Iterator[pa.RecordBatch]:
        found = [(anchor, r["key"], r["key_score"], -other, score) for anchor, ranges, best in held for r, own in zip(ranges, best, strict=True) for score, other in own]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["anchor_id", "key", "key_score", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, list[dict], list]]] = {}
        current, bucket = None, None
        for batch in batches:
            for number, block, asked, rows in zip(*(batch.column(c) for c in ("bucket", "block", "anchors", "rows")), strict=True):
                if number.as_py() != current:
                    current, bucket = number.as_py(), Bucket(*_members(rows, scale))
                ids, labels, vectors = _members(asked, scale)
                if block.as_py() not in held:
                    if len(held) >= HELD:
                        yield from results(held.pop(next(iter(held))))
                    held[block.as_py()] = [(i, r, [[] for _ in r]) for i, r in zip(ids.tolist(), asked.values.field("ranges").to_pylist(), strict=True)]
                for (anchor_id, ranges, best), label, vector in zip(held[block.as_py()], labels.tolist(), vectors, strict=True):
                    add_best(bucket, anchor_id, label, vector, ranges, best, k, same)
        for own in held.values():
            yield from results(own)

    tasks = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = in_blocks(anchors, ["size"], ["id"], ANCHORS).select("size", "block", F.col("rows").alias("anchors"), F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("part"))
    dealt = buckets.select("size", F.col("block").alias("bucket"), "rows", F.pmod(F.xxhash64("block"), F.lit(tasks)).cast("int").alias("part"))
    both = blocks.repartition(tasks, "size", "part").join(dealt.repartition(tasks, "size", "part"), ["size", "part"])
    best = both.select("bucket", "block", "anchors", "rows").mapInArrow(run, "anchor_id long, key long, key_score long, id long, score long")
    ranked = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    k: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For every anchor and each of its best ``positives``, the ``k`` best rows of other labels that score clearly less.

    A score is the inner product of whole numbers, ``floor(scale * x)`` for every
    component x.  Positives are the best other rows with the anchor's label;
    negatives have another label and score from ``low`` to ``high`` percent of the
    positive.  Ties go to the smaller id.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; nothing where no row qualifies,
    as with positives that score less than zero.

    ``anchors`` names in ``id_col`` which rows of ``vectors`` are anchors.  Rows are
    sorted by length into buckets, and each bucket is searched with the lowest
    score that still counts, by ranges of the anchor's strongest coordinates.

    Rows with a null id or label, or a vector that is null or holds null or
    non-finite components, take no part.  Of rows that repeat an id the one with
    the greatest label and vector counts.  Vectors of different lengths never meet.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("v")))
    rows = rows.groupBy("id").agg(F.max(F.struct("label", "v")).alias("r")).select("id", "r.*", F.size("r.v").alias("size"))
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows = cut_lineage(rows.withColumn("length", length))
    buckets = cut_lineage(in_blocks(rows, ["size"], ["length", "id"], BUCKET))
    chosen = rows.join(anchors.select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi").drop("length")

    def span(key: str, score: str, least: str, most: str) -> list:
        return [F.expr(f"cast({x} as long)").alias(n) for x, n in ((key, "key"), (score, "key_score"), (least, "low"), (most, "high"))]

    everything = chosen.withColumn("ranges", F.array(F.struct(*span("0", "0", f"{LONG[0] + 1}", f"{LONG[1]}"))))
    best = _search(everything, buckets, positives, True, scale)
    share = "cast(score as decimal(20, 0)) * {} / 100"
    ranges = F.collect_list(F.struct(*span("id", "score", f"ceil({share.format(low)})", f"floor({share.format(high)})"))).alias("ranges")
    asked = chosen.join(best.groupBy(F.col("anchor_id").alias("id")).agg(ranges), "id")
    found = _search(cut_lineage(asked), buckets, k, False, scale)
    return found.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("key_score").alias("positive_score"), F.col("score").alias("negative_score"))
