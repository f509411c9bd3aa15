"""Exact search for the best inner products, with bounds from segment means and deviations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobscope.session import cut_lineage

#: Segments at each resolution, from coarse to fine.
LEVELS = (1, 4, 16)
BLOCK_ROWS = 4096
#: Groups of candidate blocks that are searched side by side.
PARTS = 64


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Each segment's mean and standard deviation, scaled by the root of its length.

    For two vectors, the squared distance of these rows never exceeds that of the
    vectors, and their inner product is never below that of the vectors.
    """
    starts = np.arange(min(segments, vectors.shape[1])) * vectors.shape[1] // min(segments, vectors.shape[1])
    sizes = np.diff(np.append(starts, vectors.shape[1]))
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    squares = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1)
    return np.hstack([means * np.sqrt(sizes), np.sqrt(squares)])


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """The ``k`` best ``(query id, id, score)`` of every query among a block of vectors, ties to smaller ids.

    A few candidates with high coarse bounds are scored first.  Their k-th best
    score is a floor: whoever's bound is below it at some resolution is out, and
    only survivors are scored exactly.
    """
    if not vectors.shape[1]:
        queries, vectors = np.zeros((len(queries), 1)), np.zeros((len(vectors), 1))
    exact = len(vectors[0]) * float(np.abs(queries).max()) * float(np.abs(vectors).max()) < 2**53
    if not exact:  # whole numbers of any size
        whole = np.frompyfunc(int, 1, 1)
        big_queries, big_vectors = whole(queries), whole(vectors)
    own, others = ([segment_statistics(x, n) for n in LEVELS] for x in (queries, vectors))
    coarse = own[0] @ others[0].T
    slack = 1 + 1e-9 * float(np.abs(coarse).max())
    for i, query_id in enumerate(query_ids):

        def scores(rows: np.ndarray, i: int = i) -> np.ndarray:
            if exact:
                return (vectors[rows] @ queries[i]).astype(np.int64)
            return np.clip(big_vectors[rows] @ big_queries[i], -(2**63), 2**63 - 1).astype(np.int64)

        left = np.flatnonzero(ids != query_id)
        if len(left) > k:
            first = left[np.argpartition(coarse[i, left], -k)[-k:]]
            floor = float(scores(first).min())
            left = left[coarse[i, left] + slack >= floor]
            for q, x in zip(own[1:], others[1:], strict=True):
                left = left[x[left] @ q[i] + slack >= floor]
        found = scores(left)
        for j in np.lexsort((ids[left], -found.astype(np.float64) if exact else ~found))[:k]:
            yield int(query_id), int(ids[left[j]]), int(found[j])


def _pack(rows: DataFrame, scale: int) -> DataFrame:
    """Turn rows into blocks ``size, ids, vectors`` of equally long vectors, each made from rows that one task reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids, lists = part.column(0).to_numpy(zero_copy_only=False), part.column(1)
                sizes = np.diff(lists.offsets.to_numpy())
                values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                for size in np.unique(sizes):
                    chosen = sizes == size
                    whole = np.floor(values[np.repeat(chosen, sizes)].reshape(int(chosen.sum()), size) * scale)
                    blocks = [[int(size)], [ids[chosen].astype(np.int64).tobytes()], [whole.tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(b) for b in blocks], names=["size", "ids", "vectors"])

    return rows.mapInArrow(run, "size long, ids binary, vectors binary")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS) -> DataFrame:
    """The ``k`` vectors with the highest inner products for every query; returns ``query_id, rank, vec_id, score``.

    Components are turned into whole numbers, ``floor(scale * x)``, so scores are
    exact.  Ties go to the smaller id.  A query finds no row with its own id.

    Both sides are packed into blocks of some thousand vectors and every query
    block meets every other block once; a block passes on its ``k`` best for each
    query only.  Vectors of other lengths than the query's are no candidates.
    Candidate blocks are dealt into ``parts`` groups and queries are sent to each,
    so vectors that all have one length still spread over that many tasks.

    Rows whose id or vector is null, or whose vector holds null or non-finite
    components, take no part.  Rows that repeat an id are candidates of their
    own; of queries with the same id the one with the greatest vector counts.
    Scores beyond the range of a long are cut to it.
    """

    def valid(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.coalesce(bad, F.lit(False)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = [np.frombuffer(row[f"{s}_vectors"]).reshape(-1, row["size"]) if row["size"] else np.empty((len(row[f"{s}_ids"]) // 8, 0)) for s in "qc"]
                best = list(block_top_k(np.frombuffer(row["q_ids"], np.int64), sides[0], np.frombuffer(row["c_ids"], np.int64), sides[1], k))
                if best:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*best, strict=True)], names=["query_id", "vec_id", "score"])

    asked = valid(queries).groupBy("id").agg(F.max("v").alias("v"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    few = cut_lineage(_pack(asked, scale)).select("size", everywhere, F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    dealt = F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias("part")
    many = _pack(valid(vectors), scale).select("size", dealt, F.col("ids").alias("c_ids"), F.col("vectors").alias("c_vectors"))
    best = many.join(few, ["size", "part"]).mapInArrow(search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
