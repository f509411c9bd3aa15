"""Near-duplicate texts by SimHash fingerprints and vantage-point search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobscope.llm.components import connected_components
from cobscope.llm.units import chunks
from cobscope.session import cut_lineage

BITS = 64


def fingerprint(text: str, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles: a bit is set if over half the shingle hashes have it.

    Only A-Z are lower-cased, and only ASCII white space parts words.  A text with
    fewer words than a shingle is one shingle; a text without words has 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(1, len(words) - shingle + 1)
    starts, ends = starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, last, 1 << 16):
        part = slice(at, at + (1 << 16))
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[part], ends[part], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text; returns ``doc_id, fingerprint`` as a signed 64-bit number.

    A null text counts as empty and has fingerprint 0.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, 1):
                found = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], names=["doc_id", "fingerprint"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def shard_masks(distance: int, count: int, shard_rows: int = 2000) -> list[int]:
    """Bit masks such that two fingerprints within ``distance`` agree on at least one of them.

    The bits are cut into blocks.  At most ``distance`` blocks can differ, so the
    others agree; each choice of that many blocks is a mask.  More blocks give
    longer masks and smaller shards, and are used until a shard of ``count``
    evenly spread fingerprints holds at most ``shard_rows``.
    """
    blocks = distance + 1
    while count > shard_rows << (BITS * (blocks - distance) // blocks) and blocks < 2 * distance:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def vantage_links(points: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all points of a shard that lie within ``distance`` of each other, directly or in steps.

    Points are ordered by their Hamming distance to a vantage point.  A reached
    point looks for others only where that distance differs from its own by at
    most ``distance``; by the triangle inequality no other can be near enough.
    Reached points leave the search, so there is at most one link per point, and
    a dense group costs one look per point rather than one per pair.
    """
    away = np.bitwise_count(points ^ points[0]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    rings = [points[order[a:b]] for a, b in zip(*(np.searchsorted(away[order], np.arange(BITS + 1), side=s) for s in ("left", "right")), strict=True)]
    left, links = len(points), []
    for ring in range(BITS + 1):
        while len(rings[ring]) and left > 1:
            reached = [(int(rings[ring][0]), ring)]
            rings[ring] = rings[ring][1:]
            left -= 1
            while reached and left:
                point, at = reached.pop()
                for r in range(max(0, at - distance), min(BITS, at + distance) + 1):
                    if len(rings[r]):
                        near = np.bitwise_count(rings[r] ^ np.uint64(point)) <= distance
                        if near.any():
                            found = rings[r][near].tolist()
                            links += [(point, other) for other in found]
                            reached += [(other, r) for other in found]
                            rings[r] = rings[r][~near]
                            left -= len(found)
    return links


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``distance`` bits of each other.

    Space is partitioned by Hamming distance on parts of the bits: a shard holds
    the fingerprints at distance 0 from each other on one mask.  Any two that are
    near enough meet in at least one of the shards that a fingerprint overlaps,
    so the search inside shards misses none.
    """
    masks = shard_masks(distance, prints.count())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads rows ordered by shard; a shard may go on in the next batch."""
        held_m, held_k, held_p = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(starts: np.ndarray, points: np.ndarray) -> Iterator[pa.RecordBatch]:
            found = [x for a, b in zip(starts, starts[1:], strict=False) if b - a > 1 for x in vantage_links(points[a:b], distance)]
            if found:
                ends = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        for batch in batches:
            m, k, p = (batch.column(i).to_numpy() for i in range(3))
            m, k, p = np.append(held_m, m), np.append(held_k, k), np.append(held_p, p.view(np.uint64))
            starts = np.append(0, np.flatnonzero((m[1:] != m[:-1]) | (k[1:] != k[:-1])) + 1)
            yield from links(starts, p)
            held_m, held_k, held_p = m[starts[-1] :], k[starts[-1] :], p[starts[-1] :]
        if len(held_p):
            yield from links(np.array([0, len(held_p)]), held_p)

    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    placed = prints.select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "shard"), "fingerprint"
    )
    return placed.repartition("mask", "shard").sortWithinPartitions("mask", "shard").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose fingerprints differ in at most ``distance`` bits, directly or through others.

    Returns one row per input row: ``doc_id, fingerprint, component_id``, the
    last being the smallest id of the group.  Texts with the same fingerprint are
    searched as one.  A null text counts as empty; all texts without words share
    fingerprint 0.  Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    firsts = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(firsts.select("fingerprint"), distance))
    grouped = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
