"""Byte-level BPE: a perfect hash finds whole pre-tokens, a heap over linked bytes merges the rest."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobscope.llm.units import TextEncoder, chunks


class PerfectHash:
    """A minimal perfect hash of byte strings, by hash and displace.

    Every key falls into one of n/2 buckets.  Buckets are placed from the
    largest to the smallest: a bucket's displacement is the first that sends all
    its keys to free slots of a table with exactly n slots.  Buckets of one key
    come last and name their slot outright, as a negative displacement.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), max(1, len(keys) // 2)
        self.shift = [0] * self.buckets
        self.slots: list[int] = [-1] * self.size
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, h in enumerate(hashes):
            members[h % self.buckets].append(i)
        for b in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            if len(members[b]) < 2:
                break
            places: list[int] = []
            while len(set(places)) < len(members[b]):
                self.shift[b] += 1
                places = [p for i in members[b] if self.slots[p := self._slot(hashes[i], self.shift[b])] < 0]
            for i, p in zip(members[b], places, strict=True):
                self.slots[p] = i
        free = (p for p, i in enumerate(self.slots.copy()) if i < 0)
        for b, own in enumerate(members):
            if len(own) == 1:
                p = next(free)
                self.shift[b], self.slots[p] = -p - 1, own[0]

    def _slot(self, h: int, shift: int) -> int:
        if shift < 0:
            return -shift - 1
        return ((h ^ shift * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) % self.size

    def find(self, key: bytes) -> int:
        """The number of the only key that can equal ``key``; the caller compares the two."""
        h = xxhash.xxh3_64_intdigest(key)
        return self.slots[self._slot(h, self.shift[h % self.buckets])]


class Codec:
    """Encodes and decodes with the tokens of a rank file; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words, self.ids = list(ranks), list(ranks.values())
        self.hash = PerfectHash(self.words)
        self.bytes_of = {i: w for w, i in ranks.items()}

    @cached_property
    def texts(self) -> TextEncoder:
        """Encodes whole texts; each Python worker has its own."""
        return TextEncoder(self.encode_piece)

    def encode_piece(self, text: str) -> list[int]:
        """The ids of one match of the split pattern."""
        piece = text.encode()
        i = self.hash.find(piece)
        return [self.ids[i]] if self.words[i] == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours whose union has the lowest rank, leftmost first, until none is a token.

        Parts are linked by their start bytes.  The heap holds unions as (rank,
        start, end); one whose parts have changed since is skipped.
        """
        get, n = self.ranks.get, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := get(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = after[start]
            if middle == 0 or middle >= end or after[middle] != end:
                continue
            after[start], after[middle], before[end] = end, 0, start
            if end < n and (r := get(piece[start : after[end]])) is not None:
                heappush(heap, (r, start, after[end]))
            if start and (r := get(piece[before[start] : end])) is not None:
                heappush(heap, (r, before[start], end))
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at : after[at]]])
            at = after[at]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on every line."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            lines = f.read().splitlines()
    else:
        lines = [r.value.encode() for r in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def encode_texts(docs: DataFrame, codec: Codec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts; returns ``doc_id, ids`` with one array of token ids per row.

    A null or empty text has no ids.  Rows are encoded where they are, without a
    shuffle, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.texts
        for batch in batches:
            for part, texts in chunks(batch, 1):
                packed = [encoder.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Turn ``doc_id, ids`` back into bytes; returns ``doc_id, ids, decoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                decoded = pa.array([shared.value.decode(ids.values.to_numpy().tolist()) for ids in part.column("ids")], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")
