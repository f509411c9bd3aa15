"""Repeated passages, found with a logarithmic family of suffix arrays."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobscope.llm.anchors import spans
from cobscope.llm.units import chunks
from cobscope.session import cut_lineage

#: Suffixes in a new batch, and suffixes whose first bytes are spelled out at once.
BATCH, BLOCK = 1 << 16, 1 << 13
#: Different stretches around one anchor, above which they are cut again around longer anchors.
CROWD = 500
#: What stands for a row: its id and a checksum of its text.
KEY = ["row", "print"]
#: Bits of a filter of rows; a fuller one only lets more rows through.
FILTER_BITS = 1 << 23


@dataclass
class Level:
    """Suffixes in alphabetical order: places in ``data``, and the number each got when it came."""

    data: np.ndarray
    places: np.ndarray
    numbers: np.ndarray
    length: int

    def keys(self, rows: slice | np.ndarray) -> np.ndarray:
        """The first ``length`` bytes of some suffixes."""
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        return np.ascontiguousarray(windows[self.places[rows]]).view(f"S{self.length}").ravel()

    def chosen(self, rows: np.ndarray) -> Level:
        return Level(self.data, self.places[rows], self.numbers[rows], self.length)


def merge_scan(level: Level, other: Level) -> tuple[np.ndarray, np.ndarray]:
    """Walk two sorted levels side by side: where each suffix of ``other`` falls in ``level``, and whether it is there already."""
    falls, there = np.empty(len(other.places), np.int64), np.empty(len(other.places), bool)
    at = 0
    for start in range(0, len(level.places), BLOCK):
        keys = level.keys(slice(start, start + BLOCK))
        end = bisect_right(range(len(falls)), keys[-1], lo=at, key=lambda i: other.keys(slice(i, i + 1))[0])
        for a in range(at, end, BLOCK):
            part = slice(a, min(a + BLOCK, end))
            own = other.keys(part)
            found = np.searchsorted(keys, own)
            falls[part], there[part] = start + found, keys[found] == own
        at = end
    falls[at:], there[at:] = len(level.places), False
    return falls, there


class SuffixIndex:
    """Tells which byte strings of one length start at more than one of the places added so far.

    Every batch gets a suffix array of its own and is merge-scanned against all
    levels.  Levels of about equal size are merged, so their sizes grow
    geometrically and there are logarithmically many.  Of equal strings only the
    first stays in the index.
    """

    def __init__(self, length: int):
        self.length, self.levels, self.repeated = length, [], np.empty(0, bool)

    def add(self, data: np.ndarray, places: np.ndarray) -> None:
        numbers = len(self.repeated) + np.arange(len(places))
        self.repeated = np.append(self.repeated, np.zeros(len(places), bool))
        batch = Level(data, places, numbers, self.length)
        keys = batch.keys(slice(None))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        same = np.append(False, keys[1:] == keys[:-1])
        del keys
        batch = batch.chosen(order)
        self.repeated[batch.numbers[same | np.append(same[1:], False)]] = True
        batch = batch.chosen(~same)
        for level in self.levels:
            falls, there = merge_scan(level, batch)
            self.repeated[batch.numbers[there]] = self.repeated[level.numbers[falls[there]]] = True
            batch = batch.chosen(~there)
        if len(batch.places):
            self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2].places) < 2 * len(self.levels[-1].places):
            self.levels.append(self._merged(self.levels.pop(-2), self.levels.pop()))

    def _merged(self, a: Level, b: Level) -> Level:
        falls, _ = merge_scan(a, b)
        return Level(np.append(a.data, b.data), np.insert(a.places, falls, b.places + len(a.data)), np.insert(a.numbers, falls, b.numbers), self.length)


def runs(flags: np.ndarray) -> np.ndarray:
    """First place and end of every run of true flags."""
    return np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8))).reshape(-1, 2)


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """Cut texts into stretches that equal strings share: one row for the starts that contain the same anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in chunks(batch, 2):
                rows, columns = [], [[], [], [], []]
                for i, text in enumerate(own):
                    data = text.encode()
                    anchors, firsts, counts = spans(data, length)
                    digests = [xxhash.xxh3_64_intdigest(data[a : a + n + length - 1]) for a, n in zip(firsts.tolist(), counts.tolist(), strict=True)]
                    for column, values in zip(columns, (anchors.view(np.int64), np.array(digests, np.uint64).view(np.int64), firsts, counts), strict=True):
                        column.append(values)
                    rows.append(np.full(len(firsts), i))
                chosen = part.select([0, 1]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([*chosen.columns, *(pa.array(np.concatenate(c)) for c in columns)], names=["row", "print", "anchor", "digest", "first", "starts"])

    row_type = texts.schema["row"].dataType.simpleString()
    return texts.mapInArrow(cut, f"row {row_type}, print long, anchor long, digest long, first long, starts long")


def _spread(stretches: DataFrame, length: int) -> DataFrame:
    """Add ``key``, which equal strings share, and ``skipped``, the starts before ``data``.

    That is the anchor, unless very many stretches surround it.  Those are cut again
    around anchors nearly as long as the strings, which few of them have in common.
    """
    anchor = length - length // 16

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "anchor", "digest", "skipped", "data"]
        for batch in batches:
            crowded = batch.column("crowded")
            few = batch.filter(pc.invert(crowded))
            yield pa.RecordBatch.from_arrays([few["anchor"], few["anchor"], few["digest"], pa.array(np.zeros(len(few), np.int64)), few["data"]], names=names)
            rows = []
            for own in batch.filter(crowded).to_pylist():
                keys, firsts, counts = spans(own["data"], length, anchor)
                for key, first, count in zip(keys.view(np.int64).tolist(), firsts.tolist(), counts.tolist(), strict=True):
                    rows.append((key, own["anchor"], own["digest"], first, own["data"][first : first + count + length - 1]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "data" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names=names)

    return stretches.select("anchor", "digest", "data", "crowded").mapInArrow(spread, "key long, anchor long, digest long, skipped long, data binary")


def repeated_starts(stretches: Iterable[tuple[int, bytes]], length: int) -> Iterator[list[np.ndarray]]:
    """The runs of repeated starts of each stretch, given as ``key, data`` in the order of keys.

    Equal strings have equal keys, so a full index is given up at the next key.  The
    work thus grows with the stretches, not with their number in a task times itself.
    """
    index, held, sizes, waiting, total, last = SuffixIndex(length), [], [], 0, 0, None

    def add() -> None:
        data = np.frombuffer(b"".join(held), np.uint8)
        ends = np.cumsum([len(x) for x in held])
        index.add(data, np.concatenate([np.arange(e - len(x), e - length + 1) for e, x in zip(ends.tolist(), held, strict=True)]))

    def found() -> list[np.ndarray]:
        ends = np.cumsum(sizes).tolist()
        return [runs(index.repeated[end - size : end]) for end, size in zip(ends, sizes, strict=True)]

    for key, data in stretches:
        if key != last and total >= BATCH // 2:
            if held:
                add()
            yield found()
            index, held, sizes, waiting, total = SuffixIndex(length), [], [], 0, 0
        last = key
        held.append(data)
        sizes.append(len(data) - length + 1)
        waiting, total = waiting + sizes[-1], total + sizes[-1]
        if waiting >= BATCH:
            add()
            held, waiting = [], 0
    if held:
        add()
    yield found()


def _search(stretches: DataFrame, length: int) -> DataFrame:
    """Find the repeated starts inside different stretches around the same anchor; returns ``anchor, digest, at, count``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[tuple[int, int, int]] = []

        def rows() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for key, anchor, digest, skipped, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    names.append((anchor, digest, skipped))
                    yield key, data

        for found in repeated_starts(rows(), length):
            marks = [(anchor, digest, skipped + a, b - a) for (anchor, digest, skipped), own in zip(names, found, strict=False) for a, b in own.tolist()]
            del names[: len(found)]
            if marks:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*marks, strict=True)], names=["anchor", "digest", "at", "count"])

    by_key = _spread(stretches, length).repartition("key").sortWithinPartitions("key")
    return by_key.mapInArrow(search, "anchor long, digest long, at long, count long")


def _may_be_in(rows: DataFrame) -> Column:
    """A test that holds for every row in ``rows`` and few others, so that other texts need not be shuffled."""
    slot = F.pmod(F.xxhash64(*KEY), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = rows.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def test(slots: pd.Series) -> pd.Series:
        return pd.Series((shared.value[slots // 64] >> (slots.to_numpy() % 64)) & 1 == 1)

    return test(slot)


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers, all its occurrences included.

    Returns one row per input row: ``doc_id, n_bytes, n_removed, n_spans, kept``,
    the last being the remaining UTF-8 bytes; a cut can fall inside a character.
    The columns named in ``carry`` come along as the struct ``carried``.

    Texts are first cut into stretches in a way that depends on their content
    only, so equal strings lie in stretches with the same anchor.  Equal stretches
    are counted and repeat as a whole.  Only where different stretches share an
    anchor do suffix arrays look for what they have in common, one family of
    arrays per task.  Thousands of copies of a text thus cost one comparison.

    A null text counts as empty.  Rows that repeat an id are separate texts.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc_id = F.col(id_col)
    texts = docs.select(F.coalesce(doc_id, F.lit(-1).cast(docs.schema[id_col].dataType)).alias("row"), F.crc32(text).alias("print"), text.alias("text"), F.struct(doc_id.alias("doc_id"), *([F.struct(*carry).alias("carried")] if carry else [])).alias("own"))
    cuts = cut_lineage(_cut(texts.select(*KEY, "text"), length))
    kind = ["anchor", "digest"]
    kinds = cut_lineage(cuts.groupBy(*kind).agg(F.count(F.lit(1)).alias("copies"), F.min("starts").alias("starts"), F.min(F.struct(*KEY, "first")).alias("sample")))
    shared = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor", (F.col("kinds") > CROWD).alias("crowded"))
    wanted = kinds.join(shared, "anchor").groupBy("sample.row", "sample.print").agg(F.collect_list(F.struct("sample.first", "starts", "crowded", *kind)).alias("cuts"))
    wanted = cut_lineage(wanted)
    data = F.encode("text", "UTF-8")

    def stretch(c: Column) -> Column:
        return F.struct(*[c[k].alias(k) for k in (*kind, "crowded")], F.substring(data, c["first"].cast("int") + 1, c["starts"].cast("int") + length - 1).alias("data"))

    stretches = texts.where(_may_be_in(wanted)).join(wanted, KEY).select(F.explode(F.transform("cuts", stretch)).alias("c")).select("c.*")
    partly = _search(stretches, length)
    whole = kinds.where("copies > 1").select(*kind, F.lit(0).cast("long").alias("at"), F.col("starts").alias("count"))
    marks = whole.unionAll(partly.join(kinds.where("copies = 1").select(*kind), kind))
    covered = cuts.join(marks, kind).groupBy(*KEY).agg(F.collect_list(F.struct((F.col("first") + F.col("at")).alias("from"), "count")).alias("spans"))
    covered = cut_lineage(covered)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in chunks(batch, 1):
                out: list[list] = [[], [], [], []]
                for text, found in zip(own, part.column(2), strict=True):
                    data = text.encode()
                    edges = np.zeros(len(data) + 1, np.int64)
                    if found.is_valid:
                        first, count = (found.values.field(i).to_numpy() for i in (0, 1))
                        np.add.at(edges, first, 1)
                        np.add.at(edges, first + count + length - 1, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    for column, value in zip(out, (len(data), len(data) - len(kept), len(runs(gone)), kept), strict=True):
                        column.append(value)
                arrays = [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(out)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=["own", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = _may_be_in(covered)
    clean = texts.where(~marked).select("own", "text", F.lit(None).cast(covered.schema["spans"].dataType).alias("spans"))
    joined = texts.where(marked).join(covered, KEY, "left").select("own", "text", "spans").unionAll(clean)
    kinds_out = [T.StructField(n, T.BinaryType() if n == "kept" else T.LongType()) for n in ("n_bytes", "n_removed", "n_spans", "kept")]
    found = joined.mapInArrow(drop, T.StructType([joined.schema["own"], *kinds_out]))
    return found.select("own.*", "n_bytes", "n_removed", "n_spans", "kept")
