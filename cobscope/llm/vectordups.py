"""Near-duplicate vectors by cosine, compared tile by tile with the strongest directions first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobscope.llm.blocks import finite, in_blocks, spread_hot
from cobscope.llm.components import connected_components
from cobscope.session import cut_lineage

#: Vectors in a tile, and rows of a tile that are compared at once.
TILE, STRIP = 2048, 256
#: Room for rounding: bounds are that much wider, and cosines that near the threshold are computed again.
SLACK = 1e-9
#: Tile pairs of one group are listed by this many tasks.
LISTERS = 16


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, also where squares would overflow or vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For every length of vectors ``v``, its principal axes as columns, strongest first.

    Every task adds up the products of its vectors' components, and Spark adds up
    those sums.  The driver gets one matrix with as many rows and columns as the
    vectors have components.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows in _matrices(batch.column(0)):
                unit = unit_rows(rows)
                sums[unit.shape[1]] = sums.get(unit.shape[1], 0) + unit.T @ unit
        for size, found in sums.items():
            places = np.arange(size * size)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size * size, size)), pa.array(places), pa.array(found.ravel())], names=["size", "place", "value"])

    summed = vectors.select("v").mapInArrow(moments, "size long, place long, value double").groupBy("size", "place").agg(F.sum("value").alias("value"))
    table = summed.orderBy("size", "place").toArrow()
    sizes, values = table["size"].to_numpy(), table["value"].to_numpy()
    return {int(s): np.linalg.eigh(values[sizes == s].reshape(s, s))[1][:, ::-1] for s in np.unique(sizes)}


def _matrices(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """The vectors of a column, one matrix for each run of equally long ones."""
    sizes = np.diff(lists.offsets.to_numpy())
    edges = np.concatenate(([0], np.flatnonzero(np.diff(sizes)) + 1, [len(sizes)]))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if b > a:
            yield lists.slice(a, b - a).flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)


class Tile:
    """Unit vectors, their coordinates on the principal axes, and how much length is left after each slab of those."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        self.unit = unit_rows(vectors)
        self.turned = self.unit @ axes
        width = self.turned.shape[1]
        self.slabs = [0, *(e for e in (8, 16, 32, 64, 128, 256, 512) if e < width), width]
        squares = np.cumsum(self.turned[:, ::-1] ** 2, axis=1)[:, ::-1]
        self.rest = np.sqrt(np.hstack([squares, np.zeros((len(squares), 1))])[:, self.slabs])


def near_pairs(a: Tile, b: Tile, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``i`` in ``a`` and ``j`` in ``b`` of all vectors whose cosine reaches ``threshold``, strip by strip.

    Products grow slab by slab.  What the other slabs can add is at most the
    product of the lengths left, so pairs that cannot reach the threshold drop
    out.  Once few are left, only those go on.
    """
    steps = list(zip(a.slabs[:-1], a.slabs[1:], range(1, len(a.slabs)), strict=True))
    for top in range(0, len(a.unit), STRIP):
        rows = slice(top, top + STRIP)
        sums = np.zeros((len(a.unit[rows]), len(b.unit)))
        for done, (start, end, n) in enumerate(steps, 1):
            sums += a.turned[rows, start:end] @ b.turned[:, start:end].T
            alive = sums + np.outer(a.rest[rows, n], b.rest[:, n]) >= threshold - SLACK
            if np.count_nonzero(alive) * 16 < alive.size:
                break
        i, j = np.nonzero(alive)
        sums = sums[i, j]
        i = i + top
        for start, end, n in steps[done:]:
            sums = sums + np.einsum("ij,ij->i", a.turned[i, start:end], b.turned[j, start:end])
            alive = sums + a.rest[i, n] * b.rest[j, n] >= threshold - SLACK
            i, j, sums = i[alive], j[alive], sums[alive]
        close = np.flatnonzero(np.abs(sums - threshold) <= SLACK)
        sums[close] = [float(a.unit[x] @ b.unit[y]) for x, y in zip(i[close].tolist(), j[close].tolist(), strict=True)]
        linked = sums >= threshold
        yield i[linked], j[linked]


def merge(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the trees of linked nodes; every node then points to the least node of its tree."""
    while len(i):
        a, b = roots[i], roots[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compare(pairs: DataFrame, threshold: float, axes: dict[int, np.ndarray]) -> DataFrame:
    """For the vectors of every pair of tiles: how many others they link with, and one linked vector that stands for all."""
    shared = pairs.sparkSession.sparkContext.broadcast(axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for batch in batches:
            for alone, second, rows in zip(*(batch.column(c) for c in ("alone", "second", "rows")), strict=True):
                members = rows.values
                kinds, copies = (members.field(c).to_numpy() for c in ("kind", "copies"))
                vectors = next(_matrices(members.field("v")))
                own = (kinds, copies, Tile(vectors, shared.value[vectors.shape[1]]))
                if not alone.as_py() and not second.as_py():
                    first = own
                    continue
                left = own if alone.as_py() else first
                shift = 0 if alone.as_py() else len(left[0])
                kinds, copies = (left[c] if not shift else np.append(left[c], own[c]) for c in (0, 1))
                links, roots = np.zeros(len(kinds)), np.arange(len(kinds))
                for i, j in near_pairs(left[2], own[2], threshold):
                    if not shift:
                        i, j = i[i < j], j[i < j]
                    j = j + shift
                    links += np.bincount(i, copies[j], len(kinds)) + np.bincount(j, copies[i], len(kinds))
                    roots = merge(roots, i, j)
                hit = links > 0
                if hit.any():
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (kinds[hit], links[hit].astype(np.int64), kinds[roots[hit]])], names=["kind", "links", "root"])

    return pairs.select("alone", "second", "rows").mapInArrow(run, "kind long, links long, root long")


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label"
) -> DataFrame:
    """Link vectors of the same group whose cosine is ``threshold`` or more.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (least id reachable, its own included) and
    ``kept`` (whether that is its own id).

    Equal vectors are folded into one first.  The rest is sorted by its
    coordinate on the strongest axis and cut into tiles.  Two tiles meet only if
    those coordinates lie near enough, each pair as a unit of work of its own, and
    pass on counts and one link per vector, however many pairs are alike.

    Vectors that are null, zero or hold null or non-finite components, and rows
    with a null group or id, link with nothing; with a null id, ``component_id``
    is null and ``kept`` true.  Vectors of different lengths never link.  Rows
    that repeat an id are vectors of their own.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(vector_col).cast("array<double>").alias("v"))
    fit = F.col("id").isNotNull() & F.col("group").isNotNull() & finite(F.col("v")) & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("fit", fit)
    usable = rows.where("fit").select("id", "group", "v", F.xxhash64("group", "v").alias("print"))
    folded = usable.groupBy("print", "group", "v").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    kinds = cut_lineage(folded.withColumn("kind", F.monotonically_increasing_id()))
    axes = principal_axes(kinds)
    shared = spark.sparkContext.broadcast({size: turn[:, 0] for size, turn in axes.items()})

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [unit_rows(x) @ shared.value[x.shape[1]] for x in _matrices(batch.column("v"))]
            sizes = np.diff(batch.column("v").offsets.to_numpy()).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), pa.array(np.concatenate(found or [np.empty(0)]))], names=[*batch.schema.names, "size", "lead"])

    group_type = kinds.schema["group"].dataType.simpleString()
    led = kinds.select("group", "kind", "copies", "v").mapInArrow(lead, f"`group` {group_type}, kind long, copies long, v array<double>, size long, lead double")
    tiles = cut_lineage(in_blocks(led, ["group", "size"], ["lead", "kind"], TILE))

    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK
    spans = tiles.select("group", "size", "low", "high", "block", F.pmod(F.xxhash64("block"), F.lit(LISTERS)).cast("int").alias("lister"))
    others = spans.select("group", "size", *[F.col(c).alias(f"other_{c}") for c in ("low", "high", "block")], F.explode(F.sequence(F.lit(0), F.lit(LISTERS - 1))).alias("lister"))
    near = (F.col("low") <= F.col("other_high") + reach) & (F.col("other_low") <= F.col("high") + reach)
    pairs = spans.join(others, ["group", "size", "lister"]).where((F.col("block") <= F.col("other_block")) & near).select(F.col("block").alias("a"), F.col("other_block").alias("b"), (F.col("block") == F.col("other_block")).alias("alone"))
    ends = F.when(F.col("alone"), F.array(F.struct(F.col("a").alias("block"), F.lit(False).alias("second")))).otherwise(
        F.array(F.struct(F.col("a").alias("block"), F.lit(False).alias("second")), F.struct(F.col("b").alias("block"), F.lit(True).alias("second")))
    )
    sides = pairs.select("a", "b", "alone", F.inline(ends)).join(tiles.select("block", "rows"), "block")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = cut_lineage(_compare(sides.repartition(tasks, "a", "b").sortWithinPartitions("a", "b", "second"), threshold, axes))

    trees = connected_components(found.where("kind != root").select(F.col("kind").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("kind"), "root")
    links = found.groupBy("kind").agg(F.sum("links").alias("links"))
    rooted = kinds.join(links, "kind", "left").join(trees, "kind", "left").withColumn("root", F.coalesce("root", "kind"))
    leasts = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    known = rooted.join(leasts, "root").select("print", "group", "v", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    left, right = spread_hot(usable, known, "id")
    linked = left.join(right, ["print", "part", "group", "v"]).select("id", "n_links", "component_id")
    rest = rows.where(~F.col("fit")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    kept = F.col("id").eqNullSafe(F.col("component_id"))
    return linked.unionAll(rest).select(F.col("id").alias(id_col), "n_links", "component_id", kept.alias("kept"))
