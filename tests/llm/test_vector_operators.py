"""Near-duplicate vectors and hard negatives against brute force, on small rows with nulls, ties, copies and odd lengths."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from cobscope.llm import negatives, vectordups

RNG = np.random.default_rng(3)
SCHEMA = "vec_id long, embedding array<double>, label int, group string, v string"


def _vectors(n=300, width=12, centres=25):
    """Made up for the test: clusters, exact and scaled copies, nulls, zeros, non-finite, short and empty vectors."""
    middle = RNG.normal(size=(centres, width))
    rows = [(i, (middle[i % centres] + RNG.normal(size=width) * 0.25).tolist(), i % 3) for i in range(n)]
    rows += [(1000 + i, rows[i % 4][1], rows[i % 4][2]) for i in range(40)]
    rows += [(1100 + i, [3 * x for x in rows[i][1]], rows[i][2]) for i in range(10)]
    inf, nan = math.inf, math.nan
    rows += [(2000, None, 1), (2001, [0.0] * width, 1), (2002, [nan] * width, 1), (2003, [inf] + [1.0] * (width - 1), 1), (2004, [None] + [1.0] * (width - 1), 1)]
    rows += [(2005, [1.0] * width, None), (2006, [1.0, 2.0], 1), (2007, [1.0, 2.0], 1), (2008, [], 1), (2100, [1e200] * width, 1), (2101, [1e-200] * width, 1)]
    return [(*r, "clash", "clash") for r in rows]


def _sound(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("threshold", [0.93, 0.6])
def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(vectordups, "TILE", 16)
    rows = _vectors()
    usable = [(i, v, g) for i, v, g, *_ in rows if _sound(v) and g is not None and any(v)]
    unit = {i: np.array(v) / max(map(abs, v)) / np.linalg.norm(np.array(v) / max(map(abs, v))) for i, v, _ in usable}
    links = defaultdict(set)
    for i, v, g in usable:
        for j, w, h in usable:
            if i != j and g == h and len(v) == len(w) and unit[i] @ unit[j] >= threshold:
                links[i].add(j)
    got = {r["vec_id"]: r for r in vectordups.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), threshold).collect()}
    assert len(got) == len(rows)
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        assert tuple(got[i])[1:] == (len(links[i]), min(seen), min(seen) == i)


def test_near_duplicate_vectors_without_rows_or_ids(spark):
    assert vectordups.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, [1.0, 0.0], 1, "", ""), (7, [1.0, 0.0], 1, "", ""), (7, [1.0, 0.0], 1, "", ""), (7, [0.0, 1.0], 1, "", "")]
    got = sorted(map(tuple, vectordups.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == [(7, 0, 7, True), (7, 1, 7, True), (7, 1, 7, True), (None, 0, None, True)]


def test_cosines_at_the_threshold_link(spark):
    rows = [(1, [1.0, 0.0], 1, "", ""), (2, [0.6, 0.8], 1, "", ""), (3, [0.0, 1.0], 1, "", "")]
    got = vectordups.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), threshold=0.8).collect()
    assert {r["vec_id"]: r["component_id"] for r in got} == {1: 1, 2: 2, 3: 2}


def _brute_negatives(rows, anchors, positives, k):
    usable = {i: ([math.floor(256 * x) for x in v], g) for i, v, g, *_ in rows if _sound(v) and g is not None}
    found = set()
    for a in anchors & usable.keys():
        v, label = usable[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i) for i, (w, _) in usable.items() if i != a and len(w) == len(v))
        for p, positive in [x for x in scores if usable[x[1]][1] == label][:positives]:
            hard = [x for x in scores if usable[x[1]][1] != label and 30 * -p <= 100 * -x[0] <= 90 * -p]
            found |= {(a, positive, n, i, -p, -s) for n, (s, i) in enumerate(hard[:k], 1)}
    return found


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BUCKET", 32)
    monkeypatch.setattr(negatives, "ANCHORS", 8)
    rows = [r for r in _vectors() if r[0] < 2100]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = negatives.hard_negatives(df, df.where("vec_id % 10 = 0"), positives=3, k=4)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = _brute_negatives(rows, {r[0] for r in rows if r[0] % 10 == 0}, 3, 4)
    assert len(want) > 100 and set(map(tuple, got.collect())) == want


def test_hard_negatives_of_nothing_and_of_huge_numbers(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(empty, empty).count() == 0
    rows = [(1, [1e7, 1.0], 1, "", ""), (2, [1e6, 0.0], 1, "", ""), (3, [5e5, 3.0], 2, "", ""), (4, [1e308, 0.0], 2, "", ""), (1, None, 1, "", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in negatives.hard_negatives(df, df.where("vec_id = 1")).collect()]
    assert got == [(1, 2, 1, 3, 256**2 * 10**13, 256**2 * (5 * 10**12 + 3))]


def test_buckets_never_drop_a_row_that_reaches_the_floor():
    vectors = RNG.normal(size=(400, 8))
    vectors = np.floor(vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * 500)
    bucket = negatives.Bucket(np.arange(400), np.zeros(400), vectors)
    for anchor in vectors[:40]:
        scores = vectors @ anchor
        for floor in np.quantile(scores, [0, 0.3, 0.9, 0.99, 1]):
            found = bucket.candidates(anchor, float(floor))
            assert set(np.flatnonzero(scores >= floor)) <= set(found.tolist())
        assert len(bucket.candidates(anchor, float(scores.max()))) < 40
