"""The whole way from documents to packed sequences, on rows that repeat ids and texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

import corpus_pipeline
from cobscope.llm import packing

RNG = random.Random(7)


def _words(n):
    return " ".join("".join(RNG.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def merge():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return packing.Tokenizer(f.read()).merge


def test_one_row_of_each_text_survives(spark, tmp_path, merge):
    a, b, c, d = (_words(200) for _ in range(4))
    # Made up for the test: a text delivered twice under one id, with and without an id, only without one, and in two versions.
    rows = [(1, a), (1, a), (None, b), (2, b), (None, b), (None, c), (None, c), (4, d), (4, d + " end")]
    clashing = [(*r, 5, "x") for r in rows]
    spark.createDataFrame(clashing, "doc_id long, text string, row_key int, root string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 1), (4, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = defaultdict(list)
    for p in corpus_pipeline.run(spark, str(tmp_path)).collect():
        found[p["doc_id"]].append(p["doc_tokens"])
    sizes = {t: len(merge.encode_ordinary(t)) + 1 for t in (a, b, c, d, d + " end")}
    version = found.pop(4)
    assert found == {1: [sizes[a]], 2: [sizes[b]], None: [sizes[c]]}
    assert version in ([sizes[d]], [sizes[d + " end"]])


def test_shared_passages_of_fifty_words_go(spark):
    shared, short, own = _words(51), _words(20), [_words(90) for _ in range(4)]
    texts = [f"{own[0]} {shared} {own[1]}", f"{own[2]} {shared}", f"{own[3]} {short}", short]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeats(spark, docs, "").collect()}
    assert kept == {0: f"{own[0]} {own[1]}", 1: own[2], 2: texts[2], 3: short}


def test_nothing_comes_of_nothing(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
