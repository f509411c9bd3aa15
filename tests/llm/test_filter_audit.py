"""The filter audit against its reference SQL, on whole tables and on small rows with nulls, repeats and empty texts."""

from __future__ import annotations

import duckdb
import pytest

from cobscope.llm import blocks, filters, queries


def _reference(documents, labels):
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("labels", labels)
    return sorted(con.execute(filters.FILTER_AUDIT_SQL).fetchall())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_reference_sql_on_tables(spark, data_dir, sf):
    base = f"{data_dir}/{sf}"
    got = sorted(map(tuple, queries.filter_order_audit(spark, base).collect()))
    tables = [spark.read.parquet(f"{base}/{t}.parquet").toArrow() for t in ("documents", "labels")]
    assert got == _reference(*tables)


@pytest.mark.parametrize("hot", [1000, 3])
def test_matches_reference_sql_on_odd_rows(spark, monkeypatch, hot):
    monkeypatch.setattr(blocks, "HOT", hot)
    long = " ".join(f"w{i}" for i in range(150))
    # Made up for the test: copies across languages, loud, repetitive and odd texts, nulls and blanks.
    texts = [long, long, long + " #", long.upper(), "a " * 200, None, "", " \n", "é" * 9 + "A", long, "x", "x", long] + ["copy"] * 40
    rows = [(i, t, (None, "", "en", "fr")[i % 4], "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, bits int").repartition(4)
    labels = spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(0, 60, 2)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    found = filters.filter_audit(docs, labels)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = sorted(map(tuple, found.collect()))
    assert len(got) == 3 * 120 * 5 and got == _reference(docs.toArrow(), labels.toArrow())


def test_repeated_and_missing_ids_count_as_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    rows = [(1, "a", "en"), (1, "a", "en"), (2, "a", "en"), (None, "a", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    first = filters.filter_audit(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [tuple(r)[3:9] for r in first] == [(3, 1, 0, 0, 0, 0)]
    assert filters.filter_audit(docs.limit(0), labels).count() == 0
