"""Numbering and labelling chunk by chunk gives what a scan of whole sources gives, whatever the size of a chunk."""

from __future__ import annotations

import random

import pytest
from helpers import sources_df
from pyspark.sql import functions as F

from cobscope import tables
from cobscope.operators import chunks
from cobscope.operators.blocks import annotate, store_labelled
from cobscope.sources import records
from cobscope.sources.lines import numbered_lines, source_lines

RNG = random.Random(11)
# Made up for the test: headers, block words and periods in any order.
LINES = [
    "ID DIVISION.", "DATA DIVISION.", "PROCEDURE DIVISION.", "FILE SECTION.", "LOCAL SECTION.", "EXEC SQL BEGIN DECLARE SECTION END-EXEC",
    "EXEC SQL", "EXEC CICS", "END-EXEC", "END-EXEC.", "EXEC SQL A END-EXEC", "EVALUATE X", "END-EVALUATE", "END-EVALUATE.", "EVALUATE Y.", "MOVE A TO B", "MOVE B TO C", "STOP.", "",
]


def scan(lines):
    """The labels of a source's lines, one after the other."""
    division = section = None
    depth, number, out = {"EXEC": 0, "EVALUATE": 0}, {"EXEC": 0, "EVALUATE": 0}, []
    for line in lines:
        words = line.rstrip(".").split()
        if "DIVISION" in words:
            division = words[0].replace("ID", "IDENTIFICATION")
        if division == "DATA" and words[1:] == ["SECTION"]:
            section = words[0]
        labels = [division, section if division == "DATA" else None]
        for kind, before in list(depth.items()):
            opens, closes = kind in words, f"END-{kind}" in words
            number[kind] += opens and not before
            after = max(0, before + opens - closes)
            inside = bool(before or opens)
            labels += [number[kind] if inside else None, inside and not after]
            depth[kind] = 0 if line.endswith(".") else after
        out.append(tuple(labels))
    return out


@pytest.mark.parametrize("size", [1, 3, 7, 1024])
def test_labels_do_not_depend_on_chunks(spark, monkeypatch, size):
    monkeypatch.setattr(chunks, "CHUNK", size)
    sources = {f"S{n}": RNG.choices(LINES, k=n * 13) for n in range(1, 9)}
    df = source_lines(spark.createDataFrame([(k, "\n".join(v) + "\n") for k, v in sources.items()], "source_id string, text string").withColumn("layout", F.lit("free")))
    got = {(r[0], r[1]): tuple(r)[2:] for r in annotate(df).select("source_id", "line_no", "division", "section", "exec_block", "exec_closed", "eval_block", "eval_closed").collect()}
    assert got == {(k, i): row for k, v in sources.items() for i, row in enumerate(scan(v))}


@pytest.mark.parametrize("size", [2, 4096])
def test_cards_are_numbered_like_assembled_texts(spark, monkeypatch, size):
    monkeypatch.setattr(records, "CHUNK", size)
    # Made up for the test: cards with line breaks of their own, nulls and gaps.
    cards = ["000100 A", "B", None, "", "C\r", "D\r\nE", "\n", "F\r\r", "\r", "G\n"]
    rows = [("L", f"M{m}", n * 3 + 1, RNG.choice(cards), 1) for m in range(30) for n in range(m % 9 + 1)]
    df = spark.createDataFrame(rows + rows[:40], "library string, member string, record_no long, card string, loaded_at long")
    want = numbered_lines(records.records_to_sources(df).select("source_id", "text"))
    columns = ["source_id", "layout", "line_no", "content"]
    assert sorted(map(tuple, records.member_lines(df).select(columns).collect())) == sorted(map(tuple, want.select(columns).collect()))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_corpus_lines_equal_those_of_assembled_sources(spark, data_dir, sf):
    base = f"{data_dir}/{sf}"
    want = source_lines(tables.corpus(spark, base).select("source_id", "text"))
    got = tables.corpus_lines(spark, base)
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_lines_stored_for_many_reads_are_joined_to_their_labels_once(spark):
    lines = source_lines(sources_df(spark, [("S", "PROCEDURE DIVISION.\nA.\nEXEC SQL COMMIT\nEND-EXEC.\n")], layout="free"))
    stored = store_labelled(lines, often=True)
    assert "Join" not in stored._jdf.queryExecution().executedPlan().toString()
    assert sorted(stored.collect()) == sorted(annotate(lines).collect())


def test_a_line_searches_few_changes(spark):
    text = "\n".join(["PROCEDURE DIVISION."] + ["EXEC SQL A END-EXEC."] * 3000)
    labels = chunks.chunk_labels(source_lines(sources_df(spark, [("S", text)], layout="free")))
    assert labels.selectExpr("max(size(exec.starts))", "sum(size(exec.starts))").first() == (128, 3000)


def test_names_of_the_corpus_need_no_texts(spark, data_dir):
    corpus = tables.corpus(spark, f"{data_dir}/odd").select("source_id")
    names = tables.corpus_names(spark, f"{data_dir}/odd").select("source_id")
    assert names.exceptAll(corpus).count() == corpus.exceptAll(names).count() == 0
