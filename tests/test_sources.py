"""Source decoding, assembly and numbering against plain-Python statements of the rules."""

from __future__ import annotations

import pytest
from brute import current_delivery, decode, ingest, load, members, rejected

from cobscope import tables
from cobscope.sources import landing, records
from cobscope.sources.lines import source_lines

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SCALES)
def test_source_ingest(spark, data_dir, sf):
    expected = ingest(load(data_dir, sf, "source_files"))
    got = {
        r.source_id: (r.text, r.encoding, r.modified_at, r.length)
        for r in landing.source_ingest(tables.listing(spark, f"{data_dir}/{sf}")).collect()
    }
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k][:2] == expected[k][:2], k
        assert got[k][3] == expected[k][3]


@pytest.mark.parametrize("sf", SCALES)
def test_quarantine_and_versions(spark, data_dir, sf):
    rows = load(data_dir, sf, "source_files")
    current = current_delivery(rows)
    bad = {}
    for r in rows:
        if rejected(r["content"]):
            key = (r["path"], r["modified_at"], r["content"])
            bad[key] = bad.get(key, 0) + 1
    got = landing.quarantine_report(tables.listing(spark, f"{data_dir}/{sf}")).collect()
    assert len(got) == len(bad)
    assert sum(r.copies for r in got) == sum(bad.values())
    for r in got:
        cur = current[r.source_id]
        assert r.reason == ("empty" if r.length == 0 else "binary")
        if r.is_current:
            assert cur["modified_at"] == r.modified_at and rejected(cur["content"])
    versions = {r.source_id: r for r in landing.source_versions(tables.listing(spark, f"{data_dir}/{sf}")).collect()}
    for path, cur in current.items():
        v = versions[path]
        assert v.row_count == sum(1 for r in rows if r["path"] == path)
        assert v.contents == len({r["content"] for r in rows if r["path"] == path})
        assert v.current_length == cur["length"]
        assert v.current_rejected == rejected(cur["content"])


def test_source_scan_glob(spark, data_dir):
    rows = load(data_dir, "sf0.01", "source_files")
    current = current_delivery(rows)
    expected = {p: r["content"].decode("utf-8", "replace") for p, r in current.items() if p.endswith(".cbl")}
    got = {r.source_id: r.text for r in landing.source_scan(tables.listing(spark, f"{data_dir}/sf0.01"), "*.cbl").collect()}
    assert got == expected


@pytest.mark.parametrize("sf", SCALES)
def test_records_to_sources(spark, data_dir, sf):
    expected = members(load(data_dir, sf, "source_records"))
    got = {
        r.source_id: (r.text, r.cards, r.first_record, r.last_record, r.loaded_at)
        for r in records.records_to_sources(tables.records(spark, f"{data_dir}/{sf}")).collect()
    }
    assert got == expected


def test_lines_do_not_depend_on_partitioning(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    corpus = tables.corpus(spark, base)
    one = source_lines(corpus.coalesce(1)).exceptAll(source_lines(corpus.repartition(7)))
    assert one.count() == 0


def test_decode_cp037_matches_spark(spark):
    sample = bytes(range(64, 256))
    df = spark.createDataFrame([(bytearray(sample),)], "content binary")
    from pyspark.sql import functions as F

    from cobscope.functions.encodings import decode_text

    text = df.select(decode_text(F.col("content"), F.lit("IBM037")).alias("t")).first().t
    assert text == sample.decode("cp037")
    assert decode(sample)[1] in ("UTF-8", "ISO-8859-1", "IBM037")


def test_card_records_are_shuffled_once(spark, data_dir):
    from cobscope import tables
    from cobscope.sources.records import member_lines

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = member_lines(tables.records(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "ReusedExchange" in plan
