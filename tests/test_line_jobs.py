"""Line-level jobs against plain-Python statements of their rules on the real tables."""

from __future__ import annotations

import math
import re

import pytest
from brute import ingest, layout, load, members, split_lines
from pyspark.sql import functions as F

from cobscope import jobs, tables


@pytest.fixture(scope="module")
def texts(data_dir):
    def build(sf):
        files = ingest(load(data_dir, sf, "source_files"))
        mems = members(load(data_dir, sf, "source_records"))
        return {k: v[0] for k, v in files.items()} | {k: v[0] for k, v in mems.items()}

    return build


def test_sequence_number_check(spark, data_dir, texts):
    expected = set()
    for sid, t in texts("sf0.1").items():
        if layout(t) != "fixed":
            continue
        prev = None
        for i, line in enumerate(split_lines(t)):
            if re.fullmatch(r"[0-9]{6}", line[:6]):
                v = int(line[:6])
                if prev is not None and v <= prev[1]:
                    expected.add((sid, i, v, prev[0], prev[1]))
                prev = (i, v)
    got = {tuple(r) for r in jobs.sequence_number_check_job(spark, f"{data_dir}/sf0.1").collect()}
    assert got == expected and expected


def test_long_line_check(spark, data_dir, texts):
    expected = set()
    for sid, t in texts("odd").items():
        if layout(t) != "fixed":
            continue
        for i, line in enumerate(split_lines(t)):
            if line[6:7] in ("*", "/"):
                continue
            over = line[72:].strip(" \t")
            if len(over) > 8 or " " in over or "\t" in over:
                expected.add((sid, i, over))
    got = {tuple(r) for r in jobs.long_line_check_job(spark, f"{data_dir}/odd").collect()}
    assert got == expected


def test_line_ranges(spark, data_dir, texts):
    lines = {k: split_lines(v) for k, v in texts("odd").items()}
    expected = set()
    for r in load(data_dir, "odd", "range_requests"):
        src = lines.get(r["source_id"])
        if not src:
            continue
        lo = r["start_line"] if r["start_line"] is not None else -math.inf
        hi = r["end_line"] if r["end_line"] is not None else math.inf
        for i, c in enumerate(src):
            if lo <= i <= hi:
                expected.add((r["request_id"], r["source_id"], r["range_id"], i, c))
    got = {tuple(r) for r in jobs.line_ranges_job(spark, f"{data_dir}/odd").collect()}
    assert got == expected


def test_marker_lines(spark, data_dir, texts):
    markers = load(data_dir, "odd", "search_markers")
    expected = set()
    for sid, t in texts("odd").items():
        for i, c in enumerate(split_lines(t)):
            for m in markers:
                if m["marker"] in c:
                    expected.add((sid, i, m["marker_id"], m["marker"], c))
    got = {tuple(r) for r in jobs.marker_lines_job(spark, f"{data_dir}/odd").collect()}
    assert got == expected


def test_metrics_are_consistent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    pm = {r.source_id: r for r in jobs.program_metrics_job(spark, base).collect()}
    assert all(r.lines == r.code_lines + r.comment_lines + r.blank_lines for r in pm.values())
    per_div = jobs.division_line_counts_job(spark, base).groupBy("source_id").agg(
        F.sum("lines").alias("lines"), F.sum("comment_lines").alias("comments")
    )
    for r in per_div.collect():
        assert (r.lines, r.comments) == (pm[r.source_id].lines, pm[r.source_id].comment_lines)
    inv = {r.source_id: r for r in jobs.program_inventory_job(spark, base).collect()}
    assert inv.keys() == pm.keys()
    assert all(inv[k].lines == pm[k].lines and inv[k].code_lines == pm[k].code_lines for k in pm)


def test_field_hierarchy_matches_stack_walk(spark, data_dir):
    from cobscope.operators import fields, segments

    base = f"{data_dir}/odd"
    lines = tables.corpus_lines(spark, base)
    data = segments.with_divisions(lines).where(F.col("division") == "DATA")
    rows = data.select(
        "source_id", "section", "line_no", fields.item_level().alias("level"), fields.item_name().alias("name")
    ).where(F.col("level").between(1, 49) | (F.col("level") == 77))
    groups = {}
    for r in rows.collect():
        groups.setdefault((r.source_id, r.section), []).append(r)
    expected = {}
    for (sid, _), nodes in groups.items():
        nodes.sort(key=lambda r: r.line_no)
        info = {}
        for i, n in enumerate(nodes):
            parent = None
            if n.level not in (1, 77):
                for m in reversed(nodes[:i]):
                    if m.level < n.level:
                        parent = m
                        break
                    if m.level in (1, 77):
                        break
            depth = 0 if parent is None else info[parent.line_no][1] + 1
            path = n.name if parent is None else info[parent.line_no][2] + "." + n.name
            info[n.line_no] = (parent.line_no if parent else None, depth, path)
            expected[(sid, n.line_no)] = (n.level, n.name) + info[n.line_no]
    got = {(r.source_id, r.line_no): (r.level, r.name, r.parent_line, r.depth, r.path)
           for r in fields.field_hierarchy(lines).collect()}
    assert got == expected
