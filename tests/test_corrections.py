"""Tabs between words, statements that look like sections, and marker tables larger than one group."""

from __future__ import annotations

from helpers import sources_df

from cobscope.operators import control_flow, embedded_sql, fields, segments
from cobscope.sources.lines import source_lines


def _lines(spark, *body):
    return source_lines(sources_df(spark, [("S", "\n".join(body) + "\n")], layout="free"))


def test_value_after_a_tab(spark):
    lines = _lines(spark, "DATA DIVISION.", "WORKING-STORAGE SECTION.", "01 A PIC X VALUE\t'Q'.")
    assert [r["value"] for r in fields.working_storage_fields(lines).collect()] == ["'Q'"]


def test_exec_markers_with_tabs(spark):
    lines = _lines(spark, "PROCEDURE DIVISION.", "MAIN-PARA.", "EXEC\tSQL\tCOMMIT\tEND-EXEC.")
    assert [r["sql_text"].strip() for r in embedded_sql.sql_statements(lines).collect()] == ["COMMIT"]


def test_exit_section_is_no_header(spark):
    lines = _lines(spark, "PROCEDURE DIVISION.", "FIRST SECTION.", "P1.", "EXIT SECTION.")
    assert {(r["name"], r["kind"]) for r in control_flow.paragraph_catalog(lines).collect()} == {("FIRST", "SECTION"), ("P1", "PARAGRAPH")}


def test_markers_in_several_groups(spark):
    lines = _lines(spark, "alpha beta", "gamma")
    markers = spark.createDataFrame([(1, "alpha"), (2, "beta"), (3, "gamma"), (4, "none"), (5, "a")], "marker_id int, marker string")
    found = {(r["line_no"], r["marker_id"]) for r in segments.marker_lines(lines, markers, group=2).collect()}
    assert found == {(0, 1), (0, 2), (0, 5), (1, 3), (1, 5)}
