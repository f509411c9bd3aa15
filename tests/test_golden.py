"""Every extractor on the invented payroll program, against hand-derived rows."""

from __future__ import annotations

import pytest
from helpers import collect, sources_df
from golden_program import PAYROLL

from cobscope.operators import blocks, catalogs, embedded_sql, fields, segments, statements
from cobscope.sources.lines import source_lines


@pytest.fixture(scope="module")
def lines(spark):
    df = source_lines(sources_df(spark, [("PAY", PAYROLL)]))
    return df.cache()


def test_line_count(lines):
    assert lines.count() == 77
    assert [r.line_no for r in lines.orderBy("line_no").select("line_no").collect()] == list(range(77))


def test_division_spans(lines):
    assert collect(segments.division_spans(lines)) == sorted(
        [("IDENTIFICATION", 0, 2), ("ENVIRONMENT", 3, 12), ("DATA", 13, 40), ("PROCEDURE", 41, 76)]
    )


def test_data_section_spans(lines):
    assert collect(segments.data_section_spans(lines)) == sorted(
        [("FILE", 14, 21), ("WORKING-STORAGE", 22, 38), ("LINKAGE", 39, 40)]
    )


def test_exec_blocks(lines):
    assert collect(blocks.exec_blocks(lines)) == [
        (1, "DATA", 29, 29, True),
        (2, "DATA", 30, 31, True),
        (3, "DATA", 34, 34, True),
        (4, "DATA", 35, 38, True),
        (5, "PROCEDURE", 69, 69, True),
        (6, "PROCEDURE", 70, 73, True),
        (7, "PROCEDURE", 74, 76, True),
    ]


def test_program_catalog(lines):
    assert collect(catalogs.program_catalog(lines)) == [(1, "PAY-ROLL")]


def test_file_catalog(lines):
    assert collect(catalogs.file_catalog(lines)) == [
        (6, "EMP-FILE", "INDEXED", "DYNAMIC", "WS-FS", "EMP-ID"),
        (11, "RPT-FILE", "LINE SEQUENTIAL", None, None, None),
    ]


def test_file_fields(lines):
    assert collect(fields.file_fields(lines)) == [
        (17, "FILE", 5, "EMP-ID", "9(5)", "Numeric", None, None),
        (18, "FILE", 5, "EMP-COMPANY", "A(20)", "Alphabet", None, None),
        (19, "FILE", 5, "EMP-PAY", "S9(7)V99", "Sign", "PACKED DECIMAL FORM", None),
        (21, "FILE", 1, "RPT-REC", "ZZ9.99", "Zeros", None, None),
    ]


def test_working_storage_fields(lines):
    assert collect(fields.working_storage_fields(lines)) == [
        (23, "WORKING-STORAGE", 1, "WS-FS", "XX", "Alphanumeric", None, None),
        (24, "WORKING-STORAGE", 1, "WS-TITLE", "X(30)", "Alphanumeric", None, "'Pay run'"),
        (25, "WORKING-STORAGE", 1, "WS-TOTAL", "9(9)", "Numeric", "BINARY FORM", "0"),
        (26, "WORKING-STORAGE", 1, "WS-RATE", None, None, "HEXA DECIMAL FORM", None),
        (28, "WORKING-STORAGE", 5, "WS-SLOT", "999", "Numeric", None, None),
        (32, "WORKING-STORAGE", 1, "HV-ID", "S9(9)", "Sign", "BINARY FORM", None),
        (33, "WORKING-STORAGE", 1, "HV-NAME", "X(20)", "Alphanumeric", None, "SPACES"),
        (40, "LINKAGE", 1, "LK-ARG", "X", "Alphanumeric", None, None),
    ]


def test_occurs_tables(lines):
    assert collect(fields.occurs_tables(lines)) == [(28, "WS-SLOT", 12, "IX")]


def test_arithmetic_statements(lines):
    assert collect(statements.arithmetic_statements(lines)) == [
        (59, "ADD", "EMP-PAY WS-TOTAL", None),
        (60, "SUBTRACT", "1 EMP-PAY", "WS-TOTAL"),
        (61, "MULTIPLY", "2 WS-TOTAL", None),
        (62, "DIVIDE", "4 EMP-PAY", "WS-RATE"),
        (64, "COMPUTE", "WS-TOTAL = WS-TOTAL + 1.5", None),
    ]


def test_io_statements(lines):
    assert collect(statements.io_statements(lines)) == [
        (43, "OPEN", "I-O EMP-FILE OUTPUT RPT-FILE", None, False),
        (44, "READ", "EMP-FILE", "WS-TITLE", False),
        (51, "REWRITE", "EMP-REC", None, False),
        (52, "DELETE", "EMP-FILE", None, False),
        (54, "WRITE", "RPT-REC", None, False),
        (56, "CLOSE", "EMP-FILE RPT-FILE", None, False),
        (69, "OPEN", "EMP-CUR", None, True),
        (75, "UPDATE", "EMP SET NAME = :HV-NAME", None, True),
    ]


def test_perform_targets(lines):
    assert collect(statements.perform_targets(lines)) == [(45, "CALC-PARA", "CALC-EXIT"), (46, "SQL-PARA", None)]


def test_sql_declarations(lines):
    assert collect(embedded_sql.sql_declarations(lines)) == [(1, 29, "INCLUDE", "SQLCA"), (4, 36, "DECLARE", "EMP-CUR")]


def test_sql_statements(lines):
    assert collect(embedded_sql.sql_statements(lines)) == [
        (5, 69, "OPEN EMP-CUR"),
        (6, 71, "FETCH EMP-CUR INTO :HV-ID,"),
        (6, 72, ":HV-NAME"),
        (7, 75, "UPDATE EMP SET NAME = :HV-NAME"),
    ]


def test_sql_into_targets(lines):
    assert collect(embedded_sql.sql_into_targets(lines)) == [(6, 0, ":HV-ID"), (6, 1, ":HV-NAME")]


def test_other_jobs(lines):
    markers = lines.sparkSession.createDataFrame([(1, "DIVISION.")], "marker_id int, marker string")
    assert [r.line_no for r in segments.marker_lines(lines, markers).orderBy("line_no").collect()] == [0, 2, 3, 13]
    ranges = lines.sparkSession.createDataFrame(
        [(1, "PAY", "a", None, 2), (2, "PAY", "b", 3, 12), (3, "PAY", "c", 41, None)],
        "request_id bigint, source_id string, range_id string, start_line int, end_line int",
    )
    got = segments.line_ranges(lines, ranges).groupBy("range_id").count().collect()
    assert sorted((r.range_id, r["count"]) for r in got) == [("a", 3), ("b", 10), ("c", 36)]
    assert [r.line_no for r in blocks.declare_section_lines(lines).orderBy("line_no").collect()] == [32, 33]
    assert [r.line_no for r in fields.host_variables(lines).orderBy("line_no").collect()] == [32, 33]
    ev = blocks.evaluate_blocks(lines).collect()
    assert [(r.block_no, r.start_line, r.end_line, r.closed) for r in ev] == [(1, 48, 55, True)]
    assert ev[0].block_text.count("\n") == 7
    cur = embedded_sql.sql_cursors(lines).collect()
    assert [(r.block_no, r.line_no, r.cursor_name) for r in cur] == [(4, 36, "EMP-CUR")]
    dd = fields.data_dictionary(lines).groupBy("scope").count().collect()
    assert sorted((r.scope, r["count"]) for r in dd) == [("DB2", 2), ("FD", 4), ("WS", 8)]
    assert statements.procedure_summary(lines).count() == 13
    es = embedded_sql.exec_summary(lines).groupBy("kind").count().collect()
    assert sorted((r.kind, r["count"]) for r in es) == [("BODY", 4), ("DECLARE", 1), ("INCLUDE", 1), ("INTO", 2)]
