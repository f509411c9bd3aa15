"""Malformed and unusual input, each case a tiny free-format program built here.

Inputs that start with a level number are placed under DATA DIVISION and
WORKING-STORAGE SECTION; the others under PROCEDURE DIVISION.  Line numbers in
the expectations count from the input's first line.
"""

from __future__ import annotations

import pytest
from helpers import sources_df

from cobscope.operators import blocks, embedded_sql, fields, statements
from cobscope.sources.lines import source_lines

HEADER = 2


def program(spark, *lines):
    body = list(lines)
    data = body[0].split(" ")[0].isdigit()
    head = ["DATA DIVISION.", "WORKING-STORAGE SECTION."] if data else ["PROCEDURE DIVISION.", "MAIN-PARA."]
    text = "\n".join(head + body) + "\n"
    return source_lines(sources_df(spark, [("S", text)], layout="free"))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("line_no").collect()] if "line_no" in df.columns else [
        tuple(r[c] for c in cols) for r in df.collect()
    ]


def test_occurs_with_index(spark):
    lines = program(spark, "10 T-ID PIC S9(5)V OCCURS 10 TIMES INDEXED BY I")
    assert rows(fields.working_storage_fields(lines), "picture", "category") == [("S9(5)V", "Sign")]
    assert rows(fields.occurs_tables(lines), "occurs", "indexed_by") == [(10, "I")]


def test_perform_thru_is_no_open(spark):
    lines = program(spark, "PERFORM P-OPEN THRU P-OPEN-EXIT.")
    assert rows(statements.perform_targets(lines), "target", "thru") == [("P-OPEN", "P-OPEN-EXIT")]
    assert statements.io_statements(lines).count() == 0


def test_add_giving(spark):
    lines = program(spark, "ADD X TO Y GIVING Z.")
    assert rows(statements.arithmetic_statements(lines), "operands", "giving") == [("X Y", "Z")]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("PERFORM 3 TIMES", []),
        ("PERFORM P1 3 TIMES", [("P1", None)]),
        ("perform a through b.", [("A", "B")]),
        ("PERFORM UNTIL X > 1", []),
    ],
)
def test_perform_forms(spark, line, expected):
    lines = program(spark, line)
    assert rows(statements.perform_targets(lines).where("line_no > 1"), "target", "thru") == expected


def test_filler_value_with_doubled_quote(spark):
    lines = program(spark, "05 PIC X VALUE 'It''s. ok'.")
    assert rows(fields.working_storage_fields(lines), "name", "value") == [("FILLER", "'It''s. ok'")]


def test_value_then_usage(spark):
    lines = program(spark, "05 MAX-VALUE PIC 9V9 VALUE 1.5 COMP-3.")
    assert rows(fields.working_storage_fields(lines), "value", "usage") == [("1.5", "PACKED DECIMAL FORM")]


def test_occurs_depending_is_not_a_field(spark):
    lines = program(spark, "05 T OCCURS 1 TO 9 DEPENDING ON N.")
    assert rows(fields.occurs_tables(lines), "occurs") == [(9,)]
    assert fields.working_storage_fields(lines).count() == 0


def test_write_display_record(spark):
    lines = program(spark, "WRITE DISPLAY-REC.")
    assert rows(statements.io_statements(lines), "verb", "operands") == [("WRITE", "DISPLAY-REC")]


def test_insert_into_table(spark):
    lines = program(spark, "EXEC SQL INSERT INTO S.T VALUES (1) END-EXEC.")
    assert rows(embedded_sql.sql_into_targets(lines), "target") == [("S.T",)]


def test_stray_closer_then_one_line_block(spark):
    lines = program(spark, "END-EXEC", "EXEC SQL COMMIT END-EXEC.")
    got = rows(blocks.exec_blocks(lines), "start_line", "end_line", "closed")
    assert got == [(HEADER + 1, HEADER + 1, True)]


def test_period_ends_evaluate(spark):
    lines = program(spark, "EVALUATE A", "WHEN 1 CONTINUE.", "EVALUATE B", "END-EVALUATE.")
    got = rows(blocks.evaluate_blocks(lines), "start_line", "end_line", "closed")
    assert got == [(HEADER, HEADER + 1, False), (HEADER + 2, HEADER + 3, True)]


def test_inline_comment_hides_verbs(spark):
    lines = program(spark, "ADD 1 TO X. *> then CLOSE it")
    assert rows(statements.arithmetic_statements(lines), "operands") == [("1 X",)]
    assert statements.io_statements(lines).count() == 0


def test_comment_word_value_is_ignored(spark):
    lines = program(spark, "05 A PIC X. *> its value is set later")
    assert rows(fields.working_storage_fields(lines), "value") == [(None,)]


def test_comment_marker_inside_literal(spark):
    lines = program(spark, "05 A PIC X(4) VALUE '*> A'.")
    assert rows(fields.working_storage_fields(lines), "value") == [("'*> A'",)]


def test_edited_picture_is_no_comment(spark):
    lines = program(spark, "05 A PIC --,--9.99.")
    assert rows(fields.working_storage_fields(lines), "picture", "category") == [("--,--9.99", None)]


def test_unnamed_items(spark):
    lines = program(spark, "05 OCCURS 3 PIC X.")
    assert rows(fields.working_storage_fields(lines), "name") == [("FILLER",)]
    assert rows(fields.occurs_tables(lines), "name", "occurs") == [("FILLER", 3)]
    lines = program(spark, "05 COMP-2.")
    assert rows(fields.working_storage_fields(lines), "name", "usage") == [("FILLER", "HEXA DECIMAL FORM")]


def test_occurs_on_continuation_line(spark):
    lines = program(spark, "05 T PIC X", "OCCURS 4 TIMES.")
    assert rows(fields.working_storage_fields(lines), "name") == [("T",)]
    assert rows(fields.occurs_tables(lines), "line_no", "name", "occurs") == [(HEADER + 1, None, 4)]


def test_later_sections_keep_their_names(spark):
    lines = program(spark, "01 A PIC X.", "SCREEN SECTION.", "01 B PIC X.")
    assert rows(fields.working_storage_fields(lines), "name", "section") == [
        ("A", "WORKING-STORAGE"),
        ("B", "SCREEN"),
    ]


def test_divide_remainder(spark):
    lines = program(spark, "DIVIDE A BY B GIVING C REMAINDER D.")
    assert rows(statements.arithmetic_statements(lines), "operands", "giving") == [("A B", "C REMAINDER D")]


@pytest.mark.parametrize(
    "body, expected",
    [
        (["EXEC SQL FETCH C INTO", ":A END-EXEC."], [":A"]),
        (["EXEC SQL FETCH C INTO :A,", "*> note", ":B END-EXEC."], [":A", ":B"]),
        (["EXEC SQL FETCH C INTO :A :AI, :B INDICATOR :BI, :C END-EXEC."], [":A :AI", ":B INDICATOR :BI", ":C"]),
    ],
)
def test_into_targets(spark, body, expected):
    lines = program(spark, *body)
    got = [r.target for r in embedded_sql.sql_into_targets(lines).orderBy("ordinal").collect()]
    assert got == expected


def test_execute_inside_block(spark):
    lines = program(spark, "EXEC SQL", "EXECUTE S1", "END-EXEC.")
    assert rows(blocks.exec_blocks(lines), "start_line", "end_line", "closed") == [(HEADER, HEADER + 2, True)]


def test_dash_comment_inside_sql(spark):
    lines = program(spark, "EXEC SQL", "-- Get it.", "COMMIT", "END-EXEC.")
    assert rows(blocks.exec_blocks(lines), "start_line", "end_line", "closed") == [(HEADER, HEADER + 3, True)]
    got = rows(embedded_sql.sql_statements(lines), "line_no", "sql_text")
    assert got == [(HEADER + 1, "-- Get it."), (HEADER + 2, "COMMIT")]


def test_no_division_headers(spark):
    text = "PERFORM A.\nEXEC SQL COMMIT END-EXEC.\nEVALUATE X\nEND-EVALUATE.\n"
    lines = source_lines(sources_df(spark, [("S", text)], layout="free"))
    from cobscope.operators import catalogs, segments

    assert segments.division_spans(lines).count() == 0
    assert catalogs.file_catalog(lines).count() == 0
    assert blocks.exec_blocks(lines).count() == 1
    assert blocks.evaluate_blocks(lines).count() == 1
    assert statements.perform_targets(lines).count() == 1


def test_null_and_empty_text(spark):
    df = spark.createDataFrame([("N", None), ("E", "")], "source_id string, text string")
    assert source_lines(df).count() == 0


def test_line_endings_do_not_change_rows(spark):
    from golden_program import PAYROLL

    crlf = PAYROLL.replace("\n", "\r\n")
    bare = PAYROLL.rstrip("\n")
    df = sources_df(spark, [("LF", PAYROLL), ("CRLF", crlf), ("NOEND", bare)])
    got = source_lines(df).groupBy("source_id").count().collect()
    assert sorted((r.source_id, r["count"]) for r in got) == [("CRLF", 77), ("LF", 77), ("NOEND", 77)]
    per = source_lines(df).select("line_no", "stmt").distinct().count()
    assert per == 77
