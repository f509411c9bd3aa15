"""What the usage and cross-reference reports say of one small estate made up for the test, worked out by hand."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime, timezone

import pytest
from helpers import sources_df
from pyspark.sql import functions as F

from cobscope.operators import blocks, catalogs, embedded_sql, fields, quality, statements
from cobscope.session import cut_lineage
from cobscope.sources.landing import source_diff_lines
from cobscope.sources.lines import source_lines

PROGRAM = """IDENTIFICATION DIVISION.
PROGRAM-ID. PAYROLL.
ENVIRONMENT DIVISION.
FILE-CONTROL.
    SELECT IN-FILE ASSIGN TO A.
    SELECT OUT-FILE ASSIGN TO B.
    SELECT OLD-FILE ASSIGN TO C.
DATA DIVISION.
FILE SECTION.
FD IN-FILE.
01 IN-REC PIC X(9).
FD OUT-FILE.
01 OUT-REC.
   05 OUT-KEY PIC 9(4) COMP.
WORKING-STORAGE SECTION.
01 TOTAL PIC 9(4) COMP.
01 SPARE PIC X.
EXEC SQL BEGIN DECLARE SECTION END-EXEC.
01 HV PIC X.
EXEC SQL END DECLARE SECTION END-EXEC.
EXEC SQL INCLUDE sqlca END-EXEC.
EXEC SQL DECLARE C1 CURSOR FOR SELECT A FROM PAY.EMP JOIN DEPT END-EXEC.
PROCEDURE DIVISION.
    PERFORM MAIN-PARA.
MAIN-PARA.
    OPEN INPUT IN-FILE OUTPUT OUT-FILE LOG-FILE.
    READ IN-FILE INTO TOTAL.
    WRITE OUT-REC.
    PERFORM STEP-A THRU STEP-B.
    PERFORM STEP-A THRU STEP-B.
    PERFORM NOWHERE.
    EXEC SQL OPEN C1 END-EXEC.
    EXEC SQL FETCH C1 INTO :HV END-EXEC.
    EXEC SQL CLOSE C2 END-EXEC.
    EXEC SQL DELETE FROM EMP WHERE A = :HV END-EXEC.
    CLOSE IN-FILE WITH LOCK.
    STOP RUN.
STEP-A.
    ADD 1 TO TOTAL.
STEP-B.
    EVALUATE TOTAL.
DEAD-PARA.
    PERFORM DEAD-TOO.
DEAD-TOO.
    EXEC SQL UPDATE EMP
        SET A = 1.
"""
PAY, COPY = "/src/PAY.cbl", "LIB(PAYROLL)"
SOURCES = [(PAY, PROGRAM), (COPY, "ID DIVISION.\nPROGRAM-ID. PAYROLL.\n"), ("LIB(SQLCA)", "01 SQLCODE PIC 9.\n")]
OF_THE_ESTATE = {
    # Statements, sources, and statements inside EXEC blocks.
    statements.corpus_verb_frequency: {
        ("ADD", 1, 1, 0), ("PERFORM", 5, 1, 0), ("READ", 1, 1, 0), ("WRITE", 1, 1, 0),
        ("OPEN", 2, 1, 1), ("CLOSE", 2, 1, 1), ("DELETE", 1, 1, 1), ("UPDATE", 1, 1, 1),
    },
    fields.picture_profile: {("Alphanumeric", None, 3, 1, 2), ("Numeric", "BINARY FORM", 2, 1, 1)},
    catalogs.duplicate_program_ids: {("PAYROLL", 2, (PAY, COPY))},
}
WITH_CORPUS = {
    catalogs.program_id_mismatch: {(PAY, 1, "PAYROLL", "PAY")},
    embedded_sql.copybook_usage: {("SQLCA", 1, 1, True)},
}


@pytest.fixture(scope="module")
def stored(spark):
    return sources_df(spark, SOURCES, layout="free").withColumn("origin", F.when(F.col("source_id") == PAY, "file").otherwise("library"))


@pytest.fixture(scope="module")
def lines(stored):
    return cut_lineage(blocks.annotate(source_lines(stored)))


def _rows(df):
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("report", OF_THE_ESTATE, ids=lambda f: f.__name__)
def test_report_of_the_estate(lines, report):
    assert _rows(report(lines)) == OF_THE_ESTATE[report]


@pytest.mark.parametrize("report", WITH_CORPUS, ids=lambda f: f.__name__)
def test_report_on_stored_names(lines, stored, report):
    assert _rows(report(lines, stored)) == WITH_CORPUS[report]


def test_malformed_sources(spark):
    whole = "ID DIVISION.\nPROGRAM-ID. P.\nENVIRONMENT DIVISION.\nDATA DIVISION.\nPROCEDURE DIVISION.\n"
    texts = {
        "whole": whole,
        "empty": "",
        "plain": "NO PROGRAM\n",
        "unnamed": whole.replace("PROGRAM-ID. P.", ""),
        "turned": "PROCEDURE DIVISION.\nDATA DIVISION.\n",
        "open": whole + "EXEC SQL A.\nEXEC SQL B.\nEVALUATE C.\nEXEC SQL D END-EXEC.\n",
    }
    corpus = sources_df(spark, list(texts.items()), layout="free")
    assert _rows(quality.malformed_sources(corpus, source_lines(corpus))) == {
        ("empty", "empty", 1),
        ("plain", "no_division", 1),
        ("unnamed", "no_program_id", 1),
        ("turned", "missing_division", 2),
        ("turned", "division_order", 1),
        ("open", "unclosed_exec", 2),
        ("open", "unclosed_evaluate", 1),
    }


def test_lines_changed_between_deliveries(spark):
    day = [datetime(2026, 1, n, tzinfo=timezone.utc) for n in range(1, 5)]
    texts = [(0, b"A\nA\nB\n"), (0, b"A\nA\nB\n"), (1, b""), (1, b"X\0"), (2, b"B\r\nA\r\nC\r\nC"), (3, b"B\nA\nC\nC\n")]
    rows = [("/p", day[n], len(text), bytearray(text)) for n, text in texts] + [("/once", day[0], 1, bytearray(b"A"))]
    listing = spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary")
    found = source_diff_lines(listing).withColumns({c: F.dayofmonth(c) for c in ("modified_at", "previous_modified_at")})
    digest = [hashlib.sha256(text).hexdigest() for _, text in texts]
    assert _rows(found) == {("/p", 3, digest[4], 1, 2, 1, 4), ("/p", 4, digest[5], 3, 0, 0, 4)}


def test_lines_of_deliveries_are_split_once_and_counted_apart_from_their_path(spark):
    listing = spark.createDataFrame([], "path string, modified_at timestamp, length bigint, content binary")
    plan = source_diff_lines(listing)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode(") == 1
    assert re.search(r"RepartitionByExpression \[path#\d+, version#\d+, line#\d+\]", plan)


def test_deliveries_without_a_time_are_compared_by_content(spark):
    rows = [("/p", None, 2, bytearray(text)) for text in (b"A\nB", b"A\nC", b"A")]
    found = source_diff_lines(spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary"))
    assert sorted(tuple(r) for r in found.select("lines_added", "lines_removed", "lines_after").collect()) == [(1, 0, 2), (1, 1, 2)]
