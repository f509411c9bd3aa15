"""Jumps, calls, online commands and PERFORM ranges on small programs made up for the tests."""

from __future__ import annotations

import random

from helpers import sources_df

from cobscope.operators import control_flow, online, transfers
from cobscope.operators.online import command_words
from cobscope.sources import landing
from cobscope.sources.lines import source_lines


def _lines(spark, *programs):
    rows = [(f"S{i}", "\n".join(body) + "\n") for i, body in enumerate(programs)]
    return source_lines(sources_df(spark, rows, layout="free"))


def test_goto_targets(spark):
    lines = _lines(
        spark,
        [
            "PROCEDURE DIVISION.",
            "A-PARA.",
            "    IF X = 1 GO TO B-PARA ELSE GO A-PARA.",
            "    GO TO.",
            "B-PARA.",
            "    go to a-para, b-para",
            "          No-Para",
            "       depending on ws-n.",
            "    MOVE GO-X TO Y GO TO",
            "    A-PARA DISPLAY 'GO TO B-PARA'.",
        ],
    )
    found = transfers.goto_targets(lines).select("line_no", "jump", "ordinal", "target", "depending_on", "from_name", "resolved")
    assert sorted(tuple(r) for r in found.collect()) == [
        (2, 1, 1, "B-PARA", None, "A-PARA", True),
        (2, 2, 1, "A-PARA", None, "A-PARA", True),
        (5, 1, 1, "A-PARA", "WS-N", "B-PARA", True),
        (5, 1, 2, "B-PARA", "WS-N", "B-PARA", True),
        (5, 1, 3, "NO-PARA", "WS-N", "B-PARA", False),
        (8, 1, 1, "A-PARA", None, "B-PARA", True),
    ]


def test_call_graph(spark):
    head = "IDENTIFICATION DIVISION."
    lines = _lines(
        spark,
        [
            head,
            "PROGRAM-ID. MAINP.",
            "PROCEDURE DIVISION.",
            "P.",
            "    DISPLAY 'CALL ''X''' CALL 'sub1 ' CALL \"SUB1\".",
            "    CALL WS-NAME. *> CALL 'NOTE'",
            "    CALL 'NOWHERE' USING 'A'.",
        ],
        [head, "PROGRAM-ID. SUB1."],
        [head, "PROGRAM-ID. SUB1."],
    )
    assert sorted(tuple(r) for r in transfers.call_graph(lines).collect()) == [
        ("S0", "NOWHERE", 1, 6, [], False),
        ("S0", "SUB1", 2, 4, ["S1", "S2"], True),
    ]


def test_command_words():
    assert command_words("") == []
    assert command_words("read FILE ('A(B') into (X(1, (2))) eq") == [("READ", None), ("FILE", "'A(B'"), ("INTO", "X(1, (2))"), ("EQ", None)]
    assert command_words("LINK PROGRAM('A'") == [("LINK", None), ("PROGRAM", "'A'")]


def test_cics_commands(spark):
    lines = _lines(
        spark,
        [
            "PROCEDURE DIVISION.",
            "P.",
            "    EXEC CICS SEND *> a note",
            "         MAP('M1') ERASE",
            "    END-EXEC.",
            "    EXEC CICS RETURN END-EXEC.",
            "    EXEC SQL COMMIT END-EXEC.",
            "    EXEC CICS RECEIVE MAP('M1').",
            "    EXEC CICS END-EXEC.",
        ],
    )
    found = online.cics_commands(lines).select("block_no", "line_no", "command", "options").collect()
    assert sorted((r[0], r[1], r[2], r[3] and [tuple(o) for o in r[3]]) for r in found) == [
        (1, 2, "SEND MAP", [("MAP", "'M1'"), ("ERASE", None)]),
        (2, 5, "RETURN", []),
        (4, 7, "RECEIVE", None),
        (5, 8, None, []),
    ]


def _reached(spark, *body):
    rows = control_flow.paragraph_reachability(_lines(spark, ["PROCEDURE DIVISION.", *body])).collect()
    return {(r["name"], r["line_no"]): r["distance"] for r in rows}


def test_performs_of_a_repeated_name_start_at_their_own_header(spark):
    reached = _reached(spark, "A.", "STOP RUN.", "A.", "PERFORM C.", "C.", "EXIT.")
    assert reached == {("A", 1): 0, ("A", 3): None, ("C", 5): None}


def test_a_performed_section_reaches_all_its_headers(spark):
    reached = _reached(spark, "A.", "PERFORM S1 THRU P1.", "STOP RUN.", "S1 SECTION.", "P1.", "P2.", "S2 SECTION.", "P3.")
    assert reached == {("A", 1): 0, ("S1", 4): 1, ("P1", 5): 1, ("P2", 6): 1, ("S2", 7): None, ("P3", 8): None}


def test_cycles_behind_long_chains(spark):
    body = ["A.", "PERFORM B.", "B.", "PERFORM C.", "C.", "PERFORM D.", "PERFORM E.", "D.", "PERFORM C.", "E.", "PERFORM F.", "F.", "EXIT."]
    found = control_flow.perform_cycles(_lines(spark, ["PROCEDURE DIVISION.", *body])).collect()
    assert {(r["name"], r["cycle_length"]) for r in found} == {("C", 2), ("D", 2)}


def test_edges_on_cycles_join_nodes_that_reach_each_other(spark):
    rng = random.Random(4)
    edges = {(f"S{s}", rng.randrange(30), rng.randrange(30)) for s in range(6) for _ in range(20 + 5 * s)}
    reach = set(edges)
    while more := {(s, a, d) for s, a, b in reach for t, c, d in edges if (s, b) == (t, c)} - reach:
        reach |= more
    want = {(s, a, b) for s, a, b in edges if (s, b, a) in reach or a == b}
    between = {(s, a, b) for s, a, b in edges - want if (s, a, a) in reach and (s, b, b) in reach}
    assert want and between
    found = control_flow.edges_on_cycles(spark.createDataFrame(sorted(edges), "source_id string, src int, dst int"))
    assert sorted(tuple(r) for r in found.select("source_id", "src", "dst").collect()) == sorted(want)


def test_ingest_writes_sources_and_quarantine(spark, tmp_path):
    from datetime import datetime

    day = datetime(2024, 1, 1)
    rows = [("/a", day, 1, bytearray(b"A")), ("/b", day, 0, bytearray(b"")), ("/c", day, 2, bytearray(b"A\0"))]
    listing = spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary")
    for run in ("first", "second"):
        landing.write_sources(listing, f"{tmp_path}/{run}/sources", f"{tmp_path}/{run}/quarantine")
        assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/{run}/sources").select("source_id", "text").collect()] == [("/a", "A")]
        found = spark.read.parquet(f"{tmp_path}/{run}/quarantine").select("source_id", "reason").collect()
        assert {tuple(r) for r in found} == {("/b", "empty"), ("/c", "binary")}


def test_deep_performs_take_no_more_jobs_than_shallow_ones(spark):
    def jobs_of(depth):
        body = [line for i in range(depth) for line in (f"P{i}.", f"PERFORM P{i + 1}.", "STOP RUN.")]
        spark.sparkContext.setJobGroup(f"depth {depth}", "")
        reached = _reached(spark, *body, f"P{depth}.", "EXIT.")
        spark.sparkContext.setJobGroup("", "")
        assert reached[(f"P{depth}", 3 * depth + 1)] == depth
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}"))

    assert jobs_of(25) <= jobs_of(2) + 2
