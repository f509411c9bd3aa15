"""What depends on changed sources, on programs made up for the test and on random graphs."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from helpers import sources_df
from pyspark.sql import functions as F

from cobscope.operators import impact
from cobscope.sources.lines import source_lines


def _program(name, *body):
    return "".join(f"{line}\n" for line in ["IDENTIFICATION DIVISION.", f"PROGRAM-ID. {name}.", "PROCEDURE DIVISION.", *body])


def test_kinds_of_dependencies(spark):
    sources = {
        "L(BASE)": _program("BASE", "CALL 'BASE'.", "CALL 'TOP'."),
        "L(CALLER)": _program("CALLER", "CALL 'base '."),
        "L(LINKER)": _program("LINKER", "EXEC CICS LINK PROGRAM('CALLER') END-EXEC."),
        "L(BY-NAME)": _program("BY-NAME", "EXEC CICS XCTL PROGRAM(CALLER) END-EXEC."),
        "L(TOP)": _program("TOP", "EXEC CICS XCTL PROGRAM(\"LINKER\") END-EXEC.", "CALL 'CALLER'."),
        "L(MEMBER)": "COPY INNER.\n",
        "L(INNER)": "01 X.\n",
        "L(USER)": _program("USER", "COPY MEMBER."),
        "L(OTHER)": _program("INNER", "CALL 'MEMBER'."),
    }
    stored = sources_df(spark, list(sources.items()), layout="free")
    changed = spark.createDataFrame([("L(BASE)",), ("L(INNER)",), ("L(BASE)",)], "source_id string")
    found = impact.change_impact(changed, source_lines(stored), stored.select("source_id", F.lit("library").alias("origin")))
    assert {r["source_id"]: (r["steps"], r["through"]) for r in found.collect()} == {
        "L(BASE)": (0, None),
        "L(INNER)": (0, None),
        "L(CALLER)": (1, "L(BASE)"),
        "L(MEMBER)": (1, "L(INNER)"),
        "L(LINKER)": (2, "L(CALLER)"),
        "L(TOP)": (2, "L(CALLER)"),
        "L(USER)": (2, "L(MEMBER)"),
    }


def test_least_steps_in_random_graphs(spark):
    rng = random.Random(3)
    stands_for = {(f"S{rng.randrange(60):02}", f"N{i % 40}") for i in range(55)}
    uses = {(f"S{rng.randrange(60):02}", f"N{rng.randrange(40)}") for _ in range(70)} | {(f"S{i:02}", "N0") for i in range(0, 60, 9)}
    needs = {(a, b) for a, n in uses for b, m in stands_for if n == m}
    steps = {"S01": 0, "S02": 0, "S30": 0}
    while new := {a: steps[b] + 1 for a, b in needs if b in steps and a not in steps and steps[b] == max(steps.values())}:
        steps |= new
    want = {(s, n, min((b for a, b in needs if a == s and steps.get(b) == n - 1), default=None)) for s, n in steps.items()}
    changed = spark.createDataFrame([(s,) for s, n in steps.items() if n == 0], "source_id string")
    frames = [spark.createDataFrame(sorted(t), "source_id string, name string") for t in (uses, stands_for)]
    assert max(steps.values()) > 2
    assert {tuple(r) for r in impact.dependents(changed, *frames).collect()} == {(s, n, t if n else None) for s, n, t in want}


def test_changed_sources(spark):
    day = [datetime(2026, 1, n, tzinfo=timezone.utc) for n in range(1, 5)]
    files = [("/a", day[0], 1, bytearray(b"A")), ("/a", day[2], 1, bytearray(b"B")), ("/b", day[1], 1, bytearray(b"B")), ("/c", day[3], 0, bytearray(b""))]
    cards = [("L", "M", 1, "X", day[0]), ("L", "M", 2, "X", day[3]), ("L", "N", 1, "X", day[1])]
    listing = spark.createDataFrame(files, "path string, modified_at timestamp, length bigint, content binary")
    records = spark.createDataFrame(cards, "library string, member string, record_no long, card string, loaded_at timestamp")
    assert {r[0] for r in impact.changed_sources(listing, records, day[2]).collect()} == {"/a", "L(M)"}
