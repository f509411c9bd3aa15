"""What has to be rebuilt or tested again after a change: everything that depends on a changed source.

A source depends on others through names: it calls or links to a program name,
which one or more sources declare, or it includes a member.  The search goes
backward from the changed sources, from a source to the names it stands for and
from a name to the sources that use it.  Each name is passed once, so a common
program with many callers and several copies never makes all pairs of both.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobscope.functions.columns import has, sub, trim_blanks
from cobscope.operators.blocks import annotate
from cobscope.operators.catalogs import program_catalog
from cobscope.operators.copybooks import include_lines
from cobscope.operators.online import cics_commands
from cobscope.operators.transfers import static_calls
from cobscope.session import cut_lineage
from cobscope.sources.landing import source_ingest
from cobscope.sources.records import member_source_id

#: Groups into which the users of a name are dealt, as some names are used by a large share of all sources.
SPREAD = 16


def changed_sources(listing: DataFrame, records: DataFrame, since: datetime) -> DataFrame:
    """``source_id`` of each landed file and library member whose current version arrived at or after ``since``."""
    files = source_ingest(listing).select("source_id", F.col("modified_at").alias("changed_at"))
    members = records.groupBy("library", "member").agg(F.max("loaded_at").alias("changed_at"))
    members = members.select(member_source_id(F.col("library"), F.col("member")).alias("source_id"), "changed_at")
    return files.unionByName(members).where(F.col("changed_at") >= F.lit(since)).select("source_id")


def linked_programs(lines: DataFrame) -> DataFrame:
    """``source_id, called``: programs that online commands start by a quoted name (LINK and XCTL)."""
    commands = cics_commands(lines).where(F.col("command").isin("LINK", "XCTL"))
    named = commands.select("source_id", F.explode("options").alias("option")).where(F.col("option.name") == "PROGRAM")
    argument = F.col("option.argument")
    quoted = named.where(has(argument, "^(?:'[^']*'|\"[^\"]*\")$"))
    return quoted.select("source_id", F.upper(trim_blanks(sub(argument, "^.|.$", ""))).alias("called"))


def dependencies(lines: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which names each source uses, and which sources stand for a name; both as ``source_id, name``.

    An included member is one certain source and goes by its id behind a blank, so it never meets a program of that name.
    """
    lines = annotate(lines)
    included = include_lines(lines, stored).select("source_id", F.concat(F.lit(" "), "target").alias("name"), "target").distinct()
    included = cut_lineage(included)
    called = static_calls(lines).select("source_id", "called").unionByName(linked_programs(lines))
    uses = called.withColumnRenamed("called", "name").unionByName(included.select("source_id", "name")).distinct()
    declared = program_catalog(lines).select("source_id", F.col("program_name").alias("name"))
    stands_for = declared.unionByName(included.select(F.col("target").alias("source_id"), "name")).distinct()
    return uses, stands_for


def dependents(changed: DataFrame, uses: DataFrame, stands_for: DataFrame) -> DataFrame:
    """``source_id, steps, through`` for the changed sources and all that depend on them, directly or through others.

    ``steps`` is the least number of dependencies up to a changed source, and
    ``through`` the least source id among those one step nearer that the source
    depends on (null for changed ones).  Each pass looks only at sources found in
    the one before, so cycles end the search like anything else seen already.
    """
    dealt = cut_lineage(uses.withColumn("share", F.pmod(F.xxhash64("source_id"), F.lit(SPREAD)).cast("int")))
    stands_for = cut_lineage(stands_for)
    found = cut_lineage(changed.distinct().select("source_id", F.lit(0).alias("steps"), F.lit(None).cast("string").alias("through")))
    latest, passed, steps = found, None, 0
    while not latest.isEmpty():
        steps += 1
        names = latest.join(stands_for, "source_id").groupBy("name").agg(F.min("source_id").alias("through"))
        names = cut_lineage(names if passed is None else names.join(passed, "name", "left_anti"))
        passed = names.select("name") if passed is None else cut_lineage(passed.unionByName(names.select("name")))
        everywhere = names.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        users = dealt.join(everywhere, ["name", "share"]).groupBy("source_id").agg(F.min("through").alias("through"))
        latest = cut_lineage(users.join(found, "source_id", "left_anti").select("source_id", F.lit(steps).alias("steps"), "through"))
        found = cut_lineage(found.unionByName(latest))
    return found


def change_impact(changed: DataFrame, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """All that a change of the sources ``changed`` may affect; see :func:`dependents`."""
    return dependents(changed, *dependencies(lines, stored))
