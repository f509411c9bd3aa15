"""Commands to the online transaction monitor (EXEC CICS) with their options."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cobscope.functions import patterns as P
from cobscope.functions.columns import has, sub
from cobscope.operators.embedded_sql import block_lines, text_without_markers

WORDS = ArrayType(StructType([StructField("name", StringType()), StructField("argument", StringType())]))
TOKEN = re.compile(r"'[^']*'|\"[^\"]*\"|[()]|\s+|[^\s()'\"]+|['\"]")


def command_words(text: str) -> list[tuple[str, str | None]]:
    """Split a command into its words, each with the text between its parentheses or None.

    Parentheses nest, and those in quoted literals are text.
    """
    words: list[list] = []
    depth, joined, argument = 0, False, []
    for token in TOKEN.findall(text):
        if depth:
            depth += (token == "(") - (token == ")")
            if depth:
                argument.append(token)
            else:
                words[-1][1] = "".join(argument).strip()
        elif token == "(" and words:
            depth, joined, argument = 1, False, []
        elif token in "()" or token.isspace():
            joined = False
        elif joined:
            words[-1][0] += token
        else:
            words.append([token, None])
            joined = True
    if depth:
        words[-1][1] = "".join(argument).strip()
    return [(word.upper(), argument) for word, argument in words]


@F.udf(WORDS, useArrow=True)
def _command_words(text):
    return command_words(text or "")


def cics_commands(lines: DataFrame) -> DataFrame:
    """``source_id, block_no, line_no, command, options`` for each EXEC CICS block of a PROCEDURE division.

    A block without END-EXEC has only its first word as command and null options.
    Nested parentheses are beyond regular expressions, so the text of each command,
    and nothing else, is read in Python.
    """
    text = sub(text_without_markers(), P.CODE_NOTE, "$1")
    blocks = (
        block_lines(lines, "PROCEDURE")
        .groupBy("source_id", "block_no")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by("stmt", "line_no").alias("opening"),
            F.max("exec_closed").alias("closed"),
            F.sort_array(F.collect_list(F.struct("line_no", text.alias("text")))).alias("parts"),
        )
        .where(has("opening", P.EXEC_CICS))
    )
    joined = F.array_join(F.filter(F.transform("parts", lambda p: p["text"]), lambda t: t != ""), " ")
    words = blocks.withColumn("words", _command_words(joined))
    first = F.get("words", F.lit(0))["name"]
    options = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    with_map = first.isin("SEND", "RECEIVE") & F.exists(options, lambda o: o["name"] == "MAP")
    return words.select(
        "source_id",
        "block_no",
        "line_no",
        F.when(F.col("closed") & with_map, F.concat(first, F.lit(" MAP"))).otherwise(first).alias("command"),
        F.when(F.col("closed"), options).alias("options"),
    )
