"""Byte-to-text decoding for landed source files, as Spark column expressions.

Decoding rules, first that applies:

1. content starts with the UTF-8 byte-order mark EF BB BF: drop it, decode UTF-8;
2. content is valid UTF-8: UTF-8;
3. content holds no LF (0x0A) or CR (0x0D) byte: EBCDIC code page 037;
4. otherwise ISO-8859-1.

Spark's ``decode`` only accepts EBCDIC behind a legacy setting, so code page 037
is decoded as ISO-8859-1 (one character per byte) and then mapped character by
character with ``translate``.  The 256-entry mapping is generated from Python's
own ``cp037`` codec rather than written out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTES = bytes(range(256))
_LATIN1_CHARS = _BYTES.decode("latin-1")
_CP037_CHARS = _BYTES.decode("cp037")


def _bytes(value: bytes) -> Column:
    return F.lit(bytearray(value))


def rejection_reason(content: Column) -> Column:
    """'empty' for no bytes, 'binary' for content holding a 0x00 byte, else null."""
    return F.when(F.length(content) == 0, F.lit("empty")).when(
        F.contains(content, _bytes(b"\x00")), F.lit("binary")
    )


def has_bom(content: Column) -> Column:
    return F.startswith(content, _bytes(b"\xef\xbb\xbf"))


def encoding_of(content: Column) -> Column:
    """Name of the encoding chosen for ``content`` (a binary column)."""
    no_line_end = ~(F.contains(content, _bytes(b"\n")) | F.contains(content, _bytes(b"\r")))
    return (
        F.when(has_bom(content), F.lit("UTF-8"))
        .when(F.is_valid_utf8(content.cast("string")), F.lit("UTF-8"))
        .when(no_line_end, F.lit("IBM037"))
        .otherwise(F.lit("ISO-8859-1"))
    )


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode ``content`` by the encoding that ``encoding_of`` chose."""
    latin1 = F.decode(content, "ISO-8859-1")
    return (
        F.when(has_bom(content), utf8_with_replacement(F.substring(content, 4, 2147483647)))
        .when(encoding == "UTF-8", content.cast("string"))
        .when(encoding == "IBM037", F.translate(latin1, _LATIN1_CHARS, _CP037_CHARS))
        .otherwise(latin1)
    )


def utf8_with_replacement(content: Column) -> Column:
    """Read bytes as UTF-8, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))
