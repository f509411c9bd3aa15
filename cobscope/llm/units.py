"""Fast byte-level tokenizing of whole texts: split at spaces, encode each distinct unit once."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex

#: How byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode's white space, which the pattern's \s stands for.
SPACES = "\t\n\v\f\r \x85\xa0  -     　"
_DOUBLE = re.compile(f" (?:[{SPACES}]|$)")
_BREAK = re.compile(f" (?=[^{SPACES}])")


def split_units(text: str) -> list[str]:
    """Cut a text before every space that a visible character follows, and drop those spaces.

    The split pattern always starts a match at such a space, so units can be
    encoded one by one: the first as it is, the others after a space.
    """
    return _BREAK.split(text) if _DOUBLE.search(text) else text.split(" ")


class Memo(dict):
    """Remembers a function's packed ids; a full memo is emptied, so memory stays bounded."""

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, key: str) -> bytes:
        ids = self.encode(key)
        if len(key) < 64:
            if len(self) >= self.limit:
                self.clear()
            self[key] = ids
        return ids


class TextEncoder:
    """Encodes whole texts with an encoder of single matches of the split pattern.

    Common units and pieces are encoded once and then looked up.
    """

    def __init__(self, encode_piece: Callable[[str], list[int]], units: int = 600_000, pieces: int = 800_000):
        self.pieces = Memo(lambda piece: pack_ids(encode_piece(piece)), pieces)
        self.units = Memo(self._unit, units)
        self.matches = regex.compile(PATTERN).findall

    def _stretch(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.matches(text)))

    def _unit(self, unit: str) -> bytes:
        """The ids of a unit and the space before it; a word with at most one other character behind it needs no pattern."""
        if unit.isalpha():
            return self.pieces[" " + unit]
        if unit[:-1].isalpha():
            return self.pieces[" " + unit[:-1]] + self.pieces[unit[-1]]
        return self._stretch(" " + unit)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        first, *rest = split_units(text)
        return self._stretch(first) + b"".join(map(self.units.__getitem__, rest))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def chunks(batch: pa.RecordBatch, text: int, limit: int = 8_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into runs of rows with about ``limit`` characters in column ``text`` each, and list those texts."""
    texts: list[str] = []
    start = held = 0
    for i, value in enumerate(batch.column(text)):
        texts.append(value.as_py() or "")
        held += len(texts[-1])
        if held >= limit:
            yield batch.slice(start, i + 1 - start), texts
            texts, start, held = [], i + 1, 0
    if texts:
        yield batch.slice(start), texts
