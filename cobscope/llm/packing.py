"""Pack documents into fixed-length token sequences, in order, with little padding and few broken sentences."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobscope.llm.units import PATTERN, TextEncoder, chunks, split_units

#: What a cut costs, in tokens of padding.
CUT_SENTENCE, CUT_INSIDE = 4, 24
#: Inside a sentence, a cut may fall at every such token.
GRID = 32
#: Windows at the end of a buffer that wait for the text after it.
HELD_WINDOWS = 8

SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


class Tokenizer:
    """A byte-level BPE tokenizer read from the JSON that the ``tokenizers`` library writes."""

    def __init__(self, definition: str):
        vocabulary = json.loads(definition)["model"]["vocab"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = [b for b in range(256) if b not in set(shown)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}
        self.ranks = {token: i for token, i in self.ranks.items() if token != b"<|endoftext|>"}

    @cached_property
    def merge(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def known(self) -> TextEncoder:
        """The units met so far; each Python worker has its own."""
        return TextEncoder(self.merge.encode_ordinary, units=250_000, pieces=50_000)

    @cached_property
    def spaced(self) -> np.ndarray:
        """By id: does this token start with a space?"""
        return self._marked(lambda token: token[0] == 32)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text.

        Units not met before are encoded together, in one call: each starts with
        the only space in it, so the result can be cut at the tokens with a space.
        """
        units = self.known.units
        met = set(chain.from_iterable(map(split_units, texts)))
        new = met - units.keys()
        if len(units) + len(new) > units.limit:
            units.clear()
            new = met
        plain = [u for u in new if len(u) < 64 and u.split() == [u]]
        ids = self.merge.encode_to_numpy(" " + " ".join(plain)) if plain else np.empty(0, np.uint32)
        at = np.append(np.flatnonzero(self.spaced[ids]), len(ids)) * 4
        packed = ids.astype("<u4").tobytes()
        units.update(zip(plain, map(packed.__getitem__, map(slice, at[:-1].tolist(), at[1:].tolist())), strict=True))
        return [self.known.encode(text) for text in texts]

    def _marked(self, test: Callable[[bytes], bool]) -> np.ndarray:
        found = np.zeros(max(self.ranks.values()) + 1, bool)
        found[[i for token, i in self.ranks.items() if test(token)]] = True
        return found

    def ends_sentence(self) -> np.ndarray:
        """By id: does a sentence or line end with this token?"""
        return self._marked(lambda token: token[-1] in b".!?\n")


def best_cuts(places: list[int], costs: list[int], width: int) -> list[int]:
    """Choose where windows end so that padding and cut costs add up to the least.

    ``places`` are the allowed ends in rising order, never over ``width`` apart
    from each other or from 0; ``costs`` say what each is charged.  Returns the
    chosen ones, the last place included.

    The best total up to place j is ``min(total[i] + i) + width - j + cost[j]``
    over the places i less than a window back.  A queue that holds only rising
    values of ``total[i] + i`` has that minimum at its front.
    """
    queue = deque([(0, 0, -1)])  # total + place, place, index
    came_from = []
    for j, (place, cost) in enumerate(zip(places, costs, strict=True)):
        while queue[0][1] < place - width:
            queue.popleft()
        value, _, i = queue[0]
        came_from.append(i)
        value += width + cost
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, j))
    chosen, j = [], len(places) - 1
    while j >= 0:
        chosen.append(places[j])
        j = came_from[j]
    return chosen[::-1]


class _Packer:
    """Cuts one task's stream of documents into windows; ``ends`` marks the tokens after which a sentence may be cut."""

    def __init__(self, width: int, ends: np.ndarray, task: int):
        self.width, self.ends, self.sequence = width, ends, task << 32
        self.ids = np.empty(0, "<u4")
        self.docs: list[list] = []  # id, first token in the stream, tokens in all; a start below 0 lies in a window already cut

    def cut(self, last: bool) -> Iterator[tuple]:
        """The pieces of all windows but the last few, which wait for more text unless this is the ``last`` call."""
        n = len(self.ids)
        if not n:
            return
        cost = np.full(n + 1, -1)
        cost[GRID::GRID] = CUT_INSIDE
        cost[np.flatnonzero(self.ends[np.minimum(self.ids, len(self.ends) - 1)]) + 1] = CUT_SENTENCE
        doc_ends = np.array([start + size for _, start, size in self.docs])
        cost[doc_ends] = 0
        cost[0] = -1
        places = np.flatnonzero(cost >= 0)
        cuts = best_cuts(places.tolist(), cost[places].tolist(), self.width)
        if not last:
            cuts = cuts[:-HELD_WINDOWS]
        begin = k = 0
        for end in cuts:
            at = begin
            while at < end:
                doc_id, start, size = self.docs[k]
                stop = min(end, start + size)
                yield doc_id, at - start, stop - at, size, self.sequence, at - begin, self.ids[at:stop].tobytes()
                at = stop
                k += stop == start + size
            self.sequence += 1
            begin = end
        self.ids = self.ids[begin:].copy()
        self.docs = [[doc_id, start - begin, size] for doc_id, start, size in self.docs[k:]]


def pack_documents(docs: DataFrame, tokenizer: Tokenizer, width: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``width`` tokens.

    Each text's ids are followed by ``end_id``.  Returns one row per piece of a
    document: ``doc_id, start, length, doc_tokens, sequence_id, offset, tokens``.
    ``start`` is the piece's place in its document, ``offset`` its place in the
    sequence, and ``tokens`` its ids as little-endian unsigned 32-bit numbers.

    Documents keep their order.  Each task packs the documents it reads, without
    a shuffle: it cuts its stream at document ends where it can, else at sentence
    ends, and inside a sentence only where padding would cost more.  Only a task's
    last sequence can be left mostly empty.

    A null text counts as empty and still gets ``end_id``.  Repeated ids are
    separate documents.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer, id_kind = shared.value, None, None

        def table(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            if columns := list(zip(*pieces, strict=True)):
                kinds = [id_kind, *[pa.int64()] * 5, pa.binary()]
                arrays = [pa.array([x.as_py() for x in c] if i == 0 else c, k) for i, (c, k) in enumerate(zip(columns, kinds, strict=True))]
                order = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
                yield pa.RecordBatch.from_arrays(arrays, names=order)

        for batch in batches:
            id_kind = batch.schema.field(0).type
            packer = packer or _Packer(width, tokenizer.ends_sentence(), TaskContext.get().partitionId())
            for part, texts in chunks(batch, 1, limit=4_000_000):
                held, at = [packer.ids], len(packer.ids)
                for doc_id, packed in zip(part.column(0), tokenizer.encode(texts), strict=True):
                    ids = np.frombuffer(packed + end_id.to_bytes(4, "little"), "<u4")
                    packer.docs.append([doc_id, at, len(ids)])
                    held.append(ids)
                    at += len(ids)
                packer.ids = np.concatenate(held)
                yield from table(packer.cut(last=False))
        if packer:
            yield from table(packer.cut(last=True))

    return rows.mapInArrow(pack, f"doc_id {id_type}, {SCHEMA}")
