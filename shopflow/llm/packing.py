"""Packing documents into training sequences of several context lengths.

A document's whole windows are sequences of their own. What is left of it is
routed to the shortest context (a power of two) that holds it. Each context is
packed from the longest documents down: a document opens a window, the largest
waiting ones that fit fill the gap, and what then remains is filled by cutting the
shortest. So windows are full, and almost all documents stay whole. Sequences of
one context form steps of equally many tokens.
"""

from __future__ import annotations

import json
import re
import struct
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.codec import SPLIT, encode_part, is_long_space, parts

#: Characters beyond the Latin, Greek and Cyrillic letters.
OTHER_SCRIPTS = re.compile("[^\x00-\u052d\u2000-\u206f\u20a0-\u20b8]")
#: Tokens that wait in a task until they are packed, and those that then stay for better partners.
WAITING, STAYING = 1 << 20, 1 << 17
#: Bytes of ids in a batch of results.
BATCH = 1 << 22
WIDTH = 4

COLUMNS = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context int, step long"
)


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    shortest: int = 256,
    end_id: int = 1,
    step_tokens: int = 1 << 16,
) -> DataFrame:
    """Pieces of ``documents`` (doc_id, text) laid into sequences, one row for each piece.

    ``ids`` are a piece's token ids as little-endian 32-bit numbers, ``start`` and
    ``doc_tokens`` its place in the document's ids and their number, with ``end_id``
    after the last. ``sequence_id`` and ``offset`` say where it lies, ``context`` how
    long that sequence is, and sequences with the same ``context`` and ``step`` belong
    to one step of up to ``step_tokens``. Every sequence is full: ``window`` or another
    power of two. Lengths below ``shortest`` occur only where a task's last documents
    run out. Null texts are empty, so just ``end_id``; null ids stay null; other
    columns are ignored.

    Each task packs its own part of the documents as they come, so nothing is
    shuffled, and a task that is run again makes the same sequences.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer).encode
        packer = _Packer(TaskContext.get().partitionId() << 40, window, shortest, step_tokens)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, encode(text.as_py() or "") + struct.pack("<I", end_id))
                if packer.ready >= BATCH:
                    yield packer.take()
        packer.pack(0)
        packer.finish()
        yield packer.take()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, COLUMNS)


class _Encoder:
    """Ids of texts as bytes.

    The merges run in tiktoken, several times as fast, with the vocabulary's own
    ranks. Texts in scripts where the libraries' tables of letters could differ, as
    new letters are added, are left to the tokenizer itself.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        stored = json.loads(tokenizer)
        special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}
        self._merges = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        ids = []
        for part in parts(text):
            if is_long_space(part):
                ids.append(np.array(encode_part(self._merges, part), "<u4").tobytes())
            elif OTHER_SCRIPTS.search(part):
                found = self._tokenizer.encode_batch_fast([part], add_special_tokens=False)[0].ids
                ids.append(np.array(found, "<u4").tobytes())
            else:
                ids.append(self._merges.encode_to_numpy(part, allowed_special="all").astype("<u4").tobytes())
        return b"".join(ids)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> _Encoder:
    return _Encoder(tokenizer)


class _Packer:
    """Lays documents of one task into sequences.

    A waiting piece is ``(tokens, order of arrival, doc_id, start, ids, doc_tokens)``.
    """

    def __init__(self, first_id: int, window: int, shortest: int, step_tokens: int):
        self._next, self._first_id = first_id, first_id
        self._window, self._shortest, self._step_tokens = window, shortest, step_tokens
        self._waiting: list[tuple] = []
        self._open: list[tuple] = []
        self._tokens = self._arrived = self.ready = 0
        self._made: Counter[int] = Counter()
        self._rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        tokens, size = len(ids) // WIDTH, self._window
        whole = tokens - tokens % size
        for start in range(0, whole, size):
            self._lay([(size, 0, doc_id, start, ids[start * WIDTH : (start + size) * WIDTH], tokens)])
        if tokens > whole:
            self._wait(doc_id, whole, ids[whole * WIDTH :], tokens)
        if self._tokens >= WAITING:
            self._waiting.sort()
            self.pack(STAYING)

    def _wait(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        self._arrived += 1
        self._waiting.append((len(ids) // WIDTH, self._arrived, doc_id, start, ids, doc_tokens))
        self._tokens += len(ids) // WIDTH

    def pack(self, staying: int) -> None:
        """Fill windows from the longest waiting pieces down, until few tokens stay."""
        waiting = self._waiting
        waiting.sort()
        while waiting and self._tokens > staying:
            pieces = [waiting.pop()]
            context = max(self._shortest, 1 << (pieces[0][0] - 1).bit_length())
            gap = context - pieces[0][0]
            while gap and waiting:
                at = bisect_right(waiting, (gap + 1,)) - 1
                piece = waiting.pop(max(at, 0))
                if piece[0] > gap:
                    piece, rest = _cut(piece, gap)
                    insort(waiting, rest)
                pieces.append(piece)
                gap -= piece[0]
            self._tokens -= context - gap
            if gap:
                self._open += pieces
            else:
                self._lay(pieces)

    def finish(self) -> None:
        """Lay what filled no window into shorter sequences that it fills."""
        left = sum(piece[0] for piece in self._open)
        while left:
            context = min(self._window, 1 << (left.bit_length() - 1))
            pieces, gap = [], context
            while gap:
                piece = self._open.pop(0)
                if piece[0] > gap:
                    piece, rest = _cut(piece, gap)
                    self._open.insert(0, rest)
                pieces.append(piece)
                gap -= piece[0]
            self._lay(pieces)
            left -= context

    def _lay(self, pieces: list[tuple]) -> None:
        context, offset = sum(piece[0] for piece in pieces), 0
        step = self._first_id + self._made[context] // max(1, self._step_tokens // context)
        for tokens, _, doc_id, start, ids, doc_tokens in pieces:
            self._rows.append((doc_id, start, tokens, ids, doc_tokens, self._next, offset, context, step))
            offset += tokens
        self._next += 1
        self._made[context] += 1
        self.ready += context * WIDTH

    def take(self) -> pa.RecordBatch:
        """The rows laid since the last call."""
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        names = [column.split()[0] for column in COLUMNS.split(", ")]
        columns = list(zip(*self._rows)) or [()] * len(kinds)
        self._rows, self.ready = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _cut(piece: tuple, tokens: int) -> tuple[tuple, tuple]:
    size, order, doc_id, start, ids, doc_tokens = piece
    head = (tokens, order, doc_id, start, ids[: tokens * WIDTH], doc_tokens)
    return head, (size - tokens, order, doc_id, start + tokens, ids[tokens * WIDTH :], doc_tokens)
