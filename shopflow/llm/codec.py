"""Byte-level BPE: texts to token ids and back to their bytes."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before merging: contractions, words, numbers, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of that pattern reaches over the start of white space.
SAFE = re.compile(r"(?<=\S)(?=[ \t\r\n])")
#: Characters from which a long text is encoded in parts.
PART = 1 << 16
#: White space of a length that the split pattern can't take. A run is one match of it, but for
#: its last character where other text follows.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"[{SPACE}]{{{PART},}}")
NO_SPACE = re.compile(f"[^{SPACE}]")
#: Texts whose ids and bytes are held at once in a round trip.
ROWS = 1000


class BytePairCodec:
    """Encodes and decodes text columns with the ranks of a ``.tiktoken`` file.

    The file is read where this object is made and travels with the tasks, so
    executors need no copy. There are no special tokens: their strings are text.
    """

    def __init__(self, rank_file: str, split: str = SPLIT):
        with open(rank_file, "rb") as file:
            self._ranks = file.read()
        self._split = split

    def encode(self, text: Column) -> Column:
        """The token ids of a text as an array; of a null one too, which counts as empty."""
        ranks, split = self._ranks, self._split

        @F.pandas_udf("array<int>")
        def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoding = _encoding(ranks, split)
            for texts in batches:
                yield pd.Series([_encode(encoding, text or "") for text in texts], dtype=object)

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; they need not be whole characters."""
        ranks, split = self._ranks, self._split

        @F.pandas_udf("binary")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoding = _encoding(ranks, split)
            for lists in batches:
                yield pd.Series([None if x is None else encoding.decode_bytes(x) for x in lists], dtype=object)

        return decoded(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of a text's ``ids`` and the ``bytes`` that they decode to.

        As ``encode`` and then ``decode``, but one Python process per task does both,
        which halves their memory. Results are handed on in parts of a batch.
        """
        ranks, split = self._ranks, self._split

        @F.pandas_udf("struct<ids: array<int>, bytes: binary>")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encoding = _encoding(ranks, split)
            for texts in batches:
                for at in range(0, len(texts), ROWS):
                    ids = [_encode(encoding, text or "") for text in texts.iloc[at : at + ROWS]]
                    yield pd.DataFrame({"ids": ids, "bytes": [encoding.decode_bytes(x) for x in ids]})

        return both(text)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, split: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=table, special_tokens={})


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.concatenate([np.array(encode_part(encoding, part), "int32") for part in parts(text)])


def encode_part(encoding: tiktoken.Encoding, part: str) -> list[int]:
    """The ids of one of a text's ``parts``; special strings are text."""
    if is_long_space(part):
        return encoding._encode_single_piece(part)
    return encoding.encode_ordinary(part)


def is_long_space(part: str) -> bool:
    return len(part) >= PART - 1 and not NO_SPACE.search(part)


def parts(text: str) -> Iterator[str]:
    """A long text in parts that are encoded as they would be within the whole.

    Long white space is a part of its own, to be merged without being split.
    """
    at = 0
    if len(text) >= PART:
        for run in LONG_SPACE.finditer(text):
            yield from _short_parts(text[at : run.start()])
            at = run.end() - (run.end() < len(text))
            yield text[run.start() : at]
    yield from _short_parts(text[at:])


def _short_parts(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PART and (cut := SAFE.search(text, at + PART)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]
