"""Token counts of texts and of all their prefixes.

The pieces of a SentencePiece vocabulary hold white space only at their start, so
no piece reaches over the end of a word, and the count up to a word's end is the
count up to the word before plus the word's own. This recurrence fills a table of
exact counts in one pass; each different word is encoded once. How long a text is,
how much of it fits a budget and how many tokens a cut leaves are then looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The character that stands for a space in pieces.
SPACE = "▁"
#: Words whose counts a task remembers, and the longest that it does.
REMEMBERED, LONGEST = 1 << 19, 64


class TokenCounter:
    """Counts with a SentencePiece ``.model`` file, read where this object is made."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as file:
            self._model = file.read()

    def prefix_counts(self, text: Column) -> Column:
        """An array of structs ``(chars, tokens)``, one for every word, in order.

        The first ``chars`` characters of the text, up to the word's end, are
        ``tokens`` tokens. Null and empty texts have an empty array.
        """
        model = self._model

        @F.pandas_udf("struct<chars: array<int>, tokens: array<int>>")
        def tables(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            counter = _counter(model)
            for texts in batches:
                found = [counter.prefixes(text or "") for text in texts]
                yield pd.DataFrame({"chars": [f[0] for f in found], "tokens": [f[1] for f in found]})

        table = tables(text)
        return F.arrays_zip(table["chars"].alias("chars"), table["tokens"].alias("tokens"))

    def tokens(self, text: Column) -> Column:
        """The number of tokens of the whole text: the last entry of its table."""
        model = self._model

        @F.pandas_udf("long")
        def totals(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            counter = _counter(model)
            for texts in batches:
                yield pd.Series([int(counter.prefixes(text or "")[1][-1:].sum()) for text in texts], dtype="int64")

        return totals(text)

    def fitting(self, text: Column, budget: int) -> Column:
        """The longest prefix of a text that is at most ``budget`` tokens; null stays null."""
        model = self._model

        @F.pandas_udf("string")
        def prefixes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            counter = _counter(model)
            for texts in batches:
                yield texts.map(lambda text: None if text is None else counter.fitting(text, budget))

        return prefixes(text)


class _Counter:
    def __init__(self, model: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._known: dict[str, int] = {}
        pieces = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        self._longest_piece = max(map(len, pieces))
        self._split = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)

    def prefixes(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Characters and tokens up to the end of each word."""
        words = self._words(text)
        if new := {w for w in words if w not in self._known}:
            if len(self._known) > REMEMBERED:
                self._known, new = {}, set(words)
            self._known.update(zip(new, map(len, self._pieces.encode_as_ids(list(new), num_threads=1))))
            self._known[""] = 1  # a last space
        known = self._known
        tokens = np.cumsum(np.fromiter(map(known.__getitem__, words), "int32", len(words)), dtype="int32")
        chars = np.cumsum(np.fromiter(map(len, words), "int32", len(words)) + 1, dtype="int32") - 1
        for long in [w for w in new if len(w) > LONGEST]:
            del known[long]
        return chars, tokens

    def _words(self, text: str) -> list[str]:
        """Words that joined by single spaces give the text; further spaces lead a word.

        The encoder puts one space before each, which stands for the joint.
        """
        if not text:
            return []
        if not self._split or SPACE in text:
            return [text]
        words = text.split(" ")
        if "" not in words:
            return words
        joined, spaces = [], 0
        for word in words:
            if word:
                joined.append(" " * spaces + word)
                spaces = 0
            else:
                spaces += 1
        return [*joined, " " * (spaces - 1)] if spaces else joined

    def fitting(self, text: str, budget: int) -> str:
        chars, tokens = self.prefixes(text)
        whole = int(np.searchsorted(tokens, budget, "right"))
        if whole == len(tokens):
            return text
        before, start = (int(tokens[whole - 1]), int(chars[whole - 1])) if whole else (0, 0)
        first = start + bool(whole)  # after the space
        end = first if before < budget else start  # a last space is a token
        for at in range(first + 1, min(int(chars[whole]), first + (budget - before) * self._longest_piece) + 1):
            if before + int(self.prefixes(text[first:at])[1][-1:].sum()) <= budget:
                end = at
        return text[:end]


@lru_cache(maxsize=2)
def _counter(model: bytes) -> _Counter:
    return _Counter(model)
