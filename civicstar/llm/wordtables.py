"""Numbers for the distinct words of a task, and sequences of words as arrays of them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain, islice

import numpy as np

# Words remembered before a table starts afresh.
MOST_WORDS = 300_000


class WordTable:
    """Rows of numbers for words, computed once for each distinct word while it is remembered."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], most: int = MOST_WORDS):
        self._compute, self._most = compute, most
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = defaultdict()
        self._numbers.default_factory = self._numbers.__len__  # a new word gets the next number
        self._rows: np.ndarray | None = None

    def rows(self, texts: Sequence[list[str]]) -> np.ndarray:
        """The rows of all words of all texts, in order."""
        if len(self._numbers) > self._most:
            self._forget()
        known = len(self._numbers)
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
        if len(self._numbers) > known or self._rows is None:
            new = self._compute(list(islice(self._numbers, known, None)))
            if self._rows is None:
                self._rows = new[:0]
            if len(self._numbers) > len(self._rows):  # doubled, so that few new words don't copy all others
                grown = np.empty((2 * len(self._numbers), *new.shape[1:]), new.dtype)
                grown[:known] = self._rows[:known]
                self._rows = grown
            self._rows[known : len(self._numbers)] = new
        return self._rows[numbers]


def characters(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each followed by a space, with a space in front; and each one's word.

    Words hold no space. The space before a word counts as part of it.
    """
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.cumsum(codes == 32) - 1
    return codes, word


def word_hashes(words: Sequence[str]) -> np.ndarray:
    """A 64-bit hash of every word: a sum over its characters and their places."""
    if not len(words):
        return np.empty(0, np.uint64)
    codes, word = characters(words)
    starts = np.flatnonzero(codes == 32)[: len(words)]
    place = (np.arange(len(codes)) - starts[np.minimum(word, len(words) - 1)]).astype(np.uint64)
    return np.add.reduceat(mixed((codes + np.uint64(11)) * (place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xBF58476D1CE4E5B9))), starts)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that any change moves all bits."""
    numbers = numbers ^ (numbers >> np.uint64(32))
    numbers = numbers * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))
