"""Token ids of words, encoded once per distinct word and looked up after that."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from racelake.llm.words import running

#: Slots of the word table and tokens kept: what bounds the memory of one Python worker.
SLOTS = 1 << 20
MAX_TOKENS = 6_000_000

#: Encodes byte strings: all their ids in a row, and how many each has.
Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class WordTokens:
    """A table from word hashes to token ids.

    A slot holds the last word that fell on it, so memory is bounded and a word
    that lost its slot is encoded again. What is returned never depends on that.
    """

    def __init__(self, encode: Encoder, dtype: type = np.uint16):
        self.encode, self.dtype = encode, dtype
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.starts = np.zeros(SLOTS, np.int64)
        self.sizes = np.full(SLOTS, -1, np.int32)
        self.tokens, self.used = np.zeros(1 << 16, self.dtype), 0

    def _add(self, ids: np.ndarray) -> int:
        while self.used + len(ids) > len(self.tokens):
            self.tokens = np.concatenate([self.tokens, np.zeros_like(self.tokens)])
        self.tokens[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return self.used - len(ids)

    def of(self, hashes: np.ndarray, strings: Callable[[np.ndarray], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has; strings(at) gives the words themselves."""
        if self.used > MAX_TOKENS:
            self.clear()
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        starts, sizes = self.starts[slots], self.sizes[slots]
        new = np.flatnonzero((self.keys[slots] != hashes) | (sizes < 0))
        if len(new):
            _, first, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            ids, counts = self.encode(strings(new[first]))
            places = self._add(ids) + running(counts)[:-1]
            starts[new], sizes[new] = places[same], counts[same]
            # one writer per slot, so that its key, start and size belong together
            won, at = np.unique(slots[new], return_index=True)
            self.keys[won], self.starts[won], self.sizes[won] = hashes[new][at], starts[new][at], sizes[new][at]
        ends = running(sizes)
        return self.tokens[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], sizes
