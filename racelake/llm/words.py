"""Vectorised words, lines and hashes of Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled in slices of a few megabytes, so
memory follows the longest text and not the batch. Hashes have 64 bits and
depend on the content alone, never on the task or the position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
NONE = np.uint64(0)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Tables:
    """Powers of the hash base, grown when a longer slice arrives."""

    up = _powers(BASE, 1 << 16)
    down = _powers(INVERSE, 1 << 16)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(BASE, n), _powers(INVERSE, n)
        return cls.up, cls.down


@cache
def _codes(lower: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        table[65:91] = table[97:123]
    return table


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Texts:
    """One slice of a text column: its bytes, and where each text starts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.size = len(offsets) - 1

    def words(self, lower: bool = False) -> "Words":
        solid = ~_SPACE[self.data]
        first = np.zeros(len(solid) + 1, bool)
        first[self.offsets] = True
        before = np.empty_like(solid)
        before[:1] = False
        before[1:] = solid[:-1]
        starts = np.flatnonzero(solid & (~before | first[:-1]))
        after = np.empty_like(solid)
        after[-1:] = False
        after[:-1] = solid[1:]
        ends = np.flatnonzero(solid & (~after | first[1:])) + 1
        return Words(self, starts, ends, self.hashes(starts, ends, lower))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A hash of the bytes of each range."""
        up, down = _Tables.of(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_codes(lower)[self.data] * up[: len(self.data)], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def code_points(self) -> np.ndarray:
        """How many code points start before each byte."""
        return running((self.data & 0xC0) != 0x80)


class Words:
    """The words of a slice: byte ranges, hashes, and the range of words of each text."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray):
        self.texts, self.starts, self.ends, self.hashes = texts, starts, ends, hashes
        self.bounds = np.searchsorted(starts, texts.offsets)
        self.counts = np.diff(self.bounds)
        self._sums: np.ndarray | None = None

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(self.texts.size), self.counts)

    def strings(self, at: np.ndarray) -> list[bytes]:
        data = self.texts.data.tobytes()
        return [data[s:e] for s, e in zip(self.starts[at].tolist(), self.ends[at].tolist(), strict=True)]

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of n words within one text, and the first word of each."""
        total = len(self.hashes) - n + 1
        if total <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        owner = self.owner()
        at = np.flatnonzero(owner[:total] == owner[n - 1 :])
        return self.runs(at, at + n), at

    def runs(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each range of consecutive words."""
        up, down = _Tables.of(len(self.hashes) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.hashes) + 1, np.uint64)
            np.cumsum(self.hashes * up[: len(self.hashes)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[first]) * down[first])


def running(values: np.ndarray) -> np.ndarray:
    """Running sums with a leading 0, so that a range's sum is a difference."""
    out = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=out[1:])
    return out


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows with a few megabytes of text each; a null text is empty."""
    texts = batch.column(batch.schema.get_field_index(column)).fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at), Texts(whole[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return values.view(np.int64)
