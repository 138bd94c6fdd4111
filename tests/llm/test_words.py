"""Vectorised words against Python's own splitting."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from racelake.llm import words as W

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbÉ \n\t\x0b\x1c z", max_size=40)), max_size=8)


@settings(max_examples=80, deadline=None)
@given(TEXTS, st.booleans(), st.integers(2, 4))
def test_words_and_grams_match_plain_python(texts, lower, n):
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    seen, told = {}, {}
    for part, flat in W.slices(batch):
        words = flat.words(lower)
        grams, at = words.grams(n)
        plain = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in part.column(0).to_pylist()]
        plain = [[w.lower() for w in x] if lower else x for x in plain]
        assert words.counts.tolist() == [len(x) for x in plain]
        for h, w in zip(words.hashes.tolist(), [w for x in plain for w in x], strict=True):
            assert seen.setdefault(h, w) == w and told.setdefault(w, h) == h
        runs = [tuple(x[i : i + n]) for x in plain for i in range(len(x) - n + 1)]
        assert len(runs) == len(grams) == len(at)
        for h, w in zip(grams.tolist(), runs, strict=True):
            assert seen.setdefault(h, w) == w and told.setdefault(w, h) == h


def test_long_batches_are_cut_between_texts(monkeypatch):
    monkeypatch.setattr(W, "SLICE_BYTES", 10)
    texts = ["one two", "x" * 50, "", None, "three", "four five six"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"]).slice(1)
    parts = [(part.num_rows, flat.words().counts.tolist()) for part, flat in W.slices(batch)]
    assert sum(n for n, _ in parts) == 5 and [c for _, x in parts for c in x] == [1, 0, 0, 1, 3]
