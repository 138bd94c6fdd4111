"""Token tables against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from racelake.llm import tokenfile as T
from racelake.llm.words import slices

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*"ab' \n\t  　é1.!s日\x1c\x85<|", "<|endoftext|>"]), max_size=30).map("".join), max_size=5))
def test_pieces_keep_the_tokens(texts):
    whole = tokenizer()
    for part, flat in slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])):
        starts, ends = T.pieces(flat)
        data = flat.data.tobytes()
        table = T._tokens(PATH)
        ids, _ = table.of(flat.hashes(starts, ends), lambda at: [data[starts[i] : ends[i]] for i in at])
        assert ids.tolist() == [i for t in part.column(0).to_pylist() for i in whole.encode(t, add_special_tokens=False).ids]


@given(st.lists(st.integers(0, 2**31), max_size=50))
def test_planes_round_trip(ids):
    block = np.array(ids, np.uint32)
    planes = T.to_planes(block, zstandard.ZstdCompressor())
    assert T.from_planes(planes, len(block), zstandard.ZstdDecompressor()).tolist() == ids


def test_tables_hold_every_document(spark, make_docs, tmp_path, monkeypatch):
    texts = ["Hello there, world.\nNext line", None, "", "word " * 90_000, "<|endoftext|> it's", "b", "a"]
    ids = [5, 3, 9, 1, None, 7, 7]
    T.write_tokens(make_docs(texts, ids=ids), f"{tmp_path}/t", PATH)
    got = sorted(T.read_tokens(spark, f"{tmp_path}/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 3, 5, 7, 7, 9]
    want = {i: [*tokenizer().encode(t or "", add_special_tokens=False).ids, 0] for i, t in zip(ids, texts, strict=True)}
    start = 0
    for r in got:
        if r.doc_id != 7:
            assert r.ids == want[r.doc_id]
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += r.n_tokens


def test_an_empty_table(spark, make_docs, tmp_path):
    T.write_tokens(make_docs([]), f"{tmp_path}/t", PATH)
    assert T.read_tokens(spark, f"{tmp_path}/t").count() == 0
