"""Encoding against an exhaustive search, and exact round trips."""

from __future__ import annotations

from functools import cache
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from racelake.llm import sentencepieces as S

MODEL = S.default_model()


def best_score(pieces: S.Pieces, text: str) -> float:
    """The highest score of any segmentation, by trying every piece at every place."""
    word = text.replace(S.SPACE, "\0").replace(" ", S.SPACE)

    @cache
    def upto(end: int) -> float:
        if not end:
            return 0.0
        return max([upto(end - 1) + pieces.unknown, *(
            upto(at) + pieces.automaton.get(word[at:end])[2] for at in range(end) if pieces.automaton.exists(word[at:end]))])

    return upto(len(word))


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet="the and re in▁\n日é\U0001F600", max_size=14))
def test_search_finds_the_best_segmentation(text):
    pieces = S.Pieces(MODEL)
    ids = pieces.search(text)
    assert b"".join(pieces.texts[i] for i in ids).decode() == text
    scores = {i: s for _, i, s in pieces.automaton.values()}
    unknown = sum(pieces.texts[i][0] & 0xC0 != 0x80 for i in ids if i not in scores)
    assert abs(sum(scores.get(i, 0) for i in ids) + unknown * pieces.unknown - best_score(pieces, text)) < 1e-6


def test_no_piece_crosses_a_cut():
    pieces = S.Pieces(MODEL)
    assert not [t for t in pieces.texts if len(t) > 1 and (b"\n" in t or b" " in t.lstrip(b" "))]


def test_round_trip(make_docs):
    texts = ["The cat  sat on\n\n the mat.", None, "", " ", "\n", "▁ literal mark", "日本語 \U0001F600", "longword" * 20_000, "a\tb\r\n"]
    docs = make_docs(texts).withColumnRenamed("lang", "ids")
    encoded = S.encode_pieces(docs, MODEL)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(r.exact and r.n_pieces == len(r.ids) for r in rows.values()) and len(rows) == len(texts)
    assert rows[0].n_pieces < 14
    decoded = {r.doc_id: r.text for r in S.decode_pieces(encoded, MODEL).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}
    assert S.encode_pieces(make_docs([]), MODEL).count() == 0


def test_documents_come_with_their_pieces_and_decoded_text(spark, make_docs, tmp_path):
    texts = ["The cat  sat on\n\n the mat.", None, "", "日本語 \U0001F600"]
    make_docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in S.sentence_pieces(spark, str(tmp_path)).collect()}
    pieces = S.Pieces(MODEL)
    for i, text in enumerate(texts):
        assert b"".join(pieces.texts[x] for x in rows[i].ids).decode() == " " + (text or "")
        assert rows[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
