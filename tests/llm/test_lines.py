"""Line dedup against a plain version."""

from __future__ import annotations

import hashlib

from racelake.llm import lines


def plain(rows):
    holders = {}
    keys = [[x.strip(" \t\n\r\x0b\x0c").translate({c: c + 32 for c in range(65, 91)}) for x in (t or "").split("\n")]
            for _, t in rows]
    for (i, _), ks in zip(rows, keys, strict=True):
        for k in ks:
            holders.setdefault(k, set()).add(i)
    out = {}
    for (i, t), ks in zip(rows, keys, strict=True):
        kept = [x for x, k in zip((t or "").split("\n"), ks, strict=True)
                if not (len(k) >= 10 and len(holders[k]) > 1 and i != min(holders[k]))]
        out[i] = (len(ks), len(ks) - len(kept), "\n".join(kept))
    return out


def test_shared_lines_stay_in_the_first_document(spark, make_docs, tmp_path):
    texts = ["Shared line one\nown a\n  SHARED LINE ONE ", "shared line one\t\nown b", None, "", "short\nshort",
             "short", "ÉÉÉÉÉÉÉÉÉÉ\nx", "éÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ", "shared line one", "y" * 100_000 + "\nshared line one\n"]
    rows = list(enumerate(texts))
    make_docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in lines.line_dedup(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, (n, dropped, text) in plain(rows).items():
        assert (got[i].n_lines, got[i].n_dropped) == (n, dropped)
        assert got[i].kept_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows_keep_their_columns(make_docs):
    docs = make_docs(["the same long line\na", "the same long line\na", "the same long line", None, "b"],
                     ids=[1, 1, None, None, 2]).withColumnRenamed("lang", "dropped").withColumnRenamed("n_chars", "line")
    got = lines.drop_shared_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == sorted(
        (r.doc_id or 0, r.text or "") for r in docs.collect())
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


def test_a_higher_threshold_counts_documents(make_docs):
    docs = make_docs(["one common line"] * 3 + ["another such line"] * 2)
    got = {r.doc_id: r.n_dropped for r in lines.drop_shared_lines(docs, min_docs=3).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 0, 4: 0}
