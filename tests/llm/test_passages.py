"""Passage dedup against comparing all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np

from racelake.llm import passages as P


def brute(texts, window):
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def test_windows_match_brute_force(make_docs):
    rng = np.random.default_rng(4)
    random = lambda n, of=4000: [f"w{x}" for x in rng.integers(0, of, n)]
    shared = [random(int(n)) for n in (34, 35, 36, 60, 61, 200, 400)]
    texts = [None, "", " ".join(random(20)), "same " * 90, "a b " * 60, "very " * 30_000]
    for _ in range(60):
        parts = []
        for _ in range(int(rng.integers(1, 4))):
            parts += random(int(rng.integers(0, 50)))
            source = shared[int(rng.integers(0, len(shared)))]
            a = int(rng.integers(0, 12))
            parts += source[a : len(source) - int(rng.integers(0, 12))]
        if rng.random() < 0.3:
            parts[int(rng.integers(0, len(parts)))] = "edited"
        texts.append(" \n".join(parts))
    texts += texts[-3:]
    found = {r.doc_id: r for r in P.drop_repeated_passages(make_docs(texts)).collect()}
    got = {i: (r.n_words, r.n_removed, r.kept) for i, r in found.items()}
    assert [got[i] for i in range(len(texts))] == brute(texts, P.WINDOW)

    words = [(t or "").split() for t in texts]
    owner = {r.place: i for i, r in found.items()}
    for i, r in found.items():
        covered = set()
        for f in r.factors:
            start = f.source >> P.APART << P.APART
            at = f.source - start
            assert (start, at) != (r.place, f.start) and f.words >= P.WINDOW
            assert words[owner[start]][at : at + f.words] == words[i][f.start : f.start + f.words]
            covered |= set(range(f.start, f.start + f.words))
        assert len(covered) == r.n_removed


def test_a_copied_passage_is_one_factor_to_its_last_word(make_docs):
    word = lambda name, n: [f"{name}{i}" for i in range(n)]
    passage = word("p", 700)
    texts = [word("a", 50) + passage + word("b", 9), word("c", 3) + passage[5:-7] + word("d", 80)]
    first, second = P.drop_repeated_passages(make_docs([" ".join(t) for t in texts])).orderBy("doc_id").collect()
    assert [tuple(f) for f in first.factors] == [(55, 688, second.place + 3)]
    assert [tuple(f) for f in second.factors] == [(3, 688, first.place + 55)]


def test_odd_rows(make_docs):
    long = " ".join(f"x{i}" for i in range(50))
    docs = make_docs([long, long, "other " + long, None, "b"], ids=[1, 1, None, None, 1]).withColumnRenamed("lang", "row")
    got = sorted((r.n_words, r.n_removed, r.kept) for r in P.drop_repeated_passages(docs).collect())
    assert got == [(0, 0, ""), (1, 0, "b"), (50, 50, ""), (50, 50, ""), (51, 50, "other")]
    assert P.drop_repeated_passages(make_docs([])).count() == 0
