"""Personal data against the plain patterns. All addresses, numbers and names are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from racelake.llm import privacy as P


def plain(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and P.luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "b-c", "1", "25", "300", " ", "+4", "(", ")", "-", "4111111111111111", "é", "\n", "0000", "_"]), max_size=25))
def test_strict_patterns(parts):
    text = "".join(parts)
    assert P.base_spans(text) == plain(text)


def test_documents(spark, make_docs, tmp_path):
    texts = ["Mail é.x@mail.example.com or call +1 (555) 010-2345.", None, "", "Card 4111 1111 1111 1111, host 10.0.0.255 or 10.0.0.256",
             "Please call 555-010-9988 today", "Nothing personal in 2019, or 3.14", "Signed, Dr. Anna Example", "9" * 200_000, "a" * 3_000 + "@"]
    make_docs([*texts, *texts[:5]]).withColumnRenamed("lang", "spans").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in P.personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts) + 5
    for i, text in enumerate(texts):
        want = ",".join(f"{k}:{s}:{e}" for k, s, e in plain(text or "")) if i != 7 else ""
        assert rows[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert rows[i].spans.startswith(want)
    assert (rows[0].n_email, rows[0].n_phone, rows[3].n_card, rows[3].n_ip) == (1, 1, 1, 1)
    assert rows[4].spans == "phone:12:24" and rows[5].spans == ""
    assert P.find_personal_data(make_docs([])).count() == 0


def test_names_need_no_digit_or_full_stop():
    found = {t: [(k, t[s:e]) for k, s, e, *_ in P.candidates(t)] for t in (
        "Frau Anna Schmidt", "Ask Mr John Smith\nor wait", "Mme Marie Durand", "we met Peter Example there", "then Julia left")}
    assert list(found.values()) == [[("person", x)] for x in (
        "Frau Anna Schmidt", "Mr John Smith", "Mme Marie Durand", "Peter Example", "Julia")]


def test_names_without_a_title_are_judged(make_docs):
    texts = ["Signed by Peter Example", "Contact: Frau Anna Schmidt", "Nothing here"] * 5
    rows = P.find_personal_data(make_docs(texts)).collect()
    assert [[s.kind for s in r.spans] for r in sorted(rows, key=lambda r: r.doc_id)] == [["person"], ["person"], []] * 5


def test_estimated_labels_on_known_truth():
    rng = np.random.default_rng(5)
    truth = rng.random(6000) < 0.4
    right = np.array([0.95, 0.8, 0.7, 0.85, 0.6])
    votes = np.where(rng.random((6000, 5)) < right, truth[:, None], ~truth[:, None]) * 2 - 1
    votes[rng.random(votes.shape) < 0.3] = 0
    unique, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    real = P.fit_reliability(unique, counts.astype(float))
    rows = P._rows(["phone"] * len(unique), unique)
    score = rows @ P.fit_classifier(rows, real, counts.astype(float))
    majority = (votes.sum(axis=1) > 0) == truth
    assert ((score > 0)[at.ravel()] == truth).mean() > max(0.9, majority.mean())
