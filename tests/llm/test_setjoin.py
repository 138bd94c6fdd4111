"""The set join against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from racelake.llm import setjoin as J
from racelake.llm.components import components


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words)} - {()} if len(words) < 4 else {tuple(words[i : i + 4]) for i in range(len(words) - 3)}


def connect(n, pairs):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return [find(x) for x in range(n)]


def brute(texts):
    sets = [shingles(t) for t in texts]
    return connect(len(sets), [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])])


@pytest.mark.parametrize("percent", [85, 80])
def test_linked_sets_share_a_key(percent):
    rng = np.random.default_rng(0)
    cut, hits = J.Blocks(percent), 0
    for _ in range(3000):
        n = int(rng.integers(1, 90))
        a = rng.integers(0, 1 << 63, n).astype(np.uint64)
        b = np.concatenate([a[int(rng.integers(0, 1 + n // 5)):], rng.integers(0, 1 << 63, int(rng.integers(0, 1 + n // 5))).astype(np.uint64)])
        a, b = np.unique(a), np.unique(b)
        common = len(np.intersect1d(a, b))
        if len(a) + len(b) > 2 * common and 100 * common >= percent * (len(a) + len(b) - common):
            hits += 1
            assert set(cut.keys(a).tolist()) & set(cut.keys(b).tolist())
    assert hits > 300


def test_components_match_all_pairs(spark, make_docs, monkeypatch):
    monkeypatch.setattr(J, "GROUP_ELEMENTS", 1500)  # so that groups are dealt over several parts
    monkeypatch.setattr(J, "BUCKET_ELEMENTS", 2000)
    rng = np.random.default_rng(1)
    texts = [None, "", " \n", "One two", "one TWO", "one", "a b c d", "A b c d\n"]
    for size in (8, 30, 60, 200):
        base = [f"w{x}" for x in rng.integers(0, 5000, size)]
        for _ in range(25):
            copy = list(base)
            for at in rng.integers(0, size, int(rng.integers(0, 1 + size // 30 + 1))):
                copy[at] = f"x{rng.integers(0, 9999)}"
            texts.append(" ".join(copy[int(rng.integers(0, 2)):]))
    texts += [texts[-1]] * 5 + ["long " * 30_000, " ".join(f"v{i}" for i in range(30_000))]
    got = {r.doc_id: r for r in J.jaccard_components(make_docs(texts)).collect()}
    want = brute(texts)
    assert len(set(want)) < len(texts) - 40
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t)) for t in texts]


def test_many_small_sets_around_one_pivot_are_dealt_out(spark):
    groups = J.deal(spark.range(20_000).selectExpr("0L pivot", "id doc_id", "50L n")).groupBy("pair").count().collect()
    assert max(r["count"] for r in groups) < 3 * J.GROUP_SETS
    parts = {r.pair.low for r in groups}
    assert {(r.pair.low, r.pair.high) for r in groups} == {(a, b) for a in parts for b in parts if a <= b}


def test_slices_that_start_alike_send_known_keys_to_different_buckets(spark, make_docs):
    text = " ".join(f"w{i}" for i in range(60))
    docs = make_docs([text] * 64).repartition(16, "doc_id")
    known = J.packed_keys(docs, 4, 85, 50).where("known").select("bucket").collect()
    assert len({r.bucket for r in known}) > len(known) // 2 > 2


def test_odd_tables(make_docs):
    assert J.jaccard_components(make_docs([])).count() == 0
    docs = make_docs(["a b c d e", "a b c d e", "a b c d e", None], ids=[4, 4, None, None]).withColumnRenamed("lang", "key")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in J.jaccard_components(docs).collect()) == [(0, 0), (0, 0), (4, 4), (4, 4)]


def test_components_of_random_links(spark):
    rng = np.random.default_rng(2)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(400, 460)]
    want = connect(500, links)
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: want[i] for i in {x for link in links for x in link}}
