"""The mix meets its targets, repeats nothing too often, and comes out the same again."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from racelake.llm import mixing as M


def test_targets_share_the_excess_by_weight():
    assert M.targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    got = M.targets([10, 100, 190], [5, 2, 1])
    assert got == pytest.approx([30, 180, 90])
    assert M.targets([], []) == [] and M.targets([0, 5], [5, 2]) == [0, 5]


@pytest.mark.parametrize("n", [1, 2, 3, 64, 1000])
def test_permutations_hit_every_block_once(n):
    assert sorted(M.permuted(np.arange(n), n, 5).tolist()) == list(range(n))


def test_mix_against_its_promises(make_docs):
    rng = np.random.default_rng(3)
    texts = [" ".join(["w"] * int(n)) for n in rng.integers(0, 900, 240)] + [None, "", "x " * 60_000]
    sources = [["b", "a", None, "é"][min(3, int(k))] for k in rng.integers(0, 6, 240)] + ["a", None, "é"]
    docs = make_docs(texts, sources=sources)
    got = M.draw_blocks(docs).collect()
    assert len(got) == len(texts)
    taken, size = defaultdict(int), Counter()
    for r in got:
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
    order = ["a", "b", "é", None]
    want = dict(zip(order, M.targets([size[s] for s in order], [5, 2, 1, 5]), strict=True))
    for r in got:
        assert (r.source_size, r.target) == (size[r.source], pytest.approx(want[r.source]))
    for s in order:
        assert taken[s] == pytest.approx(want[s], rel=0.03, abs=256)
    again = M.draw_blocks(docs.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in got}
    mixed = M.mix_documents(docs).collect()
    words = Counter()
    for r in mixed:
        words[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert words == {r.doc_id: r.taken for r in got if r.taken}


def test_odd_tables(make_docs):
    assert M.draw_blocks(make_docs([])).count() == 0
    assert M.mix_documents(make_docs([])).count() == 0
    repeated = make_docs(["a b c", "a b c", None, None], ids=[1, 1, None, None], sources=[None] * 4)
    assert sorted(r.taken for r in M.draw_blocks(repeated).collect()) == [0, 0, 3, 3]


def test_passes_cut_whole_words():
    assert M.cut_passes(" a  b\nc d", [(0, 2, 2), (2, 4, 1)]) == [" a  b\nc d", " a  b\n"]
