"""Vector links against all pairs."""

from __future__ import annotations

import numpy as np

from racelake.llm import vectors as V

from .test_setjoin import connect

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(V, "BLOCK", 64)
    monkeypatch.setattr(V, "LEAF", 16)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(25, 12))
    rows = np.concatenate([centres[rng.integers(0, 25, 350)] + 0.35 * rng.normal(size=(350, 12)), rng.normal(size=(60, 12)), [[1.0] * 12] * 30, [[2.0] * 12]])
    rows = rows.astype(np.float32)
    odd = [None, [0.0] * 12, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11]
    table = [(i + 5, r.tolist(), 0) for i, r in enumerate(rows)] + [(i, r, None) for i, r in enumerate(odd)] + [(None, [1.0] * 12, 0)]
    got = {r.vec_id: r for r in V.link_vectors(spark.createDataFrame(table, SCHEMA)).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    near[np.diag_indices(len(near))] = False
    want = connect(len(rows), zip(*np.nonzero(near), strict=True))
    assert len(got) == len(table)
    for i in range(len(rows)):
        r = got[i + 5]
        assert (r.n_links, r.component_id, r.kept) == (near[i].sum(), want[i] + 5, want[i] == i)
    for i in range(5):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_tables_without_vectors(spark):
    assert V.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert V.link_vectors(spark.createDataFrame([(1, None, 0)], SCHEMA)).collect()[0].component_id == 1


def test_double_precision_and_uneven_lengths(spark):
    rows = [(1, [1e-300, 2e-300]), (2, [1.0, 2.0]), (3, [1.0, 2.0, 0.0]), (4, [0.0, 0.0, 1.0]), (5, []), (6, None)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in V.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (0, 5), 6: (0, 6)}


def test_blocks_grow_with_the_table(monkeypatch):
    monkeypatch.setattr(V, "BLOCK", 64)
    sizes = [V.block_size(n, 256) for n in (10, 10_000, 100_000, 700_000)]
    assert sizes[0] == 64 and all(n / s <= V.BLOCKS for n, s in zip((10_000, 100_000, 700_000), sizes[1:], strict=True))
    assert V.block_size(10**9, 256) * 256 <= V.BLOCK_BYTES
