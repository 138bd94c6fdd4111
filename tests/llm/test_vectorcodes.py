"""Vector codes against a plain computation over small tables that the test makes up."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from racelake.llm import vectorcodes as V

SCHEMA = "vec_id long, embedding array<float>, label int, extra string"


def plain(rows):
    """Codes, errors and codebooks by computing every distance with Python's integers."""
    kept = [(i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // 8
    cut = lambda v, p: v[p * size : (p + 1) * size]
    first = {}
    for i, v, _ in sorted(kept):
        first.setdefault(i, v)
    books = [[cut(v, p) for v in list(first.values())[:16]] for p in range(8)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (gap(cut(v, p), books[p][e]), e))
    for _ in range(6):
        found = [[nearest(v, p) for p in range(8)] for _, v, _ in kept]
        for p in range(8):
            for e in range(len(books[p])):
                own = [cut(v, p) for (_, v, _), f in zip(kept, found, strict=True) if f[p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    out = []
    for i, v, label in kept:
        codes = [nearest(v, p) for p in range(8)]
        out.append((i, label, "".join(f"{c:02x}" for c in codes), sum(gap(cut(v, p), books[p][c]) for p, c in enumerate(codes))))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return sorted(out, key=repr), hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_those_of_every_distance(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 16))
    rows = [(int(i), (centres[i % 5] + rng.normal(size=16) * 0.2).tolist(), int(i % 3), "x") for i in rng.permutation(300) + 10]
    rows += [(7, [0.5] * 16, None, None), (7, [0.5] * 16, None, None), (8, [-0.25] * 16, 1, None), (9, [0.0] * 16, 1, None)]
    rows += [(1, None, 1, None), (2, [float("nan")] + [0.0] * 15, 1, None), (3, [None] + [0.0] * 15, 1, None), (4, [float("inf")] * 16, 1, None)]
    coded, books = V.encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    want, digest = plain(rows)
    assert sorted(map(tuple, coded.collect()), key=repr) == want
    assert books.digest() == digest


def test_pivots_save_distances():
    rng = np.random.default_rng(5)
    book = rng.integers(-4000, 4000, (16, 8))
    rows = book[rng.integers(0, 16, 5000)] + rng.integers(-200, 200, (5000, 8))
    pivots = V.far_apart(book, V.PIVOTS)
    found, best, evaluated = V.assign(rows, V.distances(rows, pivots).astype(np.float32).astype(float), book, V.distances(book, pivots))
    every = ((rows[:, None] - book[None]) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
    assert evaluated < every.size / 4


def test_odd_tables(spark, tmp_path):
    coded, books = V.encode_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books is None
    uneven = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1, ""), (2, [], 1, ""), (3, [1e30] * 9, None, "")], SCHEMA)
    assert {r.vec_id: r.error for r in V.encode_vectors(uneven)[0].collect()} == {1: 0, 2: 0, 3: 0}
    uneven.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = V.vector_codes(spark, str(tmp_path)).collect()
    assert {(r.vec_id, r.label_error) for r in rows} == {(1, 0), (2, 0), (3, 0)}
