"""The manifest against trees that the test builds level by level."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pytest

from racelake.llm import manifest as M

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of a list of nodes, and the siblings of each."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for a in range(0, len(nodes), 2):
            run = nodes[a : a + 2]
            for k, group in enumerate(groups[a : a + 2]):
                for i in group:
                    paths[i] += run[:k] + run[k + 1 :]
            above.append(H(*run))
            merged.append(sum(groups[a : a + 2], []))
        nodes, groups = above, merged
    return nodes[0], paths


def plain(rows):
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaf = lambda r: H(*(field(r[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [sorted((r["doc_id"], leaf(r)) for r in rows if r["lang"] == lang) for lang in langs]
    built = [climb([node for _, node in tree]) for tree in trees]
    root, over = climb([r for r, _ in built])
    return sorted((doc, node, sub, root, H(*path, *up)) for tree, (sub, paths), up in zip(trees, built, over, strict=True)
                  for (doc, node), path in zip(tree, paths, strict=True))


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 11, 12, 13, 100])
def test_closed_form_finds_every_sibling(n):
    leaves = [H(str(i)) for i in range(n)]
    log = M.append_log(leaves, M.height(n))
    root, paths = climb(leaves)
    assert log[-1] == root and [log[p] for p in M.position(0, np.arange(n), n)] == leaves
    assert [[s[1:] for s in path if s] for path in M.siblings(log, n, M.height(n))] == paths


@pytest.mark.parametrize("levels", [2, 11])
def test_manifest_equals_whole_trees(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)
    langs = ["en"] * 60 + ["é"] * 5 + [None] * 4 + ["fr"] + ["", "de"] * 8
    docs = [dict(doc_id=i * 3, text=None if i % 9 == 0 else "ü\n" * i, lang=lang, source=None if i % 5 else "a", n_chars=None if i % 11 == 0 else i)
            for i, lang in enumerate(langs)]
    docs += [docs[3]]  # a repeated row
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    rows = M.dataset_manifest(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows) == plain(docs)
    chars = {d["doc_id"]: d["n_chars"] for d in docs}
    for r in rows:
        changed = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and chars[r.doc_id] is not None
        assert r.verified == (not changed) == (r.folded_root == r.root)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert M.dataset_manifest(spark, str(tmp_path)).count() == 0
