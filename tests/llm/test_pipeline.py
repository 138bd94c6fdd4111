"""The corpus pipeline on a small table of made-up texts."""

from __future__ import annotations

import numpy as np

import corpus_pipeline as C


def test_each_stage_takes_effect(spark, make_docs, tmp_path):
    rng = np.random.default_rng(9)
    stems = "river stone market window garden letter winter bridge doctor captain silver mountain kitchen village teacher orange".split()
    ends = "s ed ing ly er est ful less ness ment".split()
    word = lambda: stems[rng.integers(len(stems))] + ends[rng.integers(len(ends))]
    clean = [" ".join(word() for _ in range(120)) for _ in range(12)]
    texts = [*clean, clean[0], clean[1] + " end", "too short", None, "spam " * 100,
             clean[2].replace(" ", "\n", 1) + "\nA line in two documents", " ".join(word() for _ in range(90)) + "\nA line in two documents"]
    docs = make_docs(texts, sources=["a", "b"] * 9 + ["a"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    seen = []
    for _, stage in C.STAGES[:4]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        seen.append({r.doc_id: r.text for r in kept.collect()})
    assert set(seen[0]) == {*range(14), 17, 18}
    assert seen[1][18].count("\n") == 0 and seen[1][17].endswith("two documents")
    assert set(seen[2]) == {*range(12), 18}
    assert set(seen[3]) <= set(seen[2])
    rows = C.run(spark, str(tmp_path)).collect()
    assert rows and all(r.exact for r in rows)


def test_stages_return_extra_columns_whatever_their_names(spark, make_docs, tmp_path):
    rng = np.random.default_rng(4)
    words = "the river ran past an old stone market where people sold letters maps and warm bread every winter morning".split()
    texts = [" ".join(rng.permutation(words * 3)[:55]) + ".\nA line in every document" for _ in range(6)]
    extra = ["script", "n_words", "n_lines", "n_dropped", "dropped", "dropped_doc", "parts", "mixed_id", "print", "component_id", "doc", "row", "a b"]
    docs = make_docs([*texts, None])
    docs = docs.selectExpr("*", *(f"concat('{i}-', doc_id) as `{name}`" for i, name in enumerate(extra)))
    for name, stage in C.STAGES[:4]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows, name
        for r in rows:
            assert [r[c] for c in extra] == [f"{i}-{r.doc_id}" for i in range(len(extra))], name


def test_a_text_left_with_white_space_goes(spark, make_docs, tmp_path):
    docs = make_docs(["A line in two documents", "A line in two documents\n\t", "\t"])
    assert {r.doc_id for r in C.drop_known_lines(spark, docs, str(tmp_path)).collect()} == {0, 2}
