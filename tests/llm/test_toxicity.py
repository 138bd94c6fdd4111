"""The index against all cosines, and scores on held-out texts that the test makes up."""

from __future__ import annotations

import numpy as np
import pytest

from racelake.llm import toxicity as X


def test_nearest_examples_equal_those_of_all_cosines():
    rng = np.random.default_rng(2)

    def vector(n_terms=80):
        term = np.sort(rng.choice(n_terms, rng.integers(0, 9), replace=False))
        weight = rng.random(len(term)) + 0.1
        return term, weight / max(np.linalg.norm(weight), 1e-9)

    vectors = [vector() for _ in range(1000)]
    vectors += vectors[:40]  # ties
    index = X.BlockMaxIndex(np.arange(1040), rng.integers(0, 2, 1040), vectors, 80)
    dense = np.zeros((1040, 80))
    for place, i in enumerate(index.ids):
        dense[place, vectors[i][0]] = vectors[i][1]
    for _ in range(200):
        term, weight = vector()
        every = np.round(dense[:, term] @ weight, 12)
        want = [i for i in np.lexsort([np.arange(1040), -every])[: X.NEIGHBOURS].tolist() if every[i] > 0]
        found, cosines = index.nearest(term, weight)
        assert found.tolist() == want and np.allclose(cosines, every[want])


def test_calibration_rises_and_keeps_the_mean():
    rng = np.random.default_rng(1)
    votes = rng.random(3000)
    toxic = (rng.random(3000) < votes ** 2).astype(float)
    starts, heights = X.calibration(votes, toxic)
    assert (np.diff(heights) >= 0).all() and np.interp(0.9, starts, heights) == pytest.approx(0.81, abs=0.08)


@pytest.fixture(scope="module")
def tables(spark, make_docs):
    # made-up prose and made-up insults
    rng = np.random.default_rng(8)
    calm = "river stone market window garden letter winter bridge doctor captain silver mountain kitchen village teacher orange".split()
    rude = "blockhead nitwit dunce".split()
    texts, toxic = [], []
    for i in range(600):
        words = rng.choice(calm, rng.integers(20, 80)).tolist()
        if i % 6 == 0:
            for w in rng.choice(rude, 3):
                words.insert(int(rng.integers(len(words))), str(w))
        texts.append(" ".join(words))
        toxic.append(int(i % 6 == 0))
    return make_docs(texts), spark.createDataFrame([(i, 1, t) for i, t in enumerate(toxic)], "doc_id long, quality int, toxic int"), toxic


def test_held_out_texts(spark, tables, tmp_path):
    docs, labels, toxic = tables
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = X.toxicity(spark, str(tmp_path)).collect()
    assert len(rows) == 600 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert [r.predicted for r in sorted(rows) if r.held_out] == [toxic[r.doc_id] for r in sorted(rows) if r.held_out]
    assert all(r.nearest for r in rows if r.predicted)


def test_odd_tables(spark, tables, make_docs):
    docs, labels, _ = tables
    learned = X.learn(docs, labels)
    odd = make_docs([None, "", "NITWIT! " * 50_000, "nitwit", "nitwit"], ids=[1, 2, None, 4, 4])
    rows = X.judge(odd, learned).collect()
    assert len(rows) == 5
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].score == by_id[2].score < 0.5 and by_id[1].nearest == [] and by_id[None].score > 0.5 < by_id[4].score
    assert X.judge(make_docs([]), learned).count() == 0
    nothing = X.learn(docs, labels.limit(0))
    assert {r.score for r in X.judge(docs, nothing).collect()} == {0.0}
    one_sided = X.learn(docs, labels.where("toxic = 0"))
    assert max(r.score for r in X.judge(docs, one_sided).collect()) < 0.5
