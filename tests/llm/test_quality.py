"""Quality measures against a plain version."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from racelake.llm import quality as Q
from racelake.llm.words import slices


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet="aab É#\n\n", max_size=40), max_size=6))
def test_repeats_match_plain_python(texts):
    for part, flat in slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])):
        words = flat.words()
        want = [plain(t) for t in part.column(0).to_pylist()]
        assert Q._repeated_lines(flat, words).tolist() == [w[3] for w in want]
        assert Q._repeated_words(words).tolist() == [w[4] for w in want]


def test_measures_and_verdicts(make_docs):
    clean = ("The committee met on Tuesday to discuss plans for a new library near the river, and most members agreed that "
             "older readers needed better chairs, brighter lamps and longer opening hours during winter. A builder from the "
             "next town offered to repair the roof before spring, if somebody would lend him a ladder and two strong helpers. ")
    noise = " ".join(chr(0x1F300 + 7 * i % 600) + chr(0x13000 + i) for i in range(80))
    texts = [clean, clean * 3, noise, None, "", "a # b\na # b", "one two\n" * 30]
    rows = {r.doc_id: r for r in Q.judge(make_docs(texts).withColumnRenamed("lang", "kept"), Q.default_model()).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text or "")
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert rows[0].kept and not any(rows[i].kept for i in range(1, 7))
    assert rows[2].n_byte_tokens > 0.5 * rows[2].n_tokens and rows[0].n_byte_tokens == 0


def test_labelled_junk_goes_and_clean_text_stays(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = Q.quality_rules(spark, root).join(labels, "doc_id").where("not base_failed").collect()
    clean, junk = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert len(junk) > 20 and sum(junk) <= 0.02 * len(junk) and sum(clean) >= 0.98 * len(clean)


def test_natural_text_of_other_scripts_fits(make_docs):
    texts = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았다.",
        "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem.",
        " ".join(chr(0x13000 + i) for i in range(80)),
    ]
    rows = Q.measure(make_docs(texts), Q.default_model()).select("doc_id", Q.fits_vocabulary().alias("fits")).collect()
    assert [r.fits for r in sorted(rows, key=lambda r: r.doc_id)] == [True] * 4 + [False]


def test_entropy_is_that_of_the_tokens():
    import numpy as np

    got = Q._entropy(np.array([1, 1, 2, 3, 9], np.uint16), np.array([0, 4, 4, 5]))
    assert [round(x, 9) for x in got] == [1.5, 0, 0] and math.isclose(got[0], 1.5)
