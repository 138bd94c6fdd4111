"""Rows for the corpus operators. All texts here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark: SparkSession):
    def make(texts, ids=None, sources=None):
        ids = range(len(texts)) if ids is None else ids
        sources = ["a"] * len(texts) if sources is None else sources
        rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in zip(ids, texts, sources, strict=True)]
        return spark.createDataFrame(rows, SCHEMA)
    return make
