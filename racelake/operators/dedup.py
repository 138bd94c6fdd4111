"""Keyed deduplication: keep the newest copy of every key.

Copies are ranked by the ``order`` columns (greatest wins, NULL lowest, NaN
highest); rows that still tie are ranked by their remaining columns in the
same way, so the choice never depends on input order or partitioning. Exact
repeats are one copy. NULL key parts group together.

It is ``row_number() = 1`` over the key. Rows are dealt out by key before they are
ranked, so they are sorted once, in shuffle partitions, whose size Spark bounds. Ranked
before the shuffle as well, a task would sort its whole share of the files in memory. A hash
of the key leads the sort, so that rows of different keys compare by one number. With
``cluster`` (a prefix of the key) the rows are hash-partitioned on that prefix
instead, so later aggregations on the same prefix (per session and driver) reuse
the partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK = "__copy_rank"


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], cluster: Sequence[str] | None = None
) -> DataFrame:
    """One row per distinct ``key``: the copy with the greatest ``order`` values."""
    key, order = list(key), list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    df = df.repartition(*(cluster or key))
    w = Window.partitionBy(F.xxhash64(*key), *key).orderBy(*[F.col(c).desc_nulls_last() for c in order + rest])
    return df.withColumn(RANK, F.row_number().over(w)).filter(F.col(RANK) == 1).drop(RANK)
