"""Per-group ranking: top-1 by aggregation and top-n by a ranked window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: Sequence[str]) -> DataFrame:
    """The ``value`` columns of the row with the greatest ``order`` per group.

    ``order`` expressions compare as a tuple (NULL lowest). Runs as one
    aggregation with partial aggregation before the shuffle, so a group of any
    size keeps one running maximum.
    """
    packed = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], *[F.col(v) for v in value])
    best = df.groupBy(*group).agg(F.max(packed).alias("__best"))
    return best.select(*group, *[F.col(f"__best.{v}").alias(v) for v in value])


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows per group in ``order``, numbered 1..n.

    ``order`` must be a total order within a group so the rows are unique.
    Spark plans ``row_number() <= n`` with a group limit on both sides of the
    shuffle, so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
