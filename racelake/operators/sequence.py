"""Ordered running measures that stay parallel when one key is hot.

A running index, running sum and previous value per key over an ordering
would normally be a window partitioned by the key alone; with few keys (a
driver pool of a few dozen) that is a handful of huge tasks. Here the ordering
is cut into chunks (for example seasons) that grow monotonically with the
order:

1. a window per (key, chunk) computes local indexes, sums and lags;
2. a small summary per (key, chunk) gives each chunk's count, sum and last
   value, and a window over that summary gives the offsets of earlier chunks;
3. offsets join back on (key, chunk).

The result equals the single window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_by_chunks(
    df: DataFrame,
    key: Sequence[str],
    chunk: str,
    order: Sequence[Column | str],
    sum_cols: Sequence[str] = (),
    prev_cols: Sequence[str] = (),
    index_col: str = "index",
) -> DataFrame:
    """Add ``index_col`` (1..n per key), ``running_{c}`` and ``previous_{c}``.

    ``order`` holds plain expressions compared ascending with NULL first;
    ``chunk`` must be non-decreasing along ``order`` within a key (NULL chunks
    sort first too).
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    key = list(key)
    part = key + [chunk]
    h = "__rbc_"
    w = Window.partitionBy(*part).orderBy(*[o.asc_nulls_first() for o in order])
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn(f"{h}rn", F.row_number().over(w))
    for c in sum_cols:
        local = local.withColumn(f"{h}cum_{c}", F.sum(c).over(w_run))
    for c in prev_cols:
        local = local.withColumn(f"{h}lag_{c}", F.lag(c).over(w))

    order_struct = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    summary_aggs = [F.count(F.lit(1)).alias(f"{h}n")]
    summary_aggs += [F.sum(c).alias(f"{h}tot_{c}") for c in sum_cols]
    summary_aggs += [F.max_by(F.col(c), order_struct).alias(f"{h}last_{c}") for c in prev_cols]
    summary = df.groupBy(*part).agg(*summary_aggs)
    ws = Window.partitionBy(*key).orderBy(F.col(chunk).asc_nulls_first())
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *[F.col(k).alias(f"{h}key_{k}") for k in part],
        F.coalesce(F.sum(f"{h}n").over(before), F.lit(0)).alias(f"{h}off_n"),
        *[F.coalesce(F.sum(f"{h}tot_{c}").over(before), F.lit(0)).alias(f"{h}off_{c}") for c in sum_cols],
        *[F.lag(f"{h}last_{c}").over(ws).alias(f"{h}prevchunk_{c}") for c in prev_cols],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"{h}key_{k}")) for k in part]
    out = local.join(offsets, cond, "inner")
    out = out.withColumn(index_col, (F.col(f"{h}off_n") + F.col(f"{h}rn")).cast("int"))
    for c in sum_cols:
        out = out.withColumn(f"running_{c}", F.col(f"{h}off_{c}") + F.col(f"{h}cum_{c}"))
    for c in prev_cols:
        out = out.withColumn(
            f"previous_{c}",
            F.when(F.col(f"{h}rn") == 1, F.col(f"{h}prevchunk_{c}")).otherwise(F.col(f"{h}lag_{c}")),
        )
    return out.drop(*[c for c in out.columns if c.startswith(h)])
