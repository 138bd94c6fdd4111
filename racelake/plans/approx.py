"""Approximate and sampled summaries.

Quantiles use Spark's mergeable quantile sketch and distinct counts its
HyperLogLog++ sketch: both aggregate partially on every task, so a circuit
holding a third of all laps costs one small sketch per task. Heavy hitters
need no sketch here: the per-driver counts are partially aggregated before
the shuffle, and the share threshold is applied to the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile sketch accuracy: rank error at most 1 / ACCURACY of n.
ACCURACY = 10_000


def approx_lap_quantiles(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """p25, p50, p75 of clean lap durations per circuit."""
    circuits = sessions.select("session_key", "circuit_short_name")
    q = laps.select("session_key", "lap_duration").join(circuits, "session_key", "inner").groupBy(
        "circuit_short_name"
    ).agg(F.percentile_approx("lap_duration", [0.25, 0.5, 0.75], ACCURACY).alias("q"))
    return q.select("circuit_short_name", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"))


def approx_distinct_drivers(positions: DataFrame, sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct drivers sampled per circuit and year."""
    s = sessions.select("session_key", "circuit_short_name", "year")
    p = positions.select("session_key", "driver_number").join(s, "session_key", "inner")
    return p.groupBy("circuit_short_name", "year").agg(
        F.approx_count_distinct("driver_number", rsd).alias("drivers")
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.05, count_col: str = "samples") -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of all rows, with their counts."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    # The total is one number; it is read once and the threshold applied as a literal.
    total = counts.agg(F.coalesce(F.sum(count_col), F.lit(0)).alias("t")).first()["t"]
    return counts.filter(F.col(count_col) >= F.lit(float(total) * min_share)).select(column, count_col)


def stratified_sample(df: DataFrame, stratum: str, fraction: float, key: list[str], seed: int = 42) -> DataFrame:
    """About ``fraction`` of each stratum, chosen by a hash of the row key.

    The choice is deterministic and independent per row, so every stratum is
    sampled at the same rate without collecting the strata anywhere, and a
    rerun returns the same rows.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(1_000_000))
    return df.filter(h < F.lit(int(round(fraction * 1_000_000)))).withColumn("stratum", F.col(stratum))
