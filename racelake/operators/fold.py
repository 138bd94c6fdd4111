"""Sequential Elo ratings over races in date order.

Elo is a fold: each race's update uses the ratings left by the previous race.
The results are range-partitioned by (date, race) and sorted, so partition i
holds a contiguous slice of the calendar; partitions are folded one after the
other, each in one task, carrying only the rating table (one entry per driver)
from task to task. No task or driver-side step ever holds more than one
partition of results.

Within a race all pairwise games are evaluated as numpy arrays (the field is a
race's entrants), never as rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

START = 1500.0
K = 32.0


def _update(state: dict, drivers: list, positions: list) -> None:
    n = len(drivers)
    for d in drivers:
        rating, races = state.get(d, (START, 0))
        state[d] = (rating, races + 1)
    if n < 2:
        return
    r = np.array([state[d][0] for d in drivers])
    p = np.array(positions, dtype=float)
    expected = 1.0 / (1.0 + 10.0 ** ((r[None, :] - r[:, None]) / 400.0))
    score = np.where(p[:, None] < p[None, :], 1.0, np.where(p[:, None] == p[None, :], 0.5, 0.0))
    np.fill_diagonal(expected, 0.0)
    np.fill_diagonal(score, 0.0)
    change = K / (n - 1) * (score - expected).sum(axis=1)
    for d, c in zip(drivers, change):
        rating, races = state[d]
        state[d] = (rating + float(c), races)


def _fold_partition(rows, state: dict) -> dict:
    state = dict(state)
    current, drivers, positions = object(), [], []
    for row in rows:
        race = row[0]
        if race != current and drivers:
            _update(state, drivers, positions)
            drivers, positions = [], []
        current = race
        drivers.append(row[1])
        positions.append(row[2])
    if drivers:
        _update(state, drivers, positions)
    return state


def elo_ratings(
    spark: SparkSession,
    results: DataFrame,
    rows_per_partition: int = 2_000_000,
) -> DataFrame:
    """Each driver's Elo rating after the last race, and races rated."""
    r = results.filter(F.col("driver_number").isNotNull() & F.col("final_position").isNotNull()).select(
        "date_start", "session_key", "driver_number", "final_position"
    )
    total = r.count()
    parts = max(1, -(-total // rows_per_partition))
    ordered = r.repartitionByRange(parts, F.col("date_start").asc_nulls_first(), F.col("session_key").asc_nulls_first())
    ordered = ordered.sortWithinPartitions(
        F.col("date_start").asc_nulls_first(), F.col("session_key").asc_nulls_first()
    ).select("session_key", "driver_number", "final_position")
    rdd = ordered.rdd.map(tuple)
    sc = spark.sparkContext
    state: dict = {}
    for i in range(rdd.getNumPartitions()):
        carried = state
        out = sc.runJob(rdd, lambda it, s=carried: [_fold_partition(it, s)], partitions=[i])
        state = out[0]
    schema = T.StructType([
        T.StructField("driver_number", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("races", T.LongType()),
    ])
    return spark.createDataFrame([(d, v[0], v[1]) for d, v in sorted(state.items())], schema)
