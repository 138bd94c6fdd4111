"""Least-squares effects of two crossed factors, such as the driver and the race behind a lap time.

Each observation is the sum of one effect per factor. Taking out every group's
mean leaves a linear system in the nodes' effects alone, which conjugate
gradients solve: a step is one aggregation per group and one per node, and the
effects stay in a DataFrame. Only three sums per step come back to the program.
The smallest node reachable through shared groups spreads in the same steps,
which tells apart the sets of nodes that can't be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.config import checkpoint_root


def crossed_effects(spark: SparkSession, df: DataFrame, group: str, node: str, value: str, tolerance: float = 1e-12,
                    max_steps: int = 1000) -> DataFrame:
    """Per ``node``: its observations ``n``, the smallest node of its ``component``, and its ``effect``.

    Minimises the squared error of ``value`` over all rows, one per group and node. The
    effects of a component have a mean of 0, each node counting once. Raises an error if
    the root mean square residual exceeds ``tolerance`` after ``max_steps`` steps.
    """
    checkpoint_root(spark)
    cells = df.select(F.col(group).alias("g"), F.col(node).alias("node"), F.col(value).alias("y")).checkpoint()
    means = cells.groupBy("g").agg(F.avg("y").alias("mean"))
    state = cells.join(means, "g").groupBy("node").agg(F.count("*").alias("n"), F.sum(F.col("y") - F.col("mean")).alias("r")).select(
        "node", "n", F.col("node").alias("component"), F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("n")).alias("p")).checkpoint()
    size = F.sum(F.col("r") * F.col("r") / F.col("n"))
    error, count = state.agg(size, F.sum("n")).first()
    if not count:
        return state.select(F.col("node").alias(node), "n", "component", F.col("x").alias("effect"))
    for _ in range(max_steps):
        shared = cells.join(state.select("node", "p", "component"), "node").groupBy("g").agg(
            F.avg("p").alias("mean"), F.min("component").alias("low"))
        pulled = cells.join(shared, "g").groupBy("node").agg(F.sum("mean").alias("pull"), F.min("low").alias("low"))
        step = state.join(pulled, "node").withColumn("q", F.col("n") * F.col("p") - F.col("pull")).checkpoint()
        curvature, spread = step.agg(F.sum(F.col("p") * F.col("q")), F.count_if(F.col("low") < F.col("component"))).first()
        solved = error <= count * tolerance**2
        if solved and not spread:
            break
        length = 0.0 if solved else error / curvature
        moved = step.withColumns({"x": F.col("x") + length * F.col("p"), "r": F.col("r") - length * F.col("q"), "component": F.col("low")})
        before, error = error, moved.agg(size).first()[0]
        turn = 0.0 if solved else error / before
        state = moved.select("node", "n", "component", "x", "r", (F.col("r") / F.col("n") + turn * F.col("p")).alias("p"))
    else:
        raise RuntimeError(f"effects still off by more than {tolerance} after {max_steps} steps")
    centre = state.groupBy("component").agg(F.avg("x").alias("centre"))
    return state.join(centre, "component").select(F.col("node").alias(node), "n", "component", (F.col("x") - F.col("centre")).alias("effect"))
