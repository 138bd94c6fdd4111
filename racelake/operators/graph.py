"""PageRank over a finishing-order graph, without materialising edges.

Edge ``a -> b`` carries the number of races where ``b`` finished ahead of
``a``. Instead of emitting every ordered pair of a race (quadratic in the field
size), each iteration uses the fact that what ``b`` receives from one race is a
suffix sum: the contributions of every driver classified behind ``b``. That is
a ranged window over the race's rows sorted by position, so an iteration is
one pass over the results and one small aggregation per driver.

The rank vector has one value per driver, so it is carried between iterations
as a small table built on the driver side; that also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def beat_pagerank(
    spark: SparkSession,
    results: DataFrame,
    race: str = "session_key",
    node: str = "driver_number",
    position: str = "final_position",
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iter: int = 1000,
) -> DataFrame:
    """PageRank scores (summing to 1) of ``node`` over races ordered by ``position``.

    Raises an error if they still change by more than ``tolerance`` after ``max_iter`` iterations.
    """
    r = results.filter(F.col(node).isNotNull() & F.col(position).isNotNull()).select(
        F.col(race).alias("race"), F.col(node).alias("node"), F.col(position).alias("pos")
    )
    by_pos = Window.partitionBy("race").orderBy("pos")
    # Out-weight of a: drivers strictly ahead of a, summed over a's races.
    ahead = r.withColumn("_ahead", (F.rank().over(by_pos) - 1).cast("long"))
    out_w = ahead.groupBy("node").agg(F.sum("_ahead").alias("out_w"))
    prepared = r.join(out_w, "node", "inner").persist()
    nodes = [row["node"] for row in out_w.select("node").collect()]
    weights = {row["node"]: row["out_w"] for row in out_w.collect()}
    n = len(nodes)
    if n == 0:
        prepared.unpersist()
        return spark.createDataFrame([], T.StructType([T.StructField(node, T.LongType()), T.StructField("score", T.DoubleType())]))
    ranks = {k: 1.0 / n for k in nodes}
    behind = Window.partitionBy("race").orderBy("pos").rangeBetween(1, Window.unboundedFollowing)
    schema = T.StructType([T.StructField("node", T.LongType()), T.StructField("x", T.DoubleType())])
    for _ in range(max_iter):
        dangling = sum(v for k, v in ranks.items() if weights[k] == 0)
        x = spark.createDataFrame(
            [(k, (v / weights[k]) if weights[k] else 0.0) for k, v in ranks.items()], schema
        )
        recv = (
            prepared.join(x, "node", "inner")
            .withColumn("_in", F.coalesce(F.sum("x").over(behind), F.lit(0.0)))
            .groupBy("node").agg(F.sum("_in").alias("inflow"))
        )
        inflow = {row["node"]: row["inflow"] for row in recv.collect()}
        new = {k: (1 - damping) / n + damping * (inflow.get(k, 0.0) + dangling / n) for k in nodes}
        delta = max(abs(new[k] - ranks[k]) for k in nodes)
        ranks = new
        if delta <= tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not converge to {tolerance} within {max_iter} iterations")
    prepared.unpersist()
    total = sum(ranks.values())
    out_schema = T.StructType([T.StructField(node, T.LongType()), T.StructField("score", T.DoubleType())])
    return spark.createDataFrame([(k, v / total) for k, v in sorted(ranks.items())], out_schema)
