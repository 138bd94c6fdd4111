"""Connected components of a link table, by stars, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.config import checkpoint_root


def components(links: DataFrame, partitions: int | None = None) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links``.

    ``links`` has two long columns, in either order and with repeats; rows with a null
    are ignored. Each round points every id at the smallest neighbour it sees, first
    among larger ids and then among smaller ones, until nothing changes. The rounds
    grow with the logarithm of the longest chain, and each cuts its lineage.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    down = (links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
            .select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).distinct().checkpoint())
    before = None
    while True:
        both = down.where("v > u").select("v", "u").union(down.where("v > u").select(F.col("u"), F.col("v")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select(F.col("v").alias("k"), F.least("v", "m").alias("m"))
        large = both.join(least, F.col("v") == F.col("k")).where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        large = large.union(down.where("v = u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m")).select(F.col("v").alias("k"), "m")
        small = large.join(least, F.col("v") == F.col("k"))
        down = (small.select(F.col("u").alias("v"), F.col("m").alias("u")).union(small.select("v", F.col("m").alias("u")))
                .distinct().checkpoint())
        now = down.where("v > u").agg(F.count("*"), F.sum(F.hash("v", "u").cast("long"))).first()
        if now == before:
            break
        before = now
    return down.groupBy("v").agg(F.min("u").alias("component")).withColumnRenamed("v", "id")
