"""Compact landed batches into columnar files partitioned by entity, year and round.

Rows are rewritten as they landed, lineage included; ``year`` and ``round``
come from the landing path (round as written, NULL for sessions). The write is
rebalanced by Spark's adaptive execution, so a partition holding a large share
of the rows is split over several tasks and files instead of one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.functions.paths import landing_round, landing_year

PARTITIONS = [T.StructField("year", T.IntegerType()), T.StructField("round", T.StringType())]


def compact(raw: dict[str, DataFrame], out_root: str) -> None:
    """Write every entity's landings to ``{out_root}/{entity}/year=/round=``.

    The target must not exist yet: compaction writes a new copy and never
    removes earlier data.
    """
    for name, df in raw.items():
        parts = df.withColumns({"year": landing_year("source_file"), "round": landing_round("source_file")})
        parts.hint("rebalance", "year", "round").write.mode("errorifexists").partitionBy("year", "round").parquet(
            f"{out_root.rstrip('/')}/{name}"
        )


def read_compacted(spark: SparkSession, out_root: str, name: str, raw_schema: T.StructType) -> DataFrame:
    """Read one compacted entity back with its partition columns; partition values keep their text."""
    schema = T.StructType(list(raw_schema.fields) + PARTITIONS)
    return spark.read.schema(schema).parquet(f"{out_root.rstrip('/')}/{name}")


def inventory(spark: SparkSession, raw: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Per compacted partition: distinct landing files and rows."""
    frames = []
    for name, df in raw.items():
        c = read_compacted(spark, out_root, name, df.schema)
        frames.append(c.groupBy("year", "round").agg(
            F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("entity"), "year", "round", "files", "rows"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def bronze_compaction(spark: SparkSession, raw: dict[str, DataFrame], out_root: str) -> DataFrame:
    compact(raw, out_root)
    return inventory(spark, raw, out_root)
