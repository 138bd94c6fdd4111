"""Refresh the published tables with newer landings, and say which race results changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.config import checkpoint_root
from racelake.jobs import pipeline
from racelake.jobs.tables import TableStore

KEY = ["session_key", "driver_number"]


def publish(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, silver_ns: str, gold_ns: str) -> None:
    """Replace the silver tables by those of ``raw``, and the gold tables by those built on them."""
    for name, df in raw.items():
        pipeline.publish_silver(store, df, silver_ns, name)
    pipeline.silver_to_gold(spark, store, silver_ns, gold_ns)


def changed_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per race and driver whose result is new, gone or has another value; NULL equals NULL."""
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in before.columns], F.lit(True).alias("_was"))
    new = after.withColumn("_is", F.lit(True))
    both = new.join(old, [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in KEY], "full")
    kept = F.col("_was").isNotNull() & F.col("_is").isNotNull()
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in after.columns]))
    names = F.when(kept, differing).otherwise(F.array().cast("array<string>"))
    change = F.when(kept, "changed").when(F.col("_is").isNotNull(), "added").otherwise("removed")
    return both.select(
        *[F.when(F.col("_is").isNotNull(), F.col(k)).otherwise(F.col(f"old_{k}")).alias(k) for k in KEY],
        change.alias("change"), F.col("old_final_position").alias("old_position"),
        F.col("final_position").alias("new_position"), names.alias("changed_columns"),
    ).filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def refresh(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, silver_ns: str, gold_ns: str) -> DataFrame:
    """Publish ``raw`` over the tables there are, and return what that changed in the race results."""
    checkpoint_root(spark)
    before = store.table(gold_ns, "fct_race_results").checkpoint()  # the table is about to be replaced
    publish(spark, raw, store, silver_ns, gold_ns)
    return changed_results(before, store.table(gold_ns, "fct_race_results"))
