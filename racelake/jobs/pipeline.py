"""The cleaning and modelling jobs: bronze to silver, silver to gold, whole seasons.

``bronze_to_silver`` publishes the five silver tables of one season (or all
landings) and reports raw and silver row counts, both observed during the
writes. ``silver_to_gold`` reads the saved silver tables back from the catalog
and publishes the four gold tables. Every table is replaced whole, so a rerun
over unchanged input leaves every table unchanged.

Silver tables hold exactly the silver columns of their entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.plans import gold, silver
from racelake.jobs.tables import TableStore
from racelake.sources.landing import read_compacted_landing, read_json_landing, read_raw
from racelake.specs import ENTITIES, LINEAGE

GOLD_TABLES = ["dim_drivers", "fct_race_results", "fct_pit_stop_analysis", "agg_driver_performance"]

#: Silver facts are stored by race entry, as the gold tables aggregate and join them.
FACTS = ["laps", "pit_stops", "positions"]
FACT_KEY = ["session_key", "driver_number"]

COUNT_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("raw_rows", T.LongType()),
    T.StructField("silver_rows", T.LongType()),
])


def load_landings(spark: SparkSession, root: str, entity: str, season: int | None, source: str) -> DataFrame:
    """Raw landings of one entity.

    ``table``: columnar landing tables; ``compacted``: the partitioned output
    of the compaction job (season reads prune partitions); ``lines`` and
    ``array``: JSON landing folders.
    """
    if source == "table":
        return read_raw(spark, root, entity, season)
    if source == "compacted":
        return read_compacted_landing(spark, root, entity, season)
    if source in ("lines", "array"):
        return read_json_landing(spark, root, entity, season, layout=source)
    raise ValueError(f"unknown landing source {source!r}")


def publish_silver(store: TableStore, raw: DataFrame, namespace: str, name: str) -> int:
    """Replace one silver table by that of ``raw``; returns the rows written.

    A fact's landings are dealt out by race entry once, and both the choice of the newest
    copies and the stored buckets use that.
    """
    fact = name in FACTS
    return store.publish(silver.silver_table(raw, name, cluster=fact), namespace, name, cluster_by=FACT_KEY if fact else ())


def bronze_to_silver(
    spark: SparkSession,
    landing_root: str,
    store: TableStore,
    namespace: str,
    season: int | None = None,
    source: str = "table",
) -> DataFrame:
    """Publish the five silver tables; one row per entity with rows read and written."""
    store.ensure_namespace(namespace)
    counts = []
    for name in ENTITIES:
        raw = load_landings(spark, landing_root, name, season, source)
        read_obs = Observation(f"raw_{namespace}_{name}")
        observed = raw.observe(read_obs, F.count(F.lit(1)).alias("rows"))
        written = publish_silver(store, observed, namespace, name)
        # Spark skips the observation in a plan that turns out empty
        counts.append((name, int(read_obs.get["rows"]) if written else raw.count(), written))
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def silver_from_store(store: TableStore, namespace: str) -> dict[str, DataFrame]:
    return {name: store.table(namespace, name) for name in ENTITIES}


def silver_to_gold(spark: SparkSession, store: TableStore, silver_ns: str, gold_ns: str) -> DataFrame:
    """Publish the gold tables from saved silver tables; one row per table with its row count.

    Each step reads what the previous one saved: the facts join the saved
    dimension and the summary aggregates the saved results.
    """
    store.ensure_namespace(gold_ns)
    tables = silver_from_store(store, silver_ns)
    plain = {n: t.select(*ENTITIES[n].names) for n, t in tables.items()}
    rows = [("dim_drivers", store.publish(gold.dim_drivers(plain["drivers"]), gold_ns, "dim_drivers"))]
    dim = store.table(gold_ns, "dim_drivers")
    results = gold.fct_race_results(plain["sessions"], plain["positions"], plain["laps"], plain["pit_stops"], dim)
    rows.append(("fct_race_results", store.publish(results, gold_ns, "fct_race_results")))
    pits = gold.fct_pit_stop_analysis(plain["sessions"], plain["pit_stops"], dim)
    rows.append(("fct_pit_stop_analysis", store.publish(pits, gold_ns, "fct_pit_stop_analysis")))
    summary = gold.agg_driver_performance(store.table(gold_ns, "fct_race_results"))
    rows.append(("agg_driver_performance", store.publish(summary, gold_ns, "agg_driver_performance")))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def season_namespaces(season: int | None, prefix: str = "") -> tuple[str, str]:
    """The silver and gold namespaces of one season, or of all landings."""
    label = "" if season is None else f"_{int(season)}"
    return f"{prefix}silver{label}", f"{prefix}gold{label}"


def season_end_to_end(
    spark: SparkSession, landing_root: str, store: TableStore, season: int, prefix: str = "", source: str = "table"
) -> DataFrame:
    """Silver then gold for one season in its own namespace pair; the season's driver summary."""
    silver_ns, gold_ns = season_namespaces(season, prefix)
    bronze_to_silver(spark, landing_root, store, silver_ns, season, source)
    silver_to_gold(spark, store, silver_ns, gold_ns)
    return store.table(gold_ns, "agg_driver_performance").withColumn("year", F.lit(int(season)).cast("int"))


def landed_seasons(spark: SparkSession, landing_root: str, source: str = "table") -> list[int]:
    """Seasons present in the landing paths (a small distinct list)."""
    from racelake.functions.paths import landing_year

    years = None
    for name in ENTITIES:
        y = load_landings(spark, landing_root, name, None, source).select(landing_year("source_file").alias("y"))
        years = y if years is None else years.unionByName(y)
    return sorted(r["y"] for r in years.distinct().collect() if r["y"] is not None)


def multi_season_gold(
    spark: SparkSession, landing_root: str, store: TableStore, prefix: str = "", source: str = "table"
) -> DataFrame:
    """Gold per landed season, each in its own namespaces, combined into one summary."""
    out = None
    for season in landed_seasons(spark, landing_root, source):
        part = season_end_to_end(spark, landing_root, store, season, prefix, source).select(
            "year", "driver_number", "races_completed", "wins", "avg_final_position"
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame(
            [], "year int, driver_number bigint, races_completed bigint, wins bigint, avg_final_position double"
        )
    return out


__all__ = [
    "GOLD_TABLES", "LINEAGE", "bronze_to_silver", "landed_seasons", "multi_season_gold", "season_end_to_end",
    "season_namespaces", "silver_to_gold",
]
