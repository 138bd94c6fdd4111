"""From API responses to published tables: the first load of a lake, and the daily run on one in use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.config import checkpoint_root
from racelake.jobs import pipeline
from racelake.jobs.ingest import land_responses, landed_responses
from racelake.jobs.tables import TableStore
from racelake.plans import gold, season, silver
from racelake.sources import feed
from racelake.specs import ENTITIES

FAILURES = "failed_responses"
STANDINGS = "championship_standings"


def first_load(spark: SparkSession, responses: DataFrame, store: TableStore, landing: str, silver_ns: str, gold_ns: str) -> DataFrame:
    """Land ``responses`` as JSON, build silver from those files alone and gold from silver; returns the race results.

    Failed responses are published as ``failed_responses`` beside the results. Landing the same responses again
    replaces their files, so a second load changes nothing.
    """
    store.publish(feed.failures(responses), gold_ns, FAILURES)
    land_responses(spark, responses, landing)
    for name, raw in landed_responses(spark, landing).items():
        pipeline.publish_silver(store, raw, silver_ns, name)
    pipeline.silver_to_gold(spark, store, silver_ns, gold_ns)
    return store.table(gold_ns, "fct_race_results")


def publish_standings(store: TableStore, silver_ns: str, gold_ns: str) -> None:
    standings = season.championship_standings(store.table(gold_ns, "fct_race_results"), store.table(silver_ns, "sessions"))
    store.publish(standings, gold_ns, STANDINGS)


def of_sessions(df: DataFrame, sessions: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the given sessions, or with ``left_anti`` all others; a null key is a session too."""
    keys = sessions.select(F.col("session_key").alias("touched"))
    return df.join(keys, F.col("session_key").eqNullSafe(F.col("touched")), how)


def daily_run(spark: SparkSession, raw: dict[str, DataFrame], responses: DataFrame, store: TableStore, landing: str,
              silver_ns: str, gold_ns: str) -> DataFrame:
    """Add the latest responses to a published lake; returns how the championship moved.

    ``raw`` are the landings that the lake was built from. Silver rows never depend on other sessions, so only
    sessions with a new record are cleaned again, and only races with a new detail record or a changed session are
    measured again. All other rows are taken over as they are stored; the results among them get the drivers' latest names and teams. The tables then equal
    a full rebuild from landings and responses together. Running again with the same responses changes no table.
    """
    checkpoint_root(spark)
    store.publish(feed.failures(responses), gold_ns, FAILURES)
    land_responses(spark, responses, landing)
    new = landed_responses(spark, landing)
    listed = new["sessions"].select("session_key").distinct()
    landed = reduce(DataFrame.unionByName, (df.select("session_key") for n, df in new.items() if n != "sessions")).distinct().checkpoint()
    before = store.table(gold_ns, STANDINGS).checkpoint()

    affected = landed
    for name in ENTITIES:
        keys = listed if name == "sessions" else landed
        stored = store.table(silver_ns, name)
        both = of_sessions(raw[name], keys).unionByName(new[name], allowMissingColumns=True)
        fresh = silver.silver_table(both, name).checkpoint()
        if name == "sessions":  # the feed lists whole seasons again; only a session with new values affects its race
            old = of_sessions(stored, keys)
            changed = fresh.exceptAll(old).unionByName(old.exceptAll(fresh)).select("session_key")
            affected = landed.unionByName(changed).distinct().checkpoint()
        fact = pipeline.FACT_KEY if name in pipeline.FACTS else []
        stored = of_sessions(stored, keys, "left_anti").unionByName(fresh)
        store.publish(stored.repartition(*fact) if fact else stored, silver_ns, name, fact)

    store.publish(gold.dim_drivers(store.table(silver_ns, "drivers")), gold_ns, "dim_drivers")
    dim = store.table(gold_ns, "dim_drivers")
    sessions = store.table(silver_ns, "sessions")
    facts = [of_sessions(store.table(silver_ns, n), affected) for n in ("positions", "laps", "pit_stops")]
    again = gold.fct_race_results(sessions, *facts, dim)
    old = of_sessions(store.table(gold_ns, "fct_race_results"), affected, "left_anti")
    names = ["name_acronym", "full_name", "team_name"]
    kept = old.drop(*names).join(dim.select("driver_number", *names), "driver_number", "left").select(*old.columns)
    store.publish(kept.unionByName(again), gold_ns, "fct_race_results")
    store.publish(gold.fct_pit_stop_analysis(sessions, store.table(silver_ns, "pit_stops"), dim), gold_ns, "fct_pit_stop_analysis")
    store.publish(gold.agg_driver_performance(store.table(gold_ns, "fct_race_results")), gold_ns, "agg_driver_performance")
    publish_standings(store, silver_ns, gold_ns)

    now = store.table(gold_ns, STANDINGS).select("year", "driver_number", "points", "rank", F.lit(True).alias("is"))
    was = before.select(F.col("year").alias("old_year"), F.col("driver_number").alias("old_driver"),
                        F.col("points").alias("points_before"), F.col("rank").alias("rank_before"))
    key = lambda a, b: F.when(F.col("is"), F.col(a)).otherwise(F.col(b)).alias(a)
    same = F.col("year").eqNullSafe(F.col("old_year")) & F.col("driver_number").eqNullSafe(F.col("old_driver"))
    return now.join(was, same, "full").select(
        key("year", "old_year"), key("driver_number", "old_driver"), "points", "rank", "points_before", "rank_before")
