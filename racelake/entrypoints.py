"""Named jobs over a landing root: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the landing tables ``raw_sessions``,
``raw_drivers``, ``raw_laps``, ``raw_pit_stops``, ``raw_positions`` and the
recorded feed ``feed_responses`` (one Parquet dataset each). Jobs that publish
tables replace those of the same name in the session's catalog (``silver`` and
``gold``, or ``silver_2024`` and ``gold_2024`` for a season), then return what they
published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.config import ensure_utc, scratch_folder
from racelake.jobs import pipeline
from racelake.jobs.tables import TableStore
from racelake.lake import Lake
from racelake.plans import audit, duels, features, gold, laps, season, silver
from racelake.sources import feed
from racelake.sources.landing import read_raw, read_raw_tables
from racelake.specs import ENTITIES

AS_OF = "2025-06-01T00:00:00Z"
RECORDED_AT = "2025-12-29T00:00:00Z"
REFRESHED_AT = "2024-11-01T00:00:00Z"
SEASON = 2024


def _lake(spark: SparkSession, root: str, season_: int | None = None) -> Lake:
    ensure_utc(spark)
    return Lake(spark, root, season_)


def responses(spark: SparkSession, root: str) -> DataFrame:
    """The recorded feed responses under ``root``."""
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/feed_responses.parquet")


def _publish_one(spark: SparkSession, df: DataFrame, name: str, namespace: str) -> DataFrame:
    store = TableStore(spark)
    store.publish(df, namespace, name)
    return store.table(namespace, name)


# silver ---------------------------------------------------------------------

def _silver_job(spark: SparkSession, root: str, entity: str) -> DataFrame:
    lake, store = _lake(spark, root), TableStore(spark)
    pipeline.publish_silver(store, lake.raw(entity), "silver", entity)
    return store.table("silver", entity)


def silver_sessions(spark, root):
    """Clean session calendar: newest copy per session key, typed."""
    return _silver_job(spark, root, "sessions")


def silver_drivers(spark, root):
    """Clean driver entries per session and driver number."""
    return _silver_job(spark, root, "drivers")


def silver_laps(spark, root):
    """Clean laps: newest copy per lap with a positive duration."""
    return _silver_job(spark, root, "laps")


def silver_pit_stops(spark, root):
    """Clean pit stops: newest copy per stop lasting over 0 and under 120 s."""
    return _silver_job(spark, root, "pit_stops")


def silver_positions(spark, root):
    """Clean position samples: newest copy per sample instant with a position."""
    return _silver_job(spark, root, "positions")


def laps_latest_copy(spark, root):
    """Newest landed copy of every lap key, no value filter (NaN kept)."""
    latest = silver.latest_copies(_lake(spark, root).raw("laps"), ENTITIES["laps"])
    return latest.select("session_key", "driver_number", "lap_number", "lap_duration", "ingested_at", "source_file")


def silver_quarantine(spark, root):
    """Newest copies rejected by the silver rules, with the first failing rule."""
    lake = _lake(spark, root)
    return _publish_one(spark, audit.silver_quarantine({n: lake.raw(n) for n in ENTITIES}), "quarantine", "silver")


def raw_row_audit(spark, root):
    """Rows per entity: landed, distinct typed keys after dedup, and surviving silver."""
    lake = _lake(spark, root)
    return audit.raw_row_audit({n: lake.raw(n) for n in ENTITIES})


# calendar -------------------------------------------------------------------

def session_finished(spark, root):
    """Finished flag per clean session against a fixed instant."""
    from racelake.functions.timefmt import finished_before

    s = _lake(spark, root).sessions
    return s.select("session_key", "session_type", "date_end", finished_before(F.col("date_end"), AS_OF).alias("finished"))


def finished_races(spark, root):
    """Races to ingest: sessions typed exactly Race that ended before the as-of instant."""
    from racelake.functions.timefmt import finished_before

    s = gold.races(_lake(spark, root).sessions).filter(finished_before(F.col("date_end"), AS_OF))
    return s.select("session_key", "meeting_key", "session_name", "circuit_short_name", "date_start", "date_end")


def race_sessions(spark, root):
    """All clean sessions typed exactly Race."""
    return gold.races(_lake(spark, root).sessions)


# gold -----------------------------------------------------------------------

def dim_drivers(spark, root):
    """Publish the current-state driver dimension; presented in driver number order."""
    lake = _lake(spark, root)
    saved = _publish_one(spark, lake.dim_drivers, "dim_drivers", "gold")
    return saved.orderBy(F.col("driver_number").asc_nulls_first())


def final_positions(spark, root):
    """Last non-NULL position sample per race and driver."""
    return _lake(spark, root).final_positions


def lap_stats(spark, root):
    """Unrounded lap measures per race and driver over valid laps."""
    lake = _lake(spark, root)
    return gold.lap_stats(lake.race_laps)


def pit_stats(spark, root):
    """Unrounded pit measures per race and driver over valid stops."""
    lake = _lake(spark, root)
    return gold.pit_stats(lake.race_pit_stops)


def fct_race_results(spark, root):
    """Publish the race results fact; presented by race start, then final position."""
    lake = _lake(spark, root)
    saved = _publish_one(spark, lake.race_results, "fct_race_results", "gold")
    return gold.race_results_order(saved)


def fct_pit_stop_analysis(spark, root):
    """Publish stop statistics per latest team and circuit; fastest average first."""
    lake = _lake(spark, root)
    saved = _publish_one(spark, lake.pit_stop_analysis, "fct_pit_stop_analysis", "gold")
    return gold.pit_analysis_order(saved)


def agg_driver_performance(spark, root):
    """Publish the season driver summary; presented as a leaderboard by wins."""
    lake = _lake(spark, root)
    saved = _publish_one(spark, lake.driver_performance, "agg_driver_performance", "gold")
    return gold.leaderboard_order(saved)


def top_pit_crews(spark, root, n: int = 10):
    """The n team-circuit pairs with the lowest rounded average stop time."""
    from racelake.operators.ranking import top_n_per_group

    pa = _lake(spark, root).pit_stop_analysis.withColumn("_all", F.lit(0))
    top = top_n_per_group(
        pa, ["_all"],
        [F.col("avg_pit_seconds").asc_nulls_last(), F.col("team_name").asc_nulls_first(),
         F.col("circuit_short_name").asc_nulls_first()],
        n,
    )
    return top.select(F.col("rank").cast("int"), "team_name", "circuit_short_name", "total_pit_stops",
                      "avg_pit_seconds").orderBy("rank")


def team_pit_ranking(spark, root):
    """Stops per latest team over all race stops, ranked by exact mean stop time."""
    lake = _lake(spark, root)
    return season.team_pit_ranking(lake.sessions, lake.race_pit_stops, lake.dim_drivers)


def circuit_lap_ranking(spark, root):
    """Race lap statistics per circuit, longest average lap first."""
    lake = _lake(spark, root)
    return laps.circuit_lap_ranking(lake.race_laps, lake.sessions).orderBy(F.col("avg_lap_seconds").desc())


# SQL over published gold ----------------------------------------------------

CIRCUIT_RESULTS_SQL = "SELECT * FROM {results} WHERE circuit_short_name = :circuit"
LEADERBOARD_SQL = "SELECT * FROM {summary} ORDER BY wins DESC"


def _gold_store(spark: SparkSession, root: str, prefix: str) -> tuple[TableStore, str, str]:
    """Tables for one query alone: the shared ones may be replaced by another session while it reads them."""
    ensure_utc(spark)
    store = TableStore(spark, scratch_folder(spark, "tables"))
    silver_ns, gold_ns = pipeline.season_namespaces(None, prefix)
    pipeline.bronze_to_silver(spark, root, store, silver_ns)
    pipeline.silver_to_gold(spark, store, silver_ns, gold_ns)
    return store, gold_ns, silver_ns


def sql_circuit_results(spark, root):
    """Race results at one circuit by name, as parameterised SQL over the gold table.

    The circuit is the one of the lowest session key in the silver calendar.
    """
    store, gold_ns, silver_ns = _gold_store(spark, root, "circuit_")
    sessions = store.table(silver_ns, "sessions").filter(F.col("session_key").isNotNull())
    first = sessions.select(F.min_by("circuit_short_name", "session_key").alias("c")).first()
    circuit = first["c"] if first else None
    text = CIRCUIT_RESULTS_SQL.format(results=f"`{gold_ns}`.`fct_race_results`")
    return spark.sql(text, args={"circuit": circuit})


def sql_leaderboard(spark, root):
    """The driver summary ordered by wins, as SQL over the gold table."""
    _, gold_ns, _ = _gold_store(spark, root, "leaderboard_")
    return spark.sql(LEADERBOARD_SQL.format(summary=f"`{gold_ns}`.`agg_driver_performance`")).select(
        "driver_number", "team_name", "wins", "races_completed"
    )


# lap analytics ---------------------------------------------------------------

def theoretical_best_lap(spark, root):
    """Best sectors summed versus the best lap, per session and driver."""
    return laps.theoretical_best_lap(_lake(spark, root).laps)


def lap_consistency(spark, root):
    """Spread of race laps per driver, without first and pit-out laps."""
    lake = _lake(spark, root)
    return laps.lap_consistency(lake.race_laps, lake.sessions)


def lap_outliers(spark, root):
    """Laps more than five median absolute deviations from their session's median."""
    return laps.lap_outliers(_lake(spark, root).laps)


def stint_summary(spark, root):
    """Stints between pit stops per race and driver, with length and pace."""
    lake = _lake(spark, root)
    return laps.stint_summary(lake.race_laps, lake.race_pit_stops, lake.sessions)


def pit_lane_loss(spark, root):
    """In-lap plus out-lap minus twice the driver's median race lap, per race stop."""
    lake = _lake(spark, root)
    return laps.pit_lane_loss(lake.race_laps, lake.race_pit_stops, lake.sessions)


def speed_trap_top(spark, root):
    """The three highest speed-trap readings per session."""
    return laps.speed_trap_top(_lake(spark, root).laps)


def fastest_laps_topk(spark, root):
    """The five fastest race laps per circuit."""
    lake = _lake(spark, root)
    return laps.fastest_laps_topk(lake.race_laps, lake.sessions)


def segment_status_counts(spark, root):
    """Sector segment status codes per session and driver, from the newest lap copies."""
    latest = silver.latest_copies(_lake(spark, root).raw("laps"), ENTITIES["laps"], keep_extras=True)
    return laps.segment_status_counts(latest)


def race_lap_chart(spark, root):
    """Position at the start of each race lap, from the latest earlier sample."""
    lake = _lake(spark, root)
    return laps.race_lap_chart(lake.race_laps, lake.race_positions, lake.sessions)


def position_changes(spark, root):
    """Places gained and lost between consecutive samples, per race and driver."""
    lake = _lake(spark, root)
    return laps.position_changes(lake.race_positions, lake.sessions)


# season analytics -------------------------------------------------------------

def championship_standings(spark, root):
    """Points and wins per season and driver, dense-ranked."""
    lake = _lake(spark, root)
    return season.championship_standings(lake.race_results, lake.sessions)


def championship_progression(spark, root):
    """Cumulative points and standing of every driver after each race of a season."""
    lake = _lake(spark, root)
    return season.championship_progression(lake.race_results, lake.sessions)


def driver_form_evolution(spark, root):
    """Race-by-race running average finish and change from the previous race."""
    return season.driver_form_evolution(_lake(spark, root).race_results)


def teammate_head_to_head(spark, root):
    """Teammate duels per season, team and pair of drivers."""
    lake = _lake(spark, root)
    return season.teammate_head_to_head(lake.race_results, lake.drivers)


def grid_vs_finish(spark, root):
    """Positions gained from the meeting's main qualifying to the race."""
    lake = _lake(spark, root)
    return season.grid_vs_finish(lake.sessions, lake.positions, lake.final_positions)


def meeting_summary(spark, root):
    """Per race weekend: sessions, the race, its winner and the pole sitter."""
    lake = _lake(spark, root)
    return season.meeting_summary(lake.sessions, lake.positions, lake.final_positions)


def pole_to_win(spark, root):
    """Per circuit: meetings with a pole sitter and a winner, and how many the pole won."""
    lake = _lake(spark, root)
    summary = season.meeting_summary(lake.sessions, lake.positions, lake.final_positions)
    return season.pole_to_win(summary, lake.sessions)


def driver_team_history(spark, root):
    """Type-2 history of each driver's team across sessions."""
    lake = _lake(spark, root)
    return season.driver_team_history(lake.drivers, lake.sessions)


def driver_elo_rating(spark, root):
    """Each driver's Elo rating after the last race, from a sequential fold over races."""
    from racelake.operators.fold import elo_ratings

    return elo_ratings(spark, _lake(spark, root).race_results)


def driver_beat_rank(spark, root):
    """PageRank over the who-finished-ahead graph of drivers."""
    from racelake.operators.graph import beat_pagerank

    return beat_pagerank(spark, _lake(spark, root).race_results)


# landing audits ---------------------------------------------------------------

def _raw(spark, root):
    ensure_utc(spark)
    return read_raw_tables(spark, root)


def snapshot_copies(spark, root):
    """Per entity: keys, copies, keys landed by several batches and keys whose values changed."""
    return audit.snapshot_copies(_raw(spark, root))


def exact_duplicate_rows(spark, root):
    """Rows landed twice verbatim, and the files holding them."""
    return audit.exact_duplicate_rows(_raw(spark, root))


def late_arrivals(spark, root):
    """Keys first landed after their session's first landing, and the largest delay."""
    return audit.late_arrivals(_raw(spark, root))


def bronze_lineage(spark, root):
    """Every landed position row with year, round and batch stamp read from its path."""
    ensure_utc(spark)
    return audit.bronze_lineage(read_raw(spark, root, "positions"))


def bronze_partitions(spark, root):
    """Landing partitions and batches per entity, with row counts."""
    return audit.bronze_partitions(_raw(spark, root))


def session_completeness(spark, root):
    """Which silver sessions have drivers, laps, pit stops and positions."""
    lake = _lake(spark, root)
    tables = {n: getattr(lake, n) for n in ("drivers", "laps", "pit_stops", "positions")}
    return audit.session_completeness(lake.sessions, tables)


# feed -----------------------------------------------------------------------

def api_scan_sessions(spark, root):
    """Typed session records from the sessions feed, in response order."""
    s = feed.scan_sessions(responses(spark, root))
    return s.orderBy("response_id", "element_index").select(
        "response_id", "session_key", "meeting_key", "session_type", "year", "date_end"
    )


def api_fanout_records(spark, root):
    """Every successful detail response element as a compact JSON record tagged by entity."""
    return feed.fanout_records(responses(spark, root))


def api_failures(spark, root):
    """Failed API calls as rows."""
    return feed.failures(responses(spark, root))


def feed_schema_drift(spark, root):
    """Lap records of every successful laps response, aligned by name."""
    return feed.lap_records(responses(spark, root)).select(
        "session_key", "driver_number", "lap_number", "lap_duration", "is_pit_out_lap", "date_start"
    )


def feed_field_types(spark, root):
    """Which fields the feed's records have, with which JSON types, and since which response."""
    return feed.field_types(responses(spark, root))


def ingest_retry_failed(spark, root):
    """Fetch the feeds of failed races again, with the recorded feed as the API; the races that failed, with their open feeds."""
    from racelake.jobs.ingest import retry_failed
    from racelake.sources.transport import RecordedTransport

    recorded = responses(spark, root)
    retry_failed(spark, RecordedTransport(recorded), recorded, scratch_folder(spark, "landing"))
    return feed.pending_after_failure(recorded)


# whole jobs -------------------------------------------------------------------

def bronze_to_silver(spark, root, season_: int = SEASON):
    """Publish one season's five silver tables; rows read and written per entity."""
    ensure_utc(spark)
    store = TableStore(spark)
    silver_ns, _ = pipeline.season_namespaces(season_)
    return pipeline.bronze_to_silver(spark, root, store, silver_ns, season_)


def silver_to_gold(spark, root):
    """Publish silver for all landings, then the four gold tables; rows per gold table."""
    ensure_utc(spark)
    store = TableStore(spark)
    silver_ns, gold_ns = pipeline.season_namespaces(None)
    pipeline.bronze_to_silver(spark, root, store, silver_ns)
    return pipeline.silver_to_gold(spark, store, silver_ns, gold_ns)


def season_end_to_end(spark, root, season_: int = SEASON):
    """Silver then gold for one season in its own namespaces; the season's driver summary."""
    ensure_utc(spark)
    store = TableStore(spark)
    out = pipeline.season_end_to_end(spark, root, store, season_)
    return out.select("year", "driver_number", "team_name", "races_completed", "wins", "podiums",
                      "points_finishes", "avg_final_position")


def multi_season_gold(spark, root):
    """Gold per landed season in its own namespaces, combined into one summary."""
    ensure_utc(spark)
    store = TableStore(spark)
    return pipeline.multi_season_gold(spark, root, store)


def ingest_season(spark, root, as_of: str = RECORDED_AT):
    """Replay the recorded feed as the API: land the sessions, the finished races' feeds and whatever else was recorded."""
    from racelake.jobs.ingest import ingest_season as run, seasons_in_feed
    from racelake.sources.transport import RecordedTransport

    recorded = responses(spark, root)
    landing = scratch_folder(spark, "landing")
    report = run(spark, RecordedTransport(recorded), seasons_in_feed(recorded), landing, as_of, recorded=recorded)
    return report


def bronze_compaction(spark, root):
    """Rewrite every landing table into columnar partitions by entity, year and round."""
    from racelake.jobs.compaction import bronze_compaction as run

    return run(spark, _raw(spark, root), scratch_folder(spark, "compacted"))


def silver_laps_incremental_merge(spark, root):
    """Upsert the landing batches of laps one by one into a keyed table; the result equals a full rebuild."""
    from racelake.jobs.merge import KeyedUpsertTable

    ensure_utc(spark)
    table = KeyedUpsertTable(spark, scratch_folder(spark, "laps_merge"), "laps")
    table.apply(read_raw(spark, root, "laps"))
    return table.silver().select("session_key", "driver_number", "lap_number", "lap_duration")


def results_refresh(spark, root, since: str = REFRESHED_AT):
    """Publish the landings up to an instant, refresh with all of them, and return the race results that changed."""
    from racelake.jobs import refresh

    raw, store = _raw(spark, root), TableStore(spark)
    first = {n: df.filter(F.col("ingested_at") < F.lit(since).cast("timestamp")) for n, df in raw.items()}
    names = pipeline.season_namespaces(None)
    refresh.publish(spark, first, store, *names)
    return refresh.refresh(spark, raw, store, *names)


def responses_to_results(spark, root):
    """First load of an empty lake: responses land as JSON files, which become silver tables and race results."""
    from racelake.jobs import feedload

    names = pipeline.season_namespaces(None, "feed_")
    results = feedload.first_load(spark, responses(spark, root), TableStore(spark), scratch_folder(spark, "landing"), *names)
    return results.select(
        "session_key", "circuit_short_name", "date_start", "driver_number", "full_name", "team_name", "final_position", "total_laps",
        "fastest_lap_seconds", "total_race_time_seconds", "total_pit_stops", "avg_pit_seconds")


def daily_run(spark, root):
    """Publish the lake as landed, add the latest API responses to it, and return how the championship moved."""
    from racelake.jobs import feedload

    raw, store, names = _raw(spark, root), TableStore(spark), pipeline.season_namespaces(None)
    pipeline.bronze_to_silver(spark, root, store, names[0])
    pipeline.silver_to_gold(spark, store, *names)
    feedload.publish_standings(store, *names)
    return feedload.daily_run(spark, raw, responses(spark, root), store, scratch_folder(spark, "landing"), *names)


def prune_superseded_copies(spark, root):
    """Keep each landed record's latest copy and archive the rest; rows kept and archived per partition."""
    from racelake.jobs import prune

    return prune.prune_superseded_copies(spark, _raw(spark, root), scratch_folder(spark, "pruned"))


# approximate and sampled --------------------------------------------------------

def approx_lap_quantiles(spark, root):
    """Approximate lap-time quartiles per circuit over clean laps."""
    from racelake.plans import approx

    lake = _lake(spark, root)
    return approx.approx_lap_quantiles(lake.laps, lake.sessions)


def approx_distinct_drivers(spark, root):
    """Approximate distinct drivers sampled per circuit and year."""
    from racelake.plans import approx

    lake = _lake(spark, root)
    return approx.approx_distinct_drivers(lake.positions, lake.sessions)


def heavy_hitter_drivers(spark, root):
    """Drivers holding at least 5% of all landed position samples."""
    from racelake.plans import approx

    ensure_utc(spark)
    return approx.heavy_hitters(read_raw(spark, root, "positions"), "driver_number")


def stratified_lap_sample(spark, root, fraction: float = 0.1):
    """About ``fraction`` of the clean laps of every session, chosen by a hash of the lap key."""
    from racelake.plans import approx

    return approx.stratified_sample(
        _lake(spark, root).laps, "session_key", fraction, ["session_key", "driver_number", "lap_number"]
    ).drop("stratum")


# learned models ---------------------------------------------------------------

def lap_time_model(spark, root):
    """Lap-time regression on circuit, driver, lap number and pit-out flag; every lap scored."""
    from racelake.plans import learn

    lake = _lake(spark, root)
    return learn.lap_time_model(lake.laps, lake.sessions)


def finish_position_model(spark, root):
    """Finishing-position regression on grid, team and circuit; every entry scored."""
    from racelake.plans import learn

    lake = _lake(spark, root)
    grid = season.grid_vs_finish(lake.sessions, lake.positions, lake.final_positions)
    return learn.finish_position_model(grid, lake.race_results, lake.drivers)


def pit_strategy_clusters(spark, root):
    """k-means clusters of race strategies by stops and stint lengths."""
    from racelake.plans import learn

    lake = _lake(spark, root)
    return learn.pit_strategy_clusters(laps.stint_summary(lake.race_laps, lake.race_pit_stops, lake.sessions),
                                       gold.pit_stats(lake.race_pit_stops))


def constructor_standings(spark, root):
    """Constructors' table per season: points of each team's race entries, dense-ranked."""
    lake = _lake(spark, root)
    return season.constructor_standings(lake.race_results, lake.sessions, lake.drivers)


def team_pace_by_circuit(spark, root):
    """Race lap pace per team and circuit: laps, exact median, spread and fastest lap."""
    lake = _lake(spark, root)
    return season.team_pace_by_circuit(lake.race_laps, lake.sessions, lake.drivers)


def stint_pace_trend(spark, root):
    """Lap-time slope of every race stint, in seconds per lap."""
    lake = _lake(spark, root)
    return laps.stint_pace_trend(lake.race_laps, lake.race_pit_stops, lake.sessions)


def race_gaps(spark, root):
    """Seconds behind the leader at the start of every race lap."""
    lake = _lake(spark, root)
    return laps.race_gaps(lake.race_laps, lake.sessions)


def team_pit_trend(spark, root):
    """Each team's mean stop time per race, and its running mean over the season."""
    lake = _lake(spark, root)
    return season.team_pit_trend(lake.sessions, lake.race_pit_stops, lake.drivers)


def orphan_records(spark, root):
    """Silver rows whose session or driver entry is missing, per session and driver."""
    lake = _lake(spark, root)
    return audit.orphan_records(lake.sessions, {n: getattr(lake, n) for n in ("drivers", "laps", "pit_stops", "positions")})


def on_track_battles(spark, root):
    """Pairs of drivers who started three or more race laps in a row within a second of each other."""
    lake = _lake(spark, root)
    return duels.on_track_battles(lake.race_laps, lake.sessions)


def race_classification(spark, root):
    """Each race's order by laps and time, next to the published position."""
    lake = _lake(spark, root)
    return duels.race_classification(lake.race_laps, lake.sessions, lake.final_positions)


def undercut_gain(spark, root):
    """Seconds won by each race stop against the car just ahead, which stopped later."""
    lake = _lake(spark, root)
    return duels.undercut_gain(lake.race_laps, lake.race_pit_stops, lake.sessions)


def driver_pace_rating(spark, root):
    """One pace factor per driver with the races' own pace taken out; 1.01 is 1% slower than the group."""
    lake = _lake(spark, root)
    return laps.driver_pace_rating(spark, lake.race_laps, lake.sessions)


def prerace_features(spark, root):
    """Publish the training table of race results: what was known about each driver before the start."""
    lake = _lake(spark, root)
    grid = season.grid_vs_finish(lake.sessions, lake.positions, lake.final_positions)
    return _publish_one(spark, features.prerace_features(lake.sessions, lake.drivers, lake.final_positions, grid), "prerace_features", "gold")
