"""Gold: the driver dimension, race facts and the season summary.

Plan shape, kept on purpose:

* facts are cut to races with semi joins before any aggregation;
* laps and pit stops are aggregated per race and driver *before* they meet the
  positions, so there is no laps-by-stops blow-up;
* the three per-(race, driver) inputs come out of aggregations hash-partitioned
  on the same two keys, so their joins need no further shuffle;
* the race calendar and the driver dimension are joined last; Spark broadcasts
  them only while their measured size is under the broadcast threshold and
  falls back to a shuffle join beyond it.

Rounded measures are computed from integer millisecond sums (see
``racelake.functions.numeric``), so they are exact half-up roundings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.functions.numeric import mean_r2, mean_r3_millis, r3, to_millis
from racelake.operators.dedup import latest_per_key
from racelake.operators.ranking import first_per_group

RACE_TYPE = "Race"

RACE_COLUMNS = ["session_key", "meeting_key", "circuit_short_name", "country_name", "date_start"]
DIM_COLUMNS = ["driver_number", "name_acronym", "full_name", "team_name", "team_colour", "country_code", "headshot_url"]


def races(sessions: DataFrame) -> DataFrame:
    """Sessions typed exactly ``Race`` (case and blanks matter; sprints count)."""
    return sessions.filter(F.col("session_type") == RACE_TYPE)


def of_races(facts: DataFrame, race_sessions: DataFrame | None) -> DataFrame:
    """Rows of race sessions only (a semi join on ``session_key``); None if the facts have no others."""
    if race_sessions is None:
        return facts
    return facts.join(race_sessions.select("session_key"), "session_key", "left_semi")


def dim_drivers(drivers: DataFrame) -> DataFrame:
    """One row per driver from their highest session key (NULL lowest), then the newest batch.

    Silver drivers hold one row per (session, driver), NULL session keys
    included, so the highest session key already picks a single row; the
    batch lineage, when present, only makes that explicit.
    """
    order = ["session_key"] + [c for c in ("ingested_at", "source_file") if c in drivers.columns]
    picked = latest_per_key(drivers.filter(F.col("driver_number").isNotNull()), ["driver_number"], order)
    return picked.select(*DIM_COLUMNS)


def final_positions(positions: DataFrame, race_sessions: DataFrame | None = None) -> DataFrame:
    """Position of the last sample per race and driver.

    NULL dates rank earliest; equal instants go to the lower position.
    """
    race_pos = of_races(positions, race_sessions)
    best = first_per_group(
        race_pos,
        ["session_key", "driver_number"],
        [F.col("date"), -F.col("position")],
        ["position"],
    )
    return best.select("session_key", "driver_number", F.col("position").alias("final_position"))


def lap_measures(laps: DataFrame, race_sessions: DataFrame | None = None) -> DataFrame:
    """Per race and driver: lap count, fastest lap and exact millisecond totals."""
    return (
        of_races(laps, race_sessions)
        .groupBy("session_key", "driver_number")
        .agg(
            F.count("lap_number").alias("total_laps"),
            F.min("lap_duration").alias("fastest_lap_seconds"),
            F.sum(to_millis("lap_duration")).alias("lap_millis"),
            F.count("lap_duration").alias("lap_n"),
        )
    )


def lap_stats(laps: DataFrame, race_sessions: DataFrame | None = None) -> DataFrame:
    """Unrounded lap measures per race and driver."""
    m = lap_measures(laps, race_sessions)
    return m.select(
        "session_key", "driver_number", "total_laps", "fastest_lap_seconds",
        (F.col("lap_millis") / F.col("lap_n") / 1000.0).alias("avg_lap_seconds"),
        (F.col("lap_millis") / 1000.0).alias("total_race_time_seconds"),
    )


def pit_measures(pit_stops: DataFrame, race_sessions: DataFrame | None = None) -> DataFrame:
    """Per race and driver: stop count (non-NULL lap numbers), fastest stop, totals."""
    return (
        of_races(pit_stops, race_sessions)
        .groupBy("session_key", "driver_number")
        .agg(
            F.count("lap_number").alias("total_pit_stops"),
            F.min("pit_duration").alias("fastest_pit_seconds"),
            F.sum(to_millis("pit_duration")).alias("pit_millis"),
            F.count("pit_duration").alias("pit_n"),
        )
    )


def pit_stats(pit_stops: DataFrame, race_sessions: DataFrame | None = None) -> DataFrame:
    m = pit_measures(pit_stops, race_sessions)
    return m.select(
        "session_key", "driver_number", "total_pit_stops", "fastest_pit_seconds",
        (F.col("pit_millis") / F.col("pit_n") / 1000.0).alias("avg_pit_seconds"),
    )


def fct_race_results(
    sessions: DataFrame, positions: DataFrame, laps: DataFrame, pit_stops: DataFrame, dim: DataFrame,
    races_only: bool = False,
) -> DataFrame:
    """One row per race and driver with a final position, with lap, pit and driver measures.

    ``races_only`` says that the facts hold race sessions alone, which saves the cut.
    """
    rs = races(sessions)
    cut = None if races_only else rs
    fin = final_positions(positions, cut)
    lap = lap_measures(laps, cut)
    pit = pit_measures(pit_stops, cut)
    keys = ["session_key", "driver_number"]
    joined = (
        fin.join(lap, keys, "left")
        .join(pit, keys, "left")
        .join(rs.select(*RACE_COLUMNS), "session_key", "left")
        .join(dim.select("driver_number", "name_acronym", "full_name", "team_name"), "driver_number", "left")
    )
    return joined.select(
        *RACE_COLUMNS[:5], "driver_number", "name_acronym", "full_name", "team_name", "final_position",
        "total_laps",
        r3("fastest_lap_seconds").alias("fastest_lap_seconds"),
        mean_r3_millis(F.col("lap_millis"), F.col("lap_n")).alias("avg_lap_seconds"),
        (F.col("lap_millis") / 1000.0).alias("total_race_time_seconds"),
        F.coalesce(F.col("total_pit_stops"), F.lit(0).cast("bigint")).alias("total_pit_stops"),
        r3("fastest_pit_seconds").alias("fastest_pit_seconds"),
        mean_r3_millis(F.col("pit_millis"), F.col("pit_n")).alias("avg_pit_seconds"),
    )


def race_results_order(results: DataFrame) -> DataFrame:
    return results.orderBy(F.col("date_start").asc_nulls_first(), F.col("final_position").asc_nulls_first(),
                           "session_key", "driver_number")


def fct_pit_stop_analysis(sessions: DataFrame, pit_stops: DataFrame, dim: DataFrame) -> DataFrame:
    """Stop statistics per latest team and circuit name over all race sessions there."""
    rs = races(sessions).select("session_key", "circuit_short_name")
    stops = pit_stops.join(rs, "session_key", "inner").join(
        dim.select("driver_number", "team_name"), "driver_number", "left"
    )
    agg = stops.groupBy("team_name", "circuit_short_name").agg(
        F.count(F.lit(1)).alias("total_pit_stops"),
        F.min("pit_duration").alias("fastest"),
        F.max("pit_duration").alias("slowest"),
        F.sum(to_millis("pit_duration")).alias("millis"),
        F.count("pit_duration").alias("n"),
    )
    return agg.select(
        "team_name", "circuit_short_name", "total_pit_stops",
        r3("fastest").alias("fastest_pit_seconds"),
        mean_r3_millis(F.col("millis"), F.col("n")).alias("avg_pit_seconds"),
        r3("slowest").alias("slowest_pit_seconds"),
    )


def pit_analysis_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("avg_pit_seconds").asc_nulls_first(), F.col("team_name").asc_nulls_first(),
                      F.col("circuit_short_name").asc_nulls_first())


def agg_driver_performance(results: DataFrame) -> DataFrame:
    """Season summary per driver over the race results fact."""
    pos = F.col("final_position")
    agg = results.groupBy("driver_number", "name_acronym", "full_name", "team_name").agg(
        F.count(F.lit(1)).alias("races_completed"),
        F.count_if(pos == 1).alias("wins"),
        F.count_if(pos <= 3).alias("podiums"),
        F.count_if(pos <= 10).alias("points_finishes"),
        F.sum(pos.cast("bigint")).alias("pos_sum"),
        F.count(pos).alias("pos_n"),
        F.sum(to_millis("fastest_lap_seconds")).alias("fl_millis"),
        F.count("fastest_lap_seconds").alias("fl_n"),
        F.sum("total_pit_stops").alias("stops_sum"),
        F.count("total_pit_stops").alias("stops_n"),
    )
    return agg.select(
        "driver_number", "name_acronym", "full_name", "team_name", "races_completed", "wins", "podiums",
        "points_finishes",
        mean_r2(F.col("pos_sum"), F.col("pos_n")).alias("avg_final_position"),
        mean_r3_millis(F.col("fl_millis"), F.col("fl_n")).alias("avg_fastest_lap"),
        mean_r2(F.col("stops_sum"), F.col("stops_n")).alias("avg_pit_stops_per_race"),
    )


def leaderboard_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("wins").desc(), F.col("avg_final_position").asc_nulls_first(), "driver_number")
