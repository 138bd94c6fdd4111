"""Season analytics over the race results fact.

Championship points, standings after every race, driver form, teammate duels,
grid versus finish, meeting summaries and team histories.

Per-driver sequences (form, team history) are computed with
``running_by_chunks``, which splits each driver's history by season so no task
holds a driver's whole career.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racelake.functions.numeric import mean_r3_millis, to_millis
from racelake.functions.scoring import race_points
from racelake.operators.ranking import first_per_group
from racelake.operators.sequence import running_by_chunks
from racelake.plans.gold import races

SPRINT_NAME = "Sprint"


def scored_results(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Race results with the season year (of ``date_start``, UTC) and points scored."""
    kinds = races(sessions).select("session_key", "session_name")
    r = results.join(kinds, "session_key", "left")
    return r.select(
        "session_key", "driver_number", "date_start", "final_position", "session_name",
        F.year("date_start").alias("year"),
        race_points(F.col("final_position"), F.coalesce(F.col("session_name") == SPRINT_NAME, F.lit(False))).alias(
            "points"
        ),
    )


def championship_standings(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Points and wins per season and driver, dense-ranked by points then wins."""
    s = scored_results(results, sessions)
    totals = s.groupBy("year", "driver_number").agg(
        F.sum("points").cast("bigint").alias("points"), F.count_if(F.col("final_position") == 1).alias("wins")
    )
    w = Window.partitionBy("year").orderBy(F.col("points").desc(), F.col("wins").desc())
    return totals.withColumn("rank", F.dense_rank().over(w).cast("int"))


def championship_progression(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Cumulative points and standing of every driver after each race of a season.

    A driver appears from their first result of the season onwards. Their rows
    are generated from a per-driver range of race indexes (no cross join of
    races and drivers), then matched to the races by (year, index).
    """
    s = scored_results(results, sessions)
    race_list = s.select("year", "session_key", "date_start").distinct()
    wr = Window.partitionBy("year").orderBy(F.col("date_start").asc_nulls_first(), "session_key")
    race_idx = race_list.withColumn("race_index", F.row_number().over(wr))
    n_races = race_idx.groupBy("year").agg(F.max("race_index").alias("n_races"))
    scored = s.join(race_idx.select("year", "session_key", "race_index"), ["year", "session_key"], "inner")
    first = scored.groupBy("year", "driver_number").agg(F.min("race_index").alias("first_index"))
    spans = first.join(n_races, "year", "inner").select(
        "year", "driver_number", F.explode(F.sequence("first_index", "n_races")).alias("race_index")
    )
    slots = spans.join(race_idx.select("year", "race_index", "session_key"), ["year", "race_index"], "inner")
    pts = scored.select(F.col("session_key").alias("_sk"), F.col("driver_number").alias("_dn"), "points")
    grid = slots.join(
        pts, (slots.session_key == pts._sk) & slots.driver_number.eqNullSafe(pts._dn), "left"
    ).drop("_sk", "_dn")
    cum_w = Window.partitionBy("year", "driver_number").orderBy("race_index").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = grid.withColumn("cumulative_points", F.sum(F.coalesce("points", F.lit(0))).over(cum_w).cast("bigint"))
    rank_w = Window.partitionBy("year", "session_key").orderBy(F.col("cumulative_points").desc())
    return cum.select(
        "session_key", "driver_number", "cumulative_points", F.rank().over(rank_w).cast("int").alias("standing")
    )


def driver_form_evolution(results: DataFrame) -> DataFrame:
    """Race-by-race running average finish and change from the previous race, per driver."""
    r = results.select(
        "driver_number", "session_key", "date_start", "final_position",
        F.year("date_start").alias("_season"),
        F.col("final_position").cast("bigint").alias("_pos"),
    )
    ordered = running_by_chunks(
        r, ["driver_number"], "_season",
        ["date_start", "session_key"],
        sum_cols=["_pos"], prev_cols=["final_position"], index_col="race_index",
    )
    return ordered.select(
        "driver_number", "session_key", "race_index", "final_position",
        (F.col("running__pos") / F.col("race_index")).alias("running_avg_position"),
        F.col("previous_final_position").alias("previous_position"),
        (F.col("final_position") - F.col("previous_final_position")).alias("delta"),
    )


def teammate_head_to_head(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per season, team and teammate pair: races together and who finished ahead.

    The team of a driver in a race is their silver entry for that session.
    Pairs are formed within a (race, team) only, which holds a team's two or
    three entries.
    """
    entry = drivers.filter(F.col("team_name").isNotNull()).select("session_key", "driver_number", "team_name")
    r = results.filter(F.col("driver_number").isNotNull()).select(
        "session_key", "driver_number", "final_position", F.year("date_start").alias("year")
    ).join(entry, ["session_key", "driver_number"], "inner")
    a = r.alias("a")
    b = r.alias("b")
    pairs = a.join(
        b,
        (F.col("a.session_key") == F.col("b.session_key"))
        & (F.col("a.team_name") == F.col("b.team_name"))
        & (F.col("a.driver_number") < F.col("b.driver_number")),
        "inner",
    )
    return pairs.groupBy(
        F.col("a.year").alias("year"), F.col("a.team_name").alias("team_name"),
        F.col("a.driver_number").alias("driver_a"), F.col("b.driver_number").alias("driver_b"),
    ).agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("a.final_position") < F.col("b.final_position")).alias("ahead_a"),
        F.count_if(F.col("b.final_position") < F.col("a.final_position")).alias("ahead_b"),
    )


def last_positions(positions: DataFrame, session_keys: DataFrame) -> DataFrame:
    """Last non-NULL position sample per driver in the given sessions."""
    p = positions.join(session_keys.select("session_key"), "session_key", "left_semi")
    best = first_per_group(p, ["session_key", "driver_number"], [F.col("date"), -F.col("position")], ["position"])
    return best


def grid_vs_finish(sessions: DataFrame, positions: DataFrame, final: DataFrame) -> DataFrame:
    """Final position of the meeting's main qualifying versus the race."""
    main_races = sessions.filter((F.col("session_type") == "Race") & (F.col("session_name") == "Race")).select(
        "session_key", "meeting_key"
    )
    qualis = sessions.filter(F.col("session_name") == "Qualifying").select(
        F.col("session_key").alias("quali_key"), "meeting_key"
    )
    pairs = main_races.join(qualis, "meeting_key", "inner")
    grid = last_positions(positions, qualis.select(F.col("quali_key").alias("session_key"))).select(
        F.col("session_key").alias("quali_key"), "driver_number", F.col("position").alias("grid")
    )
    return (
        final.join(pairs.select("session_key", "quali_key"), "session_key", "inner")
        .join(grid, ["quali_key", "driver_number"], "inner")
        .select("session_key", "driver_number", "grid", "final_position",
                (F.col("grid") - F.col("final_position")).alias("gained"))
    )


def meeting_summary(sessions: DataFrame, positions: DataFrame, final: DataFrame) -> DataFrame:
    """Per race weekend: sessions held, the race, its winner and the pole sitter."""
    counts = sessions.groupBy("meeting_key").agg(F.count(F.lit(1)).alias("sessions"))
    main = (
        sessions.filter((F.col("session_type") == "Race") & (F.col("session_name") == "Race"))
        .groupBy("meeting_key").agg(F.min("session_key").alias("race_session_key"))
    )
    winners = (
        final.filter(F.col("final_position") == 1).groupBy("session_key")
        .agg(F.min("driver_number").alias("winner"))
        .withColumnRenamed("session_key", "race_session_key")
    )
    qualis = sessions.filter(F.col("session_name") == "Qualifying").select("session_key", "meeting_key")
    poles = (
        last_positions(positions, qualis).filter(F.col("position") == 1)
        .join(qualis, "session_key", "inner")
        .groupBy("meeting_key").agg(F.min("driver_number").alias("pole"))
    )
    # Meeting keys may be NULL (a group of their own), so the joins are null-safe on renamed keys.
    main = main.withColumnRenamed("meeting_key", "_mk_main")
    poles = poles.withColumnRenamed("meeting_key", "_mk_pole")
    out = (
        counts.join(main, F.col("meeting_key").eqNullSafe(F.col("_mk_main")), "left")
        .join(winners, "race_session_key", "left")
        .join(poles, F.col("meeting_key").eqNullSafe(F.col("_mk_pole")), "left")
    )
    return out.select("meeting_key", "sessions", "race_session_key", "winner", "pole")


def pole_to_win(summary: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per circuit: meetings with both a pole sitter and a winner, and how many the pole won."""
    circuit = sessions.select(F.col("session_key").alias("race_session_key"), "circuit_short_name")
    s = summary.filter(F.col("pole").isNotNull() & F.col("winner").isNotNull()).join(
        circuit, "race_session_key", "inner"
    )
    return s.groupBy("circuit_short_name").agg(
        F.count(F.lit(1)).alias("meetings"), F.count_if(F.col("pole") == F.col("winner")).alias("converted")
    )


def driver_team_history(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Runs of one team per driver over sessions in date order (a type-2 history)."""
    d = drivers.filter(F.col("driver_number").isNotNull()).select("session_key", "driver_number", "team_name").join(
        sessions.select("session_key", "date_start"), "session_key"
    ).withColumn("_season", F.year("date_start"))
    order = ["date_start", "session_key"]
    seq = running_by_chunks(d, ["driver_number"], "_season", order, prev_cols=["team_name"], index_col="_i")
    changed = F.when(
        (F.col("_i") == 1) | ~F.col("team_name").eqNullSafe(F.col("previous_team_name")), F.lit(1)
    ).otherwise(F.lit(0))
    flagged = seq.withColumn("_change", changed)
    runs = running_by_chunks(flagged, ["driver_number"], "_season", order, sum_cols=["_change"], index_col="_j")
    grouped = runs.groupBy("driver_number", F.col("running__change").alias("_run")).agg(
        F.first("team_name").alias("team_name"),
        F.min_by("date_start", F.struct(*[o for o in [F.col("date_start"), F.col("session_key")]])).alias("valid_from"),
        F.count(F.lit(1)).alias("sessions"),
    )
    w = Window.partitionBy("driver_number").orderBy("_run")
    return grouped.select(
        "driver_number", "team_name", "valid_from", F.lead("valid_from").over(w).alias("valid_to"), "sessions"
    )


def team_pit_ranking(sessions: DataFrame, pit_stops: DataFrame, dim: DataFrame) -> DataFrame:
    """Stops per latest team over all race stops, ranked by the exact mean stop time."""
    rs = races(sessions).select("session_key")
    stops = pit_stops.join(rs, "session_key", "inner").join(dim.select("driver_number", "team_name"),
                                                            "driver_number", "left")
    agg = stops.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("total_pit_stops"),
        F.sum(to_millis("pit_duration")).alias("_ms"),
        F.count("pit_duration").alias("_n"),
    )
    ranked = agg.select("team_name", "total_pit_stops", mean_r3_millis(F.col("_ms"), F.col("_n")).alias("avg_pit_seconds"))
    w = Window.orderBy(F.col("avg_pit_seconds").asc_nulls_last(), F.col("team_name").asc_nulls_first())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def team_key(team: F.Column) -> F.Column:
    """One key per team whatever the landed case and padding (``'Vendra Team '`` and ``'VENDRA TEAM'``)."""
    return F.upper(F.trim(team))


def constructor_standings(results: DataFrame, sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Constructors' table: points per season and team, the team being the entry's team in that race.

    Unlike the driver summary, a driver's points go to the team they drove for
    in that race, not their latest team. Team names are compared without case
    and padding; entries without a team are left out.
    """
    s = scored_results(results, sessions)
    entry = drivers.filter(F.col("team_name").isNotNull()).select(
        "session_key", "driver_number", team_key(F.col("team_name")).alias("team")
    )
    totals = s.join(entry, ["session_key", "driver_number"], "inner").groupBy("year", "team").agg(
        F.sum("points").cast("bigint").alias("points"),
        F.count_if(F.col("final_position") == 1).alias("wins"),
        F.count(F.lit(1)).alias("entries"),
    )
    w = Window.partitionBy("year").orderBy(F.col("points").desc(), F.col("wins").desc())
    return totals.withColumn("rank", F.dense_rank().over(w).cast("int"))


def team_pace_by_circuit(laps: DataFrame, sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Race pace per team and circuit: valid race laps, exact median and spread of lap time.

    The team is the entry's team in that race (case and padding ignored).
    """
    rs = races(sessions).select("session_key", "circuit_short_name")
    entry = drivers.filter(F.col("team_name").isNotNull()).select(
        "session_key", "driver_number", team_key(F.col("team_name")).alias("team")
    )
    rl = laps.select("session_key", "driver_number", "lap_duration").join(rs, "session_key", "inner").join(
        entry, ["session_key", "driver_number"], "inner"
    )
    return rl.groupBy("team", "circuit_short_name").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile("lap_duration", 0.5).alias("median_lap_seconds"),
        F.stddev_samp("lap_duration").alias("stddev_lap_seconds"),
        F.min("lap_duration").alias("fastest_lap_seconds"),
    )


def team_pit_trend(sessions: DataFrame, pit_stops: DataFrame, drivers: DataFrame) -> DataFrame:
    """Race by race, the mean stop time of each team's crew and its running mean over the season.

    The team is the one the driver was entered for in that race, whatever the case and
    padding of its name; stops without a known entry count under a NULL team.
    """
    rs = races(sessions).select("session_key", "date_start", F.year("date_start").alias("year"))
    entry = drivers.select("session_key", "driver_number", F.lower(F.trim("team_name")).alias("team_name"))
    stops = pit_stops.join(rs, "session_key").join(entry, ["session_key", "driver_number"], "left")
    per_race = stops.groupBy("year", "team_name", "session_key", "date_start").agg(
        F.count(F.lit(1)).alias("stops"), F.sum("pit_duration").alias("_seconds")
    )
    so_far = Window.partitionBy("year", "team_name").orderBy("date_start", "session_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_race.select(
        "year", "team_name", "session_key", "stops", (F.col("_seconds") / F.col("stops")).alias("avg_pit_seconds"),
        (F.sum("_seconds").over(so_far) / F.sum("stops").over(so_far)).alias("running_avg_pit_seconds"),
    )
