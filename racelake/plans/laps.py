"""Lap and pit analytics over silver laps, pit stops and positions.

Every model groups by a race-and-driver or session key, so its state is bounded
by a race's length; top-n models use a ranked window that Spark limits on both
sides of the shuffle, so even a circuit holding a third of all laps forwards
only n rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.functions.numeric import to_millis
from racelake.operators.effects import crossed_effects
from racelake.operators.ranking import top_n_per_group
from racelake.operators.stats import group_median, join_groups, median_and_mad
from racelake.plans.gold import of_races, races

RD = ["session_key", "driver_number"]


def theoretical_best_lap(laps: DataFrame) -> DataFrame:
    """Best sectors summed versus the best lap, per session and driver."""
    agg = laps.groupBy(*RD).agg(
        F.min("duration_sector_1").alias("best_s1"),
        F.min("duration_sector_2").alias("best_s2"),
        F.min("duration_sector_3").alias("best_s3"),
        F.min("lap_duration").alias("best_lap"),
    )
    theo = (to_millis("best_s1") + to_millis("best_s2") + to_millis("best_s3")) / 1000.0
    return agg.select(*RD, "best_s1", "best_s2", "best_s3", theo.alias("theoretical"), "best_lap")


def race_laps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    return of_races(laps, races(sessions))


def lap_consistency(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Spread of race laps per driver, without first laps and pit-out laps."""
    rl = race_laps(laps, sessions).filter(
        F.coalesce(F.col("lap_number") != 1, F.lit(True)) & F.coalesce(~F.col("is_pit_out_lap"), F.lit(True))
    )
    agg = rl.groupBy(*RD).agg(
        F.count(F.lit(1)).alias("laps"),
        F.sum(to_millis("lap_duration")).alias("_ms"),
        F.stddev_samp("lap_duration").alias("stddev_lap"),
    )
    return agg.filter(F.col("laps") >= 2).select(
        *RD, "laps", (F.col("_ms") / F.col("laps") / 1000.0).alias("mean_lap"), "stddev_lap"
    )


def lap_outliers(laps: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Laps more than ``threshold`` median absolute deviations from the session median."""
    stats = median_and_mad(laps.select("session_key", "driver_number", "lap_number", "lap_duration"),
                           ["session_key"], "lap_duration")
    scored = join_groups(laps, stats, ["session_key"]).filter(
        (F.col("d") > 0) & (F.abs(F.col("lap_duration") - F.col("m")) > threshold * F.col("d"))
    )
    return scored.select(
        "session_key", "driver_number", "lap_number", "lap_duration",
        ((F.col("lap_duration") - F.col("m")) / F.col("d")).alias("score"),
    )


def stint_laps(laps: DataFrame, pit_stops: DataFrame, sessions: DataFrame) -> DataFrame:
    """Race laps with their ``stint`` and whether the driver stopped on them (``stop_lap``).

    Laps and stop laps are merged into one ordered event list per race and
    driver; a lap's stint is 1 plus the stops on earlier laps (a stop on lap p
    starts the next stint at p + 1).
    """
    rs = races(sessions)
    lap_ev = of_races(laps, rs).filter(F.col("lap_number").isNotNull()).select(
        *RD, "lap_number", "lap_duration", "is_pit_out_lap", F.lit(0).alias("_kind")
    )
    stop_ev = of_races(pit_stops, rs).filter(F.col("lap_number").isNotNull()).select(
        *RD, "lap_number", F.lit(1).alias("_kind")
    )
    order = Window.partitionBy(*RD).orderBy("lap_number", "_kind")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    following = F.lead(F.struct("lap_number", "_kind")).over(order)
    ev = lap_ev.unionByName(stop_ev, allowMissingColumns=True).withColumns({
        "stint": (F.coalesce(F.sum("_kind").over(before), F.lit(0)) + 1).cast("int"),
        "stop_lap": following.eqNullSafe(F.struct("lap_number", F.lit(1).alias("_kind"))),
    })
    return ev.filter(F.col("_kind") == 0).drop("_kind")


def stint_summary(laps: DataFrame, pit_stops: DataFrame, sessions: DataFrame) -> DataFrame:
    """Stints between pit stops per race and driver, with length and pace."""
    return stint_laps(laps, pit_stops, sessions).groupBy(*RD, "stint").agg(
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        (F.sum(to_millis("lap_duration")) / F.count(F.lit(1)) / 1000.0).alias("avg_lap"),
    )


def pit_lane_loss(laps: DataFrame, pit_stops: DataFrame, sessions: DataFrame) -> DataFrame:
    """In-lap plus out-lap minus twice the driver's median race lap, per race stop."""
    rs = races(sessions)
    rl = of_races(laps, rs).select(*RD, "lap_number", "lap_duration")
    med = group_median(rl, RD, "lap_duration", "median_lap")
    stops = of_races(pit_stops, rs).filter(F.col("lap_number").isNotNull()).select(*RD, "lap_number")
    in_lap = rl.select(*RD, F.col("lap_number"), F.col("lap_duration").alias("in_lap"))
    out_lap = rl.select(*RD, (F.col("lap_number") - 1).alias("lap_number"), F.col("lap_duration").alias("out_lap"))
    j = (
        stops.join(in_lap, RD + ["lap_number"], "left")
        .join(out_lap, RD + ["lap_number"], "left")
        .join(med, RD, "left")
    )
    return j.select(
        *RD, "lap_number",
        (F.col("in_lap") + F.col("out_lap") - 2 * F.col("median_lap")).alias("loss_seconds"),
    )


def speed_trap_top(laps: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest speed-trap readings per session."""
    top = top_n_per_group(
        laps.filter(F.col("st_speed").isNotNull()).select("session_key", "driver_number", "lap_number", "st_speed"),
        ["session_key"],
        [F.col("st_speed").desc(), F.col("driver_number").asc_nulls_first(), F.col("lap_number").asc_nulls_first()],
        n,
    )
    return top.select("session_key", F.col("rank").cast("int"), "driver_number", "lap_number", "st_speed")


def fastest_laps_topk(laps: DataFrame, sessions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` fastest race laps per circuit."""
    rs = races(sessions).select("session_key", "circuit_short_name")
    rl = laps.select("session_key", "driver_number", "lap_number", "lap_duration").join(rs, "session_key", "inner")
    top = top_n_per_group(
        rl,
        ["circuit_short_name"],
        [F.col("lap_duration").asc(), F.col("session_key").asc_nulls_first(),
         F.col("driver_number").asc_nulls_first(), F.col("lap_number").asc_nulls_first()],
        n,
    )
    return top.select("circuit_short_name", F.col("rank").cast("int"), "session_key", "driver_number", "lap_duration")


def segment_status_counts(latest_laps: DataFrame) -> DataFrame:
    """Sector segment status codes per session and driver, from the newest copy of each lap."""
    empty = F.array().cast("array<int>")
    codes = F.concat(
        F.coalesce("segments_sector_1", empty), F.coalesce("segments_sector_2", empty),
        F.coalesce("segments_sector_3", empty),
    )
    ex = latest_laps.select(*RD, F.explode(codes).alias("code"))
    return ex.groupBy(*RD, "code").agg(F.count(F.lit(1)).alias("count"))


def race_lap_chart(laps: DataFrame, positions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Position at the start of each race lap: the latest sample at or before it (as-of join).

    Laps and samples of one race and driver are merged into one time-ordered
    list; the last sample position seen so far is carried forward. Samples
    sort before laps at the same instant, so a sample at exactly the lap start
    counts.
    """
    rs = races(sessions)
    lap_ev = of_races(laps, rs).filter(F.col("date_start").isNotNull()).select(
        *RD, F.col("date_start").alias("_t"), F.lit(1).alias("_kind"), "lap_number",
        F.lit(None).cast("int").alias("position"),
    )
    pos_ev = of_races(positions, rs).filter(F.col("date").isNotNull()).select(
        *RD, F.col("date").alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast("int").alias("lap_number"),
        "position",
    )
    w = Window.partitionBy(*RD).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = lap_ev.unionByName(pos_ev).withColumn("_asof", F.last("position", ignorenulls=True).over(w))
    return ev.filter(F.col("_kind") == 1).select(*RD, "lap_number", F.col("_asof").alias("position"))


def position_changes(positions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Places gained and lost between consecutive samples, per race and driver."""
    rp = of_races(positions, races(sessions)).filter(F.col("date").isNotNull())
    w = Window.partitionBy(*RD).orderBy("date")
    step = rp.withColumn("_d", F.col("position") - F.lag("position").over(w))
    return step.groupBy(*RD).agg(
        F.count(F.lit(1)).alias("samples"),
        F.coalesce(F.sum(F.when(F.col("_d") < 0, -F.col("_d"))), F.lit(0)).cast("bigint").alias("gained"),
        F.coalesce(F.sum(F.when(F.col("_d") > 0, F.col("_d"))), F.lit(0)).cast("bigint").alias("lost"),
    )


def circuit_lap_ranking(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Race lap statistics per circuit: count, mean, exact median and fastest."""
    rs = races(sessions).select("session_key", "circuit_short_name")
    rl = laps.select("session_key", "lap_duration").join(rs, "session_key", "inner")
    return rl.groupBy("circuit_short_name").agg(
        F.count(F.lit(1)).alias("laps"),
        (F.sum(to_millis("lap_duration")) / F.count(F.lit(1)) / 1000.0).alias("avg_lap_seconds"),
        F.percentile("lap_duration", 0.5).alias("median_lap_seconds"),
        F.min("lap_duration").alias("fastest_lap_seconds"),
    )


def stint_pace_trend(laps: DataFrame, pit_stops: DataFrame, sessions: DataFrame) -> DataFrame:
    """How lap times change over a stint, in seconds per lap.

    The slope is the median over all pairs of laps (Theil-Sen), so one lap under a red
    flag hardly moves it. First laps, stop laps and pit-out laps are slow by nature and
    left out. A stint's pairs are bounded by the length of a race.
    """
    steady = stint_laps(laps, pit_stops, sessions).filter(
        (F.col("lap_number") != 1) & ~F.col("stop_lap") & ~F.coalesce("is_pit_out_lap", F.lit(False))
    )
    runs = steady.groupBy(*RD, "stint").agg(
        F.count(F.lit(1)).alias("laps"), F.array_sort(F.collect_list(F.struct("lap_number", "lap_duration"))).alias("_run")
    ).filter(F.col("laps") >= 2)
    slopes = F.array_sort(F.flatten(F.transform("_run", lambda a, i: F.transform(
        F.slice("_run", i + 2, F.size("_run")),
        lambda b: (b["lap_duration"] - a["lap_duration"]) / (b["lap_number"] - a["lap_number"]),
    ))))
    n = F.size("_slopes")
    middle = (F.get("_slopes", F.floor((n - 1) / 2).cast("int")) + F.get("_slopes", F.floor(n / 2).cast("int"))) / 2
    return runs.withColumn("_slopes", slopes).select(*RD, "stint", "laps", middle.alias("slope"))


def race_gaps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Seconds behind the first car at the start of each race lap, compared on the lap number."""
    started = race_laps(laps, sessions).filter(F.col("lap_number").isNotNull() & F.col("date_start").isNotNull())
    at = F.unix_micros("date_start")
    first = F.min(at).over(Window.partitionBy("session_key", "lap_number"))
    return started.select(*RD, "lap_number", ((at - first) / 1e6).alias("gap_seconds"))


def driver_pace_rating(spark: SparkSession, laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """A pace factor per driver: median race lap times, with what all drivers of a race have in common taken out.

    Drivers who never met are compared through others; ``group_driver`` tells groups without any such link apart.
    """
    medians = group_median(race_laps(laps, sessions).dropna(subset=["driver_number"]), RD, "lap_duration")
    fitted = crossed_effects(spark, medians.select(*RD, F.ln("median").alias("log_time")), *RD, "log_time")
    return fitted.select("driver_number", F.col("n").alias("races"), F.col("component").alias("group_driver"), F.exp("effect").alias("pace"))
