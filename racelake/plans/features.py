"""Training rows for race results, free of what was only known later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.operators.sequence import running_by_chunks
from racelake.plans.gold import races
from racelake.plans.season import team_key


def earlier_results(results: DataFrame, key: list[str]) -> DataFrame:
    """Number and sum of the results with the same ``key`` from races that started earlier, per key and start.

    Races that start together are one step, so none of them counts for another. A NULL in
    the key matches nothing.
    """
    steps = results.dropna(subset=key).groupBy(*key, "date_start").agg(F.count("*").alias("count"), F.sum("final_position").alias("total"))
    steps = steps.withColumn("season", F.year("date_start"))
    so_far = running_by_chunks(steps, key, "season", ["date_start"], sum_cols=["count", "total"])
    return so_far.select(*key, "date_start", (F.col("running_count") - F.col("count")).alias("races"),
                         (F.col("running_total") - F.col("total")).alias("places"))


def prerace_features(sessions: DataFrame, drivers: DataFrame, final_positions: DataFrame, grid: DataFrame) -> DataFrame:
    """Per race and driver: the final position, and what was known before the start.

    That is the grid position, the number and mean of the driver's earlier results, the
    same mean at this circuit, and the mean of all earlier results of the team that the
    driver is entered for. Each result counts for the team entered for in its own race.
    """
    calendar = races(sessions).dropna(subset=["date_start"]).select("session_key", "circuit_key", "date_start")
    entries = drivers.select("session_key", "driver_number", team_key(F.col("team_name")).alias("team"))
    rows = final_positions.dropna(subset=["driver_number"]).join(calendar, "session_key").join(
        entries, ["session_key", "driver_number"], "left")
    mean = F.try_divide("places", "races")
    driver = earlier_results(rows, ["driver_number"]).select(
        "driver_number", "date_start", F.col("races").alias("driver_races"), mean.alias("driver_avg"))
    circuit = earlier_results(rows, ["driver_number", "circuit_key"]).select("driver_number", "circuit_key", "date_start", mean.alias("circuit_avg"))
    team = earlier_results(rows, ["team"]).select("team", "date_start", mean.alias("team_avg"))
    return (
        rows.join(driver, ["driver_number", "date_start"], "left")
        .join(circuit, ["driver_number", "circuit_key", "date_start"], "left")
        .join(team, ["team", "date_start"], "left")
        .join(grid.select("session_key", "driver_number", "grid"), ["session_key", "driver_number"], "left")
        .select("session_key", "driver_number", "final_position", "grid", "driver_races", "driver_avg", "circuit_avg", "team_avg")
    )
