"""Learned models beat a constant baseline on rows they never saw; clusters cover every strategy."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from racelake import entrypoints as E
from racelake.plans import learn


def rmse(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


def test_lap_time_model_beats_the_mean(spark, data_dir):
    scored = E.lap_time_model(spark, f"{data_dir}/sf0.01").filter(F.col("lap_duration") <= 300).collect()
    train = [r.lap_duration for r in scored if not r.held_out]
    test = [r for r in scored if r.held_out]
    assert len(test) > 100
    mean = sum(train) / len(train)
    model = rmse([(r.lap_duration, r.predicted_seconds) for r in test])
    baseline = rmse([(r.lap_duration, mean) for r in test])
    assert model < 0.8 * baseline


def held_out_rmse(scored):
    train = [r.final_position for r in scored if not r.held_out]
    test = [r for r in scored if r.held_out]
    mean = sum(train) / len(train)
    return (rmse([(r.final_position, r.predicted_position) for r in test]),
            rmse([(r.final_position, mean) for r in test]), len(test))


def test_finish_position_model_learns_a_grid_signal(spark):
    # Invented races: the finish follows the grid with some noise, and one team is slower.
    import random

    rnd = random.Random(5)
    grid_rows, result_rows = [], []
    for race in range(60):
        for d in range(20):
            g = d + 1
            team = f"T{d % 10}"
            f = max(1, min(20, round(g + rnd.gauss(0, 2) + (3 if team == "T9" else 0))))
            grid_rows.append((race, d, g, f))
            result_rows.append((race, d, team, f"C{race % 5}"))
    grid = spark.createDataFrame(grid_rows, "session_key bigint, driver_number bigint, grid int, final_position int")
    results = spark.createDataFrame(result_rows, "session_key bigint, driver_number bigint, team_name string, "
                                                 "circuit_short_name string")
    model, baseline, n = held_out_rmse(learn.finish_position_model(grid, results).collect())
    assert n > 50 and model < 0.6 * baseline


def test_finish_position_model_does_not_fit_noise(spark, data_dir):
    # In the landing tables the grid barely predicts the finish; the model must stay near the mean.
    model, baseline, n = held_out_rmse(E.finish_position_model(spark, f"{data_dir}/sf0.1").collect())
    assert n > 20 and model < 1.05 * baseline


def test_strategy_clusters_label_every_race_entry(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    clusters = E.pit_strategy_clusters(spark, root)
    entries = E.stint_summary(spark, root).select("session_key", "driver_number").distinct()
    assert clusters.count() == entries.count()
    assert clusters.filter(F.col("cluster").isNull()).count() == 0
    assert clusters.select("cluster").distinct().count() > 1


def test_finish_model_builds_its_rows_once(spark, data_dir):
    from racelake import entrypoints

    scored = entrypoints.finish_position_model(spark, f"{data_dir}/sf0.001")
    assert "Join" not in scored._jdf.queryExecution().optimizedPlan().toString()
