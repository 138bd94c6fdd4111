"""Gold tables over the invented edge-case season, row by row."""

from __future__ import annotations

import pytest

from racelake.plans import gold, silver
from tests.season_fixture import edge_season


@pytest.fixture(scope="module")
def tables(spark):
    raw = edge_season(spark)
    s = {n: silver.silver_table(df, n) for n, df in raw.items()}
    dim = gold.dim_drivers(silver.silver_with_lineage(raw["drivers"], "drivers"))
    results = gold.fct_race_results(s["sessions"], s["positions"], s["laps"], s["pit_stops"], dim)
    return {
        "silver": s,
        "dim": dim,
        "results": results,
        "pits": gold.fct_pit_stop_analysis(s["sessions"], s["pit_stops"], dim),
        "summary": gold.agg_driver_performance(results),
    }


def test_silver_drops_null_keys_and_invalid_rows(tables):
    s = tables["silver"]
    assert sorted(r.session_key for r in s["sessions"].collect()) == [101, 102, 103, 104]
    assert s["drivers"].filter("driver_number IS NULL").count() == 0
    laps = {(r.session_key, r.driver_number, r.lap_number): r.lap_duration for r in s["laps"].collect()}
    assert laps[(101, 1, 1)] == 90.001  # the newer copy wins
    assert (104, 1, 1) not in laps  # an invalid newest copy removes its key
    assert (101, 2, 2) not in laps
    pits = sorted(r.pit_duration for r in s["pit_stops"].collect())
    assert pits == [20.0, 22.5, 23.5, 25.0, 119.999]


def test_dim_drivers_takes_highest_session(tables):
    got = {r.driver_number: r.team_name for r in tables["dim"].collect()}
    assert got == {1: "Red", 2: "Blue"}


def test_race_results(tables):
    cols = ["session_key", "driver_number", "team_name", "final_position", "total_laps", "fastest_lap_seconds",
            "avg_lap_seconds", "total_race_time_seconds", "total_pit_stops", "fastest_pit_seconds", "avg_pit_seconds"]
    got = sorted(tuple(r[c] for c in cols) for r in tables["results"].collect())
    expected = sorted([
        (101, 1, "Red", 1, 2, 90.001, 90.002, 180.003, 2, 22.5, 23.0),
        (101, 2, "Blue", 2, 1, 92.5, 92.5, 92.5, 0, None, None),
        (103, 2, "Blue", 3, None, None, None, None, 0, 20.0, 20.0),
        (104, 2, "Blue", 1, 1, 69.5, 69.5, 69.5, 1, 119.999, 119.999),
        (104, 1, "Red", 10, 1, 71.25, 71.25, 71.25, 0, None, None),
        (104, 3, None, 11, None, None, None, None, 1, 25.0, 25.0),
    ])
    assert got == expected


def test_results_presentation_order(tables):
    ordered = [(r.session_key, r.final_position) for r in gold.race_results_order(tables["results"]).collect()]
    assert ordered == [(101, 1), (101, 2), (103, 3), (104, 1), (104, 10), (104, 11)]


def test_pit_stop_analysis(tables):
    cols = ["team_name", "circuit_short_name", "total_pit_stops", "fastest_pit_seconds", "avg_pit_seconds",
            "slowest_pit_seconds"]
    got = [tuple(r[c] for c in cols) for r in gold.pit_analysis_order(tables["pits"]).collect()]
    assert got == [
        ("Red", "Alpha", 2, 22.5, 23.0, 23.5),
        (None, "Beta", 1, 25.0, 25.0, 25.0),
        ("Blue", "Beta", 2, 20.0, 70.0, 119.999),
    ]


def test_driver_summary(tables):
    cols = ["driver_number", "team_name", "races_completed", "wins", "podiums", "points_finishes",
            "avg_final_position", "avg_fastest_lap", "avg_pit_stops_per_race"]
    got = [tuple(r[c] for c in cols) for r in gold.leaderboard_order(tables["summary"]).collect()]
    assert got == [
        (2, "Blue", 3, 1, 3, 3, 2.0, 81.0, 0.33),
        (1, "Red", 2, 1, 1, 2, 5.5, 80.626, 1.0),
        (3, None, 1, 0, 0, 0, 11.0, None, 1.0),
    ]
    for r in tables["summary"].collect():
        assert r.wins <= r.podiums <= r.points_finishes <= r.races_completed
