"""Stint and pit trends, race gaps, orphans, pruning and refreshed results, on small rows made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations
from statistics import median

import pytest

from racelake import entrypoints
from racelake.jobs.refresh import changed_results
from racelake.jobs.tables import TableStore
from racelake.plans import audit, laps, season, silver
from racelake.sources.landing import read_raw
from tests.helpers import rows

START = datetime(2025, 3, 1, 12)
SESSIONS = "session_key bigint, session_type string, date_start timestamp"
LAPS = "session_key bigint, driver_number bigint, lap_number int, lap_duration double, is_pit_out_lap boolean, date_start timestamp"
STOPS = "session_key bigint, driver_number bigint, lap_number int, pit_duration double"


@pytest.fixture()
def sessions(spark):
    return spark.createDataFrame([(1, "Race", START), (2, "Race", START + timedelta(days=7)), (3, "Practice", START)], SESSIONS)


def test_stint_slope_is_the_median_over_pairs_of_steady_laps(spark, sessions):
    times = {1: 99.0, 2: 70.0, 3: 70.5, 5: 900.0, 6: 71.5, 7: 80.0, 8: 85.0, 9: 69.0, 10: 69.2}
    run = [(1, None, n, t, n == 8, START) for n, t in times.items()] + [(3, None, 2, 70.0, None, START)]
    stops = spark.createDataFrame([(1, None, 7, 22.0), (1, None, None, 23.0)], STOPS)
    got = laps.stint_pace_trend(spark.createDataFrame(run, LAPS), stops, sessions).collect()
    slopes = {s: median((times[b] - times[a]) / (b - a) for a, b in combinations(run, 2)) for s, run in {1: (2, 3, 5, 6), 2: (9, 10)}.items()}
    assert {(r.driver_number, r.stint, r.laps): pytest.approx(r.slope) for r in got} == {(None, 1, 4): slopes[1], (None, 2, 2): slopes[2]}


def test_gaps_are_seconds_behind_the_first_car_of_the_lap(spark, sessions):
    at = [(1, 5, 1, 0), (1, None, 1, 250_001), (1, 5, 2, 90_000_000), (1, 6, 2, 89_000_000), (1, 6, None, 0), (3, 5, 1, 0)]
    run = spark.createDataFrame([(s, d, n, 70.0, None, START + timedelta(microseconds=us)) for s, d, n, us in at], LAPS)
    assert rows(laps.race_gaps(run, sessions).collect()) == rows([(1, 5, 1, 0.0), (1, None, 1, 0.250001), (1, 5, 2, 1.0), (1, 6, 2, 0.0)])


def test_pit_trend_counts_each_stop_for_the_team_of_that_race(spark, sessions):
    entries = spark.createDataFrame([(1, 5, " Alpha"), (2, 5, "Beta"), (2, 6, "ALPHA")], "session_key bigint, driver_number bigint, team_name string")
    stops = spark.createDataFrame([(1, 5, 3, 20.0), (1, 5, None, 22.0), (2, 6, 4, 27.0), (2, 5, 4, 30.0), (2, 9, 4, 25.0)], STOPS)
    assert rows(season.team_pit_trend(sessions, stops, entries).collect()) == rows([
        (2025, "alpha", 1, 2, 21.0, 21.0), (2025, "alpha", 2, 1, 27.0, 23.0), (2025, "beta", 2, 1, 30.0, 30.0), (2025, None, 2, 1, 25.0, 25.0)])


def test_orphans_miss_their_session_or_their_entry(spark, sessions):
    keyed = lambda *r: spark.createDataFrame(list(r), "session_key bigint, driver_number bigint")
    tables = {"drivers": keyed((1, 5), (9, 5)), "laps": keyed((1, 5), (1, 6), (1, 6), (1, None), (None, 5))}
    assert rows(audit.orphan_records(sessions, tables).collect()) == rows([
        ("drivers", 9, 5, "session", 1), ("laps", 1, 6, "driver", 2), ("laps", 1, None, "driver", 1), ("laps", None, 5, "session", 1)])


def test_changed_results_name_what_differs(spark):
    schema = "session_key bigint, driver_number bigint, team_name string, final_position int"
    before = spark.createDataFrame([(1, 5, "A", 1), (1, None, None, 2), (1, 7, "B", 3)], schema)
    after = spark.createDataFrame([(1, 5, "C", 2), (1, None, None, 2), (1, 8, "B", 3)], schema)
    got = [tuple(r) for r in changed_results(before, after).orderBy("driver_number").collect()]
    assert got == [(1, 5, "changed", 1, 2, ["team_name", "final_position"]), (1, 7, "removed", 3, None, []), (1, 8, "added", None, 3, [])]


def test_a_table_published_twice_is_one_table_with_one_copy(spark, data_dir):
    once = rows(entrypoints.silver_pit_stops(spark, f"{data_dir}/sf0.001").collect())
    entrypoints.silver_pit_stops(spark, f"{data_dir}/sf0.001")
    assert rows(TableStore(spark).table("silver", "pit_stops").collect()) == once
    assert [t.name for t in spark.catalog.listTables("silver")].count("pit_stops") == 1


def test_positions_are_cut_to_races_before_copies_are_compared(spark, data_dir):
    plan = entrypoints.final_positions(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window" in line and "date" in line)
    assert window < next(i for i, line in enumerate(lines) if "LeftSemi" in line)


def test_landed_copies_are_dealt_out_once(spark, data_dir):
    copies = audit.snapshot_copies({"laps": read_raw(spark, f"{data_dir}/sf0.001", "laps")})
    assert copies._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(") == 1
