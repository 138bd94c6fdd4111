"""Battles, classification, undercuts, pace factors and pre-race features against plain Python over races made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from statistics import mean, median

import numpy as np
import pytest

from racelake.operators.effects import crossed_effects
from racelake.plans import features
from racelake.plans import laps as lap_plans
from tests.helpers import rows

START = datetime(2025, 3, 1, 12)
SESSIONS = "session_key bigint, session_type string, date_start timestamp, circuit_key bigint"
LAPS = "session_key bigint, driver_number bigint, lap_number int, lap_duration double, date_start timestamp"


def micros(t: datetime) -> int:
    return (t - START) // timedelta(microseconds=1)


@pytest.fixture(scope="module")
def season(spark):
    """Three close races with missing laps, equal instants and unknown drivers, and a practice."""
    rng = random.Random(7)
    run, stops = [], []
    for race in (1, 2, 3, 9):
        for driver in (None, 4, 5, 6, 7, 11):
            at = START + timedelta(days=race, milliseconds=500 * rng.randrange(4))
            for lap in range(1, 31):
                took = 70.0 + rng.choice([0, 0, 0.5, -0.5, 1.25])
                if rng.random() > 0.04:
                    run.append((race, driver, lap, took, None if rng.random() < 0.02 else at))
                at += timedelta(seconds=took)
            stops += [(race, driver, lap) for lap in rng.sample(range(3, 28), 3)]
    stops.append((1, 4, None))
    kinds = [(k, "Practice" if k == 9 else "Race", START, 1) for k in (1, 2, 3, 9)]
    tables = (spark.createDataFrame(run, LAPS), spark.createDataFrame(kinds, SESSIONS),
              spark.createDataFrame(stops, "session_key bigint, driver_number bigint, lap_number int"))
    starts = {(s, d, n): micros(t) for s, d, n, _, t in run if s != 9 and d is not None and t is not None}
    return run, stops, starts, tables


def test_effects_equal_a_dense_least_squares_fit(spark):
    rng = random.Random(3)
    cells = {(g, d): rng.gauss(0, 1) for g in range(30) for d in rng.sample(range(12), rng.randrange(1, 6))}
    cells |= {(100 + i, 50 + i + k): rng.gauss(0, 1) for i in range(8) for k in (0, 1)}  # a chain of its own
    cells[200, 99] = 3.0
    groups, nodes = sorted({g for g, _ in cells}), sorted({d for _, d in cells})
    design = np.zeros((len(cells), len(groups) + len(nodes)))
    for i, (g, d) in enumerate(cells):
        design[i, groups.index(g)] = design[i, len(groups) + nodes.index(d)] = 1
    fit = dict(zip(nodes, np.linalg.lstsq(design, np.array(list(cells.values())), rcond=None)[0][len(groups):]))
    df = spark.createDataFrame([(g, d, y) for (g, d), y in cells.items()], "g bigint, d bigint, y double")
    got = {r.d: r for r in crossed_effects(spark, df, "g", "d", "y").collect()}
    component = lambda d: 0 if d < 12 else 50 if d < 99 else 99
    assert {d: (r.n, r.component) for d, r in got.items()} == {d: (sum(x == d for _, x in cells), component(d)) for d in nodes}
    for d in nodes:
        centre = mean(fit[x] for x in nodes if component(x) == component(d))
        assert got[d].effect == pytest.approx(fit[d] - centre, abs=1e-9)
    assert crossed_effects(spark, df.limit(0), "g", "d", "y").count() == 0


def test_pace_ignores_how_slow_a_race_was(spark, season):
    run, _, _, (laps, sessions, _) = season
    slow = spark.createDataFrame([(s, d, n, t * 2 if s == 2 else t, at) for s, d, n, t, at in run], LAPS)
    paces = [{r.driver_number: r for r in lap_plans.driver_pace_rating(spark, df, sessions).collect()} for df in (laps, slow)]
    logs = {d: mean(math.log(median(t for s, x, _, t, _ in run if (s, x) == (race, d))) for race in (1, 2, 3)) for d in (4, 5, 6, 7, 11)}
    for d, log in logs.items():  # all drivers ran all races, so plain means suffice
        assert [(p[d].races, p[d].group_driver) for p in paces] == [(3, 4)] * 2
        assert [p[d].pace for p in paces] == pytest.approx([math.exp(log - mean(logs.values()))] * 2, rel=1e-9)


def test_features_know_only_races_that_started_earlier(spark):
    rng = random.Random(5)
    days = {1: 0, 2: 7, 3: 7, 4: 200, 5: 400, 6: 407, 7: None}
    calendar = {s: (None if d is None else START + timedelta(days=d), rng.choice([1, 2, None])) for s, d in days.items()}
    teams = {(s, d): rng.choice([" Alpha", "ALPHA", "beta", None]) for s in days for d in (4, 5, 6, 7) if rng.random() < 0.9}
    final = {(s, d): i for s in days for i, d in enumerate(rng.sample([4, 5, 6, 7], 3), 1)}
    name = lambda s, d: (teams.get((s, d)) or "").strip().lower() or None
    average = lambda x: mean(x) if x else None
    expected = []
    for (s, d), place in final.items():
        start, circuit = calendar[s]
        if start is None:
            continue
        past = [(k, x, p) for (k, x), p in final.items() if calendar[k][0] and calendar[k][0] < start]
        own = [p for _, x, p in past if x == d]
        here = [p for k, x, p in past if x == d and circuit and calendar[k][1] == circuit]
        team = [p for k, x, p in past if name(s, d) and name(k, x) == name(s, d)]
        expected.append((s, d, place, 9 if (s, d) == (2, 4) else None, len(own), average(own), average(here), average(team)))
    results = "session_key bigint, driver_number bigint, final_position int"
    got = features.prerace_features(
        spark.createDataFrame([(s, "Race", *x) for s, x in calendar.items()], SESSIONS),
        spark.createDataFrame([(*k, t) for k, t in teams.items()], "session_key bigint, driver_number bigint, team_name string"),
        spark.createDataFrame([(*k, p) for k, p in final.items()] + [(1, None, 4)], results),
        spark.createDataFrame([(2, 4, 9)], "session_key bigint, driver_number bigint, grid int"))
    norm = lambda rs: rows([[float(v) if i > 4 and v is not None else v for i, v in enumerate(r)] for r in rs])
    assert norm(got.collect()) == norm(expected)
