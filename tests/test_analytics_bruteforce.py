"""Season and lap analytics checked against straightforward Python over collected rows.

The inputs are the silver and gold tables of the sf0.01 landing folder, small
enough to collect in a test.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from racelake import entrypoints as E
from racelake.lake import Lake
from racelake.plans import gold


@pytest.fixture(scope="module")
def lake(spark, data_dir):
    return Lake(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def results(lake):
    return [r.asDict() for r in lake.race_results.collect()]


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def order_key(r):
    return (r["date_start"] is not None, r["date_start"], r["session_key"])


def test_driver_form_evolution(spark, lake, results, data_dir):
    got = {(r.driver_number, r.session_key): r for r in E.driver_form_evolution(spark, f"{data_dir}/sf0.01").collect()}
    by_driver = defaultdict(list)
    for r in results:
        by_driver[r["driver_number"]].append(r)
    assert len(got) == len(results)
    for d, rs in by_driver.items():
        rs.sort(key=order_key)
        total, prev = 0, None
        for i, r in enumerate(rs, 1):
            total += r["final_position"]
            g = got[(d, r["session_key"])]
            assert g.race_index == i and close(g.running_avg_position, total / i)
            assert g.previous_position == prev
            assert g.delta == (None if prev is None else r["final_position"] - prev)
            prev = r["final_position"]


def elo_reference(results):
    races = defaultdict(list)
    for r in results:
        if r["driver_number"] is not None:
            races[(r["date_start"] is not None, r["date_start"], r["session_key"])].append(r)
    rating, count = {}, defaultdict(int)
    for key in sorted(races):
        field = races[key]
        before = {r["driver_number"]: rating.get(r["driver_number"], 1500.0) for r in field}
        n = len(field)
        for a in field:
            count[a["driver_number"]] += 1
            if n < 2:
                continue
            s = 0.0
            for b in field:
                if a is b:
                    continue
                ra, rb = before[a["driver_number"]], before[b["driver_number"]]
                e = 1 / (1 + 10 ** ((rb - ra) / 400))
                sc = 1.0 if a["final_position"] < b["final_position"] else 0.5 if a["final_position"] == b["final_position"] else 0.0
                s += sc - e
            rating[a["driver_number"]] = before[a["driver_number"]] + 32 / (n - 1) * s
        for a in field:
            rating.setdefault(a["driver_number"], before[a["driver_number"]])
    return rating, count


def test_elo_matches_sequential_reference(spark, data_dir, results):
    expected, count = elo_reference(results)
    got = {r.driver_number: (r.rating, r.races) for r in E.driver_elo_rating(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == set(expected)
    for d, (rating, races) in got.items():
        assert close(rating, expected[d], 1e-9) and races == count[d]


def test_pagerank_matches_dense_power_iteration(spark, data_dir, results):
    rs = [r for r in results if r["driver_number"] is not None]
    nodes = sorted({r["driver_number"] for r in rs})
    idx = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    races = defaultdict(list)
    for r in rs:
        races[r["session_key"]].append(r)
    for field in races.values():
        for a in field:
            for b in field:
                if b["final_position"] < a["final_position"]:
                    w[idx[a["driver_number"]], idx[b["driver_number"]]] += 1
    out = w.sum(axis=1)
    p = np.full(n, 1 / n)
    for _ in range(2000):
        spread = np.where(out > 0, p / np.where(out > 0, out, 1), 0.0) @ w
        new = 0.15 / n + 0.85 * (spread + p[out == 0].sum() / n)
        done = np.abs(new - p).max() <= 1e-12
        p = new
        if done:
            break
    p = p / p.sum()
    got = {r.driver_number: r.score for r in E.driver_beat_rank(spark, f"{data_dir}/sf0.01").collect()}
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for d in nodes:
        assert abs(got[d] - p[idx[d]]) < 1e-8


def test_race_lap_chart_is_an_as_of_lookup(spark, lake, data_dir):
    races = {r.session_key for r in lake.races.collect()}
    samples = defaultdict(list)
    for r in lake.positions.collect():
        if r.session_key in races and r.date is not None:
            samples[(r.session_key, r.driver_number)].append((r.date, r.position))
    got = {(r.session_key, r.driver_number, r.lap_number): r.position
           for r in E.race_lap_chart(spark, f"{data_dir}/sf0.01").collect()}
    laps = [r for r in lake.laps.collect() if r.session_key in races and r.date_start is not None]
    assert len(got) == len(laps)
    for lap in laps:
        prior = [s for s in samples[(lap.session_key, lap.driver_number)] if s[0] <= lap.date_start]
        expected = max(prior)[1] if prior else None
        if prior:
            latest = max(s[0] for s in prior)
            candidates = {s[1] for s in prior if s[0] == latest}
            assert got[(lap.session_key, lap.driver_number, lap.lap_number)] in candidates
        else:
            assert got[(lap.session_key, lap.driver_number, lap.lap_number)] is expected


def test_stint_summary(spark, lake, data_dir):
    races = {r.session_key for r in lake.races.collect()}
    stops = defaultdict(set)
    for r in lake.pit_stops.collect():
        if r.session_key in races and r.lap_number is not None:
            stops[(r.session_key, r.driver_number)].add(r.lap_number)
    stints = defaultdict(list)
    for r in lake.laps.collect():
        if r.session_key in races and r.lap_number is not None:
            k = (r.session_key, r.driver_number)
            stint = 1 + sum(1 for p in stops[k] if p < r.lap_number)
            stints[(*k, stint)].append((r.lap_number, r.lap_duration))
    got = {(r.session_key, r.driver_number, r.stint): r for r in E.stint_summary(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == set(stints)
    for k, laps in stints.items():
        g = got[k]
        assert (g.first_lap, g.last_lap, g.laps) == (min(l[0] for l in laps), max(l[0] for l in laps), len(laps))
        assert close(g.avg_lap, sum(l[1] for l in laps) / len(laps), 1e-9)


def median(xs):
    xs = sorted(xs)
    n = len(xs)
    return xs[n // 2] if n % 2 else (xs[n // 2 - 1] + xs[n // 2]) / 2


def test_lap_outliers(spark, lake, data_dir):
    by_session = defaultdict(list)
    for r in lake.laps.collect():
        by_session[r.session_key].append(r)
    expected = {}
    for s, rs in by_session.items():
        m = median([r.lap_duration for r in rs])
        d = median([abs(r.lap_duration - m) for r in rs])
        for r in rs:
            if d > 0 and abs(r.lap_duration - m) > 5 * d:
                expected[(s, r.driver_number, r.lap_number)] = (r.lap_duration - m) / d
    got = {(r.session_key, r.driver_number, r.lap_number): r.score for r in E.lap_outliers(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == set(expected)
    assert all(close(got[k], expected[k], 1e-9) for k in got)


def test_pit_lane_loss(spark, lake, data_dir):
    races = {r.session_key for r in lake.races.collect()}
    laps = defaultdict(dict)
    for r in lake.laps.collect():
        if r.session_key in races:
            laps[(r.session_key, r.driver_number)][r.lap_number] = r.lap_duration
    got = {(r.session_key, r.driver_number, r.lap_number): r.loss_seconds
           for r in E.pit_lane_loss(spark, f"{data_dir}/sf0.01").collect()}
    n = 0
    for r in lake.pit_stops.collect():
        if r.session_key not in races or r.lap_number is None:
            continue
        n += 1
        k = (r.session_key, r.driver_number)
        a, b = laps[k].get(r.lap_number), laps[k].get(r.lap_number + 1)
        exp = None if a is None or b is None else a + b - 2 * median(list(laps[k].values()))
        assert close(got[(*k, r.lap_number)], exp, 1e-9)
    assert n == len(got)


def test_driver_team_history(spark, lake, data_dir):
    dates = {r.session_key: r.date_start for r in lake.sessions.collect()}
    per = defaultdict(list)
    for r in lake.drivers.collect():
        per[r.driver_number].append((dates.get(r.session_key) is not None, dates.get(r.session_key), r.session_key, r.team_name))
    expected = []
    for d, rows in per.items():
        rows.sort(key=lambda x: (x[0], x[1], x[2] is not None, x[2]))
        runs = []
        for _, date, _, team in rows:
            if not runs or runs[-1][0] != team:
                runs.append([team, date, 0])
            runs[-1][2] += 1
        for i, (team, start, n) in enumerate(runs):
            expected.append((d, team, start, runs[i + 1][1] if i + 1 < len(runs) else None, n))
    got = [(r.driver_number, r.team_name, r.valid_from, r.valid_to, r.sessions)
           for r in E.driver_team_history(spark, f"{data_dir}/sf0.01").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_championship_progression(spark, lake, results, data_dir):
    names = {r.session_key: r.session_name for r in lake.races.collect()}
    race_points = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]
    by_year = defaultdict(list)
    for r in results:
        by_year[r["date_start"].year if r["date_start"] else None].append(r)
    expected = {}
    for year, rs in by_year.items():
        order = sorted({(r["date_start"] is not None, r["date_start"], r["session_key"]) for r in rs})
        cum = {}
        for _, _, sk in order:
            for r in rs:
                if r["session_key"] != sk:
                    continue
                p = r["final_position"]
                pts = (9 - p if 1 <= p <= 8 else 0) if names.get(sk) == "Sprint" else (race_points[p - 1] if 1 <= p <= 10 else 0)
                cum[r["driver_number"]] = cum.get(r["driver_number"], 0) + pts
            for d, c in cum.items():
                standing = 1 + sum(1 for v in cum.values() if v > c)
                expected[(sk, d)] = (c, standing)
    got = {(r.session_key, r.driver_number): (r.cumulative_points, r.standing)
           for r in E.championship_progression(spark, f"{data_dir}/sf0.01").collect()}
    assert got == expected


def test_teammate_head_to_head(spark, lake, results, data_dir):
    team = {(r.session_key, r.driver_number): r.team_name for r in lake.drivers.collect()}
    expected = defaultdict(lambda: [0, 0, 0])
    by_race = defaultdict(list)
    for r in results:
        t = team.get((r["session_key"], r["driver_number"]))
        if t is not None and r["driver_number"] is not None:
            by_race[(r["session_key"], t)].append(r)
    for (sk, t), rs in by_race.items():
        for a in rs:
            for b in rs:
                if a["driver_number"] < b["driver_number"]:
                    k = (a["date_start"].year, t, a["driver_number"], b["driver_number"])
                    expected[k][0] += 1
                    expected[k][1] += a["final_position"] < b["final_position"]
                    expected[k][2] += b["final_position"] < a["final_position"]
    got = {(r.year, r.team_name, r.driver_a, r.driver_b): [r.races, r.ahead_a, r.ahead_b]
           for r in E.teammate_head_to_head(spark, f"{data_dir}/sf0.01").collect()}
    assert got == dict(expected)


def test_session_completeness_and_finals(spark, lake, data_dir):
    got = {r.session_key: r for r in E.session_completeness(spark, f"{data_dir}/sf0.01").collect()}
    present = {n: {r.session_key for r in getattr(lake, n).select("session_key").collect()}
               for n in ("drivers", "laps", "pit_stops", "positions")}
    for s in lake.sessions.collect():
        g = got[s.session_key]
        flags = {n: s.session_key in present[n] for n in present}
        assert (g.has_drivers, g.has_laps, g.has_pit_stops, g.has_positions) == tuple(flags.values())
        need_pits = s.session_type != "Qualifying"
        assert g.complete == (flags["drivers"] and flags["laps"] and flags["positions"] and (flags["pit_stops"] or not need_pits))
    ordered = gold.leaderboard_order(lake.driver_performance).collect()
    assert [r.wins for r in ordered] == sorted((r.wins for r in ordered), reverse=True)
