"""Approximate, sampled and decoded jobs against exact computations over collected rows."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from racelake import entrypoints as E
from racelake.lake import Lake


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def lake(spark, root):
    return Lake(spark, root)


def test_lap_quantiles_are_within_one_percent_in_rank(spark, lake, root):
    circuit = {r.session_key: r.circuit_short_name for r in lake.sessions.collect()}
    laps = defaultdict(list)
    for r in lake.laps.collect():
        if r.session_key in circuit:
            laps[circuit[r.session_key]].append(r.lap_duration)
    got = {r.circuit_short_name: (r.p25, r.p50, r.p75) for r in E.approx_lap_quantiles(spark, root).collect()}
    assert set(got) == set(laps)
    for c, values in laps.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.25, 0.5, 0.75), got[c]):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (c, q)


def test_distinct_drivers_within_five_percent(spark, lake, root):
    sess = {r.session_key: (r.circuit_short_name, r.year) for r in lake.sessions.collect()}
    exact = defaultdict(set)
    for r in lake.positions.select("session_key", "driver_number").distinct().collect():
        if r.session_key in sess and r.driver_number is not None:
            exact[sess[r.session_key]].add(r.driver_number)
    got = {(r.circuit_short_name, r.year): r.drivers for r in E.approx_distinct_drivers(spark, root).collect()}
    assert set(got) == set(exact)
    for k, drivers in exact.items():
        assert abs(got[k] - len(drivers)) <= 0.05 * len(drivers)


def test_stratified_sample_is_a_stable_tenth_of_every_session(spark, lake, root):
    a = E.stratified_lap_sample(spark, root).collect()
    b = E.stratified_lap_sample(spark, root).collect()
    key = lambda r: (r.session_key, r.driver_number, r.lap_number)
    assert sorted(map(key, a), key=repr) == sorted(map(key, b), key=repr)
    silver = {key(r): r for r in lake.laps.collect()}
    assert all(key(r) in silver and r == silver[key(r)] for r in a)
    per, total = defaultdict(int), defaultdict(int)
    for k in silver:
        total[k[0]] += 1
    for r in a:
        per[r.session_key] += 1
    overall = len(a) / len(silver)
    assert 0.08 <= overall <= 0.12
    for s, n in total.items():
        if n >= 500:
            assert 0.05 <= per[s] / n <= 0.15, s


def test_fanout_records_are_every_element_of_every_successful_detail_body(spark, root):
    rows = E.responses(spark, root).collect()
    expected = []
    entity = {"drivers": "drivers", "laps": "laps", "pit": "pit_stops", "position": "positions"}
    for r in rows:
        if r.status == 200 and r.endpoint in entity:
            for rec in json.loads(r.body):
                expected.append((r.response_id, entity[r.endpoint], rec.get("session_key"), rec.get("driver_number"),
                                 json.dumps(rec, sort_keys=True)))
    got = [(r.response_id, r.entity, r.session_key, r.driver_number, json.dumps(json.loads(r.record), sort_keys=True))
           for r in E.api_fanout_records(spark, root).collect()]
    norm = lambda t: (t[0], t[1], None if t[2] is None else int(t[2]), None if t[3] is None else int(t[3]), t[4])
    assert sorted(map(norm, got), key=repr) == sorted(map(norm, expected), key=repr)


def test_multi_season_gold_keeps_seasons_apart(spark, root):
    combined = {(r.year, r.driver_number): (r.races_completed, r.wins, r.avg_final_position)
                for r in E.multi_season_gold(spark, root).collect()}
    years = {y for y, _ in combined}
    assert years
    for year in years:
        alone = {(year, r.driver_number): (r.races_completed, r.wins, r.avg_final_position)
                 for r in E.season_end_to_end(spark, root, year).collect()}
        assert {k: v for k, v in combined.items() if k[0] == year} == alone
