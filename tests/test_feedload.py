"""From API responses to results. All responses and landings here are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from racelake.jobs import feedload, pipeline
from racelake.jobs.ingest import landed_responses
from racelake.jobs.tables import TableStore
from racelake.sources.feed import RESPONSE_SCHEMA
from tests.helpers import rows
from tests.season_fixture import edge_season

AT = datetime(2025, 12, 1, 8)
RACE = {"session_key": 500, "meeting_key": 9, "session_name": "Race", "session_type": "Race", "circuit_short_name": "Ñandú",
        "year": 2025, "date_start": "2025-11-02T12:00:00Z", "date_end": "2025-11-02T14:00:00Z"}


def feed(spark, calls):
    """Responses of (endpoint, session, records or a failed status, minutes after the first one)."""
    out = []
    for i, (endpoint, key, body, minutes) in enumerate(calls):
        failed = isinstance(body, int)
        out.append((i, endpoint, "year=2025" if key is None else f"session_key={key}", key, body if failed else 200,
                    AT + timedelta(minutes=minutes), None if failed else json.dumps(body, ensure_ascii=False)))
    return spark.createDataFrame(out, RESPONSE_SCHEMA)


def place(driver, position, date="2025-11-02T13:00:00Z", key=500):
    return {"session_key": key, "driver_number": driver, "position": position, "date": date}


def lap(driver, number, duration, key=500, **more):
    return {"session_key": key, "driver_number": driver, "lap_number": number, "lap_duration": duration, **more}


@pytest.fixture(scope="module")
def responses(spark):
    return feed(spark, [
        ("sessions", None, [RACE, {**RACE, "session_key": 501, "circuit_short_name": "Empty"}], 0),
        ("drivers", 500, [{"session_key": 500, "driver_number": 7.0, "full_name": "Zoë Ångström", "team_name": "Team", "unknown": {"a": 1}}], 1),
        ("laps", 500, [lap(7, 1, 90.5), lap(7, 2, 91.25), {"driver_number": 8, "session_key": 500, "lap_number": 1}], 1),
        ("pit", 500, [], 1),
        ("position", 500, [place(7, 1), place(8, 2), place(8, 3, "2025-11-02T13:10:00Z")], 1),
        ("laps", 500, [lap(7, 2, 89.0)], 1),  # the same instant, a higher response
        ("laps", 500, [lap(7, 1, 95.0)], 0.5),  # a higher response, but fetched earlier
        ("drivers", 501, 500, 2),
    ])


def test_first_load(spark, scratch, responses):
    store = TableStore(spark, f"{scratch}/lake")
    load = lambda: feedload.first_load(spark, responses, store, f"{scratch}/landing", "first_silver", "first_gold").select(
        "session_key", "circuit_short_name", "driver_number", "full_name", "final_position", "total_laps", "fastest_lap_seconds",
        "total_race_time_seconds", "total_pit_stops", "avg_pit_seconds")
    want = rows([(500, "Ñandú", 7, "Zoë Ångström", 1, 2, 89.0, 179.5, 0, None), (500, "Ñandú", 8, None, 3, None, None, None, 0, None)])
    assert rows(load().collect()) == want
    files = {n: df.count() for n, df in landed_responses(spark, f"{scratch}/landing").items()}
    assert rows(load().collect()) == want  # landing the same responses again
    assert {n: df.count() for n, df in landed_responses(spark, f"{scratch}/landing").items()} == files
    assert [r.response_id for r in store.table("first_gold", "failed_responses").collect()] == [7]


def test_daily_run_equals_a_full_rebuild(spark, scratch):
    raw = edge_season(spark)
    store = TableStore(spark, f"{scratch}/lake")
    for name, df in raw.items():
        pipeline.publish_silver(store, df, "day_silver", name)
    pipeline.silver_to_gold(spark, store, "day_silver", "day_gold")
    feedload.publish_standings(store, "day_silver", "day_gold")
    first = {r.driver_number: r.points for r in store.table("day_gold", "championship_standings").collect()}
    calls = feed(spark, [
        ("sessions", None, [RACE, {"session_key": 104, "session_name": "Race", "session_type": "Race", "circuit_short_name": "Moved",
                                   "date_start": "2025-03-09T12:00:00Z", "meeting_key": 8}], 0),
        ("drivers", 500, [{"session_key": 500, "driver_number": 1, "team_name": "New team"}], 1),
        ("laps", 101, [lap(1, 1, 80.0, 101)], 1),
        ("position", 500, [place(1, 1), place(2, 2)], 1),
        ("pit", 101, 429, 2),
    ])
    run = lambda: feedload.daily_run(spark, raw, calls, store, f"{scratch}/landing", "day_silver", "day_gold")
    moved = {r.driver_number: r for r in run().collect()}
    assert moved[1].points == first[1] + 25 and moved[1].points_before == first[1]
    tables = [("day_silver", n) for n in raw] + [("day_gold", n) for n in [*pipeline.GOLD_TABLES, "championship_standings"]]
    after = {t: rows(store.table(*t).collect()) for t in tables}

    new = landed_responses(spark, f"{scratch}/landing")
    for name, df in raw.items():
        pipeline.publish_silver(store, df.unionByName(new[name], allowMissingColumns=True), "full_silver", name)
    pipeline.silver_to_gold(spark, store, "full_silver", "full_gold")
    feedload.publish_standings(store, "full_silver", "full_gold")
    for (space, name), found in after.items():
        assert found == rows(store.table(space.replace("day", "full"), name).collect()), name
    again = run().collect()
    assert all((r.points, r.rank) == (r.points_before, r.rank_before) for r in again)
    assert after == {t: rows(store.table(*t).collect()) for t in tables}
