"""Feed decoding, failure rows, pending fetches and the executor-side HTTP transport."""

from __future__ import annotations

import json

from racelake.sources import feed
from racelake.sources.feed import RESPONSE_SCHEMA, field_types
from racelake.sources.transport import HttpTransport


def responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_sessions_feed_two_records(spark):
    body = json.dumps([
        {"session_key": 1, "session_type": "Race", "year": 2025, "date_end": "2025-03-01T15:00:00+00:00"},
        {"session_key": 2.0, "session_type": "Qualifying", "year": "2025", "extra": {"nested": [1, 2]}},
    ])
    df = responses(spark, [(1, "sessions", "year=2025", None, 200, None, body)])
    got = feed.scan_sessions(df).orderBy("element_index").collect()
    assert [r.session_key for r in got] == [1, 2]
    assert got[0].session_type == "Race" and got[1].date_end is None and got[1].year == 2025


def test_failures_become_rows(spark):
    df = responses(spark, [
        (1, "sessions", "year=2025", None, 200, None, "[]"),
        (2, "laps", "session_key=9", 9, 500, None, '{"detail":"Internal Server Error"}'),
        (3, "drivers", "session_key=8", 8, 429, None, None),
    ])
    got = sorted((r.response_id, r.status, r.error) for r in feed.failures(df).collect())
    assert got == [(2, 500, '{"detail":"Internal Server Error"}'), (3, 429, None)]


def test_fanout_keeps_every_field_and_tags_entities(spark):
    rec = {"session_key": 9, "driver_number": 4.0, "name": "São Paulo", "deep": {"a": [1, {"b": None}]}}
    df = responses(spark, [
        (1, "position", "session_key=9", 9, 200, None, json.dumps([rec, {"position": 3}])),
        (2, "pit", "session_key=9", 9, 200, None, "[]"),
    ])
    got = feed.fanout_records(df).orderBy("record").collect()
    assert len(got) == 2 and {r.entity for r in got} == {"positions"}
    full = [r for r in got if r.session_key == 9][0]
    assert full.driver_number == 4
    assert json.loads(full.record) == rec
    other = [r for r in got if r.session_key is None][0]
    assert other.driver_number is None


def test_lap_records_align_by_name(spark):
    a = json.dumps([{"session_key": 1, "driver_number": 2, "lap_number": 3.0, "lap_duration": 80.5}])
    b = json.dumps([{"session_key": 1, "lap_number": 4.5, "is_pit_out_lap": True, "date_start": "2025-01-01T00:00:00",
                     "unknown": {"x": 1}}])
    df = responses(spark, [(1, "laps", "q", 1, 200, None, a), (2, "laps", "q", 1, 200, None, b)])
    got = sorted(feed.lap_records(df).collect(), key=lambda r: r.lap_duration or 0)
    assert len(got) == 2
    assert got[0].lap_number is None and got[0].is_pit_out_lap is True and got[0].driver_number is None
    assert got[1].lap_number == 3 and got[1].lap_duration == 80.5


def test_pending_after_failure(spark):
    df = responses(spark, [
        (1, "drivers", "session_key=5", 5, 200, None, "[]"),
        (2, "laps", "session_key=5", 5, 500, None, "{}"),
        (3, "drivers", "session_key=6", 6, 429, None, None),
        (4, "sessions", "year=2025", None, 500, None, "{}"),
    ])
    got = {r.session_key: (r.failed_endpoint, r.status, r.pending) for r in feed.pending_after_failure(df).collect()}
    assert got[5] == ("laps", 500, ["laps", "pit", "position"])
    assert got[6] == ("drivers", 429, ["drivers", "laps", "pit", "position"])
    assert got[None][0] == "sessions"


def fake_api(url: str):
    """An invented API: race 2's laps fail with HTTP 500."""
    if "laps" in url and "session_key=2" in url:
        return 500, '{"detail":"boom"}'
    return 200, json.dumps([{"url": url}])


def test_http_transport_stops_a_race_after_failure(spark):
    reqs = spark.createDataFrame(
        [(ep, f"session_key={k}", k, i) for k in (1, 2) for i, ep in enumerate(["drivers", "laps", "pit", "position"])],
        "endpoint string, query string, session_key bigint, feed_order int",
    ).orderBy("session_key", "feed_order")
    out = HttpTransport("http://api.invalid", concurrency=2, get=fake_api).fetch_in_order(reqs).collect()
    by_race = {}
    for r in out:
        by_race.setdefault(r.session_key, []).append((r.feed_order, r.endpoint, r.status))
    assert sorted(by_race[1]) == [(0, "drivers", 200), (1, "laps", 200), (2, "pit", 200), (3, "position", 200)]
    assert sorted(by_race[2]) == [(0, "drivers", 200), (1, "laps", 500)]


def test_field_types_count_every_record(spark):
    bodies = [  # made-up records of a feed whose fields change
        (1, "laps", 200, '[{"a": 1, "b": "2", "A": null}, {"a": 1.0, "b": [1], "c": {"d": 1}}]'),
        (2, "laps", 200, '[{"a": 1e3, "b": true}, {"a": 123456789012345678901234567890}]'),
        (3, "laps", 200, "[]"), (4, "laps", 500, '{"a": 1}'), (5, "pit", 200, '[{"a": -3}]'), (6, "pit", 200, None)]
    responses = spark.createDataFrame(bodies, "response_id long, endpoint string, status int, body string")
    got = {(r.entity, r.field, r.type): (r.records, r.first_response_id, r.last_response_id) for r in field_types(responses).collect()}
    assert got == {
        ("laps", "a", "integer"): (2, 1, 2), ("laps", "a", "decimal"): (2, 1, 2),
        ("laps", "b", "string"): (1, 1, 1), ("laps", "b", "array"): (1, 1, 1), ("laps", "b", "boolean"): (1, 2, 2), ("laps", "b", "absent"): (1, 2, 2),
        ("laps", "A", "null"): (1, 1, 1), ("laps", "A", "absent"): (3, 1, 2),
        ("laps", "c", "object"): (1, 1, 1), ("laps", "c", "absent"): (3, 1, 2), ("pit_stops", "a", "integer"): (1, 5, 5)}
