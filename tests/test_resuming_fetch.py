"""A made-up API that goes down midway: every request is answered once, whatever restarts it takes."""

from __future__ import annotations

import json
import os
from collections import Counter

from racelake.sources.transport import HttpTransport, fetch_resuming

FEEDS = ["drivers", "laps", "pit", "position"]


def api(folder, up_for):
    """Notes every call in a file of its own; after ``up_for`` of them, it raises or fails."""
    def get(url):
        calls = len(os.listdir(folder))
        ok = calls < up_for
        with open(f"{folder}/{calls:05d}-{os.getpid()}-{os.urandom(4).hex()}", "w") as file:
            file.write(f"{int(ok)} {url}")
        if not ok and calls % 2:
            raise ConnectionError("gone")
        return (200, json.dumps([{"url": url}])) if ok else (503, None)
    return get


def answered(folder):
    lines = [open(f"{folder}/{name}").read().split(" ") for name in os.listdir(folder)]
    return Counter(url for ok, url in lines if ok == "1")


def test_requests_are_answered_once_over_restarts(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    requests = spark.createDataFrame([(f, f"session_key={k}", k, k % 3, i) for k in range(8) for i, f in enumerate(FEEDS)],
                                     "endpoint string, query string, session_key long, meeting_key int, feed_order int")
    run = lambda up, attempts: fetch_resuming(HttpTransport("http://feed", 3, get=api(str(calls), up)), requests, f"{tmp_path}/journal", attempts, 0.01)
    part = run(10, 1).collect()
    assert 0 < sum(r.status == 200 for r in part) < 32
    assert run(10_000, 3).where("status = 200").count() == 32
    once = answered(str(calls))
    assert len(once) == 32 and set(once.values()) == {1}
    before = len(os.listdir(calls))
    rows = run(10_000, 3).collect()
    assert len(os.listdir(calls)) == before  # nothing is left to ask
    assert len({r.response_id for r in rows}) == 32 and all(r.meeting_key == r.session_key % 3 for r in rows)


def test_failures_are_asked_again_with_growing_waits(spark, tmp_path, monkeypatch):
    waits = []
    monkeypatch.setattr("racelake.sources.transport.sleep", waits.append)
    calls = tmp_path / "calls"
    calls.mkdir()
    requests = spark.createDataFrame([("laps", "session_key=1", 1)], "endpoint string, query string, session_key long")
    rows = fetch_resuming(HttpTransport("http://feed", 1, get=api(str(calls), 0)), requests, f"{tmp_path}/journal", 4, 1.0).collect()
    assert waits == [1.0, 2.0, 4.0] and len(rows) == 1 and rows[0].status != 200
