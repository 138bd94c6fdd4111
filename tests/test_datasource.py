"""The feed as a data source, over a made-up API that notes its calls."""

from __future__ import annotations

import json
import os

import pytest

from racelake.sources.datasource import FeedSource, read_feed


@pytest.fixture()
def api(tmp_path):
    calls = str(tmp_path)

    class MadeUpFeed(FeedSource):
        @staticmethod
        def get(url):
            with open(f"{calls}/{os.urandom(6).hex()}", "w") as file:
                file.write(url)
            where = url.partition("?")[2].partition("=")[2]
            if "sessions" in url:
                years = [int(where)] if where else [2023, 2024]
                return 200, json.dumps([{"session_key": y * 10 + i, "year": y, "location": "Århus", "date_end": f"{y}-05-01T10:00:00+02:00"}
                                        for y in years for i in range(3)])
            if where == "13":
                return 500, None
            return 200, json.dumps([{"session_key": int(where), "driver_number": 4.0, "lap_number": n, "lap_duration": 90.5} for n in (1, 2)])

    seen = lambda: sorted(open(f"{calls}/{f}").read().removeprefix("http://feed/") for f in os.listdir(calls))
    return MadeUpFeed, seen


def test_a_year_is_one_call(spark, api):
    source, seen = api
    rows = read_feed(spark, "http://feed", "sessions", source).where("year = 2024 and session_key > 20240").collect()
    assert seen() == ["sessions?year=2024"]
    assert [(r.session_key, r.year, r.location, r.date_end.hour) for r in rows] == [(k, 2024, "Århus", 8) for k in (20241, 20242)]


def test_sessions_select_the_calls_of_a_detail_feed(spark, api):
    source, seen = api
    laps = read_feed(spark, "http://feed", "laps", source)
    assert laps.where("session_key in (7, 9)").groupBy("driver_number").count().collect() == [(4, 4)]
    assert seen() == ["laps?session_key=7", "laps?session_key=9"]


def test_without_a_filter_the_whole_feed_is_asked_for(spark, api):
    source, seen = api
    assert read_feed(spark, "http://feed", "sessions", source).count() == 6 and seen() == ["sessions"]


def test_a_failed_call_fails_the_query(spark, api):
    with pytest.raises(Exception, match="answered 500"):
        read_feed(spark, "http://feed", "laps", api[0]).where("session_key = 13").collect()
