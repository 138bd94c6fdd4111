"""Ingest into JSON landings and read them back: layout, text fidelity, failure isolation."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from racelake.jobs.ingest import ingest_season
from racelake.plans import silver
from racelake.sources.feed import RESPONSE_SCHEMA
from racelake.sources.landing import read_json_landing
from racelake.sources.transport import RecordedTransport

AS_OF = "2025-06-01T00:00:00Z"


def recorded(spark):
    """An invented recording of one ingest run: two finished races, the second fails on laps."""
    sessions = [
        {"session_key": 11, "meeting_key": 3, "session_name": "Race", "session_type": "Race", "year": 2025,
         "location": "São Paulo", "date_end": "2025-03-01T15:00:00+00:00", "weather": {"rain": False}},
        {"session_key": 12, "meeting_key": 1254, "session_name": "Race", "session_type": "Race", "year": 2025,
         "date_end": "2025-03-08T15:00:00Z"},
        {"session_key": 13, "session_name": "Race", "session_type": "Race", "year": 2025,
         "date_end": "2099-01-01T00:00:00Z"},
        {"session_key": 14, "session_name": "Qualifying", "session_type": "Qualifying", "year": 2025,
         "date_end": "2025-02-01T00:00:00Z"},
    ]
    lap = {"session_key": 11, "driver_number": 4, "lap_number": 1.0, "lap_duration": 80.5, "segments_sector_1": [2048]}
    rows = [
        (1, "sessions", "year=2025", None, 200, None, json.dumps(sessions, ensure_ascii=False)),
        (2, "drivers", "session_key=11", 11, 200, None, json.dumps([{"driver_number": 4, "full_name": "Ünal Öz"}])),
        (3, "laps", "session_key=11", 11, 200, None, json.dumps([lap])),
        (4, "pit", "session_key=11", 11, 200, None, "[]"),
        (5, "position", "session_key=11", 11, 200, None, json.dumps([{"driver_number": 4, "position": 1}])),
        (6, "drivers", "session_key=12", 12, 200, None, json.dumps([{"driver_number": 5}])),
        (7, "laps", "session_key=12", 12, 500, None, '{"detail":"Internal Server Error"}'),
    ]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_ingest_lands_records_and_reports_failures(spark, scratch):
    root = f"{scratch}/landing"
    report = ingest_season(spark, RecordedTransport(recorded(spark)), [2025], root, AS_OF, batch="20250310T000000")
    got = {r.response_id: (r.entity, r.status, r.records, r.landed) for r in report.collect()}
    assert got == {
        1: ("sessions", 200, 4, True),
        2: ("drivers", 200, 1, True),
        3: ("laps", 200, 1, True),
        4: ("pit_stops", 200, 0, False),
        5: ("positions", 200, 1, True),
        6: ("drivers", 200, 1, True),
        7: ("laps", 500, 0, False),
    }
    # Layout: year and zero-padded round directories, sessions without round.
    assert os.path.isdir(f"{root}/sessions/year=2025/batch=20250310T000000")
    assert os.path.isdir(f"{root}/laps/year=2025/round=03/batch=20250310T000000")
    assert os.path.isdir(f"{root}/drivers/year=2025/round=1254")
    assert not os.path.exists(f"{root}/pit_stops/year=2025")  # an empty body writes nothing
    # Race 12's drivers landed although its laps failed.
    drivers = read_json_landing(spark, root, "drivers", 2025)
    assert sorted(r.driver_number for r in drivers.collect()) == [4, 5]
    assert drivers.filter(F.col("driver_number") == 4).first().full_name == "Ünal Öz"


def test_landed_text_keeps_unknown_fields_and_non_ascii(spark, scratch):
    root = f"{scratch}/landing"
    ingest_season(spark, RecordedTransport(recorded(spark)), [2025], root, AS_OF, batch="20250310T000000")
    texts = spark.read.text(f"{root}/sessions").collect()
    recs = [json.loads(t.value) for t in texts]
    first = [r for r in recs if r["session_key"] == 11][0]
    assert first["location"] == "São Paulo" and first["weather"] == {"rain": False}
    sessions = read_json_landing(spark, root, "sessions", 2025)
    assert sessions.count() == 4
    lineage = sessions.select("ingested_at", "source_file").distinct().collect()
    assert len(lineage) == 1 and lineage[0].source_file.startswith("sessions/year=2025/batch=20250310T000000/")
    laps = silver.silver_table(read_json_landing(spark, root, "laps", 2025), "laps").collect()
    assert [(r.lap_number, r.lap_duration) for r in laps] == [(1, 80.5)]  # 1.0 reads as 1


def test_missing_season_is_an_empty_typed_table(spark, scratch):
    df = read_json_landing(spark, f"{scratch}/nowhere", "laps", 2031)
    assert df.count() == 0
    assert "lap_duration" in df.columns and "ingested_at" in df.columns


def test_indented_array_layout(spark, scratch):
    folder = f"{scratch}/arrays/laps/year=2024/round=07"
    os.makedirs(folder)
    with open(f"{folder}/20240401T101010.json", "w") as fh:
        json.dump([{"session_key": 1, "driver_number": 2, "lap_number": 3, "lap_duration": 90.0},
                   {"session_key": 1, "driver_number": 2, "lap_number": 4}], fh, indent=2)
    with open(f"{folder}/notes.txt", "w") as fh:
        fh.write("not json")
    df = read_json_landing(spark, f"{scratch}/arrays", "laps", 2024, layout="array")
    got = df.collect()
    assert len(got) == 2 and {r.source_file for r in got} == {"laps/year=2024/round=07/20240401T101010.json"}
    assert str(got[0].ingested_at) == "2024-04-01 10:10:10"


def test_retry_fetches_only_pending_feeds(spark, scratch):
    from racelake.jobs.ingest import retry_failed
    from racelake.sources.transport import HttpTransport

    def api(url):
        """An invented API that now answers every call, echoing the call in the record."""
        return 200, json.dumps([{"driver_number": 5, "lap_number": 1, "call": url.split("/")[-1]}])

    root = f"{scratch}/landing"
    out = retry_failed(spark, HttpTransport("http://api.invalid", get=api), recorded(spark), root, batch="20250311T000000")
    got = sorted((r.entity, r.session_key, r.status) for r in out.collect())
    assert got == [("laps", 12, 200), ("pit_stops", 12, 200), ("positions", 12, 200)]
    landed = [json.loads(r.value)["call"] for r in spark.read.text(f"{root}/laps").collect()]
    assert landed == ["laps?session_key=12"]  # race 11 had nothing pending and was not called
    assert os.path.isdir(f"{root}/laps/year=2025/round=1254/batch=20250311T000000")


def test_both_layouts_and_inferred_fields_align_by_name(spark, scratch):
    root = f"{scratch}/mixed"
    lines = f"{root}/laps/year=2024/round=07/batch=20240402T000000"
    arrays = f"{root}/laps/year=2024/round=07"
    os.makedirs(lines)
    with open(f"{lines}/part-00000.txt", "w") as fh:
        fh.write(json.dumps({"session_key": 1, "driver_number": 2, "lap_number": 5, "lap_duration": 70.5}) + "\n")
    with open(f"{arrays}/20240401T101010.json", "w") as fh:
        json.dump([{"session_key": 1, "driver_number": 2, "lap_number": 4.0, "st_speed": 301.5}], fh, indent=2)
    for infer in (False, True):
        df = read_json_landing(spark, root, "laps", 2024, layout="both", infer=infer)
        got = sorted((r.lap_number, r.lap_duration, r.st_speed) for r in df.collect())
        assert got == [(4, None, 301.5), (5, 70.5, None)], infer


def test_failed_calendar_call_aborts_the_run(spark, scratch):
    rows = [
        (1, "sessions", "year=2025", None, 500, None, '{"detail":"Internal Server Error"}'),
        (2, "sessions", "year=2024", None, 200, None, json.dumps([{"session_key": 21, "session_type": "Race",
                                                                   "year": 2024, "date_end": "2024-03-01T00:00:00Z"}])),
        (3, "drivers", "session_key=21", 21, 200, None, json.dumps([{"driver_number": 1}])),
    ]
    rec = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    root = f"{scratch}/landing"
    report = ingest_season(spark, RecordedTransport(rec), [2024, 2025], root, AS_OF, batch="20250312T000000")
    got = sorted((r.response_id, r.status, r.landed) for r in report.collect())
    assert got == [(1, 500, False), (2, 200, True)]
    assert not os.path.exists(f"{root}/drivers")
