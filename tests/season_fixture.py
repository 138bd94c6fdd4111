"""A small invented season with one edge case per row (data made up for the tests).

Raw landings are built with the landing tables' schema; a higher batch is a
newer landing run.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

BASE = datetime(2025, 3, 20, 0, 0, 0)

RAW_SCHEMAS = {
    "sessions": "session_key bigint, meeting_key bigint, session_name string, session_type string, circuit_key bigint, "
                "circuit_short_name string, country_name string, location string, year int, date_start string, "
                "date_end string, extra string, ingested_at timestamp, source_file string",
    "drivers": "session_key bigint, meeting_key bigint, driver_number bigint, broadcast_name string, full_name string, "
               "name_acronym string, first_name string, last_name string, team_name string, team_colour string, "
               "country_code string, headshot_url string, ingested_at timestamp, source_file string",
    "laps": "session_key bigint, meeting_key bigint, driver_number bigint, lap_number int, lap_duration double, "
            "duration_sector_1 double, duration_sector_2 double, duration_sector_3 double, i1_speed double, "
            "i2_speed double, st_speed double, is_pit_out_lap boolean, date_start string, "
            "segments_sector_1 array<int>, segments_sector_2 array<int>, segments_sector_3 array<int>, "
            "ingested_at timestamp, source_file string",
    "pit_stops": "session_key bigint, meeting_key bigint, driver_number bigint, lap_number int, pit_duration double, "
                 "date string, ingested_at timestamp, source_file string",
    "positions": "session_key bigint, meeting_key bigint, driver_number bigint, position int, date string, "
                 "ingested_at timestamp, source_file string",
}


def lineage(entity: str, batch: int, year: int = 2025, meeting: int | None = 7) -> tuple:
    at = BASE + timedelta(hours=batch)
    stamp = at.strftime("%Y%m%dT%H%M%S")
    if entity == "sessions":
        return at, f"sessions/year={year}/{stamp}.json"
    return at, f"{entity}/year={year}/round={meeting:02d}/{stamp}.json"


def frame(spark: SparkSession, entity: str, records: list[dict]) -> DataFrame:
    names = [c.strip().split(" ")[0] for c in RAW_SCHEMAS[entity].split(", ")]
    rows = []
    for rec in records:
        rec = dict(rec)
        batch = rec.pop("batch", 1)
        at, path = lineage(entity, batch)
        rec.setdefault("ingested_at", at)
        rec.setdefault("source_file", path)
        rows.append(tuple(rec.get(n) for n in names))
    return spark.createDataFrame(rows, RAW_SCHEMAS[entity])


def edge_season(spark: SparkSession) -> dict[str, DataFrame]:
    sessions = [
        dict(session_key=101, session_name="Race", session_type="Race", circuit_short_name="Alpha",
             date_start="2025-03-01T12:00:00Z", meeting_key=7),
        dict(session_key=102, session_name="Qualifying", session_type="Qualifying", circuit_short_name="Beta",
             date_start="2025-03-07T12:00:00Z", meeting_key=8),
        dict(session_key=103, session_name="Sprint", session_type="Race", circuit_short_name="Beta",
             date_start="2025-03-08T12:00:00Z", meeting_key=8),
        dict(session_key=104, session_name="Race", session_type="Race", circuit_short_name="Beta",
             date_start="2025-03-09T12:00:00Z", meeting_key=8),
        dict(session_key=None, session_name="Race", session_type="Race", circuit_short_name="Gamma",
             date_start="2025-03-16T12:00:00Z", meeting_key=9),
    ]
    drivers = [
        dict(session_key=101, driver_number=1, team_name="Red"),
        dict(session_key=101, driver_number=2, team_name="Red"),
        dict(session_key=104, driver_number=2, team_name="Blue"),
        dict(session_key=104, driver_number=None, team_name="Blue"),
    ]
    laps = [
        dict(batch=1, session_key=101, driver_number=1, lap_number=1, lap_duration=91.0),
        dict(batch=2, session_key=101, driver_number=1, lap_number=1, lap_duration=90.001),
        dict(batch=1, session_key=101, driver_number=1, lap_number=2, lap_duration=90.002),
        dict(batch=1, session_key=101, driver_number=2, lap_number=1, lap_duration=92.5),
        dict(batch=1, session_key=101, driver_number=2, lap_number=2, lap_duration=0.0),
        dict(batch=1, session_key=102, driver_number=1, lap_number=1, lap_duration=80.0),
        dict(batch=1, session_key=104, driver_number=1, lap_number=1, lap_duration=70.0),
        dict(batch=2, session_key=104, driver_number=1, lap_number=1, lap_duration=None),
        dict(batch=1, session_key=104, driver_number=1, lap_number=2, lap_duration=71.25),
        dict(batch=1, session_key=104, driver_number=2, lap_number=1, lap_duration=69.5),
    ]
    pits = [
        dict(session_key=101, driver_number=1, lap_number=10, pit_duration=22.5),
        dict(session_key=101, driver_number=1, lap_number=30, pit_duration=23.5),
        dict(session_key=101, driver_number=2, lap_number=12, pit_duration=120.0),
        dict(session_key=103, driver_number=2, lap_number=None, pit_duration=20.0),
        dict(session_key=104, driver_number=1, lap_number=17, pit_duration=0.0),
        dict(session_key=104, driver_number=2, lap_number=15, pit_duration=119.999),
        dict(session_key=104, driver_number=3, lap_number=16, pit_duration=25.0),
    ]
    positions = [
        dict(session_key=101, driver_number=1, date="2025-03-01T14:00:00+02:00", position=2),
        dict(session_key=101, driver_number=1, date="2025-03-01T13:30:00Z", position=1),
        dict(session_key=101, driver_number=2, date="2025-03-01T13:30:00Z", position=2),
        dict(session_key=101, driver_number=2, date="2025-03-01T13:40:00Z", position=None),
        dict(session_key=102, driver_number=1, date="2025-03-07T13:00:00Z", position=1),
        dict(session_key=103, driver_number=2, date="2025-03-08T13:00:00Z", position=3),
        dict(session_key=104, driver_number=1, date="2025-03-09T13:30:00Z", position=10),
        dict(session_key=104, driver_number=2, date="2025-03-09T13:30:00Z", position=1),
        dict(session_key=104, driver_number=3, date="2025-03-09T13:30:00Z", position=11),
    ]
    return {
        "sessions": frame(spark, "sessions", sessions),
        "drivers": frame(spark, "drivers", drivers),
        "laps": frame(spark, "laps", laps),
        "pit_stops": frame(spark, "pit_stops", pits),
        "positions": frame(spark, "positions", positions),
    }
