"""Entity specs: what each feed entity looks like and what makes a row valid.

One spec per entity drives the whole silver layer: the declared raw schema (for
JSON landings), the silver columns and their types, the typed dedup key and the
validity rule applied after deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINEAGE = ["ingested_at", "source_file"]


@dataclass(frozen=True)
class Entity:
    name: str
    endpoint: str
    # Silver columns in output order with their Spark types.
    columns: list[tuple[str, T.DataType]]
    # Dedup key, in silver column names (instants are parsed before keying).
    key: list[str]
    # Columns that arrive as ISO 8601 text and become timestamps.
    instants: list[str] = field(default_factory=list)
    # Row rule applied after dedup; None keeps every row.
    rule: Callable[[], Column] | None = None
    # Extra landed fields that silver drops.
    raw_extra: list[tuple[str, T.DataType]] = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def raw_schema(self) -> T.StructType:
        """The columnar landing schema: typed fields, instants as text, plus ignored extras."""
        fields = []
        for name, dtype in self.columns + self.raw_extra:
            if name in self.instants:
                dtype = T.StringType()
            fields.append(T.StructField(name, dtype, True))
        return T.StructType(fields)

    @property
    def landing_schema(self) -> T.StructType:
        """Schema for reading landed JSON text: every scalar as text, typed later.

        Reading scalars as text lets ``3.0`` become the integer 3 and keeps a
        malformed value from turning its whole record into a corrupt row.
        """
        fields = []
        for name, dtype in self.columns + self.raw_extra:
            keep = isinstance(dtype, T.ArrayType)
            fields.append(T.StructField(name, dtype if keep else T.StringType(), True))
        return T.StructType(fields)

    @property
    def silver_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    def valid(self) -> Column:
        return self.rule() if self.rule is not None else F.lit(True)


L, I, D, S, B, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.TimestampType()

SESSIONS = Entity(
    name="sessions",
    endpoint="sessions",
    columns=[
        ("session_key", L), ("meeting_key", L), ("session_name", S), ("session_type", S),
        ("circuit_key", L), ("circuit_short_name", S), ("country_name", S), ("location", S),
        ("year", I), ("date_start", TS), ("date_end", TS),
    ],
    key=["session_key"],
    instants=["date_start", "date_end"],
    rule=lambda: F.col("session_key").isNotNull(),
    raw_extra=[("extra", S)],
)

DRIVERS = Entity(
    name="drivers",
    endpoint="drivers",
    columns=[
        ("session_key", L), ("meeting_key", L), ("driver_number", L), ("name_acronym", S),
        ("full_name", S), ("team_name", S), ("team_colour", S), ("country_code", S),
        ("headshot_url", S),
    ],
    key=["session_key", "driver_number"],
    rule=lambda: F.col("driver_number").isNotNull(),
    raw_extra=[("broadcast_name", S), ("first_name", S), ("last_name", S)],
)

LAPS = Entity(
    name="laps",
    endpoint="laps",
    columns=[
        ("session_key", L), ("meeting_key", L), ("driver_number", L), ("lap_number", I),
        ("lap_duration", D), ("duration_sector_1", D), ("duration_sector_2", D),
        ("duration_sector_3", D), ("i1_speed", D), ("i2_speed", D), ("st_speed", D),
        ("is_pit_out_lap", B), ("date_start", TS),
    ],
    key=["session_key", "driver_number", "lap_number"],
    instants=["date_start"],
    rule=lambda: F.col("lap_duration").isNotNull() & (F.col("lap_duration") > 0),
    raw_extra=[
        ("segments_sector_1", T.ArrayType(I)),
        ("segments_sector_2", T.ArrayType(I)),
        ("segments_sector_3", T.ArrayType(I)),
    ],
)

PIT_STOPS = Entity(
    name="pit_stops",
    endpoint="pit",
    columns=[
        ("session_key", L), ("meeting_key", L), ("driver_number", L), ("lap_number", I),
        ("pit_duration", D), ("date", TS),
    ],
    key=["session_key", "driver_number", "lap_number"],
    instants=["date"],
    rule=lambda: F.col("pit_duration").isNotNull()
    & (F.col("pit_duration") > 0)
    & (F.col("pit_duration") < 120),
)

POSITIONS = Entity(
    name="positions",
    endpoint="position",
    columns=[
        ("session_key", L), ("meeting_key", L), ("driver_number", L), ("position", I),
        ("date", TS),
    ],
    key=["session_key", "driver_number", "date"],
    instants=["date"],
    rule=lambda: F.col("position").isNotNull(),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (SESSIONS, DRIVERS, LAPS, PIT_STOPS, POSITIONS)}
BY_ENDPOINT: dict[str, Entity] = {e.endpoint: e for e in ENTITIES.values()}
# Request order of a race's detail feeds during ingest.
DETAIL_ENDPOINTS = ["drivers", "laps", "pit", "position"]
