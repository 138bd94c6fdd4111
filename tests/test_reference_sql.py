"""Every job that has reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import duckdb
import pytest

from racelake import entrypoints
from racelake.oracles import ORACLE_SQL
from tests.helpers import rows

TABLES = ["raw_sessions", "raw_drivers", "raw_laps", "raw_pit_stops", "raw_positions", "feed_responses"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def folders(base: str) -> list[str]:
    out = [f"{base}/sf0.01"]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    for folder in folders(data_dir):
        expected = rows(duck(folder).execute(ORACLE_SQL[name]).fetchall())
        got = rows(getattr(entrypoints, name)(spark, folder).collect())
        assert got == expected, f"{name} differs on {folder}"
