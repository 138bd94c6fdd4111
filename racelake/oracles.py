"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file in ``racelake/plans/sql`` is named after the job it describes and
reads the landing tables as views named ``raw_sessions``, ``raw_drivers``,
``raw_laps``, ``raw_pit_stops``, ``raw_positions`` and ``feed_responses``.
The tests run each one on DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
