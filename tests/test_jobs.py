"""Publishing jobs: idempotent reruns, season isolation, incremental merge, compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from racelake.jobs import pipeline
from racelake.jobs.compaction import bronze_compaction, read_compacted
from racelake.jobs.tables import TableStore
from racelake.plans import silver
from racelake.sources.landing import read_raw, read_raw_tables
from tests.helpers import rows


def test_bronze_to_silver_and_gold_rerun_is_unchanged(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    store = TableStore(spark, f"{scratch}/lake")
    counts = {r.entity: (r.raw_rows, r.silver_rows) for r in pipeline.bronze_to_silver(spark, root, store, "t_silver").collect()}
    raw = read_raw_tables(spark, root)
    for name, df in raw.items():
        assert counts[name] == (df.count(), silver.silver_table(df, name).count())
    first = {r.table_name: r.rows for r in pipeline.silver_to_gold(spark, store, "t_silver", "t_gold").collect()}
    snapshot = {t: rows(store.table("t_gold", t).collect()) for t in pipeline.GOLD_TABLES}
    again = {r.table_name: r.rows for r in pipeline.silver_to_gold(spark, store, "t_silver", "t_gold").collect()}
    assert first == again
    for t in pipeline.GOLD_TABLES:
        assert rows(store.table("t_gold", t).collect()) == snapshot[t]


def test_season_read_keeps_only_that_season(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    store = TableStore(spark, f"{scratch}/lake")
    counts = {r.entity: r.raw_rows for r in pipeline.bronze_to_silver(spark, root, store, "s2024", 2024).collect()}
    for name, n in counts.items():
        expected = read_raw(spark, root, name).filter(F.col("source_file").contains("/year=2024/")).count()
        assert n == expected
    empty = {r.entity: (r.raw_rows, r.silver_rows) for r in pipeline.bronze_to_silver(spark, root, store, "s1990", 1990).collect()}
    assert set(empty.values()) == {(0, 0)}
    assert store.table("s1990", "laps").schema["lap_duration"].dataType.simpleString() == "double"


def test_compaction_keeps_every_row(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    out = f"{scratch}/compacted"
    inv = {(r.entity, r.year, r.round): (r.files, r.rows) for r in bronze_compaction(spark, raw, out).collect()}
    for name, df in raw.items():
        back = read_compacted(spark, out, name, df.schema).select(*df.columns)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
        assert sum(v[1] for k, v in inv.items() if k[0] == name) == df.count()
    assert all(k[2] is None for k in inv if k[0] == "sessions")


def test_season_read_from_compacted_landings_prunes_partitions(spark, data_dir, scratch):
    import contextlib
    import io

    from racelake.sources.landing import read_compacted_landing

    root = f"{data_dir}/sf0.01"
    out = f"{scratch}/compacted"
    bronze_compaction(spark, read_raw_tables(spark, root), out)
    store = TableStore(spark, f"{scratch}/lake")
    a = {r.entity: (r.raw_rows, r.silver_rows) for r in pipeline.bronze_to_silver(spark, root, store, "ta", 2024).collect()}
    b = {r.entity: (r.raw_rows, r.silver_rows)
         for r in pipeline.bronze_to_silver(spark, out, store, "tb", 2024, source="compacted").collect()}
    assert a == b
    assert rows(store.table("ta", "laps").collect()) == rows(store.table("tb", "laps").collect())
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        read_compacted_landing(spark, out, "laps", 2024).explain()
    assert "PartitionFilters: [isnotnull(year" in buf.getvalue() and "(year#" in buf.getvalue()


def test_published_silver_tables_hold_exactly_the_silver_columns(spark, data_dir, scratch):
    from racelake.specs import ENTITIES

    store = TableStore(spark, f"{scratch}/lake")
    pipeline.bronze_to_silver(spark, f"{data_dir}/sf0.001", store, "cols")
    for name, spec in ENTITIES.items():
        assert store.table("cols", name).schema == spec.silver_schema, name


def test_season_end_to_end_twice_gives_the_same_rows(spark, data_dir):
    from racelake import entrypoints

    root = f"{data_dir}/sf0.001"
    first = rows(entrypoints.season_end_to_end(spark, root).collect())
    again = rows(entrypoints.season_end_to_end(spark, root).collect())
    assert first == again and len(first) > 0


def test_queries_over_gold_outlive_other_publishers(spark, data_dir):
    from racelake import entrypoints

    root = f"{data_dir}/sf0.001"
    asked = [entrypoints.sql_leaderboard(spark, root), entrypoints.sql_circuit_results(spark, root)]
    entrypoints.silver_to_gold(spark, root)  # replaces the shared tables
    assert all(df.count() > 0 for df in asked)
