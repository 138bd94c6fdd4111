"""Physical plan checks: Spark-native operators, pushed filters, shared shuffles."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from racelake import entrypoints as E
from racelake.functions.timefmt import parse_instant
from racelake.jobs import pipeline
from racelake.jobs.tables import TableStore
from racelake.lake import Lake
from racelake.plans import gold, silver
from racelake.sources.landing import read_raw
from racelake.specs import ENTITIES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def lake(spark, data_dir):
    return Lake(spark, f"{data_dir}/sf0.001")


def test_silver_and_gold_run_without_python(lake):
    for df in (lake.sessions, lake.drivers, lake.laps, lake.pit_stops, lake.positions, lake.dim_drivers,
               lake.race_results, lake.pit_stop_analysis, lake.driver_performance):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)
        assert not any(node in text for node in PAIR_NODES)


LAZY_JOBS = [
    "final_positions", "lap_stats", "pit_stats", "top_pit_crews", "team_pit_ranking", "circuit_lap_ranking",
    "theoretical_best_lap", "lap_consistency", "lap_outliers", "stint_summary", "pit_lane_loss", "speed_trap_top",
    "fastest_laps_topk", "segment_status_counts", "race_lap_chart", "position_changes", "championship_standings",
    "championship_progression", "driver_form_evolution", "teammate_head_to_head", "grid_vs_finish",
    "meeting_summary", "pole_to_win", "driver_team_history", "snapshot_copies", "exact_duplicate_rows",
    "late_arrivals", "bronze_lineage", "bronze_partitions", "session_completeness", "raw_row_audit",
    "api_scan_sessions", "api_fanout_records", "api_failures", "feed_schema_drift", "ingest_retry_failed",
    "approx_lap_quantiles", "approx_distinct_drivers", "laps_latest_copy", "session_finished", "finished_races",
    "race_sessions",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_pairwise_joins_and_no_python(spark, data_dir, name):
    text = plan(getattr(E, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PAIR_NODES), name
    assert not any(node in text for node in PYTHON_NODES), name


def test_copies_are_ranked_before_the_shuffle(lake):
    """Copies are ranked once dealt out by key, and not again before a later exchange: no task sorts its share of the files."""
    text = plan(lake.positions)
    tree = text.split("\n\n")[0]
    order = [line.strip(" :+-") for line in tree.splitlines() if "WindowGroupLimit" in line or "Exchange" in line]
    assert [o.split(" ")[0] for o in order] == ["WindowGroupLimit", "Exchange"], order


@pytest.mark.parametrize("job", [
    E.approx_distinct_drivers, E.session_completeness, E.orphan_records, E.raw_row_audit,
])
def test_no_task_sorts_its_share_of_the_files(spark, data_dir, job):
    """Between a scan and the first exchange above it nothing is sorted, as files can be much larger than shuffle partitions."""
    tree = [line.strip(" :+-*") for line in plan(job(spark, f"{data_dir}/sf0.001")).split("\n\n")[0].splitlines()]
    steps = [re.sub(r"[* ]*\(\d+\).*", "", line) for line in tree]
    scans = [i for i, step in enumerate(steps) if step.startswith("Scan parquet")]
    assert scans
    for at in scans:
        first = max(i for i in range(at) if steps[i] == "Exchange")
        assert "Sort" not in steps[first:at], steps[first:at]


def test_clustered_silver_shares_one_shuffle(spark, data_dir):
    raw = read_raw(spark, f"{data_dir}/sf0.001", "positions")
    sessions = silver.silver_table(read_raw(spark, f"{data_dir}/sf0.001", "sessions"), "sessions")
    clustered = silver.validated(silver.latest_copies(raw, ENTITIES["positions"], cluster=True),
                                 ENTITIES["positions"]).select(*ENTITIES["positions"].names)
    text = plan(gold.final_positions(clustered, gold.races(sessions)))
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    assert len([e for e in exchanges if "driver_number" in e]) == 1, exchanges


def test_season_filter_reaches_the_scan(spark, data_dir):
    df = read_raw(spark, f"{data_dir}/sf0.001", "laps", season=2024).select("session_key", "lap_duration")
    text = plan(df)
    assert "StringStartsWith(source_file,laps/year=2024/)" in text
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "segments_sector_1" not in read_schema and "lap_duration" in read_schema


def test_top_n_limits_before_the_shuffle(spark, data_dir):
    text = plan(E.speed_trap_top(spark, f"{data_dir}/sf0.001"))
    assert text.count("WindowGroupLimit") >= 2


def test_gold_joins_saved_silver_without_a_shuffle(spark, data_dir, scratch):
    store = TableStore(spark, f"{scratch}/lake")
    pipeline.bronze_to_silver(spark, f"{data_dir}/sf0.001", store, "clustered")
    saved = {n: store.table("clustered", n) for n in pipeline.FACTS}
    races = gold.races(store.table("clustered", "sessions"))
    facts = gold.final_positions(saved["positions"], races).join(
        gold.lap_measures(saved["laps"], races), pipeline.FACT_KEY, "left").join(
        gold.pit_measures(saved["pit_stops"], races), pipeline.FACT_KEY, "left")
    text = plan(facts)
    assert "hashpartitioning" not in text and text.count("Bucketed: true") == 3


@pytest.mark.parametrize("job", [
    E.team_pit_ranking, E.circuit_lap_ranking, E.lap_consistency, E.stint_summary, E.pit_lane_loss, E.fastest_laps_topk,
    E.race_lap_chart, E.position_changes, E.team_pace_by_circuit, E.stint_pace_trend, E.race_gaps, E.team_pit_trend,
    E.on_track_battles, E.race_classification, E.undercut_gain,
])
def test_race_queries_cut_to_races_before_copies_are_compared(spark, data_dir, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, f"{data_dir}/sf0.001").explain(extended=True)
    tree = out.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for at, line in enumerate(tree):
        if "RelationV" in line or "Relation [" in line:
            fact = "lap_duration" in line or "pit_duration" in line or ("position" in line and "date" in line)
            if not fact:
                continue
            above, level = [], depth(line)
            for upper in reversed(tree[:at]):
                if depth(upper) < level:
                    above.append(upper)
                    level = depth(upper)
            steps = [i for i, x in enumerate(above) if "LeftSemi" in x]
            windows = [i for i, x in enumerate(above) if "Window [" in x]
            assert steps and (not windows or steps[0] < windows[0]), line


def test_instants_are_checked_by_bytes(spark, data_dir):
    """Characters would be counted from the start of the text for every place that is checked."""
    raw = read_raw(spark, f"{data_dir}/sf0.001", "positions")
    text = plan(raw.select(parse_instant("date").alias("date")))
    assert "octet_length(" in text and " length(" not in text and "(length(" not in text
