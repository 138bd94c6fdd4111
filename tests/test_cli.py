"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_writes_a_job_result(data_dir, scratch):
    out = f"{scratch}/race_sessions"
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "racelake", "race_sessions", f"{data_dir}/sf0.001", "--out", out, "--cores", "2"],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.num_rows > 0
    assert set(table.column("session_type").to_pylist()) == {"Race"}
