"""The command-line jobs, run as a user would: in their own process."""

from __future__ import annotations

import os
import subprocess
import sys

from helpers import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_match_job_from_the_command_line(tmp_path):
    import pandas as pd

    export = tmp_path / "matches.csv"
    pd.read_parquet(os.path.join(data_dir("odd"), "odi_matches.parquet")).to_csv(export, index=False)
    out = tmp_path / "report"
    env = {**os.environ, "PYTHONPATH": ROOT}
    done = subprocess.run(
        [sys.executable, "-m", "quarry", "matches", "--input", str(export), "--output", str(out)],
        capture_output=True, text=True, env=env, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "played" in done.stdout
    written = sorted(p.name for p in out.iterdir() if not p.name.startswith((".", "_")))
    assert written == sorted([
        "matches_per_year", "opponent_counts", "prepared_matches", "raw_description", "raw_null_profile",
        "team_ground_performance", "team_win_loss", "top_grounds", "wins_per_team",
    ])
