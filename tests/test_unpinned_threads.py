"""Tests with pinned thread mode disabled, as on some notebook gateways. Needs its own session."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
from idlewatt.session import build_session, side_by_side

spark = build_session({"spark.master": "local[1]"})
print(side_by_side(spark, lambda: "first", lambda: "second"))
"""


def test_steps_run_concurrently_without_pinned_threads():
    stdout = subprocess.check_output(
        [sys.executable, "-c", SCRIPT],
        cwd=Path(__file__).resolve().parents[1],
        env=os.environ | {"PYSPARK_PIN_THREAD": "false"},
        text=True,
        timeout=300,
    )
    assert "['first', 'second']" in stdout
