"""Comparing extracts with their archives, and repairing them, on made-up and stored archives."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

from tillroll.plans import jobs
from tillroll.sources.extracts import EXTRACT_HEADER

from stored_tables import folder

HEADER = [header for header, _ in EXTRACT_HEADER]
T1, T2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2)
CUP = ["1", "A", "cup, big", "2", "2023-01-01 09:05:00", "1.5", None, "Home"]
TIN = ["1", "B", None, "3", "2023-01-01 09:05:00", "2", "7", "Home"]
BAD = ["1", "C", "jar", "many", None, "2", "7", "Home"]


def test_second_repair_finds_everything_intact(spark, scratch_dir):
    first = {r.path: r for r in jobs.repair_landing(spark, folder("sf0.01"), scratch_dir).collect()}
    outcomes = Counter(r.outcome for r in first.values())
    assert outcomes["intact"] and outcomes["different"] and outcomes["pending"] + outcomes["stale"]
    repaired = [r for r in first.values() if r.outcome in ("pending", "stale", "different")]
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch_dir}/extracts/extract=*/part-*")}
    assert len(files) == len(repaired)
    for again in jobs.repair_landing(spark, folder("sf0.01"), scratch_dir).collect():
        before = first[again.path]
        assert again.outcome == ("intact" if before in repaired else before.outcome)
        assert again.data_rows == before.data_rows
    assert {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch_dir}/extracts/extract=*/part-*")} == files
