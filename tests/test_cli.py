"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from activitylake.__main__ import jobs, main


def test_lists_jobs():
    names = jobs()
    assert "zero_commit_devs_per_day" in names and "name_directory" in names
    assert "table_path" not in names


def test_runs_a_job_to_parquet(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "series")
    assert main(["zero_commit_devs_per_day", sf_small, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["dev_number", "events_date"] and written.count() > 0
