"""The command-line runner lists jobs and runs one over a data folder."""

import os

from meterline.__main__ import job_names, main


def test_lists_only_jobs_returning_frames(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_pickup_zones" in listed and "data_quality_run" in listed
    assert "declared_mart" not in listed and "written_mart" not in listed
    assert listed == job_names()


def test_runs_a_job_and_writes_its_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "hours")
    assert main(["trips_by_hour", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 24
