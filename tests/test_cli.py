"""The command-line runner."""

import os
import tempfile

import pytest

from grantlens.__main__ import main, runnable_jobs


def test_lists_the_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "top_departments_funding:" in out and "current_conditions:" in out
    assert "enrich_projects_with_model" not in runnable_jobs()


def test_runs_a_job_and_writes_it(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="grantlens-cli-"), "result")
    assert main(["goal_summary", os.path.join(data_dir, "sf0.001"), "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).columns == ["goal", "n", "funding"]


def test_rejects_an_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "folder", "--output", "x"])
