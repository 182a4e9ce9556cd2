"""The command-line runner lists jobs and runs one into an output folder."""

from __future__ import annotations

import tempfile

from helpers import data_dir
from shelfwise.__main__ import main


def test_list_shows_jobs(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "monthly_report" in out and "daily_warehouse_run" in out


def test_run_writes_output(spark):
    target = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/monthly"
    main(["run", "monthly_report", data_dir("sf0.001"), "--output", target])
    written = spark.read.parquet(target)
    assert written.columns == ["year", "month", "revenue", "total_units_sold"]
    assert written.count() > 0
