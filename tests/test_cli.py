"""The command-line runner writes a job's result."""

from __future__ import annotations

from roadledger.__main__ import find_job, main
from roadledger.jobs import reports


def test_runner_writes_job_output(spark, data_root, tmp_path):
    out = str(tmp_path / "annual")
    main(["report_annual", f"{data_root}/sf0.001", "--output", out])
    written = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert written == {tuple(r) for r in reports.report_annual(spark, f"{data_root}/sf0.001").collect()}
    assert find_job("load_periods").__name__ == "load_periods"
