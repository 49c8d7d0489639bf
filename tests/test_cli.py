"""The command-line entry runs a job over a folder of tables."""

from __future__ import annotations

import os
import tempfile

from logweave.__main__ import available, main


def test_lists_the_report_jobs():
    jobs = available()
    for name in ["top_endpoints", "traffic_report", "host_sessions", "ingest_logs"]:
        assert name in jobs


def test_runs_a_job_and_writes_parquet(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert main(["top_endpoints", sf_small, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 10
