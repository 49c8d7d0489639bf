"""What jobs write beside the rows they return: text files, audits, quarantines and samples."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave import jobs, workspace
from logweave.operators import extract, ingest
from logweave.sources.text import read_lines, scan_log_lines


@pytest.fixture
def run(spark, data_root, tmp_path, monkeypatch):
    """Runs a job on the odd-rows tables and returns its rows and its output folder."""
    monkeypatch.setattr(workspace, "new_folder", lambda _, job: str(tmp_path / job))
    return lambda job: (job(spark, os.path.join(data_root, "odd")), str(tmp_path / job.__name__))


def _texts(df, column="value"):
    return Counter(r[0] for r in df.select(column).collect())


@pytest.mark.parametrize("job", [jobs.filter_logs, jobs.extract_time_range])
def test_extractions_write_kept_lines_and_an_audit(spark, data_root, run, job):
    rows, out = run(job)
    assert _texts(read_lines(spark, f"{out}/lines")) == _texts(rows)
    predicate = jobs.post_only() if job is jobs.filter_logs else extract.in_time_range(jobs.RANGE_START, jobs.RANGE_END)
    expected = extract.filter_audit(jobs.tagged_access_log(spark, os.path.join(data_root, "odd")), predicate)
    audit = spark.read.parquet(f"{out}/audit")
    assert audit.select(*expected.columns).collect() == expected.collect()


def test_exported_lines_are_written_as_text(spark, run):
    rows, out = run(jobs.export_clf)
    assert _texts(read_lines(spark, f"{out}/lines")) == _texts(rows, "line")


def test_legacy_jobs_write_quarantine_and_both_encodings(spark, data_root, run):
    lines = jobs.legacy_lines(spark, os.path.join(data_root, "odd"))
    tagged = ingest.ingest(lines, keep=["line_id"])
    _, out = run(jobs.ingest_legacy_logs)
    assert _texts(spark.read.parquet(out).where("not cast(is_valid as boolean)"), "raw_line") == _texts(tagged.where("not is_valid"), "raw_line")
    _, out = run(jobs.write_log_lines)
    assert _texts(scan_log_lines(spark, f"{out}/lines", encoding="ISO-8859-15")) == _texts(tagged.where("is_valid"), "raw_line")
    _, out = run(jobs.transcode_legacy_log)
    written = spark.read.option("lineSep", "\n").text(f"{out}/text")
    pairs = lambda df: Counter(map(tuple, df.select(F.col("archive").cast("string"), "value").collect()))
    assert pairs(written) == pairs(lines)


def test_report_writes_the_reject_sample(spark, data_root, run):
    _, out = run(jobs.traffic_report)
    expected = ingest.rejected_sample(jobs.tagged_access_log(spark, os.path.join(data_root, "odd")))
    sample = spark.read.parquet(f"{out}/rejected_sample")
    assert Counter(map(tuple, sample.collect())) == Counter(map(tuple, expected.collect()))
