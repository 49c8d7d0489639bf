"""Physical-plan properties the reports rely on for speed at scale."""

from __future__ import annotations

import pytest

from logweave import jobs


def _plan(df) -> str:
    """The executed physical plan; with adaptive execution, only its final plan."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    ["top_endpoints", "unique_hosts_per_day", "not_found_per_hour", "content_size_stats", "top_404_hosts"],
)
def test_parse_runs_once_and_stays_in_the_jvm(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert plan.count("regexp_replace(") == 1, "the validity filter must not re-inline the parse"
    assert "Generate inline" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_scan_reads_only_the_line_text(spark, sf_small):
    plan = _plan(jobs.top_endpoints(spark, sf_small))
    assert "FileScan parquet [line_id#" in plan or "FileScan parquet [value#" in plan
    assert "source_file" not in plan


def test_top_k_is_a_bounded_merge_not_a_sort(spark, sf_small):
    plan = _plan(jobs.top_endpoints(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def test_sessions_read_a_compact_checkpoint_not_the_raw_lines(spark, sf_small):
    plan = _plan(jobs.host_sessions(spark, sf_small))
    assert "regexp_replace(" not in plan
    assert "FileScan parquet" not in plan
