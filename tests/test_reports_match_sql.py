"""Each batch report equals its DuckDB restatement on the shared test tables.

The DuckDB side parses the raw lines itself (``logweave.operators.duckdb_sql``),
so these comparisons check ingest and aggregation together.  They run on the
odd-rows folder (nulls, repeats, dirty lines) and on a scale-factor folder.
"""

from __future__ import annotations

import os

import pytest

from logweave import jobs
from logweave.operators import duckdb_sql as sql

from compare import assert_same

CASES = {
    "valid_logs": sql.VALID_LOGS,
    "rejected_logs": sql.REJECTED_LOGS,
    "ingest_counts": sql.INGEST_COUNTS,
    "rejected_sample": sql.REJECTED_SAMPLE,
    "ingest_quality_per_file": sql.INGEST_QUALITY_PER_FILE,
    "filter_logs": sql.FILTER_LOGS,
    "filter_audit": sql.FILTER_AUDIT,
    "extract_time_range": sql.EXTRACT_TIME_RANGE,
    "content_size_stats": sql.CONTENT_SIZE_STATS,
    "response_code_counts": sql.RESPONSE_CODE_COUNTS,
    "frequent_hosts": sql.FREQUENT_HOSTS,
    "top_endpoints": sql.TOP_ENDPOINTS,
    "top_error_endpoints": sql.TOP_ERROR_ENDPOINTS,
    "requests_per_day": sql.REQUESTS_PER_DAY,
    "unique_hosts": sql.UNIQUE_HOSTS,
    "unique_hosts_per_day": sql.UNIQUE_HOSTS_PER_DAY,
    "avg_requests_per_host_per_day": sql.AVG_REQUESTS_PER_HOST_PER_DAY,
    "top_404_hosts": sql.TOP_404_HOSTS,
    "not_found_per_day": sql.NOT_FOUND_PER_DAY,
    "not_found_per_hour": sql.NOT_FOUND_PER_HOUR,
    "avg_requests_per_weekday": sql.AVG_REQUESTS_PER_WEEKDAY,
    "response_code_share": sql.RESPONSE_CODE_SHARE,
    "requests_per_date": sql.REQUESTS_PER_DATE,
    "unique_hosts_per_date": sql.UNIQUE_HOSTS_PER_DATE,
    "not_found_per_date": sql.NOT_FOUND_PER_DATE,
    "status_class_per_date": sql.STATUS_CLASS_PER_DATE,
    "bytes_per_date": sql.BYTES_PER_DATE,
    "weekday_hour_heatmap": sql.WEEKDAY_HOUR_HEATMAP,
    "top_hosts": sql.TOP_HOSTS,
    "top_hosts_by_bytes": sql.TOP_HOSTS_BY_BYTES,
    "endpoint_error_rates": sql.ENDPOINT_ERROR_RATES,
    "host_first_last_seen": sql.HOST_FIRST_LAST_SEEN,
    "new_hosts_per_date": sql.NEW_HOSTS_PER_DATE,
    "requests_per_minute_peaks": sql.REQUESTS_PER_MINUTE_PEAKS,
    "rolling_7day_requests": sql.ROLLING_7DAY_REQUESTS,
    "duplicate_lines": sql.DUPLICATE_LINES,
    "method_protocol_counts": sql.METHOD_PROTOCOL_COUNTS,
    "top_not_found_endpoints": sql.TOP_NOT_FOUND_ENDPOINTS,
    "error_spike_hours": sql.ERROR_SPIKE_HOURS,
    "top_users": sql.TOP_USERS,
    "host_case_variants": sql.HOST_CASE_VARIANTS,
    "requests_per_collector_date": sql.REQUESTS_PER_COLLECTOR_DATE,
    "dedupe_access_records": sql.DEDUPE_ACCESS_RECORDS,
    "ingest_logs": sql.INGEST_LOGS,
    "incremental_ingest": sql.INCREMENTAL_INGEST,
    "upsert_daily_traffic": sql.UPSERT_DAILY_TRAFFIC,
    "traffic_report": sql.TRAFFIC_REPORT,
    "host_sessions": sql.HOST_SESSIONS,
    "session_length_stats": sql.SESSION_LENGTH_STATS,
    "entry_exit_endpoints": sql.ENTRY_EXIT_ENDPOINTS,
    "host_retention_weeks": sql.HOST_RETENTION_WEEKS,
    "collector_gap_report": sql.COLLECTOR_GAP_REPORT,
    "ingest_combined_logs": sql.INGEST_COMBINED_LOGS,
    "user_agent_counts": sql.USER_AGENT_COUNTS,
    "referrer_top_sources": sql.REFERRER_TOP_SOURCES,
    "host_features": sql.HOST_FEATURES,
    "unify_access_sources": sql.UNIFY_ACCESS_SOURCES,
    "export_clf": sql.EXPORT_CLF,
    "top_endpoints_by_bytes": sql.TOP_ENDPOINTS_BY_BYTES,
    "peak_hour_per_date": sql.PEAK_HOUR_PER_DATE,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, data_dir), CASES[name], data_dir)
