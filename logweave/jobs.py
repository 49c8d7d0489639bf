"""Ready-made jobs: each reads a folder of parquet tables and returns its result.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.  ``data_dir``
holds ``access_log.parquet`` (raw lines), ``legacy_log.parquet`` (the
ISO-8859-15 archive), ``access_records.parquet`` (load-balancer records) and
``host_flags.parquet`` (reviewed hosts); the streaming jobs read a landing
folder instead (``logweave.streaming``).  Jobs that write (exports, quarantines, tables)
write below a fresh folder in the session's shared checkpoint folder and
return what they wrote, read back, so the returned DataFrame does not re-run
the parse.
"""

from __future__ import annotations

import os
import secrets
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave import workspace
from logweave.functions.clf import COMBINED_FIELDS, RECORD_FIELDS
from logweave.operators import approx, clients, deliveries, extract, forecast, graph, hosts, ingest, pseudonyms, records, sessions, templates, traffic
from logweave.plans import replay
from logweave.sources import legacy, tables
from logweave.sources.text import write_lines

# ------------------------------------------------------------------ inputs


def access_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """access_log, or just ``columns`` of it."""
    columns = columns or ["line_id", "source_file", "value"]
    return tables.read_table(spark, data_dir, tables.ACCESS_LOG, columns)


def tagged_access_log(
    spark: SparkSession, data_dir: str, keep: list[str] | None = None, fields: list[str] | None = None
) -> DataFrame:
    """access_log parsed and tagged, keeping ``line_id`` (and ``keep``); ``fields`` as in ``ingest``."""
    keep = keep or ["line_id"]
    return ingest.ingest(access_lines(spark, data_dir, [*keep, "value"]), keep=keep, fields=fields)


def valid_access_log(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    """V: the valid typed records of access_log, lines delivered twice included."""
    return ingest.valid_records(tagged_access_log(spark, data_dir, fields=fields))


# ------------------------------------------------------------------ ingest


def _read_tagged(spark: SparkSession, path: str) -> DataFrame:
    """Read a tagged table written partitioned by ``is_valid`` (folder names are text)."""
    return spark.read.parquet(path).withColumn("is_valid", F.col("is_valid").cast("boolean"))


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse access_log; write valid records and the quarantine in one pass.

    The tagged rows are written once, partitioned by ``is_valid``: the
    ``is_valid=true`` folder is the request table, ``is_valid=false`` the
    quarantine with raw text and reason.
    """
    out = workspace.new_folder(spark, "ingest_logs")
    tagged = tagged_access_log(spark, data_dir)
    tagged.write.partitionBy("is_valid").parquet(out)
    back = _read_tagged(spark, out)
    return back.select("line_id", "raw_line", "is_valid", "reject_reason", *RECORD_FIELDS)


def valid_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_access_log(spark, data_dir)


def rejected_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rejected_lines(tagged_access_log(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_counts(tagged_access_log(spark, data_dir))


def rejected_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rejected_sample(tagged_access_log(spark, data_dir), n=10)


def ingest_quality_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.quality_per_file(tagged_access_log(spark, data_dir, keep=["line_id", "source_file"]))


def requests_per_collector_date(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = tagged_access_log(spark, data_dir, keep=["line_id", "source_file"])
    return traffic.requests_per_collector_date(tagged)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.duplicate_lines(access_lines(spark, data_dir, ["line_id", "value"]))


# ------------------------------------------------------------------ extraction

def post_only():
    """The extraction predicate of the POST reports: method is exactly 'POST'."""
    return F.col("method") == "POST"


# The closed range cut by extract_time_range, as offset-aware instants.
RANGE_START = datetime(2025, 7, 10, tzinfo=timezone(timedelta(hours=-4)))
RANGE_END = datetime(2025, 7, 20, tzinfo=timezone(timedelta(hours=-4)))


def _extract_and_write(spark: SparkSession, data_dir: str, predicate, job: str) -> DataFrame:
    """Decide every line once, then write the kept lines verbatim and the audit.

    The decisions are written partitioned by outcome; the kept lines (a
    partition-pruned read) become text files, and the audit is a count over
    the decision table, so the raw lines are parsed once.
    """
    out = workspace.new_folder(spark, job)
    extract.decisions(tagged_access_log(spark, data_dir), predicate).write.partitionBy("outcome").parquet(
        f"{out}/decisions"
    )
    decided = spark.read.parquet(f"{out}/decisions")
    extract.audit_from_decisions(decided).write.parquet(f"{out}/audit")
    selected = decided.where(F.col("outcome") == extract.KEPT).select("line_id", "value")
    write_lines(selected, f"{out}/lines")
    return selected


def filter_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid POST lines, written verbatim as text, with the audit beside them."""
    return _extract_and_write(spark, data_dir, post_only(), "filter_logs")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recognized, erroneous and filtered-out line counts of the POST extraction."""
    return extract.filter_audit(tagged_access_log(spark, data_dir), post_only())


def extract_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose instant lies in [RANGE_START, RANGE_END], written verbatim."""
    pred = extract.in_time_range(RANGE_START, RANGE_END)
    return _extract_and_write(spark, data_dir, pred, "extract_time_range")


def replay_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load access_log, then recover quarantined lines that hold a whole record and more text; the recovered records."""
    out = workspace.new_folder(spark, "replay_rejected_lines")
    replay.load(tagged_access_log(spark, data_dir), out)
    replay.replay(spark, out)
    return replay.recovered(spark, out).select("line_id", *RECORD_FIELDS)


#: Names the environment variable with the secret of ``pseudonymize_logs``.
SECRET_VARIABLE = "LOGWEAVE_PSEUDONYM_SECRET"


def pseudonymize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write access_log as text files that name no visitor, and return their lines.

    The secret is read from ``LOGWEAVE_PSEUDONYM_SECRET``.  Without it a random
    one is used and forgotten, so that the pseudonyms fit no other run.
    """
    out = workspace.new_folder(spark, "pseudonymize_logs")
    secret = os.environ.get(SECRET_VARIABLE, "").encode() or secrets.token_bytes(32)
    pseudonyms.pseudonymize(tagged_access_log(spark, data_dir, fields=pseudonyms.NAMED_FIELDS), secret).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    write_lines(rows, f"{out}/lines", column="line")
    return rows


# ------------------------------------------------------------------ records


def access_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.ACCESS_RECORDS)


def dedupe_access_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.dedupe_records(access_records(spark, data_dir))


def export_clf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render access_records as CLF lines and write them as text files."""
    out = workspace.new_folder(spark, "export_clf")
    lines = records.export_clf(access_records(spark, data_dir))
    lines.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    write_lines(rows, f"{out}/lines", column="line")
    return rows


def unify_access_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    out = workspace.new_folder(spark, "unify_access_sources")
    unified = records.unify(valid_access_log(spark, data_dir), access_records(spark, data_dir))
    unified.write.partitionBy("source").parquet(out)
    back = spark.read.parquet(out)
    return back.select("source", "id", *RECORD_FIELDS)


# ------------------------------------------------------------------ legacy archive


def legacy_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The archive decoded; ``columns`` picks the stored columns to keep besides ``raw``."""
    columns = columns or ["line_id", "archive"]
    archive = tables.read_table(spark, data_dir, tables.LEGACY_LOG, [*columns, "raw"])
    return legacy.scan_latin9(archive)


def scan_log_lines_latin9(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy_lines(spark, data_dir, ["line_id"]).select("line_id", "value")


def ingest_legacy_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the decoded archive; write records and quarantine, return records."""
    out = workspace.new_folder(spark, "ingest_legacy_logs")
    tagged = ingest.ingest(legacy_lines(spark, data_dir, ["line_id"]), keep=["line_id"])
    tagged.write.partitionBy("is_valid").parquet(out)
    return ingest.valid_records(_read_tagged(spark, out), keep=["line_id"])


def write_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode the valid archive lines to ISO-8859-15 and write them as text."""
    out = workspace.new_folder(spark, "write_log_lines")
    tagged = ingest.ingest(legacy_lines(spark, data_dir, ["line_id"]), keep=["line_id"])
    chosen = tagged.where("is_valid").select("line_id", F.col("raw_line").alias("value"))
    encoded = legacy.encode_lines(chosen, keep=["line_id"])
    encoded.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    legacy.write_latin9_lines(rows, f"{out}/lines")
    return rows


def transcode_legacy_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archive and write it as UTF-8 text, one folder per archive."""
    out = workspace.new_folder(spark, "transcode_legacy_log")
    decoded = legacy_lines(spark, data_dir).select("line_id", "archive", "value")
    decoded.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    legacy.transcode_to_utf8(rows, f"{out}/text")
    return rows


# ------------------------------------------------------------------ aggregates over V


def _over_valid(op, *fields: str):
    """A job running ``op`` over V, parsing only the record ``fields`` it reads."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(valid_access_log(spark, data_dir, list(fields) if fields else None))

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


content_size_stats = _over_valid(traffic.content_size_stats, "content_size")
response_code_counts = _over_valid(traffic.response_code_counts, "response_code")
frequent_hosts = _over_valid(traffic.frequent_hosts, "host")
top_endpoints = _over_valid(traffic.top_endpoints, "endpoint")
top_error_endpoints = _over_valid(traffic.top_error_endpoints, "endpoint", "response_code")
requests_per_day = _over_valid(traffic.requests_per_day, "ts_local")
unique_hosts = _over_valid(traffic.unique_hosts, "host")
unique_hosts_per_day = _over_valid(traffic.unique_hosts_per_day, "ts_local", "host")
avg_requests_per_host_per_day = _over_valid(traffic.avg_requests_per_host_per_day, "ts_local", "host")
top_404_hosts = _over_valid(traffic.top_404_hosts, "host", "response_code")
not_found_per_day = _over_valid(traffic.not_found_per_day, "ts_local", "response_code")
not_found_per_hour = _over_valid(traffic.not_found_per_hour, "ts_local", "response_code")
avg_requests_per_weekday = _over_valid(traffic.avg_requests_per_weekday, "ts_local")
response_code_share = _over_valid(traffic.response_code_share, "response_code")
requests_per_date = _over_valid(traffic.requests_per_date, "ts_local")
unique_hosts_per_date = _over_valid(traffic.unique_hosts_per_date, "ts_local", "host")
not_found_per_date = _over_valid(traffic.not_found_per_date, "ts_local", "response_code")
status_class_per_date = _over_valid(traffic.status_class_per_date, "ts_local", "response_code")
bytes_per_date = _over_valid(traffic.bytes_per_date, "ts_local", "content_size")
weekday_hour_heatmap = _over_valid(traffic.weekday_hour_heatmap, "ts_local")
top_hosts = _over_valid(traffic.top_hosts, "host", "content_size")
top_hosts_by_bytes = _over_valid(traffic.top_hosts_by_bytes, "host", "content_size")
endpoint_error_rates = _over_valid(traffic.endpoint_error_rates, "endpoint", "response_code")
host_first_last_seen = _over_valid(traffic.host_first_last_seen, "host", "ts", "ts_local")
new_hosts_per_date = _over_valid(traffic.new_hosts_per_date, "host", "ts_local")
requests_per_minute_peaks = _over_valid(traffic.requests_per_minute_peaks, "ts")
rolling_7day_requests = _over_valid(traffic.rolling_7day_requests, "ts_local")
method_protocol_counts = _over_valid(traffic.method_protocol_counts, "method", "protocol")
top_not_found_endpoints = _over_valid(traffic.top_not_found_endpoints, "endpoint", "response_code")
error_spike_hours = _over_valid(traffic.error_spike_hours, "ts_local", "response_code")
top_users = _over_valid(traffic.top_users, "user_id", "host")
host_case_variants = _over_valid(traffic.host_case_variants, "host")
top_endpoints_by_bytes = _over_valid(traffic.top_endpoints_by_bytes, "endpoint", "content_size")
peak_hour_per_date = _over_valid(traffic.peak_hour_per_date, "ts_local")


# ------------------------------------------------------------------ sessions, graph, models

host_sessions = _over_valid(sessions.host_sessions, "host", "ts", "endpoint")
session_length_stats = _over_valid(sessions.session_length_stats, "host", "ts", "ts_local")
entry_exit_endpoints = _over_valid(sessions.entry_exit_endpoints, "host", "ts", "endpoint")
host_retention_weeks = _over_valid(traffic.host_retention_weeks, "host", "ts_local")
host_features = _over_valid(hosts.host_features, "host", "endpoint", "method", "response_code", "ts_local")
host_traffic_clusters = _over_valid(hosts.host_traffic_clusters, "host", "endpoint", "method", "response_code", "ts_local")
hourly_traffic_forecast = _over_valid(forecast.hourly_traffic_forecast, "ts_local")
approx_unique_hosts = _over_valid(approx.approx_unique_hosts, "host")
approx_unique_hosts_per_date = _over_valid(approx.approx_unique_hosts_per_date, "ts_local", "host")
approx_content_size_percentiles = _over_valid(approx.approx_content_size_percentiles, "content_size")
approx_top_endpoints = _over_valid(approx.approx_top_endpoints, "endpoint")


def endpoint_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of endpoints in the navigation graph of consecutive requests."""
    v = valid_access_log(spark, data_dir, ["host", "ts", "endpoint"]).select("line_id", "host", "ts", "endpoint")
    return graph.endpoint_transition_rank(v)


def robot_host_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn robot hosts from host_flags and score every host of access_log."""
    labels = tables.read_table(spark, data_dir, tables.HOST_FLAGS)
    fields = ["host", "endpoint", "method", "response_code", "ts_local"]
    return hosts.robot_host_classifier(valid_access_log(spark, data_dir, fields), labels)


# ------------------------------------------------------------------ Combined Log Format, deliveries


def ingest_combined_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse combined_log; write valid records and the quarantine in one pass, as ``ingest_logs`` does."""
    out = workspace.new_folder(spark, "ingest_combined_logs")
    lines = tables.read_table(spark, data_dir, "combined_log", ["line_id", "value"])
    ingest.ingest(lines, combined=True).write.partitionBy("is_valid").parquet(out)
    return _read_tagged(spark, out).select("line_id", "raw_line", "is_valid", "reject_reason", *COMBINED_FIELDS)


def _combined_records(spark: SparkSession, data_dir: str, names: list[str], fields: list[str]) -> DataFrame:
    """The valid Combined Log Format records of the tables ``names``."""
    lines = [tables.read_table(spark, data_dir, name, ["value"]) for name in names]
    tagged = ingest.ingest(reduce(DataFrame.unionAll, lines), fields=fields, combined=True)
    return tagged.where("is_valid").select(*fields)


def referrer_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sites that refer the most requests."""
    return clients.referrer_top_sources(_combined_records(spark, data_dir, ["combined_log", tables.ACCESS_LOG], ["referrer"]))


def user_agent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and hosts of every user agent."""
    return clients.user_agent_counts(_combined_records(spark, data_dir, ["combined_log", tables.ACCESS_LOG], ["host", "user_agent"]))


def slow_endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response-time percentiles of every endpoint."""
    return clients.slow_endpoint_latency(_combined_records(spark, data_dir, ["combined_log"], ["endpoint", "duration_us"]))


def collector_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines lost between a collector and the stream."""
    return deliveries.collector_gaps(tables.read_table(spark, data_dir, "delivery_log", ["collector", "seq", "arrival_ts"]))


# ------------------------------------------------------------------ multi-step plans


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The section table of the traffic report, written once per section."""
    from logweave.plans.report import traffic_report as run_report

    out = workspace.new_folder(spark, "traffic_report")
    return run_report(tagged_access_log(spark, data_dir), out)


def _batch_width(lines: DataFrame, batches: int) -> int:
    lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).first()
    if lo is None:
        return 1
    return max(1, (int(hi) - int(lo)) // batches + 1)


def incremental_ingest(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Load access_log in ``batches`` id ranges, stopping once midway and resuming."""
    from logweave.plans import incremental

    out = workspace.new_folder(spark, "incremental_ingest")
    lines = access_lines(spark, data_dir, ["line_id", "value"])
    width = _batch_width(lines, batches)
    incremental.incremental_ingest(lines, out, width, stop_after=batches // 2)
    return incremental.incremental_ingest(lines, out, width)


def upsert_daily_traffic(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Keep the daily table current over ``batches`` id ranges, with a stop midway."""
    from logweave.plans import incremental

    out = workspace.new_folder(spark, "upsert_daily_traffic")
    lines = access_lines(spark, data_dir, ["line_id", "value"])
    width = _batch_width(lines, batches)
    incremental.upsert_daily_traffic(lines, out, width, stop_after=batches // 2)
    return incremental.upsert_daily_traffic(lines, out, width)


def endpoint_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per endpoint template: endpoints that differ only in an id or name count as one."""
    return templates.endpoint_templates(valid_access_log(spark, data_dir, ["endpoint", "response_code"]))


def peak_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC date, the most visit sessions open at the same time, and when."""
    return sessions.peak_open_sessions(sessions.host_sessions(valid_access_log(spark, data_dir, ["host", "ts", "endpoint"])))
