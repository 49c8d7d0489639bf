"""The reports restated as DuckDB SQL over the raw tables.

Each constant computes, from the raw tables (``access_log``, ``log_stream``
or ``access_records``), what the job of the same name computes.  The SQL
matches lines with the grammar as written, which the Spark code replaces by a
faster form, and has its own date arithmetic, so a comparison checks the
ingest rules as well as the aggregate.  The test suite runs both on the same
parquet tables and compares the results.
"""

from __future__ import annotations

from logweave.functions.clf import LINE_PATTERN, MAX_OFFSET_MINUTES, STAMP_PATTERN

_LINE = LINE_PATTERN.replace("'", "''")
_STAMP = STAMP_PATTERN[1:-2]

# access_log tagged valid or rejected with its typed record (DuckDB).
PARSED_ACCESS_LOG = f"""
WITH __g AS (
  SELECT *,
    regexp_extract(value, '{_LINE}',
      ['host','client_identd','user_id','stamp','method','endpoint','protocol','code','size']) AS g
  FROM access_log
), __m AS (
  SELECT *, g.host <> '' AS matched,
    g.host <> '' AND regexp_full_match(g.stamp, '{_STAMP}') AS well_formed
  FROM __g
), __p AS (
  SELECT *,
    CASE WHEN well_formed THEN TRY_CAST(substr(g.stamp, 1, 2) AS INT) END AS d,
    CASE WHEN well_formed THEN list_position(
      ['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
      upper(substr(g.stamp, 4, 3))) END AS mo,
    CASE WHEN well_formed THEN TRY_CAST(substr(g.stamp, 8, 4) AS INT) END AS y,
    CASE WHEN well_formed THEN TRY_CAST(substr(g.stamp, 13, 2) AS INT) END AS hh,
    CASE WHEN well_formed THEN TRY_CAST(substr(g.stamp, 16, 2) AS INT) END AS mi,
    CASE WHEN well_formed THEN TRY_CAST(substr(g.stamp, 19, 2) AS INT) END AS ss,
    CASE WHEN well_formed THEN (CASE WHEN substr(g.stamp, 22, 1) = '-' THEN -1 ELSE 1 END)
      * (TRY_CAST(substr(g.stamp, 23, 2) AS INT) * 60 + TRY_CAST(substr(g.stamp, 25, 2) AS INT)) END AS off_min,
    CASE WHEN well_formed THEN TRY_CAST(substr(g.stamp, 25, 2) AS INT) END AS off_mm
  FROM __m
), __t AS (
  SELECT *,
    CASE WHEN mo IS NOT NULL AND y >= 1 AND hh <= 23 AND mi <= 59 AND ss <= 59 AND off_mm <= 59
              AND abs(off_min) <= {MAX_OFFSET_MINUTES}
         THEN try(make_timestamp(y, mo, d, hh, mi, ss)) END AS wall
  FROM __p
), tagged AS (
  SELECT * EXCLUDE (value, g, matched, well_formed, d, mo, y, hh, mi, ss, off_min, off_mm, wall),
    value AS raw_line,
    wall IS NOT NULL AS is_valid,
    CASE WHEN NOT matched THEN 'pattern' WHEN wall IS NULL THEN 'timestamp' END AS reject_reason,
    CASE WHEN wall IS NOT NULL THEN g.host END AS host,
    CASE WHEN wall IS NOT NULL THEN g.client_identd END AS client_identd,
    CASE WHEN wall IS NOT NULL THEN g.user_id END AS user_id,
    CASE WHEN wall IS NOT NULL THEN CAST(epoch(wall) AS BIGINT) - 60 * off_min END AS ts_epoch,
    wall AS ts_local,
    CASE WHEN wall IS NOT NULL THEN substr(g.stamp, 22, 5) END AS utc_offset,
    CASE WHEN wall IS NOT NULL THEN g.method END AS method,
    CASE WHEN wall IS NOT NULL THEN g.endpoint END AS endpoint,
    CASE WHEN wall IS NOT NULL THEN g.protocol END AS protocol,
    CASE WHEN wall IS NOT NULL THEN TRY_CAST(g.code AS INT) END AS response_code,
    CASE WHEN wall IS NOT NULL THEN
      CASE WHEN regexp_full_match(g.size, '[+\\-]?[0-9]+') THEN coalesce(try_cast(g.size AS BIGINT), 0)
           ELSE 0 END END AS content_size
  FROM __t
), logs AS (
  SELECT * FROM tagged WHERE is_valid
)
"""


# The same parse over the collector feed (log_stream), keyed by event_offset.
PARSED_LOG_STREAM = PARSED_ACCESS_LOG.replace("FROM access_log", "FROM log_stream")


def _q(body: str) -> str:
    return PARSED_ACCESS_LOG + body


def _s(body: str) -> str:
    return PARSED_LOG_STREAM + body


VALID_LOGS = _q(
    "SELECT line_id, host, client_identd, user_id, to_timestamp(ts_epoch) AS ts, ts_local, utc_offset, method, "
    "endpoint, protocol, response_code, content_size FROM logs"
)
REJECTED_LOGS = _q("SELECT line_id, raw_line, reject_reason FROM tagged WHERE NOT is_valid")
INGEST_COUNTS = _q(
    "SELECT count(*) AS total_lines, count(*) FILTER (is_valid) AS valid_lines, "
    "count(*) FILTER (NOT is_valid) AS rejected_lines FROM tagged"
)
REJECTED_SAMPLE = _q(
    "SELECT line_id, raw_line, reject_reason FROM tagged WHERE NOT is_valid "
    "ORDER BY raw_line, line_id LIMIT 10"
)
INGEST_QUALITY_PER_FILE = _q(
    "SELECT source_file, count(*) AS total_lines, count(*) FILTER (is_valid) AS valid_lines, "
    "count(*) FILTER (reject_reason = 'pattern') AS pattern_rejects, "
    "count(*) FILTER (reject_reason = 'timestamp') AS timestamp_rejects FROM tagged GROUP BY 1"
)
FILTER_LOGS = _q("SELECT line_id, raw_line AS value FROM logs WHERE method = 'POST'")
FILTER_AUDIT = _q(
    "SELECT count(*) FILTER (is_valid) AS recognized, count(*) FILTER (NOT is_valid) AS erroneous, "
    "count(*) FILTER (is_valid AND method IS DISTINCT FROM 'POST') AS filtered_out FROM tagged"
)
EXTRACT_TIME_RANGE = _q(
    "SELECT line_id, raw_line AS value FROM logs WHERE ts_epoch BETWEEN "
    "epoch(TIMESTAMP '2025-07-10 04:00:00') AND epoch(TIMESTAMP '2025-07-20 04:00:00')"
)
CONTENT_SIZE_STATS = _q(
    "SELECT min(content_size) AS min_size, max(content_size) AS max_size, "
    "CAST(CASE WHEN count(*) > 0 THEN trunc(sum(CAST(content_size AS HUGEINT)) / count(*)) END AS BIGINT) "
    "AS avg_size FROM logs"
)
RESPONSE_CODE_COUNTS = _q("SELECT response_code, count(*) AS requests FROM logs GROUP BY 1")
FREQUENT_HOSTS = _q("SELECT host FROM logs GROUP BY 1 HAVING count(*) > 10 ORDER BY 1 LIMIT 20")
TOP_ENDPOINTS = _q(
    "SELECT endpoint, count(*) AS requests FROM logs GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
TOP_ERROR_ENDPOINTS = _q(
    "SELECT endpoint, count(*) AS errors FROM logs WHERE response_code <> 200 "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
REQUESTS_PER_DAY = _q(
    "SELECT CAST(day(ts_local) AS INT) AS day, count(*) AS requests FROM logs GROUP BY 1"
)
UNIQUE_HOSTS = _q("SELECT count(DISTINCT host) AS unique_hosts FROM logs")
UNIQUE_HOSTS_PER_DAY = _q(
    "SELECT CAST(day(ts_local) AS INT) AS day, count(DISTINCT host) AS unique_hosts FROM logs GROUP BY 1"
)
AVG_REQUESTS_PER_HOST_PER_DAY = _q(
    "SELECT CAST(day(ts_local) AS INT) AS day, count(*) // count(DISTINCT host) AS avg_requests "
    "FROM logs GROUP BY 1"
)
TOP_404_HOSTS = _q(
    "SELECT host, count(*) FILTER (response_code = 404) AS not_found FROM logs "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 25"
)
NOT_FOUND_PER_DAY = _q(
    "SELECT CAST(day(ts_local) AS INT) AS day, count(*) FILTER (response_code = 404) AS not_found "
    "FROM logs GROUP BY 1"
)
NOT_FOUND_PER_HOUR = _q(
    "SELECT CAST(hour(ts_local) AS INT) AS hour, count(*) FILTER (response_code = 404) AS not_found "
    "FROM logs GROUP BY 1"
)
AVG_REQUESTS_PER_WEEKDAY = _q(
    "SELECT dayname(ts_local) AS weekday, count(*) // count(DISTINCT CAST(ts_local AS DATE)) "
    "AS avg_requests FROM logs GROUP BY 1"
)
RESPONSE_CODE_SHARE = _q(
    "SELECT response_code, count(*) AS requests, "
    "CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share FROM logs GROUP BY 1"
)
REQUESTS_PER_DATE = _q(
    "SELECT CAST(ts_local AS DATE) AS date, count(*) AS requests FROM logs GROUP BY 1"
)
UNIQUE_HOSTS_PER_DATE = _q(
    "SELECT CAST(ts_local AS DATE) AS date, count(DISTINCT host) AS unique_hosts FROM logs GROUP BY 1"
)
NOT_FOUND_PER_DATE = _q(
    "SELECT CAST(ts_local AS DATE) AS date, count(*) FILTER (response_code = 404) AS not_found "
    "FROM logs GROUP BY 1"
)
STATUS_CLASS_PER_DATE = _q(
    "SELECT CAST(ts_local AS DATE) AS date, substr(CAST(response_code AS VARCHAR), 1, 1) || 'xx' "
    "AS status_class, count(*) AS requests FROM logs GROUP BY 1, 2"
)
BYTES_PER_DATE = _q(
    "SELECT CAST(ts_local AS DATE) AS date, count(*) AS requests, "
    "CAST(sum(content_size) AS BIGINT) AS bytes FROM logs GROUP BY 1"
)
WEEKDAY_HOUR_HEATMAP = _q(
    "SELECT dayname(ts_local) AS weekday, CAST(hour(ts_local) AS INT) AS hour, count(*) AS requests "
    "FROM logs GROUP BY 1, 2"
)
TOP_HOSTS = _q(
    "SELECT host, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes FROM logs "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
TOP_HOSTS_BY_BYTES = _q(
    "SELECT host, CAST(sum(content_size) AS BIGINT) AS bytes, count(*) AS requests FROM logs "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
ENDPOINT_ERROR_RATES = _q(
    "SELECT endpoint, count(*) AS requests, count(*) FILTER (response_code <> 200) AS errors, "
    "CAST(count(*) FILTER (response_code <> 200) AS DOUBLE) / count(*) AS error_rate "
    "FROM logs GROUP BY 1 HAVING count(*) >= 100"
)
HOST_FIRST_LAST_SEEN = _q(
    "SELECT host, to_timestamp(min(ts_epoch)) AS first_seen, to_timestamp(max(ts_epoch)) AS last_seen, "
    "count(*) AS requests, count(DISTINCT CAST(ts_local AS DATE)) AS active_dates FROM logs GROUP BY 1"
)
NEW_HOSTS_PER_DATE = _q(
    "SELECT date, count(*) AS new_hosts FROM "
    "(SELECT host, min(CAST(ts_local AS DATE)) AS date FROM logs GROUP BY 1) GROUP BY 1"
)
REQUESTS_PER_MINUTE_PEAKS = _q(
    "SELECT to_timestamp(ts_epoch - ts_epoch % 60) AS minute, count(*) AS requests FROM logs "
    "GROUP BY ts_epoch - ts_epoch % 60 ORDER BY 2 DESC, 1 LIMIT 10"
)
ROLLING_7DAY_REQUESTS = _q(
    "SELECT date, requests, CAST(sum(requests) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAY "
    "PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_7d FROM "
    "(SELECT CAST(ts_local AS DATE) AS date, count(*) AS requests FROM logs GROUP BY 1)"
)
DUPLICATE_LINES = (
    "SELECT value, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id "
    "FROM access_log GROUP BY 1 HAVING count(*) >= 2"
)
METHOD_PROTOCOL_COUNTS = _q(
    "SELECT method, protocol, count(*) AS requests FROM logs GROUP BY 1, 2"
)
TOP_NOT_FOUND_ENDPOINTS = _q(
    "SELECT endpoint, count(*) AS not_found FROM logs WHERE response_code = 404 "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
ERROR_SPIKE_HOURS = _q(
    "SELECT date, hour, not_found FROM (SELECT *, avg(not_found) OVER () AS m, "
    "stddev_pop(not_found) OVER () AS s FROM (SELECT CAST(ts_local AS DATE) AS date, "
    "CAST(hour(ts_local) AS INT) AS hour, count(*) FILTER (response_code = 404) AS not_found "
    "FROM logs GROUP BY 1, 2)) WHERE not_found > m + 3 * s"
)
TOP_USERS = _q(
    "SELECT user_id, count(*) AS requests, count(DISTINCT host) AS hosts FROM logs "
    "WHERE user_id <> '-' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
HOST_CASE_VARIANTS = _q(
    "SELECT lower(host) AS host_lower, count(DISTINCT host) AS spellings, count(*) AS requests "
    "FROM logs GROUP BY 1 HAVING count(DISTINCT host) >= 2"
)
REQUESTS_PER_COLLECTOR_DATE = _q(
    "SELECT split_part(source_file, '/', 1) AS collector, CAST(ts_local AS DATE) AS date, "
    "count(*) FILTER (is_valid) AS requests, CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes, "
    "count(*) FILTER (NOT is_valid) AS rejects FROM tagged GROUP BY 1, 2"
)
DEDUPE_ACCESS_RECORDS = (
    "SELECT DISTINCT record_id, host, client_identd, user_id, ts, utc_offset, "
    "method, endpoint, protocol, response_code, content_size FROM access_records"
)

INGEST_LOGS = _q(
    "SELECT line_id, raw_line, is_valid, reject_reason, host, client_identd, user_id, "
    "to_timestamp(ts_epoch) AS ts, ts_local, utc_offset, method, endpoint, protocol, response_code, "
    "content_size FROM tagged"
)
INCREMENTAL_INGEST = VALID_LOGS
SCAN_LOG_LINES = "SELECT source_file, value FROM access_log"
UPSERT_DAILY_TRAFFIC = _q(
    "SELECT CAST(ts_local AS DATE) AS date, count(*) AS requests, "
    "count(*) FILTER (response_code = 404) AS not_found, CAST(sum(content_size) AS BIGINT) AS bytes, "
    "count(DISTINCT host) AS unique_hosts FROM logs GROUP BY 1"
)
TRAFFIC_REPORT = _q(
    "SELECT 'lines' AS section, k AS key, CAST(v AS DOUBLE) AS value FROM (SELECT 'total' AS k, "
    "count(*) AS v FROM tagged UNION ALL SELECT 'valid', count(*) FILTER (is_valid) FROM tagged "
    "UNION ALL SELECT 'rejected', count(*) FILTER (NOT is_valid) FROM tagged) "
    "UNION ALL SELECT 'status', CAST(response_code AS VARCHAR), CAST(count(*) AS DOUBLE) FROM logs GROUP BY 2 "
    "UNION ALL SELECT 'status_share', CAST(response_code AS VARCHAR), "
    "CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () FROM logs GROUP BY 2 "
    "UNION ALL SELECT 'requests_per_day', CAST(day(ts_local) AS VARCHAR), CAST(count(*) AS DOUBLE) "
    "FROM logs GROUP BY 2 "
    "UNION ALL SELECT 'not_found_per_day', CAST(day(ts_local) AS VARCHAR), "
    "CAST(count(*) FILTER (response_code = 404) AS DOUBLE) FROM logs GROUP BY 2 "
    "UNION ALL SELECT 'avg_requests_per_host_per_day', CAST(day(ts_local) AS VARCHAR), "
    "CAST(count(*) // count(DISTINCT host) AS DOUBLE) FROM logs GROUP BY 2 "
    "UNION ALL SELECT 'avg_requests_per_weekday', dayname(ts_local), "
    "CAST(count(*) // count(DISTINCT CAST(ts_local AS DATE)) AS DOUBLE) FROM logs GROUP BY 2"
)
HOST_SESSIONS = _q(
    "SELECT host, to_timestamp(min(ts_epoch)) AS session_start, to_timestamp(max(ts_epoch)) AS session_end, "
    "count(*) AS requests, count(DISTINCT endpoint) AS endpoints FROM ("
    "SELECT *, sum(CASE WHEN prev IS NULL OR ts_epoch - prev > 1800 THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY host ORDER BY ts_epoch ROWS UNBOUNDED PRECEDING) AS sid FROM ("
    "SELECT *, lag(ts_epoch) OVER (PARTITION BY host ORDER BY ts_epoch) AS prev FROM logs)) "
    "GROUP BY host, sid"
)
SESSION_LENGTH_STATS = _q(
    "SELECT CAST(arg_min(ts_local, ts_epoch) AS DATE) AS date_first, host, sid, count(*) AS n, "
    "max(ts_epoch) - min(ts_epoch) AS secs FROM ("
    "SELECT *, sum(CASE WHEN prev IS NULL OR ts_epoch - prev > 1800 THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY host ORDER BY ts_epoch ROWS UNBOUNDED PRECEDING) AS sid FROM ("
    "SELECT *, lag(ts_epoch) OVER (PARTITION BY host ORDER BY ts_epoch) AS prev FROM logs)) "
    "GROUP BY host, sid"
).replace(
    "SELECT CAST(arg_min(ts_local, ts_epoch) AS DATE) AS date_first",
    "SELECT date_first AS date, count(*) AS sessions, avg(n) AS avg_requests, avg(secs) AS avg_seconds "
    "FROM (SELECT CAST(arg_min(ts_local, ts_epoch) AS DATE) AS date_first",
) + ") GROUP BY 1"
HOST_FEATURES = _q(
    "SELECT host, count(*) AS requests, count(DISTINCT endpoint) AS distinct_endpoints, "
    "CAST(count(*) FILTER (method = 'HEAD') AS DOUBLE) / count(*) AS head_share, "
    "bool_or(endpoint = '/robots.txt') AS fetched_robots, "
    "CAST(count(*) FILTER (response_code = 404) AS DOUBLE) / count(*) AS not_found_share, "
    "CAST(count(DISTINCT hour(ts_local)) AS INT) AS active_hours, "
    "CAST(count(*) FILTER (hour(ts_local) < 6) AS DOUBLE) / count(*) AS night_share "
    "FROM logs GROUP BY 1"
)
_SESSION_ROWS = (
    "SELECT *, sum(CASE WHEN prev IS NULL OR ts_epoch - prev > 1800 THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY host ORDER BY ts_epoch, line_id ROWS UNBOUNDED PRECEDING) AS sid FROM ("
    "SELECT *, lag(ts_epoch) OVER (PARTITION BY host ORDER BY ts_epoch, line_id) AS prev FROM logs)"
)
ENTRY_EXIT_ENDPOINTS = _q(
    "SELECT endpoint, sum(CAST(a = 1 AS INT)) AS entries, sum(CAST(z = 1 AS INT)) AS exits, "
    "sum(CAST(a = 1 AND z = 1 AS INT)) AS bounces FROM (SELECT endpoint, "
    "row_number() OVER (PARTITION BY host, sid ORDER BY ts_epoch, line_id) AS a, "
    "row_number() OVER (PARTITION BY host, sid ORDER BY ts_epoch DESC, line_id DESC) AS z "
    f"FROM ({_SESSION_ROWS})) WHERE a = 1 OR z = 1 GROUP BY 1"
)
HOST_RETENTION_WEEKS = _q(
    "SELECT first_week, CAST((week - first_week) / 7 AS INT) AS weeks_later, count(DISTINCT host) AS hosts FROM ("
    "SELECT host, week, min(week) OVER (PARTITION BY host) AS first_week FROM ("
    "SELECT host, CAST(ts_local AS DATE) - CAST(isodow(ts_local) - 1 AS INT) AS week FROM logs)) GROUP BY 1, 2"
)
COLLECTOR_GAP_REPORT = (
    "SELECT collector, seq + 1 AS first_missing, after - 1 AS last_missing, after - seq - 1 AS missing_lines, "
    "seen AS seen_before, seen_next AS seen_after FROM (SELECT *, lead(seq) OVER w AS after, lead(seen) OVER w AS seen_next "
    "FROM (SELECT collector, seq, min(arrival_ts) AS seen FROM delivery_log GROUP BY 1, 2) "
    "WINDOW w AS (PARTITION BY collector ORDER BY seq)) WHERE after > seq + 1"
)

# Combined Log Format lines of one or both tables, tagged and typed in the same way.
_QUOTED = r'"((?:[^"\\]|\\.)*)"'


def _combined(source: str, body: str) -> str:
    parsed = PARSED_ACCESS_LOG.replace(_LINE, _LINE[:-2] + rf" {_QUOTED} {_QUOTED}(?: (\d+))?\z")
    parsed = parsed.replace("'size']", "'size','referrer','user_agent','duration']").replace("FROM access_log", f"FROM ({source})")
    more = ", ".join(f"CASE WHEN wall IS NOT NULL THEN {v} END AS {c}" for c, v in [
        ("referrer", "g.referrer"), ("user_agent", "g.user_agent"), ("duration_us", "TRY_CAST(g.duration AS BIGINT)")])
    return parsed.replace("AS content_size\n", f"AS content_size, {more}\n") + body


_ONE = "SELECT line_id, value FROM combined_log"
_BOTH = _ONE + " UNION ALL SELECT line_id, value FROM access_log"
INGEST_COMBINED_LOGS = _combined(
    _ONE, "SELECT line_id, raw_line, is_valid, reject_reason, host, client_identd, user_id, to_timestamp(ts_epoch) AS ts, ts_local, "
    "utc_offset, method, endpoint, protocol, response_code, content_size, referrer, user_agent, duration_us FROM tagged")
USER_AGENT_COUNTS = _combined(_BOTH, "SELECT user_agent, count(*) AS requests, count(DISTINCT host) AS hosts FROM logs GROUP BY 1")
REFERRER_TOP_SOURCES = _combined(
    _BOTH, "SELECT translate(regexp_replace(regexp_replace(regexp_extract(referrer, '^(?i:https?)://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''), "
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site, count(*) AS requests FROM logs "
    "GROUP BY 1 HAVING site <> '' ORDER BY 2 DESC, 1 LIMIT 10")
UNIFY_ACCESS_SOURCES = _q(
    "SELECT 'log' AS source, line_id AS id, host, client_identd, user_id, to_timestamp(ts_epoch) AS ts, "
    "ts_local, utc_offset, method, endpoint, protocol, response_code, content_size FROM logs "
    "UNION ALL SELECT DISTINCT 'records', record_id, host, coalesce(client_identd, '-'), "
    "coalesce(user_id, '-'), ts, CAST(timezone('UTC', ts) AS TIMESTAMP) + to_seconds("
    "(CASE WHEN substr(utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END) * "
    "(CAST(substr(utc_offset, 2, 2) AS INT) * 3600 + CAST(substr(utc_offset, 4, 2) AS INT) * 60)), "
    "utc_offset, method, endpoint, coalesce(protocol, ''), response_code, coalesce(content_size, 0) "
    "FROM access_records"
)
STREAM_INGEST_LOGS = _s(
    "SELECT event_offset, arrival_ts, collector, host, client_identd, user_id, to_timestamp(ts_epoch) AS ts, "
    "ts_local, utc_offset, method, endpoint, protocol, response_code, content_size FROM logs"
)
STREAM_HOURLY_REQUESTS = _s(
    "SELECT to_timestamp(ts_epoch - ts_epoch % 3600) AS window_start, count(*) AS requests, "
    "count(*) FILTER (response_code = 404) AS not_found FROM logs GROUP BY ts_epoch - ts_epoch % 3600"
)
STREAM_DEDUP_LINES = (
    "SELECT min(event_offset) AS event_offset, arg_min(arrival_ts, event_offset) AS arrival_ts, value "
    "FROM log_stream GROUP BY value"
)
STREAM_NOT_FOUND_WINDOWS = _s(
    "SELECT to_timestamp(ts_epoch - ts_epoch % 300) AS window_start, "
    "count(*) FILTER (response_code = 404) AS not_found, count(*) AS requests FROM logs "
    "GROUP BY ts_epoch - ts_epoch % 300 HAVING count(*) FILTER (response_code = 404) >= 1"
)
STREAM_UNIQUE_HOSTS_PER_DATE = _s(
    "SELECT CAST(ts_local AS DATE) AS date, count(DISTINCT host) AS unique_hosts FROM logs GROUP BY 1"
)
STREAM_ARRIVAL_LAG = _s(
    "SELECT collector, count(*) AS lines, "
    "count(*) FILTER (floor((epoch_us(arrival_ts) - ts_epoch * 1000000) / 1000000) > 7200) AS late_lines, "
    "CAST(max(floor((epoch_us(arrival_ts) - ts_epoch * 1000000) / 1000000)) AS BIGINT) AS max_lag_seconds "
    "FROM logs GROUP BY 1"
)
_FIRST_DELIVERIES = "WHERE event_offset IN (SELECT min(event_offset) FROM log_stream GROUP BY value)"
STREAM_DAILY_UPSERT = _s(
    "SELECT CAST(ts_local AS DATE) AS date, count(*) AS requests, "
    "count(*) FILTER (response_code = 404) AS not_found, CAST(sum(content_size) AS BIGINT) AS bytes "
    f"FROM logs {_FIRST_DELIVERIES} GROUP BY 1"
)
STREAM_SESSIONS = _s(
    "SELECT host, to_timestamp(min(ts_epoch)) AS session_start, to_timestamp(max(ts_epoch)) AS session_end, "
    "count(*) AS requests FROM ("
    "SELECT *, sum(CASE WHEN prev IS NULL OR ts_epoch - prev > 1800 THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY host ORDER BY ts_epoch ROWS UNBOUNDED PRECEDING) AS sid FROM ("
    f"SELECT *, lag(ts_epoch) OVER (PARTITION BY host ORDER BY ts_epoch) AS prev FROM logs {_FIRST_DELIVERIES})) "
    "GROUP BY host, sid"
)
EXPORT_CLF = (
    "SELECT record_id, host || ' ' || coalesce(client_identd, '-') || ' ' || coalesce(user_id, '-') || ' [' "
    "|| strftime(CAST(timezone('UTC', ts) AS TIMESTAMP) + to_seconds("
    "(CASE WHEN substr(utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END) * "
    "(CAST(substr(utc_offset, 2, 2) AS INT) * 3600 + CAST(substr(utc_offset, 4, 2) AS INT) * 60)), "
    "'%d/%b/%Y:%H:%M:%S') || ' ' || utc_offset || '] \"' || method || ' ' || endpoint || ' ' "
    "|| coalesce(protocol, '') || '\" ' || CAST(response_code AS VARCHAR) || ' ' "
    "|| CAST(coalesce(content_size, 0) AS VARCHAR) AS line FROM access_records"
)
TOP_ENDPOINTS_BY_BYTES = _q(
    "SELECT endpoint, CAST(sum(content_size) AS BIGINT) AS bytes, count(*) AS requests FROM logs "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
PEAK_HOUR_PER_DATE = _q(
    "SELECT date, hour, requests FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY requests DESC, "
    "hour) AS rk FROM (SELECT CAST(ts_local AS DATE) AS date, CAST(hour(ts_local) AS INT) AS hour, "
    "count(*) AS requests FROM logs GROUP BY 1, 2)) WHERE rk = 1"
)
