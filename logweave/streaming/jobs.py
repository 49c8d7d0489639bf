"""Streaming jobs over the collector feed.

Each job has a ``start_*`` function that takes the feed (a streaming
DataFrame from ``logweave.streaming.feed.read_feed``) and an output folder,
starts the query with its checkpoint in ``<out>/checkpoint`` and returns the
``StreamingQuery``; a matching ``read_*`` function reads the job's result
table from ``<out>/table``.  Stopping a query and starting it again on the
same folder resumes from the checkpoint without losing or repeating a line.

Event time is the request instant ``ts`` parsed from each line.  Jobs that
must count late lines however late they are keep their aggregation state
without a watermark; for the windowed, per-date and per-collector jobs that
state has one row per window (hour, five minutes), date or collector, so it
stays small however much data flows through.  Two jobs keep larger state
because their result needs it: the redelivery filter remembers every
distinct line by its SHA-256, and sessions keep one row per host and half hour.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.clf import RECORD_FIELDS
from logweave.operators import ingest, sessions
from logweave.streaming.feed import (
    append_files,
    batch_log_sink,
    read_latest,
    run_foreach_batch,
)

FEED_KEYS = ["event_offset", "arrival_ts", "collector"]


def _table(out: str) -> str:
    return f"{out}/table"


def _checkpoint(out: str) -> str:
    return f"{out}/checkpoint"


def parsed(feed: DataFrame) -> DataFrame:
    """Feed rows tagged valid or rejected, with their typed records."""
    return ingest.ingest(feed, keep=FEED_KEYS)


def valid(feed: DataFrame) -> DataFrame:
    return ingest.valid_records(parsed(feed), keep=FEED_KEYS)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """The feed without redelivered lines (state: one SHA-256 per distinct line)."""
    return feed.withColumn("digest", F.unhex(F.sha2("value", 256))).dropDuplicates(["digest"]).drop("digest")


# ------------------------------------------------------------------ ingest


def start_ingest(feed: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Append parsed lines to the request table; rejected lines go to its quarantine part.

    One exactly-once file sink, partitioned by ``is_valid``: the
    ``is_valid=true`` part is the request table, ``is_valid=false`` the
    quarantine with raw text and reason.
    """
    return append_files(parsed(feed), _table(out), _checkpoint(out), ["is_valid"], trigger)


_REQUEST_SCHEMA = (
    "event_offset bigint, arrival_ts timestamp, collector string, host string, client_identd string, "
    "user_id string, ts timestamp, ts_local timestamp_ntz, utc_offset string, method string, "
    "endpoint string, protocol string, response_code int, content_size bigint"
)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when no micro-batch has written it yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_ingest(spark: SparkSession, out: str) -> DataFrame:
    t = _read_or_none(spark, _table(out))
    if t is None:
        return spark.createDataFrame([], _REQUEST_SCHEMA)
    return t.where(F.col("is_valid") == "true").select(*FEED_KEYS, *RECORD_FIELDS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    t = _read_or_none(spark, _table(out))
    if t is None:
        return spark.createDataFrame(
            [], "event_offset bigint, arrival_ts timestamp, collector string, raw_line string, reject_reason string"
        )
    return t.where(F.col("is_valid") == "false").select(*FEED_KEYS, "raw_line", "reject_reason")


# ------------------------------------------------------------------ event-time windows


def start_hourly_requests(feed: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Requests and 404s per UTC hour of ``ts``, late lines included."""
    agg = valid(feed).groupBy(F.window("ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("response_code") == 404).alias("not_found"),
    )

    def prepare(b: DataFrame) -> DataFrame:
        return b.select(F.col("window.start").alias("window_start"), "requests", "not_found")

    return run_foreach_batch(agg, "update", batch_log_sink(_table(out), prepare), _checkpoint(out), trigger)


def read_hourly_requests(spark: SparkSession, out: str) -> DataFrame:
    return _latest(spark, out, "window_start timestamp, requests bigint, not_found bigint")


def start_watermarked_hourly(
    feed: DataFrame, out: str, delay: str = "2 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Hourly request counts that drop lines more than ``delay`` behind the newest event.

    The watermark trails the largest ``ts`` seen by ``delay``.  Requests are
    counted per second, so that a line is dropped for its own lag and not only
    once its whole hour is over; ``read_watermarked_hourly`` adds the seconds up.
    """
    agg = (
        valid(feed)
        .withWatermark("ts", delay)
        .groupBy(F.window("ts", "1 second"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )

    def prepare(b: DataFrame) -> DataFrame:
        return b.select(F.col("window.start").alias("second"), "requests")

    return run_foreach_batch(agg, "update", batch_log_sink(_table(out), prepare), _checkpoint(out), trigger)


def read_watermarked_hourly(spark: SparkSession, out: str) -> DataFrame:
    seconds = _latest(spark, out, "second timestamp, requests bigint")
    hours = seconds.groupBy(F.window("second", "1 hour")).agg(F.sum("requests").alias("requests"))
    return hours.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "requests")


def start_not_found_windows(feed: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """404s and all requests per five-minute event-time window."""
    agg = valid(feed).groupBy(F.window("ts", "5 minutes")).agg(
        F.count_if(F.col("response_code") == 404).alias("not_found"),
        F.count(F.lit(1)).alias("requests"),
    )

    def prepare(b: DataFrame) -> DataFrame:
        return b.select(F.col("window.start").alias("window_start"), "not_found", "requests")

    return run_foreach_batch(agg, "update", batch_log_sink(_table(out), prepare), _checkpoint(out), trigger)


def read_not_found_windows(spark: SparkSession, out: str) -> DataFrame:
    """Windows with at least one 404 (the alerting feed)."""
    t = _latest(spark, out, "window_start timestamp, not_found bigint, requests bigint")
    return t.where(F.col("not_found") >= 1)


# ------------------------------------------------------------------ per-date and per-collector state


def start_unique_hosts_per_date(feed: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Exact distinct hosts per local date: dedupe (date, host), then count per date."""
    pairs = valid(feed).select(F.col("ts_local").cast("date").alias("date"), "host")
    agg = pairs.dropDuplicates(["date", "host"]).groupBy("date").agg(F.count(F.lit(1)).alias("unique_hosts"))
    return run_foreach_batch(agg, "update", batch_log_sink(_table(out)), _checkpoint(out), trigger)


def read_unique_hosts_per_date(spark: SparkSession, out: str) -> DataFrame:
    return _latest(spark, out, "date date, unique_hosts bigint")


def arrival_lag_seconds() -> Column:
    """``arrival_ts - ts`` in whole seconds, rounded down."""
    micros = F.unix_micros("arrival_ts") - F.unix_micros("ts")
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("long")


def start_arrival_lag(
    feed: DataFrame, out: str, late_after_seconds: int = 7200, trigger: dict | None = None
) -> StreamingQuery:
    """Per collector: lines, lines later than ``late_after_seconds``, greatest lag."""
    lag = arrival_lag_seconds()
    agg = valid(feed).groupBy("collector").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > late_after_seconds).alias("late_lines"),
        F.max(lag).alias("max_lag_seconds"),
    )
    return run_foreach_batch(agg, "update", batch_log_sink(_table(out)), _checkpoint(out), trigger)


def read_arrival_lag(spark: SparkSession, out: str) -> DataFrame:
    return _latest(spark, out, "collector string, lines bigint, late_lines bigint, max_lag_seconds bigint")


def start_daily_upsert(feed: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Per local date requests, 404s and bytes, ignoring redelivered lines; upserted by date."""
    v = valid(first_deliveries(feed))
    agg = v.groupBy(F.col("ts_local").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("response_code") == 404).alias("not_found"),
        F.sum(F.col("content_size").cast("decimal(38,0)")).cast("bigint").alias("bytes"),
    )
    return run_foreach_batch(agg, "update", batch_log_sink(_table(out)), _checkpoint(out), trigger)


def read_daily_upsert(spark: SparkSession, out: str) -> DataFrame:
    return _latest(spark, out, "date date, requests bigint, not_found bigint, bytes bigint")


# ------------------------------------------------------------------ redeliveries and sessions


def start_dedup_lines(feed: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """The first delivery (least ``event_offset``) of each distinct line text.

    State holds one entry per distinct text: the least (offset, arrival) seen
    so far.  Each micro-batch appends the entries it touched to a log; the
    result keeps the least entry per text.
    """
    agg = feed.groupBy("value").agg(F.min(F.struct("event_offset", "arrival_ts")).alias("first"))
    return run_foreach_batch(agg, "update", batch_log_sink(_table(out)), _checkpoint(out), trigger)


def read_dedup_lines(spark: SparkSession, out: str) -> DataFrame:
    log = _read_or_none(spark, _table(out))
    if log is None:
        return spark.createDataFrame([], "event_offset bigint, arrival_ts timestamp, value string")
    first = log.groupBy("value").agg(F.min("first").alias("first"))
    return first.select(
        F.col("first.event_offset").alias("event_offset"),
        F.col("first.arrival_ts").alias("arrival_ts"),
        "value",
    )


def start_sessions(
    feed: DataFrame, out: str, gap_seconds: int = sessions.GAP_SECONDS, trigger: dict | None = None
) -> StreamingQuery:
    """Per-host sessions ended by more than ``gap_seconds`` of silence, over first deliveries.

    The stream keeps first, last and number of requests per host and time
    bucket, so a busy host is spread over its buckets and a late request
    changes one row.  ``read_sessions`` stitches the buckets together.
    """
    buckets = valid(first_deliveries(feed)).groupBy("host", sessions.bucket_of(gap_seconds)).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("requests")
    )
    return run_foreach_batch(buckets, "update", batch_log_sink(_table(out)), _checkpoint(out), trigger)


def read_sessions(spark: SparkSession, out: str, gap_seconds: int = sessions.GAP_SECONDS) -> DataFrame:
    """The sessions so far; ``gap_seconds`` must be that of ``start_sessions``."""
    log = _read_or_none(spark, _table(out))
    if log is None:
        return spark.createDataFrame([], "host string, session_start timestamp, session_end timestamp, requests bigint")
    return sessions.stitch(read_latest(log, ["host", "bucket"]), gap_seconds).groupBy("host", "session_start").agg(
        F.max("last_ts").alias("session_end"), F.sum("requests").alias("requests")
    )


def start_closed_sessions(
    feed: DataFrame, out: str, gap_seconds: int = sessions.GAP_SECONDS, late_seconds: int = 3 * 86400, trigger: dict | None = None
) -> StreamingQuery:
    """Per-host sessions, each emitted once when no line can change it any more.

    Lines count if they arrive at most ``late_seconds`` after their request and
    not before it; equal lines count once.  The watermark trails the newest
    request by ``late_seconds``, so a counted line is never behind it as long as
    the feed is in order of arrival.  It ends a session once the gap after it is
    over, and drops the state of the session and of its lines.
    """
    lag = F.unix_micros("arrival_ts") - F.unix_micros("ts")
    lines = ingest.ingest(feed, keep=["arrival_ts"], fields=["host", "ts"]).where("is_valid").where(lag.between(0, late_seconds * 1_000_000))
    first = (
        lines.select("host", "ts", F.unhex(F.sha2("raw_line", 256)).alias("digest"))
        .withWatermark("ts", f"{late_seconds} seconds")
        .dropDuplicates(["ts", "digest"])
    )
    # Requests are stamped in whole seconds: a millisecond more keeps a gap of exactly gap_seconds inside a session.
    window = F.session_window("ts", f"{gap_seconds} seconds 1 millisecond")
    closed = first.groupBy("host", window.alias("session")).agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("requests"))
    closed = closed.select("host", F.col("session.start").alias("session_start"), "session_end", "requests")
    return append_files(closed, _table(out), _checkpoint(out), trigger=trigger)


def read_closed_sessions(spark: SparkSession, out: str) -> DataFrame:
    table = _read_or_none(spark, _table(out))
    return spark.createDataFrame([], "host string, session_start timestamp, session_end timestamp, requests bigint") if table is None else table


def _latest(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The newest row per value of the first column of ``schema``."""
    log = _read_or_none(spark, _table(out))
    if log is None:
        return spark.createDataFrame([], schema)
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    return read_latest(log, names[:1]).select(*names)
