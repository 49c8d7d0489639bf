"""Visit sessions and the navigation steps between consecutive requests.

A host's requests, ordered by instant, form one session until a gap of more
than ``gap`` (30 minutes by default) opens a new one.

Skew.  The obvious plan, a window partitioned by host, sends every request of
a host to one task; a proxy sending a third of all lines would make one task
sort a third of the data.  Here time is cut into buckets exactly ``gap`` wide.
Two requests of one bucket always belong to one session, so sessions are
stitched from one summary row per (host, bucket), which partial aggregation
computes before the shuffle; single requests are never sorted.

Navigation steps need the order of single requests.  Their window is
partitioned by (host, bucket), so a hot host spreads over its active buckets.
A request whose predecessor lies two or more buckets back is always more than
``gap`` after it, so only the last request of the bucket just before is ever
needed across a boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def with_previous(
    v: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    key: str = "host",
    ts: str = "ts",
    order: list[str] | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Add each row's predecessor within its ``key``, by ``ts`` then ``order``.

    Adds ``__e`` (instant in microseconds), ``__b`` (bucket), ``__prev_e``
    (instant of the previous row of the same key, or null when that row is
    more than ``gap_seconds`` earlier or absent) and ``__prev_<c>`` for each
    column ``c`` of ``carry``.
    """
    order = order or []
    carry = carry or []
    gap_us = gap_seconds * 1_000_000
    base = v.withColumn("__e", _micros(ts)).withColumn(
        "__b", F.floor(F.col("__e") / F.lit(gap_us)).cast("long")
    )
    sort_key = F.struct(F.col("__e"), *[F.col(c) for c in order])
    last_of_bucket = base.groupBy(key, "__b").agg(
        F.max_by(F.struct(F.col("__e").alias("e"), *[F.col(c).alias(c) for c in carry]), sort_key)
        .alias("__last")
    )
    shifted = last_of_bucket.select(
        key, (F.col("__b") + 1).alias("__b"), F.col("__last").alias("__before")
    )
    joined = base.join(shifted, [key, "__b"], "left")
    w = Window.partitionBy(key, "__b").orderBy(F.col("__e"), *[F.col(c) for c in order])
    first_in_bucket = F.lag(F.col("__e")).over(w).isNull()
    prev_e = F.when(first_in_bucket, F.col("__before.e")).otherwise(F.lag("__e").over(w))
    cols = [prev_e.alias("__prev_e")]
    for c in carry:
        cols.append(
            F.when(first_in_bucket, F.col(f"__before.{c}")).otherwise(F.lag(c).over(w)).alias(f"__prev_{c}")
        )
    out = joined.select(*[F.col(c) for c in v.columns], "__e", "__b", *cols)
    near = (F.col("__e") - F.col("__prev_e")) <= F.lit(gap_us)
    return out.select(
        *[F.col(c) for c in v.columns],
        "__e",
        "__b",
        F.when(near, F.col("__prev_e")).alias("__prev_e"),
        *[F.when(near, F.col(f"__prev_{c}")).alias(f"__prev_{c}") for c in carry],
    )


def bucket_of(gap_seconds: int = GAP_SECONDS) -> Column:
    """The time bucket of ``ts``, as wide as the gap that ends a session."""
    return F.floor(_micros("ts") / F.lit(gap_seconds * 1_000_000)).cast("long").alias("bucket")


def stitch(buckets: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Add ``session_start`` to summaries ``(host, bucket, first_ts, last_ts)``, one per active bucket."""
    by_host = Window.partitionBy("host").orderBy("bucket")
    before = F.lag("last_ts").over(by_host)
    near = _micros("first_ts") - F.unix_micros(before) <= gap_seconds * 1_000_000
    opened = buckets.withColumn("opened", F.when(F.coalesce(near, F.lit(False)), None).otherwise(F.col("first_ts")))
    return opened.withColumn("session_start", F.last("opened", ignorenulls=True).over(by_host)).drop("opened")


def _compact(v: DataFrame, cols: list[str]) -> DataFrame:
    """The few columns a multi-pass plan reads, written once to the checkpoint folder.

    The session plans read their input in several passes (bucket summaries,
    windows, joins).  Without this, each pass would rescan and re-parse the
    raw lines; with it, they read a narrow table written once.
    """
    return v.select(*cols).checkpoint()


def host_sessions(v: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per session: host, start, end, requests and distinct endpoints."""
    # Written once: the stitching and the endpoint count both read it.
    seen = v.groupBy("host", bucket_of(gap_seconds), "endpoint").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("requests")
    ).checkpoint()
    buckets = seen.groupBy("host", "bucket").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    starts = stitch(buckets, gap_seconds).select("host", "bucket", "session_start")
    return seen.join(starts, ["host", "bucket"]).groupBy("host", "session_start").agg(
        F.max("last_ts").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.count_distinct("endpoint").alias("endpoints"),
    )


def session_length_stats(v: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per local date of a session's first request: sessions, mean requests, mean seconds.

    Of several requests at the first instant, the one with the least ``line_id`` gives the date.
    """
    buckets = v.groupBy("host", bucket_of(gap_seconds)).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("requests"),
        F.min(F.struct("ts", "line_id", "ts_local")).alias("first"),
    )
    per = stitch(buckets, gap_seconds).groupBy("host", "session_start").agg(
        F.min("first")["ts_local"].alias("first_local"),
        F.max("last_ts").alias("session_end"),
        F.sum("requests").alias("requests"),
    )
    secs = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000
    return per.groupBy(F.col("first_local").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("requests").alias("avg_requests"),
        F.avg(secs).alias("avg_seconds"),
    )


def entry_exit_endpoints(v: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per endpoint: sessions that begin there, end there, or hold a single request for it.

    Requests at one instant are ordered by ``line_id``.
    """
    place = F.struct("ts", "line_id", "endpoint")
    buckets = v.groupBy("host", bucket_of(gap_seconds)).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("requests"),
        F.min(place).alias("first"),
        F.max(place).alias("last"),
    )
    per = stitch(buckets, gap_seconds).groupBy("host", "session_start").agg(
        F.min("first")["endpoint"].alias("entry"), F.max("last")["endpoint"].alias("exit"), F.sum("requests").alias("requests")
    )
    one, none = F.lit(1), F.lit(0)
    bounce = (F.col("requests") == 1).cast("int")
    ends = F.array(
        F.struct(F.col("entry").alias("endpoint"), one.alias("entries"), none.alias("exits"), bounce.alias("bounces")),
        F.struct(F.col("exit").alias("endpoint"), none.alias("entries"), one.alias("exits"), none.alias("bounces")),
    )
    return per.select(F.inline(ends)).groupBy("endpoint").agg(*(F.sum(c).alias(c) for c in ("entries", "exits", "bounces")))


def navigation_steps(v: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Weighted edges ``src -> dst`` between a host's consecutive requests.

    A step counts when the next request (by ``ts``, then ``line_id``) of the
    same host follows within ``gap_seconds`` and asks for another endpoint.
    """
    x = with_previous(
        _compact(v, ["host", "ts", "line_id", "endpoint"]), gap_seconds, order=["line_id"], carry=["endpoint"]
    )
    steps = x.where(
        F.col("__prev_e").isNotNull() & (F.col("__prev_endpoint") != F.col("endpoint"))
    )
    return steps.groupBy(F.col("__prev_endpoint").alias("src"), F.col("endpoint").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def peak_open_sessions(sessions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``date, peak_sessions, peak_at``: per UTC date, the most sessions open at one instant, and when first.

    A session is open from its start until ``gap_seconds`` after its end, both
    instants included.  Openings and closings are summed per instant and per
    date, so a task only ever orders the instants of one date.
    """
    day_us, start, end = 86_400_000_000, _micros("session_start"), _micros("session_end") + gap_seconds * 1_000_000
    day = lambda micros: F.floor(micros / day_us).cast("long")
    event = lambda at, change: F.struct(at.alias("at"), F.lit(change).cast("long").alias("change"))
    # A session that is open at midnight counts on the new date, even if nothing else happens there.
    midnights = F.transform(F.when(day(end) > day(start), F.sequence(day(start) + 1, day(end))), lambda d: event(d * day_us, 0))
    events = F.concat(F.array(event(start, 1), event(end + 1, -1)), F.coalesce(midnights, F.array().cast("array<struct<at: long, change: long>>")))
    changes = sessions.select(F.inline(events)).groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", day(F.col("at")))
    before = changes.groupBy("day").agg(F.sum("change").alias("change")).select(
        F.col("day"), (F.sum("change").over(Window.orderBy("day")) - F.col("change")).alias("open_before"))  # a row per date
    counted = changes.join(before, "day").withColumn("open", F.col("open_before") + F.sum("change").over(Window.partitionBy("day").orderBy("at")))
    peak = F.max(F.struct("open", (-F.col("at")).alias("earliest"))).alias("peak")
    return counted.groupBy("day").agg(peak).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"), F.col("peak.open").alias("peak_sessions"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"))
