"""Incremental loads and streaming jobs: stops, restarts and replays.

The log lines are made up for the test.  They include redeliveries, late
lines, rejected lines and a gap of exactly thirty minutes.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from logweave.operators import ingest, sessions, traffic
from logweave.plans import incremental
from logweave.streaming import jobs as stream
from logweave.streaming.feed import batch_log_sink, read_feed, read_latest


def _line(t: datetime, host="h", code=200, endpoint="/a", size=10):
    stamp = t.strftime("%d/%b/%Y:%H:%M:%S") + " +0000"
    return f'{host} - - [{stamp}] "GET {endpoint} HTTP/1.0" {code} {size}'


T0 = datetime(2025, 7, 1, 22, 0, tzinfo=timezone.utc)


def _lines():
    out = []
    for i in range(60):
        t = T0 + timedelta(minutes=7 * i)
        out.append(_line(t, host=f"h{i % 4}", code=404 if i % 5 == 0 else 200, endpoint=f"/p{i % 6}"))
    out.append("broken line")
    out.append(_line(T0 + timedelta(hours=30), host="h0"))
    out.append(_line(T0 + timedelta(hours=30, minutes=30), host="h0"))
    return out


def _access_log(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")


def test_incremental_ingest_survives_stops_and_replays(spark):
    lines = _access_log(spark, _lines())
    out = tempfile.mkdtemp(prefix="incr-") + "/t"
    incremental.incremental_ingest(lines, out, batch_lines=10, stop_after=2)
    assert incremental.last_commit(spark, out) == 1
    # A batch interrupted after writing but before committing is written again.
    incremental.ingest_batch(lines.where("line_id >= 20 AND line_id < 30"), out, 2)
    result = incremental.incremental_ingest(lines, out, batch_lines=10)
    expected = ingest.valid_records(ingest.ingest(lines))
    assert result.count() == expected.count()
    assert result.select("line_id").distinct().count() == result.count()
    assert sorted(r.line_id for r in result.collect()) == sorted(r.line_id for r in expected.collect())
    q = incremental.committed_quarantine(spark, out).collect()
    assert [r.raw_line for r in q] == ["broken line"]
    again = incremental.incremental_ingest(lines, out, batch_lines=10)
    assert again.count() == result.count()


def test_incremental_ingest_takes_lines_that_arrive_between_runs(spark):
    text = _lines()
    out = tempfile.mkdtemp(prefix="incr-") + "/t"
    assert incremental.incremental_ingest(_access_log(spark, text[:25]), out, batch_lines=10).count() == 25
    assert incremental.incremental_ingest(_access_log(spark, text[:30]), out, batch_lines=10).count() == 30
    # Another batch size neither skips nor repeats lines.
    got = incremental.incremental_ingest(_access_log(spark, text), out, batch_lines=7)
    assert sorted(r.line_id for r in got.collect()) == [i for i, t in enumerate(text) if t != "broken line"]


def test_incremental_ingest_repeats_an_interrupted_batch_on_the_same_lines(spark):
    text = _lines()
    out = tempfile.mkdtemp(prefix="incr-") + "/t"

    def stop(df, n):
        incremental.ingest_batch(df, out, n)
        raise KeyboardInterrupt

    try:
        incremental.run_batches(_access_log(spark, text[:15]), out, 20, stop)
    except KeyboardInterrupt:
        pass
    assert incremental.committed_requests(spark, out).count() == 0
    got = incremental.incremental_ingest(_access_log(spark, text[:40]), out, batch_lines=50)
    assert sorted(r.line_id for r in got.collect()) == list(range(40))
    ranges = incremental.committed_batches(spark, out).orderBy("batch").collect()
    assert [(r.lo, r.hi) for r in ranges] == [(0, 15), (15, 40)]


def test_daily_upsert_counts_lines_that_arrive_between_runs(spark):
    text = _lines()
    out = tempfile.mkdtemp(prefix="daily-") + "/t"
    incremental.upsert_daily_traffic(_access_log(spark, text[:25]), out, batch_lines=10)
    got = incremental.upsert_daily_traffic(_access_log(spark, text[:30]), out, batch_lines=4)
    assert sum(r.requests for r in got.collect()) == 30


def test_daily_upsert_equals_full_recompute(spark):
    lines = _access_log(spark, _lines())
    out = tempfile.mkdtemp(prefix="daily-") + "/t"
    incremental.upsert_daily_traffic(lines, out, batch_lines=7, stop_after=3)
    got = incremental.upsert_daily_traffic(lines, out, batch_lines=7)
    v = ingest.valid_records(ingest.ingest(lines))
    expected = incremental.daily_rows(v.withColumn("date", F.col("ts_local").cast("date")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def _land(spark, landing, rows, name):
    df = spark.createDataFrame(rows, "event_offset long, arrival_ts timestamp, collector string, value string")
    df.coalesce(1).write.parquet(os.path.join(landing, name))


def _feed_rows():
    rows = []
    off = 0
    for i, line in enumerate(_lines()):
        t = T0 + timedelta(minutes=7 * i)
        rows.append((off, t + timedelta(seconds=3), "c1", line))
        off += 1
        if i % 9 == 0:  # a redelivery a few minutes later
            rows.append((off, t + timedelta(minutes=4), "c1", line))
            off += 1
    return rows


def _run_twice(spark, start, read):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-") + "/job"
    rows = _feed_rows()
    half = len(rows) // 2
    _land(spark, landing, rows[:half], "chunk-00000")
    start(read_feed(spark, landing + "/*"), out).awaitTermination()
    _land(spark, landing, rows[half:], "chunk-00001")
    start(read_feed(spark, landing + "/*"), out).awaitTermination()
    # A third start finds nothing new and must change nothing.
    start(read_feed(spark, landing + "/*"), out).awaitTermination()
    batch = spark.createDataFrame(rows, "event_offset long, arrival_ts timestamp, collector string, value string")
    return read(spark, out), batch


def test_stream_ingest_keeps_each_offset_once(spark):
    got, feed = _run_twice(spark, stream.start_ingest, stream.read_ingest)
    expected = ingest.valid_records(ingest.ingest(feed, keep=stream.FEED_KEYS), keep=stream.FEED_KEYS)
    assert sorted(r.event_offset for r in got.collect()) == sorted(r.event_offset for r in expected.collect())


def test_stream_hourly_requests_equal_batch(spark):
    got, feed = _run_twice(spark, stream.start_hourly_requests, stream.read_hourly_requests)
    v = stream.valid(feed)
    secs = F.unix_seconds("ts")
    expected = v.groupBy((secs - F.pmod(secs, F.lit(3600))).alias("w")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("response_code") == 404).alias("nf")
    )
    assert sorted((r.w, r.requests, r.nf) for r in expected.collect()) == sorted(
        (int(r.window_start.timestamp()), r.requests, r.not_found) for r in got.collect()
    )


def test_stream_dedup_keeps_first_delivery(spark):
    got, feed = _run_twice(spark, stream.start_dedup_lines, stream.read_dedup_lines)
    expected = feed.groupBy("value").agg(F.min("event_offset").alias("o"))
    assert sorted((r.value, r.o) for r in expected.collect()) == sorted(
        (r.value, r.event_offset) for r in got.collect()
    )


def test_stream_daily_upsert_ignores_redeliveries(spark):
    got, feed = _run_twice(spark, stream.start_daily_upsert, stream.read_daily_upsert)
    firsts = feed.dropDuplicates(["value"])
    v = stream.valid(firsts)
    expected = traffic.bytes_per_date(v).join(traffic.not_found_per_date(v), "date")
    assert sorted((r.date, r.requests, r.not_found, r.bytes) for r in expected.collect()) == sorted(
        (r.date, r.requests, r.not_found, r.bytes) for r in got.collect()
    )


def test_stream_sessions_equal_batch_sessions(spark):
    got, feed = _run_twice(spark, stream.start_sessions, stream.read_sessions)
    v = stream.valid(feed.dropDuplicates(["value"]))
    expected = sessions.host_sessions(v)
    assert sorted((r.host, r.session_start, r.session_end, r.requests) for r in expected.collect()) == sorted(
        (r.host, r.session_start, r.session_end, r.requests) for r in got.collect()
    )


def test_stream_unique_hosts_and_lag(spark):
    got, feed = _run_twice(spark, stream.start_unique_hosts_per_date, stream.read_unique_hosts_per_date)
    expected = traffic.unique_hosts_per_date(stream.valid(feed))
    assert sorted(map(tuple, expected.collect())) == sorted(map(tuple, got.collect()))
    lag, _ = _run_twice(spark, stream.start_arrival_lag, stream.read_arrival_lag)
    r = lag.first()
    assert (r.collector, r.late_lines, r.max_lag_seconds) == ("c1", 0, 240)


def test_watermark_drops_lines_more_than_two_hours_behind(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-") + "/job"
    first = [
        (0, T0, "c1", _line(T0 + timedelta(minutes=5))),
        (1, T0, "c1", _line(T0 + timedelta(hours=3, minutes=5))),
    ]
    late = [
        (2, T0, "c1", _line(T0 + timedelta(minutes=10))),  # 2h55m behind the newest event
        (3, T0, "c1", _line(T0 + timedelta(hours=2, minutes=30))),  # 35 minutes behind
    ]
    _land(spark, landing, first, "chunk-00000")
    stream.start_watermarked_hourly(read_feed(spark, landing + "/*"), out).awaitTermination()
    _land(spark, landing, late, "chunk-00001")
    stream.start_watermarked_hourly(read_feed(spark, landing + "/*"), out).awaitTermination()
    got = {
        int(r.window_start.timestamp()): r.requests for r in stream.read_watermarked_hourly(spark, out).collect()
    }
    hour = 3600
    t0 = int(T0.timestamp())
    assert got == {t0: 1, t0 + 2 * hour: 1, t0 + 3 * hour: 1}


def test_watermark_drops_a_line_by_its_own_lag(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-") + "/job"
    newest = T0 + timedelta(hours=3, minutes=30)
    _land(spark, landing, [(0, T0, "c1", _line(newest))], "chunk-00000")
    stream.start_watermarked_hourly(read_feed(spark, landing + "/*"), out).awaitTermination()
    late = [(1, T0, "c1", _line(newest - timedelta(minutes=125))), (2, T0, "c1", _line(newest - timedelta(minutes=115)))]
    _land(spark, landing, late, "chunk-00001")
    stream.start_watermarked_hourly(read_feed(spark, landing + "/*"), out).awaitTermination()
    got = {int(r.window_start.timestamp()): r.requests for r in stream.read_watermarked_hourly(spark, out).collect()}
    t0 = int(T0.timestamp())
    assert got == {t0 + 3600: 1, t0 + 3 * 3600: 1}


def test_late_request_joins_two_streamed_sessions(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-") + "/job"
    first = [
        (0, T0, "c1", _line(T0, host="h")),
        (1, T0, "c1", _line(T0 + timedelta(minutes=40), host="h")),
        (2, T0, "c1", _line(T0 + timedelta(minutes=70), host="h")),
    ]
    late = [(3, T0, "c1", _line(T0 + timedelta(minutes=20), host="h"))]
    _land(spark, landing, first, "chunk-00000")
    stream.start_sessions(read_feed(spark, landing + "/*"), out).awaitTermination()
    before = sorted((r.session_start, r.requests) for r in stream.read_sessions(spark, out).collect())
    assert [n for _, n in before] == [1, 2]
    _land(spark, landing, late, "chunk-00001")
    stream.start_sessions(read_feed(spark, landing + "/*"), out).awaitTermination()
    after = [(int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.requests)
             for r in stream.read_sessions(spark, out).collect()]
    t0 = int(T0.timestamp())
    assert after == [(t0, t0 + 70 * 60, 4)]


def test_a_batch_writes_only_what_it_changed_and_can_be_replayed(spark):
    path = tempfile.mkdtemp(prefix="log-") + "/t"
    write = batch_log_sink(path)
    for batch in range(6):
        changed = spark.createDataFrame([("old", 0)] if batch == 0 else [("new", batch)], "key string, n int")
        write(changed, batch)
    write(changed, batch)
    log = spark.read.parquet(path)
    assert log.count() == 6
    assert sorted(map(tuple, read_latest(log, ["key"]).collect())) == [("new", 5), ("old", 0)]
