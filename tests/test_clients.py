"""Combined Log Format lines, their reports, and gaps in collectors' numbering.

All lines and numbers are made up for the test.
"""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

from logweave import jobs
from logweave.operators import clients, deliveries, ingest

HEAD = 'h - - [01/Jul/2025:00:00:01 -0400] "GET /a HTTP/1.0" 200 5'


def test_quoted_fields_stay_as_written(spark):
    agent = 'x' * 50_000 + '\\" y'
    lines = {
        f'{HEAD} "-" "{agent}" 5000000000': ("-", agent, 5_000_000_000),
        f'{HEAD} "" ""': ("", "", None),
        f'{HEAD} "r1\nr2" "a\n\\" \n" 7': ("r1\nr2", 'a\n\\" \n', 7),
        f'{HEAD} "a" "b" 99999999999999999999': ("a", "b", None),
        f'{HEAD} "a" "b" ': None,
        f'{HEAD} "a"b" "c"': None,
        f'{HEAD} "a" "cut\\"': None,
        HEAD: None,
    }
    tagged = ingest.ingest(spark.createDataFrame([(v,) for v in lines], "value string"), combined=True)
    got = {r.raw_line: (r.referrer, r.user_agent, r.duration_us) if r.is_valid else None for r in tagged.collect()}
    assert got == lines


def test_sites_of_referrers(spark):
    referrers = ["HTTP://me@Www.Site.test:8080/x@y", "https://www.site.test", "http://", "ftp://site.test/", "/path", "-", "", None, "https://b.test?q"]
    got = clients.referrer_top_sources(spark.createDataFrame([(r,) for r in referrers], "referrer string")).collect()
    assert [tuple(r) for r in got] == [("www.site.test", 2), ("b.test", 1)]


def test_latency_percentiles_are_within_one_percent_in_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    times = defaultdict(list)
    for r in jobs.ingest_combined_logs(spark, data_dir).where("duration_us is not null").select("endpoint", "duration_us").collect():
        times[r.endpoint].append(r.duration_us)
    got = jobs.slow_endpoint_latency(spark, data_dir).collect()
    assert {r.endpoint: r.requests for r in got} == {e: len(t) for e, t in times.items()}
    for r in got:
        mine = times[r.endpoint]
        for q, value in ((0.5, r.p50_us), (0.95, r.p95_us), (0.99, r.p99_us)):
            assert value in mine
            assert sum(t < value for t in mine) <= (q + 0.01) * len(mine)
            assert sum(t <= value for t in mine) >= (q - 0.01) * len(mine)


def test_gaps_within_and_between_blocks(spark):
    start = datetime(2025, 7, 1)
    arrived = [1, 2, 2, 5, 9, 10, 11, 35, 36]
    rows = [("c", seq, start + timedelta(seconds=i)) for i, seq in enumerate(arrived)] + [("whole", s, start) for s in (7, 6, 8)]
    df = spark.createDataFrame(rows, "collector string, seq long, arrival_ts timestamp")
    for block in (3, 10, 1000):
        got = deliveries.collector_gaps(df, block).orderBy("first_missing").select("collector", "first_missing", "last_missing", "missing_lines").collect()
        assert [tuple(r) for r in got] == [("c", 3, 4, 2), ("c", 6, 8, 3), ("c", 12, 34, 23)]
