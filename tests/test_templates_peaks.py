"""Endpoint templates and peaks of open sessions against plain Python.  The paths are invented."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from logweave import jobs
from logweave.operators import sessions, templates


def expected_templates(requests, most):
    counts = defaultdict(lambda: [0, 0])
    for endpoint, code in requests:
        found = counts[endpoint.split("?", 1)[0]]
        found[0] += 1
        found[1] += code == 404
    settled = {path: path.split("/") for path in counts}
    for level in range(max(map(len, settled.values()), default=0)):
        children = defaultdict(set)
        for pieces in settled.values():
            if len(pieces) > level:
                children[tuple(pieces[:level])].add(pieces[level])
        wide = {node for node, found in children.items() if len(found) > most}
        for pieces in settled.values():
            if len(pieces) > level and tuple(pieces[:level]) in wide:
                pieces[level] = "*"
    result = defaultdict(lambda: [0, 0, 0])
    for path, pieces in settled.items():
        total = result["/".join(pieces)]
        for i, n in enumerate([1, *counts[path]]):
            total[i] += n
    return {template: tuple(n) for template, n in result.items()}


def found_templates(df):
    return {r["template"]: (r["paths"], r["requests"], r["not_found"]) for r in df.collect()}


def test_templates_match_a_settled_tree(spark):
    rng = random.Random(8)
    endpoints = [f"/item/{i}" for i in range(7)] + [f"/item/{i}/{v}" for i in range(9) for v in ("view", "edit")] + [f"/u/{i}/p/{i * j}" for i in range(6) for j in range(6)]
    endpoints += ["", "/", "//", "/a", "/a/", "/a?x=/1", "*", "/*/view", "/item/*", "relative/é", "/deep" + "/d" * 300, "?only", "/item/1?x", "/item/1?y"]
    requests = [(rng.choice(endpoints), rng.choice([200, 404])) for _ in range(1500)]
    v = spark.createDataFrame(requests, "endpoint string, response_code int")
    for most in (3, 5, 50):
        assert found_templates(templates.endpoint_templates(v, most)) == expected_templates(requests, most)
    assert templates.endpoint_templates(v.where(F.lit(False))).count() == 0


def test_templates_of_the_access_log(spark, sf_small, monkeypatch):
    monkeypatch.setattr(templates, "BROADCAST_NODES", 0)
    v = jobs.valid_access_log(spark, sf_small)
    requests = [tuple(r) for r in v.select("endpoint", "response_code").collect()]
    assert found_templates(jobs.endpoint_templates(spark, sf_small)) == expected_templates(requests, 50)


def expected_peaks(rows, gap=timedelta(minutes=30)):
    day = lambda t: t.astimezone(timezone.utc).date()
    midnight = lambda d: datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
    instants = defaultdict(set)
    for start, end in rows:
        instants[day(start)].add(start)
        d = day(start)
        while d < day(end + gap):
            d += timedelta(days=1)
            instants[d].add(midnight(d))
    count = lambda t: sum(start <= t <= end + gap for start, end in rows)
    peaks = {}
    for d, times in instants.items():
        n, at = max(((count(t), t) for t in times), key=lambda x: (x[0], -x[1].timestamp()))
        peaks[d] = (n, at)
    return peaks


def test_peaks_match_a_count_at_every_opening(spark):
    rng = random.Random(2)
    t0 = datetime(2025, 3, 1, 20, tzinfo=timezone.utc)
    rows = []
    for _ in range(300):
        start = t0 + timedelta(minutes=rng.randrange(6000))
        rows.append((start, start + timedelta(minutes=rng.choice([0, 0, 5, 30, 240]))))
    rows += [(t0 + timedelta(days=9), t0 + timedelta(days=12)), (datetime(2025, 4, 1, 23, 30, tzinfo=timezone.utc),) * 2, (datetime(2025, 4, 3, 23, 29, 59, tzinfo=timezone.utc),) * 2]
    df = spark.createDataFrame(rows, "session_start timestamp, session_end timestamp")
    found = {r["date"]: (r["peak_sessions"], r["at"]) for r in sessions.peak_open_sessions(df).withColumn("at", F.unix_micros("peak_at")).collect()}
    assert found == {d: (n, int(at.timestamp()) * 1_000_000) for d, (n, at) in expected_peaks(rows).items()}
