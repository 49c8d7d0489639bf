"""Sessions, navigation steps and PageRank against brute-force Python versions.

The inputs are made up for the test: a hot host that requests every few
minutes for days (so its sessions span many buckets), gaps of exactly and
just over 30 minutes, equal timestamps, and a few quiet hosts.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np

from logweave.operators import graph, sessions

T0 = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _records(spark):
    rnd = random.Random(3)
    rows = []
    lid = 0

    def add(host, t, endpoint):
        nonlocal lid
        rows.append((lid, host, t, endpoint))
        lid += 1

    t = T0
    for _ in range(3000):  # the hot host: short gaps, sometimes a long pause
        t += timedelta(seconds=rnd.choice([5, 60, 600, 1799, 1800, 1801, 7200]))
        add("proxy", t, f"/p{rnd.randint(0, 30)}")
    for h in range(20):
        t = T0 + timedelta(minutes=rnd.randint(0, 5000))
        for _ in range(rnd.randint(1, 15)):
            t += timedelta(seconds=rnd.choice([0, 30, 1800, 1801, 4000]))
            add(f"h{h}", t, f"/p{rnd.randint(0, 30)}")
    add("lonely", T0, "/only")
    return rows, spark.createDataFrame(rows, "line_id long, host string, ts timestamp, endpoint string")


def _brute_sessions(rows, gap=1800):
    by_host = defaultdict(list)
    for lid, host, t, ep in rows:
        by_host[host].append((t, lid, ep))
    out = set()
    for host, items in by_host.items():
        items.sort()
        cur = None
        for t, _, ep in items:
            if cur is None or (t - cur["end"]).total_seconds() > gap:
                if cur:
                    out.add((host, cur["start"], cur["end"], cur["n"], len(cur["eps"])))
                cur = {"start": t, "end": t, "n": 0, "eps": set()}
            cur["end"] = t
            cur["n"] += 1
            cur["eps"].add(ep)
        out.add((host, cur["start"], cur["end"], cur["n"], len(cur["eps"])))
    return out


def _brute_steps(rows, gap=1800):
    by_host = defaultdict(list)
    for lid, host, t, ep in rows:
        by_host[host].append((t, lid, ep))
    steps = Counter()
    for items in by_host.values():
        items.sort()
        for (t0, _, a), (t1, _, b) in zip(items, items[1:]):
            if (t1 - t0).total_seconds() <= gap and a != b:
                steps[(a, b)] += 1
    return steps


def test_sessions_match_brute_force(spark):
    rows, df = _records(spark)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = {
            (r.host, r.session_start, r.session_end, r.requests, r.endpoints)
            for r in sessions.host_sessions(df).selectExpr(
                "host", "CAST(session_start AS TIMESTAMP_NTZ) AS session_start",
                "CAST(session_end AS TIMESTAMP_NTZ) AS session_end", "requests", "endpoints"
            ).collect()
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    expected = {(h, s.replace(tzinfo=None), e.replace(tzinfo=None), n, k) for h, s, e, n, k in _brute_sessions(rows)}
    assert got == expected


def test_navigation_steps_match_brute_force(spark):
    rows, df = _records(spark)
    got = {(r.src, r.dst): r.weight for r in sessions.navigation_steps(df).collect()}
    assert got == dict(_brute_steps(rows))


def _numpy_pagerank(nodes, steps, d=0.85, iters=500):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    m = np.zeros((n, n))
    for (a, b), w in steps.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        r = (1 - d) / n + d * (m @ r + r[dangling].sum() / n)
    return {k: r[i] for k, i in idx.items()}


def test_pagerank_matches_dense_power_iteration(spark):
    rows, df = _records(spark)
    got = {r.endpoint: r.rank for r in graph.endpoint_transition_rank(df).collect()}
    expected = _numpy_pagerank({ep for *_, ep in rows}, _brute_steps(rows))
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-3 * v, k


def test_pagerank_on_table_matches_dense_iteration(spark, sf_mid):
    from compare import duckdb_rows

    from logweave import jobs
    from logweave.operators import duckdb_sql

    steps_sql = duckdb_sql.PARSED_ACCESS_LOG + (
        "SELECT prev_ep, endpoint, count(*) FROM (SELECT endpoint, ts_epoch, "
        "lag(endpoint) OVER w AS prev_ep, lag(ts_epoch) OVER w AS prev_t FROM logs "
        "WINDOW w AS (PARTITION BY host ORDER BY ts_epoch, line_id)) "
        "WHERE prev_ep IS NOT NULL AND ts_epoch - prev_t <= 1800 AND prev_ep <> endpoint GROUP BY 1, 2"
    )
    _, steps = duckdb_rows(steps_sql, sf_mid)
    _, nodes = duckdb_rows(duckdb_sql.PARSED_ACCESS_LOG + "SELECT DISTINCT endpoint FROM logs", sf_mid)
    expected = _numpy_pagerank({n for (n,) in nodes}, Counter({(a, b): w for a, b, w in steps}))
    got = {r.endpoint: r.rank for r in jobs.endpoint_transition_rank(spark, sf_mid).collect()}
    assert set(got) == set(expected)
    worst = max(abs(got[k] - v) / v for k, v in expected.items())
    assert worst <= 1e-3, worst
