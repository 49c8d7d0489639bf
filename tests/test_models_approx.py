"""Approximate reports against exact counts, and the host models' quality."""

from __future__ import annotations

import os
from pyspark.sql import functions as F

from logweave import jobs
from logweave.operators import approx, forecast, traffic
from logweave.sources import tables


def _v(spark, data_dir):
    return jobs.valid_access_log(spark, data_dir)


def test_approx_distinct_hosts_within_five_percent(spark, sf_mid):
    v = _v(spark, sf_mid)
    exact = traffic.unique_hosts(v).first().unique_hosts
    est = approx.approx_unique_hosts(v).first().unique_hosts_est
    assert abs(est - exact) <= 0.05 * exact
    per_exact = {r.date: r.unique_hosts for r in traffic.unique_hosts_per_date(v).collect()}
    per_est = {r.date: r.unique_hosts_est for r in approx.approx_unique_hosts_per_date(v).collect()}
    assert set(per_est) == set(per_exact)
    for d, n in per_exact.items():
        assert abs(per_est[d] - n) <= 0.05 * n


def test_approx_percentiles_rank_error(spark, sf_mid):
    v = _v(spark, sf_mid)
    sizes = sorted(r.content_size for r in v.select("content_size").collect())
    n = len(sizes)
    got = approx.approx_content_size_percentiles(v).first()
    for q, value in [(0.5, got.p50), (0.9, got.p90), (0.99, got.p99)]:
        assert value in set(sizes)
        below_or_equal = sum(1 for s in sizes if s <= value)
        strictly_below = sum(1 for s in sizes if s < value)
        assert strictly_below <= (q + 0.01) * n and below_or_equal >= (q - 0.01) * n


def test_heavy_hitters_error_bound(spark, sf_mid):
    v = _v(spark, sf_mid)
    n = v.count()
    exact = {r.endpoint: r.requests for r in v.groupBy("endpoint").agg(F.count("*").alias("requests")).collect()}
    top = approx.approx_top_endpoints(v).collect()
    assert len(top) == 10
    for r in top:
        assert abs(r.requests_est - exact[r.endpoint]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {e for e, c in exact.items() if c > tenth + 0.002 * n}
    assert must <= {r.endpoint for r in top}


def test_top_endpoints_on_flat_counts(spark):
    endpoints = spark.range(20_000).selectExpr("concat('/page-', id) AS endpoint")
    top = approx.approx_top_endpoints(endpoints.repartition(4)).collect()
    assert len(top) == 10
    assert all(r.requests_est >= 1 for r in top)


def test_classifier_scores_every_host(spark, sf_mid):
    out = jobs.robot_host_classifier(spark, sf_mid)
    v = _v(spark, sf_mid)
    assert out.count() == v.select("host").distinct().count()
    bad = out.where((F.col("robot_score") < 0) | (F.col("robot_score") > 1)).count()
    assert bad == 0
    assert out.where((F.col("robot_score") >= 0.5) != (F.col("is_robot_pred") == 1)).count() == 0


def test_forecast_covers_the_next_day(spark, sf_mid):
    v = _v(spark, sf_mid)
    fc = forecast.hourly_traffic_forecast(v).collect()
    last = v.agg(F.max(F.col("ts_local").cast("date"))).first()[0]
    assert sorted(r.hour for r in fc) == list(range(24))
    assert {r.date for r in fc} == {last.fromordinal(last.toordinal() + 1)}
    assert all(r.requests_forecast >= 0 for r in fc)


def test_clusters_assign_every_host(spark, sf_mid):
    out = jobs.host_traffic_clusters(spark, sf_mid)
    assert out.count() == _v(spark, sf_mid).select("host").distinct().count()
    assert out.select("cluster").distinct().count() > 1


def test_forecast_held_out_day_beats_flat_profile(spark, data_root):
    v = _v(spark, os.path.join(data_root, "sf0.1")).checkpoint()
    day = F.col("ts_local").cast("date")
    last = v.agg(F.max(day)).first()[0]
    predicted = {r.hour: r.requests_forecast for r in forecast.hourly_traffic_forecast(v.where(day < last)).collect()}
    actual = {
        r.h: r.n
        for r in v.where(day == last).groupBy(F.hour("ts_local").alias("h")).agg(F.count("*").alias("n")).collect()
    }
    total = sum(actual.values())
    err = sum(abs(predicted[h] - actual.get(h, 0)) for h in range(24)) / total
    flat = sum(abs(total / 24 - actual.get(h, 0)) for h in range(24)) / total
    assert err < 0.15 and err < flat / 2, (err, flat)


def test_clusters_separate_reviewed_robots_from_people(spark, data_root):
    from collections import Counter

    for folder in ["sf0.01", "sf0.1"]:
        data_dir = os.path.join(data_root, folder)
        clusters = jobs.host_traffic_clusters(spark, data_dir)
        labels = tables.read_table(spark, data_dir, tables.HOST_FLAGS).select("host", "is_robot")
        rows = clusters.join(labels, "host").select("cluster", "is_robot").collect()
        robots = Counter(r.cluster for r in rows if r.is_robot == 1)
        people = Counter(r.cluster for r in rows if r.is_robot == 0)
        robot_cluster = robots.most_common(1)[0][0]
        assert robot_cluster != people.most_common(1)[0][0]
        in_cluster = robots[robot_cluster] / (robots[robot_cluster] + people[robot_cluster])
        overall = sum(robots.values()) / len(rows)
        assert in_cluster > 2 * overall, (folder, in_cluster, overall)
