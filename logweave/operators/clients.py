"""Reports on Combined Log Format records: where requests come from, with what, and how long they take."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def referrer_top_sources(v: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sites that refer the most requests, ties by site.

    A site is the host of an http or https referrer, A-Z lower-cased, without
    user and port.  Requests with another referrer are left out.
    """
    authority = F.regexp_extract("referrer", r"^(?i:https?)://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^(?s:.*)@", ""), r":[0-9]*\z", "")
    site = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return v.select(site.alias("site")).where("site <> ''").groupBy("site").agg(
        F.count(F.lit(1)).alias("requests")).orderBy(F.desc("requests"), "site").limit(n)


def user_agent_counts(v: DataFrame) -> DataFrame:
    """Requests and distinct hosts of every user agent, compared as exact text."""
    return v.groupBy("user_agent").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts"))


def slow_endpoint_latency(v: DataFrame) -> DataFrame:
    """Requests and response-time percentiles of every endpoint, from records that carry a time.

    Percentiles are times that occurred, from a mergeable sketch whose error
    in rank is at most a ten-thousandth of an endpoint's requests.
    """
    p = F.percentile_approx("duration_us", [0.5, 0.95, 0.99], 10_000)
    return v.where("duration_us is not null").groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"), p.alias("p")).select(
        "endpoint", "requests", *(F.col("p")[i].alias(c) for i, c in enumerate(["p50_us", "p95_us", "p99_us"])))
