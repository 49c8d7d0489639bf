"""Approximate reports: bounded-memory sketches instead of exact state.

* Distinct hosts use HyperLogLog++ (``approx_count_distinct``), a fixed-size
  register array per group merged map-side.
* Size percentiles use Spark's mergeable quantile summaries
  (``percentile_approx``).
* Frequent endpoints use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.traffic import local_date

HLL_RSD = 0.01


def approx_unique_hosts(v: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    return v.agg(F.approx_count_distinct("host", rsd).cast("bigint").alias("unique_hosts_est"))


def approx_unique_hosts_per_date(v: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    return v.groupBy(local_date().alias("date")).agg(
        F.approx_count_distinct("host", rsd).cast("bigint").alias("unique_hosts_est")
    )


def approx_content_size_percentiles(v: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of ``content_size`` (rank error 1/accuracy)."""
    q = F.percentile_approx("content_size", [0.5, 0.9, 0.99], accuracy)
    return v.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_endpoints(v: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` endpoints with most requests by a sketch that tracks ``tracked`` of them at a time."""
    top = v.agg(F.expr(f"approx_top_k(endpoint, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("e")).select(F.col("e.item").alias("endpoint"), F.col("e.count").alias("requests_est"))
