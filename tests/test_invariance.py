"""Reports do not depend on the session time zone or on how work is partitioned."""

from __future__ import annotations

import pytest

from logweave import jobs

from compare import spark_rows

REPORTS = [
    "requests_per_day",
    "avg_requests_per_weekday",
    "not_found_per_hour",
    "unique_hosts_per_date",
    "requests_per_minute_peaks",
    "host_sessions",
    "top_404_hosts",
]


def _run(spark, name, data_dir, zone, partitions):
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return sorted(spark_rows(getattr(jobs, name)(spark, data_dir))[1], key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


@pytest.mark.parametrize("name", REPORTS)
def test_same_result_in_any_zone_and_partitioning(spark, sf_small, name):
    base = _run(spark, name, sf_small, "UTC", 8)
    assert _run(spark, name, sf_small, "Pacific/Chatham", 3) == base
    assert _run(spark, name, sf_small, "America/St_Johns", 17) == base
