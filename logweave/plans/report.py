"""The traffic report: ingest once, then write every section.

The report parses its input once and writes the few columns it needs as a
Parquet table, so that executor loss does not force a re-parse.  Each section is then a small aggregate over that table, written
as its own table; the combined ``(section, key, value)`` view is the union of
the written sections.

Sections:

* ``lines``: total, valid and rejected line counts;
* ``status``: requests per response code; ``status_share`` their share;
* ``requests_per_day``, ``not_found_per_day``,
  ``avg_requests_per_host_per_day``: per day of the month of the wall clock;
* ``avg_requests_per_weekday``: per English weekday name.

A sample of the ten smallest rejected raw lines is written beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators import ingest, traffic



def _rows(df: DataFrame, section: str, key: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        key.cast("string").alias("key"),
        value.cast("double").alias("value"),
    )


def sections(tagged: DataFrame) -> dict[str, DataFrame]:
    """Each section of the report as a ``(section, key, value)`` DataFrame."""
    v = tagged.where(F.col("is_valid"))
    counts = ingest.ingest_counts(tagged)
    lines = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("k"), F.col(c).alias("v"))
                    for k, c in [
                        ("total", "total_lines"),
                        ("valid", "valid_lines"),
                        ("rejected", "rejected_lines"),
                    ]
                ]
            )
        ).alias("kv")
    )
    share = traffic.response_code_share(v)
    return {
        "lines": _rows(lines, "lines", F.col("kv.k"), F.col("kv.v")),
        "status": _rows(share, "status", F.col("response_code"), F.col("requests")),
        "status_share": _rows(share, "status_share", F.col("response_code"), F.col("share")),
        "requests_per_day": _rows(
            traffic.requests_per_day(v), "requests_per_day", F.col("day"), F.col("requests")
        ),
        "not_found_per_day": _rows(
            traffic.not_found_per_day(v), "not_found_per_day", F.col("day"), F.col("not_found")
        ),
        "avg_requests_per_host_per_day": _rows(
            traffic.avg_requests_per_host_per_day(v),
            "avg_requests_per_host_per_day",
            F.col("day"),
            F.col("avg_requests"),
        ),
        "avg_requests_per_weekday": _rows(
            traffic.avg_requests_per_weekday(v),
            "avg_requests_per_weekday",
            F.col("weekday"),
            F.col("avg_requests"),
        ),
    }


def traffic_report(tagged: DataFrame, out: str, sample_size: int = 10) -> DataFrame:
    """Write every section under ``out/sections/section=<name>`` and the reject sample.

    ``tagged`` is read exactly once: its few columns are written as Parquet
    first, and every section and the sample read only those they need.  The sections are written by
    one job as one table partitioned by section (a folder per section).
    Returns that table.
    """
    spark = tagged.sparkSession
    # Only the columns the sections read; raw text is kept for rejects only.
    narrow = tagged.select(
        "line_id",
        "is_valid",
        "reject_reason",
        F.when(~F.col("is_valid"), F.col("raw_line")).alias("raw_line"),
        "host",
        "ts_local",
        "response_code",
    )
    narrow.write.parquet(f"{out}/parsed")
    once = spark.read.parquet(f"{out}/parsed")
    parts = list(sections(once).values())
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    # One job writes every section, each into its own section=<name> folder.
    union.repartition("section").write.partitionBy("section").parquet(f"{out}/sections")
    ingest.rejected_sample(once, n=sample_size).write.parquet(f"{out}/rejected_sample")
    return spark.read.parquet(f"{out}/sections").select("section", "key", "value")
