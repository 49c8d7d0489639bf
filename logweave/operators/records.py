"""Typed request records exported by a load balancer.

These rows carry the same fields as parsed log lines, but as typed columns:
``ts`` is an instant and ``utc_offset`` the server's offset.  Missing values
are either ``-`` or null.  Exports may repeat a row; a repeated ``record_id``
repeats the whole row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.clf import RECORD_FIELDS
from logweave.functions.stamp import clf_stamp, wall_clock

RECORD_COLUMNS = [
    "record_id",
    "host",
    "client_identd",
    "user_id",
    "ts",
    "utc_offset",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
]


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per record.  Copies of a record are identical in all columns.

    Comparing whole rows lets Spark plan a hash aggregate with map-side
    combining; one row per id would need a sort of all records.
    """
    return records.select(*RECORD_COLUMNS).distinct()


def export_clf(records: DataFrame, key: str = "record_id") -> DataFrame:
    """``key`` and the record as a Common Log Format line.

    Null identd or user prints ``-``; a null protocol prints empty, leaving a
    space before the closing quote; a null size prints 0.  The stamp shows
    ``ts`` in the record's own ``utc_offset``.
    """
    dash = F.lit("-")
    line = F.concat_ws(
        " ",
        F.col("host"),
        F.coalesce(F.col("client_identd"), dash),
        F.coalesce(F.col("user_id"), dash),
        F.concat(F.lit("["), clf_stamp(F.col("ts"), F.col("utc_offset")), F.lit("]")),
        F.concat(F.lit('"'), F.col("method")),
        F.col("endpoint"),
        F.concat(F.coalesce(F.col("protocol"), F.lit("")), F.lit('"')),
        F.col("response_code").cast("string"),
        F.coalesce(F.col("content_size"), F.lit(0)).cast("string"),
    )
    return records.select(key, line.alias("line"))


def as_requests(records: DataFrame) -> DataFrame:
    """Records in the schema of parsed lines, with the log's conventions.

    ``ts_local`` is ``ts`` shown at ``utc_offset``; a null identd or user
    becomes ``-``; a null protocol ``''``; a null size 0.
    """
    dash = F.lit("-")
    return records.select(
        F.col("record_id").alias("id"),
        "host",
        F.coalesce("client_identd", dash).alias("client_identd"),
        F.coalesce("user_id", dash).alias("user_id"),
        "ts",
        wall_clock(F.col("ts"), F.col("utc_offset")).alias("ts_local"),
        "utc_offset",
        "method",
        "endpoint",
        F.coalesce("protocol", F.lit("")).alias("protocol"),
        "response_code",
        F.coalesce("content_size", F.lit(0).cast("bigint")).alias("content_size"),
    )


def unify(valid_logs: DataFrame, records: DataFrame, key: str = "line_id") -> DataFrame:
    """One request table: parsed log lines (``'log'``) and distinct records (``'records'``)."""
    logs = valid_logs.select(F.lit("log").alias("source"), F.col(key).alias("id"), *RECORD_FIELDS)
    recs = as_requests(dedupe_records(records)).select(
        F.lit("records").alias("source"), "id", *RECORD_FIELDS
    )
    return logs.unionByName(recs)
