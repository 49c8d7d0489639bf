"""Extraction: keep the valid lines whose record meets a predicate.

A predicate is a boolean ``Column`` over the record fields of
``logweave.operators.ingest``.  Rejected lines never reach it; a record for
which it is null is dropped.  The audit counts lines recognized (valid, kept
or not), erroneous (rejected) and filtered out (valid but dropped).

Extraction is one map-only stage: scan, parse, decide, write.  Writing every
line's decision (``outcome``: kept, filtered or rejected) partitioned by that
decision lets the kept lines and the audit both come from the written table,
so the raw input is read and parsed once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keeps(predicate: Column) -> Column:
    """True only where the line is valid and the predicate is true (not null)."""
    return F.col("is_valid") & F.coalesce(predicate, F.lit(False))


def filter_lines(tagged: DataFrame, predicate: Column, key: str = "line_id") -> DataFrame:
    """``key`` and the verbatim raw line of every valid row meeting ``predicate``."""
    return tagged.where(keeps(predicate)).select(key, F.col("raw_line").alias("value"))


def audit_columns(predicate: Column) -> list[Column]:
    valid = F.col("is_valid")
    return [
        F.count_if(valid).alias("recognized"),
        F.count_if(~valid).alias("erroneous"),
        F.count_if(valid & ~F.coalesce(predicate, F.lit(False))).alias("filtered_out"),
    ]


def filter_audit(tagged: DataFrame, predicate: Column) -> DataFrame:
    """One row: recognized, erroneous and filtered-out line counts."""
    return tagged.agg(*audit_columns(predicate))


KEPT = "kept"
FILTERED = "filtered"
REJECTED = "rejected"


def outcome(predicate: Column) -> Column:
    """``'kept'``, ``'filtered'`` (valid, predicate false or null) or ``'rejected'``."""
    return (
        F.when(~F.col("is_valid"), F.lit(REJECTED))
        .when(F.coalesce(predicate, F.lit(False)), F.lit(KEPT))
        .otherwise(F.lit(FILTERED))
    )


def decisions(tagged: DataFrame, predicate: Column, key: str = "line_id") -> DataFrame:
    """``key``, ``outcome`` and, for kept lines only, the verbatim ``value``."""
    o = outcome(predicate)
    return tagged.select(key, o.alias("outcome"), F.when(o == KEPT, F.col("raw_line")).alias("value"))


def audit_from_decisions(d: DataFrame) -> DataFrame:
    """The filter audit computed from a decision table."""
    o = F.col("outcome")
    return d.agg(
        F.count_if(o != REJECTED).alias("recognized"),
        F.count_if(o == REJECTED).alias("erroneous"),
        F.count_if(o == FILTERED).alias("filtered_out"),
    )


def instant(when: datetime) -> Column:
    """TIMESTAMP literal of an offset-aware ``datetime`` (compared as an instant)."""
    if when.tzinfo is None:
        raise ValueError("time-range bounds must carry an offset")
    return F.timestamp_seconds(F.lit(int(when.timestamp())))


def in_time_range(start: datetime, end: datetime) -> Column:
    """Predicate ``start <= ts <= end``, both bounds inclusive, by instant."""
    return F.col("ts").between(instant(start), instant(end))
