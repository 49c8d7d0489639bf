"""Ingest: raw access-log lines to typed request records.

``ingest`` tags every input line valid or rejected, keeping one output row per
input row, so the counts of valid and rejected rows always add up to the
input.  Downstream operators work on ``valid_records`` (the typed rows, lines
delivered twice included) or on ``rejected_lines`` (the quarantine).

The parse is a pure projection: it never shuffles and runs in the scan's
stage.  Callers that run several reports over one input should parse once and
persist or write the tagged table (see ``logweave.plans.report``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import clf

TAGGED_COLUMNS = ["raw_line", "is_valid", "reject_reason", *clf.RECORD_FIELDS]


def ingest(
    lines: DataFrame,
    value: str = "value",
    keep: list[str] | None = None,
    fields: list[str] | None = None,
    combined: bool = False,
) -> DataFrame:
    """Tag each row of ``lines`` valid or rejected and add its typed record.

    ``keep`` names input columns carried through in front (default: every
    input column except ``value``).  Output columns after them are
    ``raw_line, is_valid, reject_reason`` and the record fields; record fields
    are null on rejected rows.  ``reject_reason`` is ``'pattern'`` when the
    line does not match the grammar and ``'timestamp'`` when only its stamp
    is not a real date and time.

    The parse runs as a few stacked projections, each computing an expensive
    piece once (the line regex, the stamp check, the calendar fields), and
    ends in a one-row ``inline`` generator.  The generator is an optimizer
    barrier: a later ``where(is_valid)`` stays above it instead of being
    pushed down and re-inlined into copies of the whole parse.  Catalyst
    cannot prune a generator's fields, so a caller that needs only some
    record fields names them in ``fields`` (default: all) and the others are
    never computed.

    With ``combined``, valid lines are those in Combined Log Format, and their
    records also hold ``referrer``, ``user_agent`` and ``duration_us``.
    """
    if keep is None:
        keep = [c for c in lines.columns if c != value]
    kept = [F.col(c) for c in keep]
    staged = clf.parse_stages(lines.select(*kept, F.col(value).alias("__line")), "__line", keep, combined)
    wanted = [c for c in (clf.COMBINED_FIELDS if combined else clf.RECORD_FIELDS) if fields is None or c in fields]
    record = F.struct(
        F.col("__line").alias("raw_line"),
        F.col("__valid").alias("is_valid"),
        F.col("__reason").alias("reject_reason"),
        *[F.col(f"__{c}").alias(c) for c in wanted],
    )
    return staged.select(*keep, F.inline(F.array(record)))


def valid_records(tagged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The typed records of the valid rows, repeated lines included."""
    if keep is None:
        keep = [c for c in tagged.columns if c not in TAGGED_COLUMNS]
    present = [c for c in clf.RECORD_FIELDS if c in tagged.columns]
    return tagged.where(F.col("is_valid")).select(*keep, *present)


def rejected_lines(tagged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw text and reason of every rejected row (the quarantine)."""
    if keep is None:
        keep = [c for c in tagged.columns if c not in TAGGED_COLUMNS]
    return tagged.where(~F.col("is_valid")).select(*keep, "raw_line", "reject_reason")


def ingest_counts(tagged: DataFrame) -> DataFrame:
    """One row: total, valid and rejected line counts (zeros on empty input)."""
    return tagged.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("is_valid")).alias("valid_lines"),
        F.count_if(~F.col("is_valid")).alias("rejected_lines"),
    )


def rejected_sample(tagged: DataFrame, n: int = 10, key: str = "line_id") -> DataFrame:
    """The ``n`` rejected rows first by raw text (code-point order), then ``key``.

    A top-k: each task keeps its best ``n`` and one final task merges them.
    """
    return (
        rejected_lines(tagged, keep=[key])
        .orderBy(F.col("raw_line"), F.col(key))
        .limit(n)
    )


def quality_per_file(tagged: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per source file: total, valid, pattern-rejected and stamp-rejected lines."""
    reason = F.col("reject_reason")
    return tagged.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("is_valid")).alias("valid_lines"),
        F.count_if(reason == clf.PATTERN).alias("pattern_rejects"),
        F.count_if(reason == clf.TIMESTAMP).alias("timestamp_rejects"),
    )
