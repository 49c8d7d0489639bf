"""A request table with a quarantine, and the replay of lines that can be recovered.

``load`` writes tagged lines once: valid ones are the request table, rejected
ones the quarantine.  ``replay`` looks for quarantined lines that hold a whole
record followed by more text, such as a trailing space or appended fields, and
adds their records.  It only ever adds files.  A line counts as recovered from
the moment its record is in the table, so a replay that is stopped or repeated
adds each line once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.clf import MATCH_PATTERN, RECORD_FIELDS
from logweave.operators import ingest

_LINES, _RECOVERED = "lines", "recovered"


def recoverable_part(line: Column) -> Column:
    r"""The shortest beginning of ``line`` that matches the grammar and stands before a white-space character; else null.

    A record ends with a quote, the status and the size, so only beginnings
    that end so are compared with the whole grammar.
    """
    pieces = F.split(line, r"(?=\s)", -1)
    size = F.size(pieces)

    def ends_record(i: Column) -> Column:
        return (F.get(pieces, i - 1).rlike(r"^\s\S") & F.get(pieces, i - 2).rlike(r"^ \d{3}\z") & F.get(pieces, i - 3).endswith('"'))

    ends = F.filter(F.when(size > 3, F.sequence(F.lit(3), size - 1)), ends_record)
    beginnings = F.transform(ends, lambda i: F.array_join(F.slice(pieces, 1, i), ""))
    return F.get(F.filter(beginnings, lambda part: part.rlike(MATCH_PATTERN)), 0)


def recover(rejected: DataFrame, key: str = "line_id", value: str = "raw_line") -> DataFrame:
    """``key`` and the record of every rejected line that holds a whole one and then more text.

    Null and empty lines, and those with an impossible stamp, are not
    recoverable.  Repeated lines are recovered each.
    """
    parts = rejected.select(key, recoverable_part(F.col(value)).alias("value")).where("value is not null")
    return ingest.valid_records(ingest.ingest(parts, keep=[key]), keep=[key])


def load(tagged: DataFrame, out: str, key: str = "line_id") -> None:
    """Write tagged lines as the request table and its quarantine below ``out``, a new folder."""
    tagged.select(key, "raw_line", "reject_reason", *RECORD_FIELDS, "is_valid").write.partitionBy("is_valid").parquet(f"{out}/{_LINES}")


def _lines(spark: SparkSession, out: str, valid: bool) -> DataFrame:
    return spark.read.parquet(f"{out}/{_LINES}").where(F.col("is_valid").cast("boolean") == valid)


def recovered(spark: SparkSession, out: str) -> DataFrame | None:
    """The records that replays have added so far; None before the first."""
    try:
        return spark.read.parquet(f"{out}/{_RECOVERED}")
    except AnalysisException:
        return None


def requests(spark: SparkSession, out: str, key: str = "line_id") -> DataFrame:
    """The request table, recovered records included."""
    loaded, added = _lines(spark, out, True).select(key, *RECORD_FIELDS), recovered(spark, out)
    return loaded if added is None else loaded.unionByName(added)


def quarantine(spark: SparkSession, out: str, key: str = "line_id") -> DataFrame:
    """The rejected lines that no replay has recovered."""
    rejected, added = _lines(spark, out, False).select(key, "raw_line", "reject_reason"), recovered(spark, out)
    return rejected if added is None else rejected.join(added.select(key), key, "left_anti")


def replay(spark: SparkSession, out: str, key: str = "line_id") -> None:
    """Move what can be recovered from the quarantine to the request table; ``key`` must be unique."""
    recover(quarantine(spark, out, key), key).write.mode("append").parquet(f"{out}/{_RECOVERED}")
