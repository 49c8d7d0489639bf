"""Cut a time range out of ISO-8859-15 log files.

The files are read and decided in one map-only pass.  The kept lines become new
files in the same encoding, one folder per archive, and the audit says how many
lines were recognized, erroneous and filtered out.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import extract, ingest
from logweave.sources import legacy
from logweave.sources.text import scan_log_lines


def extract_latin9_files(spark: SparkSession, paths: str | list[str], out: str, start: datetime, end: datetime, name_depth: int = 2) -> DataFrame:
    """``archive, value``: the valid lines of the files whose instant lies in ``[start, end]``.

    ``archive`` is the last ``name_depth`` parts of a file's path.  Lines end at
    LF, CR LF or CR.  Below ``out``, a new folder, ``lines`` holds the kept
    lines, each line's bytes unchanged and followed by LF, and ``audit`` the
    counts.  Files without lines add nothing.
    """
    lines = scan_log_lines(spark, paths, name_depth, "ISO-8859-15", any_line_end=True).withColumnRenamed("source_file", "archive")
    tagged = ingest.ingest(lines, keep=["archive"], fields=["ts"])
    extract.decisions(tagged, extract.in_time_range(start, end), key="archive").write.partitionBy("outcome").parquet(f"{out}/decisions")
    decided = spark.read.schema("archive string, value string, outcome string").parquet(f"{out}/decisions")
    extract.audit_from_decisions(decided).write.parquet(f"{out}/audit")
    kept = decided.where(F.col("outcome") == extract.KEPT).select("archive", "value")
    legacy.write_latin9_lines(legacy.encode_lines(kept, keep=["archive"]), f"{out}/lines", partition_by=["archive"])
    return kept
