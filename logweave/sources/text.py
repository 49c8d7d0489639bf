"""Plain-text log files: read lines, write lines.

Reading uses Spark's text source, split on ``\\n`` only, so a carriage return
inside a line is kept as data and empty lines stay rows.  The file a line came
from is taken from the scan's ``_metadata.file_path`` column, so no extra pass
is needed to label lines.  Writing produces a folder of part files, one per
task, with no global order (a parallel write).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.charset import decode_latin9


def scan_log_lines(
    spark: SparkSession, paths: str | list[str], name_depth: int = 2, encoding: str = "UTF-8", any_line_end: bool = False
) -> DataFrame:
    """One row per line of the text files under ``paths`` (any Hadoop URI).

    ``source_file`` is the last ``name_depth`` components of the file's path
    (``collector/access_log-YYYYMMDD`` with the default of two); ``value`` is
    the line without its ending, decoded from ``encoding``, untrimmed.  With
    ``any_line_end``, lines end at CR LF and CR too.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", "true")
    df = (reader if any_line_end else reader.option("lineSep", "\n")).text(paths)
    # The text source hands on the bytes of a line as they are.
    value = F.col("value") if encoding == "UTF-8" else decode_latin9(F.col("value").cast("binary"))
    return df.select(
        F.substring_index(F.col("_metadata.file_path"), "/", -name_depth).alias("source_file"),
        value.alias("value"),
    )


def write_lines(lines: DataFrame, path: str, column: str = "value", partition_by: list[str] | None = None) -> str:
    """Write one text line per row of ``column`` (string) under ``path``."""
    cols = [column, *(partition_by or [])]
    w = lines.select(*cols).write.mode("errorifexists").option("lineSep", "\n")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back lines written by ``write_lines`` (``value`` column)."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
