"""The ISO-8859-15 legacy archive: decode, re-encode, transcode to UTF-8.

Archive lines arrive as raw bytes.  Decoding and encoding are JVM-side
expressions (``logweave.functions.charset``); writing raw bytes uses the text
sink with the encoded bytes reinterpreted as a string column, which Spark
writes out byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.charset import decode_latin9, encode_latin9
from logweave.sources.text import write_lines


def scan_latin9(archive: DataFrame, raw: str = "raw", keep: list[str] | None = None) -> DataFrame:
    """Decode the ``raw`` bytes of each row as ISO-8859-15 into ``value``."""
    if keep is None:
        keep = [c for c in archive.columns if c != raw]
    return archive.select(*keep, decode_latin9(F.col(raw)).alias("value"))


def encode_lines(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Encode ``value`` back to ISO-8859-15 bytes as ``raw_out``."""
    if keep is None:
        keep = [c for c in lines.columns if c != value]
    return lines.select(*keep, encode_latin9(F.col(value)).alias("raw_out"))


def write_latin9_lines(encoded: DataFrame, path: str, column: str = "raw_out", partition_by: list[str] | None = None) -> str:
    """Write ISO-8859-15 byte lines as text files, byte for byte."""
    as_text = encoded.select(F.col(column).cast("string").alias("value"), *(partition_by or []))
    return write_lines(as_text, path, partition_by=partition_by)


def transcode_to_utf8(decoded: DataFrame, path: str, group: str = "archive") -> str:
    """Write decoded lines as UTF-8 text files, one folder per ``group`` value."""
    return write_lines(decoded, path, column="value", partition_by=[group])
