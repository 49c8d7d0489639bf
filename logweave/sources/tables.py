"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LOG = "access_log"
LOG_STREAM = "log_stream"
LEGACY_LOG = "legacy_log"
ACCESS_RECORDS = "access_records"
HOST_FLAGS = "host_flags"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, or just ``columns`` of it."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df if columns is None else df.select(*columns)
