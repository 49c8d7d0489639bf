"""Incremental loads: ingest new lines batch by batch and keep a daily table current.

Lines arrive with ascending ids.  Each batch takes the next range of ids after
the last committed one.  The range is recorded before anything is written, so
that a batch interrupted midway covers the same lines when it is repeated,
even if more have arrived.  A batch writes its lines under its own
``batch=<n>`` partition with a dynamic partition overwrite, and only then
records its range in a commit table.  So every line lands exactly once,
however often the job is stopped, the input grows or the batch size changes.

The daily traffic table is kept as versions ``version=<n>``, one per batch:
version n holds the rows of version n-1 for dates the batch did not touch,
plus freshly computed rows for the dates it did touch.  Fresh rows are
computed over all requests loaded so far for just those dates, which the
request table's ``date`` partitioning lets Spark read without scanning other
dates.  Exact distinct hosts per date stay correct because they are
recomputed, not added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.clf import RECORD_FIELDS
from logweave.operators import ingest

COMMITS = "commits"
PLANNED = "planned"
LINES = "lines"
DAILY = "daily"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``; None when it is absent or holds no data file yet."""
    if not _exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_batches(spark: SparkSession, out: str) -> DataFrame | None:
    return _read(spark, f"{out}/{COMMITS}")


def _last_commit(spark: SparkSession, out: str) -> tuple[int, int | None]:
    """Number of the last committed batch and the end of its range; (-1, None) before the first."""
    commits = committed_batches(spark, out)
    last = None if commits is None else commits.orderBy(F.desc("batch")).first()
    return (-1, None) if last is None else (last["batch"], last["hi"])


def last_commit(spark: SparkSession, out: str) -> int:
    """Number of the last committed batch, or -1 when nothing is committed."""
    return _last_commit(spark, out)[0]


def _next_range(lines: DataFrame, out: str, batch_lines: int, key: str) -> tuple[int, int, int] | None:
    """The next batch and its ids ``[lo, hi)``: as planned before a stop, or new; None if no line is left."""
    spark = lines.sparkSession
    done, end = _last_commit(spark, out)
    planned = _read(spark, f"{out}/{PLANNED}")
    again = None if planned is None else planned.where(F.col("batch") == done + 1).first()
    if again is not None:
        return done + 1, again["lo"], again["hi"]
    left = lines if end is None else lines.where(F.col(key) >= end)
    lo, last = left.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return None
    hi = min(lo + batch_lines, last + 1)
    _overwrite(spark.createDataFrame([(done + 1, lo, hi)], "batch int, lo bigint, hi bigint"), f"{out}/{PLANNED}", ["batch"])
    return done + 1, lo, hi


def _commit(spark: SparkSession, out: str, batch: int, lo: int, hi: int) -> None:
    row = spark.createDataFrame([(batch, lo, hi)], "batch int, lo bigint, hi bigint")
    row.write.mode("append").parquet(f"{out}/{COMMITS}")


def _overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def ingest_batch(lines: DataFrame, out: str, batch: int, key: str = "line_id") -> None:
    """Parse one batch and write its lines, valid and rejected, in one pass and idempotently."""
    tagged = ingest.ingest(lines.select(key, "value"), keep=[key])
    raw = F.when(~F.col("is_valid"), F.col("raw_line")).alias("raw_line")
    kept = tagged.select(key, *RECORD_FIELDS, raw, "reject_reason", "is_valid", F.col("ts_local").cast("date").alias("date"))
    _overwrite(kept.withColumn("batch", F.lit(batch)), f"{out}/{LINES}", ["batch", "is_valid", "date"])


def _loaded(spark: SparkSession, out: str, valid: bool) -> DataFrame | None:
    """The valid or the rejected lines written so far, of uncommitted batches too."""
    table = _read(spark, f"{out}/{LINES}")
    return None if table is None else table.where(F.col("is_valid").cast("boolean") == valid).withColumn("date", F.col("date").cast("date"))


def run_batches(
    lines: DataFrame,
    out: str,
    batch_lines: int,
    step: Callable[[DataFrame, int], None],
    key: str = "line_id",
    stop_after: int | None = None,
) -> int:
    """Run ``step(batch_lines_df, batch_no)`` for batch after batch of new lines, committing each.

    ``stop_after`` ends the run after that many batches (a planned stop);
    the next call resumes after the last commit.  Returns the number of
    batches run.
    """
    ran = 0
    while (stop_after is None or ran < stop_after) and (batch := _next_range(lines, out, batch_lines, key)):
        n, lo, hi = batch
        step(lines.where((F.col(key) >= lo) & (F.col(key) < hi)), n)
        _commit(lines.sparkSession, out, n, lo, hi)
        ran += 1
    return ran


_REQUEST_SCHEMA = (
    "line_id bigint, host string, client_identd string, user_id string, ts timestamp, "
    "ts_local timestamp_ntz, utc_offset string, method string, endpoint string, protocol string, "
    "response_code int, content_size bigint"
)


def committed_requests(spark: SparkSession, out: str, key: str = "line_id") -> DataFrame:
    """The request table as of the last commit, one row per line id."""
    df = _committed(spark, out, valid=True)
    if df is None:
        return spark.createDataFrame([], _REQUEST_SCHEMA.replace("line_id", key, 1))
    return df.select(key, *RECORD_FIELDS)


def committed_quarantine(spark: SparkSession, out: str, key: str = "line_id") -> DataFrame:
    df = _committed(spark, out, valid=False)
    if df is None:
        return spark.createDataFrame([], f"{key} bigint, raw_line string, reject_reason string")
    return df.select(key, "raw_line", "reject_reason")


def _committed(spark: SparkSession, out: str, valid: bool) -> DataFrame | None:
    commits = committed_batches(spark, out)
    df = _loaded(spark, out, valid)
    if commits is None or df is None:
        return None
    # Partial output of a batch that never committed is not part of the table.
    return df.join(commits.select("batch").distinct(), "batch", "left_semi")


def incremental_ingest(
    lines: DataFrame, out: str, batch_lines: int, stop_after: int | None = None, key: str = "line_id"
) -> DataFrame:
    """Load ``lines`` batch by batch into ``out``; return the committed request table."""
    run_batches(lines, out, batch_lines, lambda df, n: ingest_batch(df, out, n, key), key, stop_after)
    return committed_requests(lines.sparkSession, out, key)


# ------------------------------------------------------------------ daily upsert


def daily_rows(requests: DataFrame) -> DataFrame:
    """Per local date: requests, 404s, bytes and exact distinct hosts."""
    return requests.groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("response_code") == 404).alias("not_found"),
        F.sum(F.col("content_size").cast("decimal(38,0)")).cast("bigint").alias("bytes"),
        F.count_distinct("host").alias("unique_hosts"),
    )


def _latest_version(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    table = _read(spark, path)
    if table is None:
        return None
    versions = table.where(F.col("version") < before)
    latest = versions.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return versions.where(F.col("version") == latest).drop("version")


def upsert_daily_batch(lines: DataFrame, out: str, batch: int, key: str = "line_id") -> None:
    """Ingest one batch, then write daily-table version ``batch``."""
    spark = lines.sparkSession
    ingest_batch(lines, out, batch, key)
    loaded = _loaded(spark, out, valid=True)
    if loaded is None:
        return  # no valid line loaded yet: the daily table has nothing to change
    requests = loaded.where(F.col("batch") <= batch)
    committed = committed_batches(spark, out)
    if committed is not None:
        keep = committed.select("batch").union(spark.createDataFrame([(batch,)], "batch int"))
        requests = requests.join(keep.distinct(), "batch", "left_semi")
    touched = requests.where(F.col("batch") == batch).select("date").distinct()
    fresh = daily_rows(requests.join(touched, "date", "left_semi"))
    previous = _latest_version(spark, f"{out}/{DAILY}", batch)
    if previous is None:
        merged = fresh
    else:
        merged = previous.join(touched, "date", "left_anti").unionByName(fresh)
    _overwrite(merged.withColumn("version", F.lit(batch)), f"{out}/{DAILY}", ["version"])


def upsert_daily_traffic(
    lines: DataFrame, out: str, batch_lines: int, stop_after: int | None = None, key: str = "line_id"
) -> DataFrame:
    """Keep ``out/daily`` current batch by batch; return its latest committed version."""
    run_batches(lines, out, batch_lines, lambda df, n: upsert_daily_batch(df, out, n, key), key, stop_after)
    return current_daily(lines.sparkSession, out)


def current_daily(spark: SparkSession, out: str) -> DataFrame:
    done = last_commit(spark, out)
    latest = _latest_version(spark, f"{out}/{DAILY}", done + 1)
    if latest is None:
        return spark.createDataFrame(
            [], "date date, requests bigint, not_found bigint, bytes bigint, unique_hosts bigint"
        )
    return latest.select("date", "requests", "not_found", "bytes", "unique_hosts")
