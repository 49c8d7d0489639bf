"""Traffic aggregates over valid request records.

Every function takes ``v``, a DataFrame of typed records (see
``logweave.operators.ingest.valid_records``), and returns a lazy DataFrame.
Calendar fields always come from ``ts_local``, the wall clock written in the
line, never from the session time zone; instants come from ``ts``.

Scale notes.  Grouped counts use Spark's partial aggregation, so a hot key
(one proxy host sending a third of all lines) is collapsed map-side before the
shuffle.  Exact distinct counts are planned by Catalyst as two aggregation
rounds (first on the (group, value) pair), which is also skew-proof.  Top-k
results use ``orderBy(...).limit(k)``, which plans as a per-task top-k and a
single small merge, never a global sort.  Window functions run only over
already aggregated rows (dates or status codes), never over raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.clf import WEEKDAYS

NOT_FOUND = 404
OK = 200


def _n() -> Column:
    return F.count(F.lit(1))


def _not_found() -> Column:
    return F.count_if(F.col("response_code") == NOT_FOUND)


def day_of_month() -> Column:
    return F.dayofmonth("ts_local").cast("int")


def local_date() -> Column:
    return F.col("ts_local").cast("date")


def local_hour() -> Column:
    return F.hour("ts_local").cast("int")


def weekday_name(ts_local: Column | None = None) -> Column:
    """English weekday name of a wall-clock timestamp (Monday ... Sunday)."""
    ts_local = F.col("ts_local") if ts_local is None else ts_local
    return F.array(*[F.lit(d) for d in WEEKDAYS])[F.weekday(ts_local)]


def _exact_sum(c: str) -> Column:
    """Sum of a BIGINT column that cannot overflow (accumulated as DECIMAL)."""
    return F.sum(F.col(c).cast("decimal(38,0)"))


def _bigint_sum(c: str) -> Column:
    return _exact_sum(c).cast("bigint")


def _top(df: DataFrame, k: int, by: str, tie: str) -> DataFrame:
    return df.orderBy(F.col(by).desc(), F.col(tie).asc()).limit(k)


# ---------------------------------------------------------------- sizes


def content_size_stats(v: DataFrame) -> DataFrame:
    """min, max and the mean truncated toward zero of ``content_size``.

    One row; a row of nulls when ``v`` is empty.  The sum is exact.
    """
    n = _n()
    return v.agg(
        F.min("content_size").alias("min_size"),
        F.max("content_size").alias("max_size"),
        F.when(n > 0, F.expr("sum(CAST(content_size AS DECIMAL(38,0))) div count(1)"))
        .cast("bigint")
        .alias("avg_size"),
    )


def bytes_per_date(v: DataFrame) -> DataFrame:
    return v.groupBy(local_date().alias("date")).agg(
        _n().alias("requests"), _bigint_sum("content_size").alias("bytes")
    )


# ---------------------------------------------------------------- status


def response_code_counts(v: DataFrame) -> DataFrame:
    return v.groupBy("response_code").agg(_n().alias("requests"))


def response_code_share(v: DataFrame) -> DataFrame:
    """Requests per status code and their share of all requests.

    The share's window spans all groups, but runs after the aggregation, over
    at most one row per distinct three-digit code (<= 1000 rows).
    """
    counts = response_code_counts(v)
    return counts.withColumn(
        "share", F.col("requests").cast("double") / F.sum("requests").over(Window.partitionBy())
    )


def status_class_per_date(v: DataFrame) -> DataFrame:
    cls = F.concat(F.substring(F.col("response_code").cast("string"), 1, 1), F.lit("xx"))
    return v.groupBy(local_date().alias("date"), cls.alias("status_class")).agg(
        _n().alias("requests")
    )


def method_protocol_counts(v: DataFrame) -> DataFrame:
    return v.groupBy("method", "protocol").agg(_n().alias("requests"))


# ---------------------------------------------------------------- endpoints


def top_endpoints(v: DataFrame, k: int = 10) -> DataFrame:
    return _top(v.groupBy("endpoint").agg(_n().alias("requests")), k, "requests", "endpoint")


def top_endpoints_by_bytes(v: DataFrame, k: int = 10) -> DataFrame:
    """The endpoints that served the most bytes (where bandwidth goes)."""
    agg = v.groupBy("endpoint").agg(_bigint_sum("content_size").alias("bytes"), _n().alias("requests"))
    return _top(agg, k, "bytes", "endpoint")


def top_error_endpoints(v: DataFrame, k: int = 10) -> DataFrame:
    """Endpoints with most responses whose status is not 200 (3xx counts)."""
    errs = v.where(F.col("response_code") != OK).groupBy("endpoint").agg(_n().alias("errors"))
    return _top(errs, k, "errors", "endpoint")


def top_not_found_endpoints(v: DataFrame, k: int = 10) -> DataFrame:
    nf = (
        v.where(F.col("response_code") == NOT_FOUND)
        .groupBy("endpoint")
        .agg(_n().alias("not_found"))
    )
    return _top(nf, k, "not_found", "endpoint")


def endpoint_error_rates(v: DataFrame, min_requests: int = 100) -> DataFrame:
    agg = v.groupBy("endpoint").agg(
        _n().alias("requests"), F.count_if(F.col("response_code") != OK).alias("errors")
    )
    return agg.where(F.col("requests") >= min_requests).withColumn(
        "error_rate", F.col("errors") / F.col("requests")
    )


# ---------------------------------------------------------------- hosts


def frequent_hosts(v: DataFrame, k: int = 20, more_than: int = 10) -> DataFrame:
    """``k`` hosts, first by name, among those with more than ``more_than`` requests."""
    busy = v.groupBy("host").agg(_n().alias("n")).where(F.col("n") > more_than)
    return busy.select("host").orderBy("host").limit(k)


def unique_hosts(v: DataFrame) -> DataFrame:
    return v.agg(F.count_distinct("host").alias("unique_hosts"))


def top_hosts(v: DataFrame, k: int = 10) -> DataFrame:
    agg = v.groupBy("host").agg(_n().alias("requests"), _bigint_sum("content_size").alias("bytes"))
    return _top(agg, k, "requests", "host")


def top_hosts_by_bytes(v: DataFrame, k: int = 10) -> DataFrame:
    agg = v.groupBy("host").agg(_bigint_sum("content_size").alias("bytes"), _n().alias("requests"))
    return _top(agg, k, "bytes", "host")


def top_404_hosts(v: DataFrame, k: int = 25) -> DataFrame:
    """Hosts with most 404s; hosts that count zero fill the places left."""
    agg = v.groupBy("host").agg(_not_found().alias("not_found"))
    return _top(agg, k, "not_found", "host")


def host_first_last_seen(v: DataFrame) -> DataFrame:
    return v.groupBy("host").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        _n().alias("requests"),
        F.count_distinct(local_date()).alias("active_dates"),
    )


def new_hosts_per_date(v: DataFrame) -> DataFrame:
    """Hosts counted on the local date of their first request."""
    first = v.groupBy("host").agg(F.min(local_date()).alias("date"))
    return first.groupBy("date").agg(_n().alias("new_hosts"))


def top_users(v: DataFrame, k: int = 10) -> DataFrame:
    agg = (
        v.where(F.col("user_id") != "-")
        .groupBy("user_id")
        .agg(_n().alias("requests"), F.count_distinct("host").alias("hosts"))
    )
    return _top(agg, k, "requests", "user_id")


def host_case_variants(v: DataFrame) -> DataFrame:
    """Host names that occur under several letter-case spellings."""
    agg = v.groupBy(F.lower("host").alias("host_lower")).agg(
        F.count_distinct("host").alias("spellings"), _n().alias("requests")
    )
    return agg.where(F.col("spellings") >= 2)


# ---------------------------------------------------------------- calendar


def requests_per_day(v: DataFrame) -> DataFrame:
    """Requests per day of the month; days of different months merge."""
    return v.groupBy(day_of_month().alias("day")).agg(_n().alias("requests"))


def unique_hosts_per_day(v: DataFrame) -> DataFrame:
    return v.groupBy(day_of_month().alias("day")).agg(F.count_distinct("host").alias("unique_hosts"))


def avg_requests_per_host_per_day(v: DataFrame) -> DataFrame:
    return v.groupBy(day_of_month().alias("day")).agg(
        F.expr("count(1) div count(DISTINCT host)").alias("avg_requests")
    )


def not_found_per_day(v: DataFrame) -> DataFrame:
    return v.groupBy(day_of_month().alias("day")).agg(_not_found().alias("not_found"))


def not_found_per_hour(v: DataFrame) -> DataFrame:
    return v.groupBy(local_hour().alias("hour")).agg(_not_found().alias("not_found"))


def avg_requests_per_weekday(v: DataFrame) -> DataFrame:
    """Requests per weekday divided by the dates of that weekday with traffic."""
    per = v.groupBy(F.weekday("ts_local").alias("wd")).agg(
        F.expr("count(1) div count(DISTINCT CAST(ts_local AS DATE))").alias("avg_requests")
    )
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return per.select(names[F.col("wd")].alias("weekday"), "avg_requests")


def requests_per_date(v: DataFrame) -> DataFrame:
    return v.groupBy(local_date().alias("date")).agg(_n().alias("requests"))


def unique_hosts_per_date(v: DataFrame) -> DataFrame:
    return v.groupBy(local_date().alias("date")).agg(F.count_distinct("host").alias("unique_hosts"))


def not_found_per_date(v: DataFrame) -> DataFrame:
    return v.groupBy(local_date().alias("date")).agg(_not_found().alias("not_found"))


def weekday_hour_heatmap(v: DataFrame) -> DataFrame:
    return v.groupBy(weekday_name().alias("weekday"), local_hour().alias("hour")).agg(
        _n().alias("requests")
    )


def peak_hour_per_date(v: DataFrame) -> DataFrame:
    """For each local date, its busiest local hour (earliest hour on ties).

    ``max_by`` over one row per (date, hour), so the pick needs no window.
    """
    per = v.groupBy(local_date().alias("date"), local_hour().alias("hour")).agg(_n().alias("requests"))
    best = per.groupBy("date").agg(
        F.max_by(F.struct(F.col("hour"), F.col("requests")), F.struct(F.col("requests"), -F.col("hour")))
        .alias("b")
    )
    return best.select("date", F.col("b.hour").alias("hour"), F.col("b.requests").alias("requests"))


def rolling_7day_requests(v: DataFrame) -> DataFrame:
    """Requests per local date and over that date and the six before it.

    The range window runs over one row per date, after aggregation.
    """
    per = requests_per_date(v).withColumn("__d", F.unix_date("date"))
    w = Window.orderBy("__d").rangeBetween(-6, 0)
    return per.select("date", "requests", F.sum("requests").over(w).alias("requests_7d"))


def requests_per_minute_peaks(v: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest minutes by request instant, earlier minute first on ties."""
    secs = F.unix_seconds("ts")
    minute = F.timestamp_seconds(secs - F.pmod(secs, F.lit(60)))
    agg = v.groupBy(minute.alias("minute")).agg(_n().alias("requests"))
    return agg.orderBy(F.col("requests").desc(), F.col("minute").asc()).limit(k)


def error_spike_hours(v: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Local date-hours whose 404 count exceeds mean + ``sigmas`` * population std.

    Mean and deviation are taken over one row per date-hour with traffic.
    """
    per = v.groupBy(local_date().alias("date"), local_hour().alias("hour")).agg(
        _not_found().alias("not_found")
    )
    w = Window.partitionBy()
    scored = per.select(
        "*",
        F.avg("not_found").over(w).alias("__m"),
        F.stddev_pop("not_found").over(w).alias("__s"),
    )
    return scored.where(F.col("not_found") > F.col("__m") + sigmas * F.col("__s")).select(
        "date", "hour", "not_found"
    )


# ---------------------------------------------------------------- raw lines


def duplicate_lines(lines: DataFrame, value: str = "value", key: str = "line_id") -> DataFrame:
    """Raw texts delivered two or more times, with their first and last ids.

    Lines are first counted by a 96-bit fingerprint of their text, which
    shuffles a few bytes per distinct line.  Only lines whose fingerprint
    repeats are grouped by their exact text; equal texts share a fingerprint,
    so none is missed, and the exact grouping discards chance collisions.
    """
    prints = [F.xxhash64(value).alias("__h1"), F.hash(value).alias("__h2")]
    repeated = lines.groupBy(*prints).agg(_n().alias("__n")).where("__n >= 2").select("__h1", "__h2")
    marked = lines.select(key, value, *prints).join(repeated, ["__h1", "__h2"], "left_semi")
    return marked.groupBy(value).agg(
        _n().alias("copies"), F.min(key).alias("first_line_id"), F.max(key).alias("last_line_id")
    ).where("copies >= 2")


def requests_per_collector_date(tagged: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per collector and local date: valid requests and bytes; rejects per collector.

    The collector is the part of the file name before the first '/'.
    Rejected lines have no date and land in the collector's null-date row.
    """
    collector = F.substring_index(F.col(file_col), "/", 1)
    valid = F.col("is_valid")
    return tagged.groupBy(collector.alias("collector"), local_date().alias("date")).agg(
        F.count_if(valid).alias("requests"),
        F.coalesce(_bigint_sum("content_size"), F.lit(0).cast("bigint")).alias("bytes"),
        F.count_if(~valid).alias("rejects"),
    )


def host_retention_weeks(v: DataFrame) -> DataFrame:
    """Of the hosts first seen in a week (named by its Monday), how many return in each later week."""
    active = v.select("host", F.date_trunc("week", "ts_local").cast("date").alias("week")).distinct()
    # At most one row per host and week reaches the window.
    first = F.min("week").over(Window.partitionBy("host")).alias("first_week")
    return active.select("week", first).groupBy(
        "first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count(F.lit(1)).alias("hosts"))
