"""Hour-by-hour traffic forecast for the day after the logs end.

The forecast multiplies two patterns learned from the valid records:

* the weekday level: mean requests per local date over past dates that fall
  on the target date's weekday (all dates when that weekday never occurred);
* the hourly profile: each local hour's share of all requests.

Both come from one small aggregate (a row per date and hour), so the raw
records are read once and never leave the executors.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.traffic import local_date, local_hour


def hourly_traffic_forecast(v: DataFrame) -> DataFrame:
    """``date, hour, requests_forecast`` for the 24 hours after the last local date."""
    counts = v.groupBy(local_date().alias("date"), local_hour().alias("hour")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    daily = counts.groupBy("date").agg(F.sum("n").alias("requests"))
    spark = daily.sparkSession
    last = daily.agg(F.max("date")).first()[0]
    schema = "date date, hour int, requests_forecast double"
    if last is None:
        return spark.createDataFrame([], schema)
    target = last + timedelta(days=1)
    same_day = daily.where(F.weekday("date") == target.weekday())
    level = same_day.agg(F.avg("requests")).first()[0]
    if level is None:
        level = daily.agg(F.avg("requests")).first()[0]
    hourly = counts.groupBy("hour").agg(F.sum("n").alias("n"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    shares = hours.join(hourly, "hour", "left").select(
        "hour", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    # A window over the 24 hour rows only.
    w = F.sum("n").over(Window.partitionBy())
    return shares.select(
        F.lit(target).alias("date"),
        "hour",
        (F.lit(float(level)) * F.col("n") / w).alias("requests_forecast"),
    )
