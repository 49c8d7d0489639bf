"""Lines lost on the way from a collector, found by gaps in its own numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1_000_000


def collector_gaps(deliveries: DataFrame, block: int = BLOCK) -> DataFrame:
    """Runs of numbers that never arrived, per ``collector``, from ``seq`` and ``arrival_ts``.

    ``seen_before`` and ``seen_after`` are the earliest arrivals of the
    numbers next to the gap.  Late and repeated deliveries fill their place.

    Numbers are sorted within blocks of ``block`` numbers, so that a busy
    collector spreads over many tasks; gaps between blocks come from one
    summary row per block.
    """
    seen = deliveries.where("collector is not null and seq is not null").groupBy(
        "collector", F.floor(F.col("seq") / block).alias("block"), "seq"
    ).agg(F.min("arrival_ts").alias("at"))
    here = F.struct("seq", "at")
    inside = seen.select("collector", here.alias("last"), F.lead(here).over(Window.partitionBy("collector", "block").orderBy("seq")).alias("next"))
    ends = seen.groupBy("collector", "block").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    between = ends.select("collector", "last", F.lead("first").over(Window.partitionBy("collector").orderBy("block")).alias("next"))
    return inside.unionByName(between).where("next.seq > last.seq + 1").select(
        "collector",
        (F.col("last.seq") + 1).alias("first_missing"),
        (F.col("next.seq") - 1).alias("last_missing"),
        (F.col("next.seq") - F.col("last.seq") - 1).alias("missing_lines"),
        F.col("last.at").alias("seen_before"),
        F.col("next.at").alias("seen_after"),
    )
