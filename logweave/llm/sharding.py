"""Shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so that equal texts are
neighbours.  A sample of keys, drawn in proportion to size, gives quantile
boundaries that deal the documents into many ranges.  Exact sums over the
ranges then place every document in one global order of bytes, which is cut
into shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.columns import set_aside

ROWS_PER_RANGE = 1_000_000
DRAWS_PER_RANGE = 30


def _numbers(values: list[int]) -> Column:
    """A constant array of any length, as one literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _boundaries(sample: list[tuple[int, int, int]], ranges: int) -> list[tuple[int, int]]:
    """Quantile boundaries ``(key, tie)`` of a weighted sample.

    A group of equal texts is cut only if it fills a range by itself; other
    boundaries move to the start of the group they fall into.
    """
    total, seen, found = sum(w for _, _, w in sample), 0, []
    for key, tie, weight in sorted(sample):
        seen += weight
        if seen * ranges >= (len(found) + 1) * total:
            found.extend([(key, tie)] * (seen * ranges // total - len(found)))
    keys = [key for key, _ in found]
    lowest = -(1 << 63)
    snapped = [(k, t if keys.count(k) > 1 else lowest) for k, t in found] if len(set(keys)) < len(keys) else [(k, lowest) for k in keys]
    return sorted(set(snapped))


def _range_of(boundaries: list[tuple[int, int]]) -> Column:
    """How many boundaries are at or below ``(key, tie)``, by binary search."""
    if not boundaries:
        return F.lit(0)
    keys, ties = _numbers([k for k, _ in boundaries]), _numbers([t for _, t in boundaries])
    steps = [1 << b for b in reversed(range(len(boundaries).bit_length()))]

    def step(low: Column, size: Column) -> Column:
        at = low + size
        key, tie = F.get(keys, at - 1), F.get(ties, at - 1)
        below = (key < F.col("key")) | ((key == F.col("key")) & (tie <= F.col("tie")))
        return F.when((at <= len(boundaries)) & below, at).otherwise(low)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def shard_by_size(docs: DataFrame, shards: int = 40, whole_percent: int = 5) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in the shard.

    ``size`` is the UTF-8 length of the text plus 16.  Shards differ in size by
    about one document.  Equal texts stay in one shard unless together they
    exceed ``whole_percent`` hundredths of a shard.  Slots count from 0
    without gaps.

    A null text has length 0.  Rows with a null ``doc_id`` and repeated rows
    are placed like any other.  Existing columns of these names are replaced.
    """
    docs, named = set_aside(docs.drop("size", "shard", "slot"), ("doc_id", "text"))
    text = F.col("text").cast("string")
    keyed = docs.withColumn("size", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")).withColumn(
        "key", F.xxhash64(text)).withColumn("tie", F.xxhash64("doc_id"))
    rows, total = keyed.agg(F.count(F.lit(1)), F.sum("size")).first()
    total = total or 1
    ranges = max(2 * shards, rows // ROWS_PER_RANGE)
    draws = ranges * DRAWS_PER_RANGE
    chance = F.pmod(F.xxhash64("tie", "key", F.lit(7)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = keyed.where(chance * total < F.col("size") * draws).select("key", "tie", F.greatest("size", F.lit(total // draws))).collect()
    ranged = keyed.withColumn("range", _range_of(_boundaries([tuple(r) for r in sample], ranges)))

    sums = {r["range"]: (r["n"], r["size"]) for r in ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).collect()}
    rows_before, bytes_before = [0], [0]
    for i in range(max(sums, default=0)):
        n, size = sums.get(i, (0, 0))
        rows_before.append(rows_before[-1] + n)
        bytes_before.append(bytes_before[-1] + size)
    order = W.partitionBy("range").orderBy("key", "tie")
    group = W.partitionBy("range", "key")
    placed = (ranged.withColumn("place", F.row_number().over(order) - 1 + F.get(_numbers(rows_before), F.col("range")))
              .withColumn("end", F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0)) + F.get(_numbers(bytes_before), F.col("range")))
              .withColumn("group_end", F.max("end").over(group)).withColumn("group_size", F.sum("size").over(group)))
    whole = F.col("group_size") * 100 * shards <= whole_percent * total
    middle = F.when(whole, 2 * F.col("group_end") - F.col("group_size")).otherwise(2 * F.col("end") - F.col("size"))
    sharded = placed.withColumn("shard", F.least(F.floor(middle.cast("decimal(38,0)") * shards / (2 * total)), F.lit(shards - 1)).cast("int"))
    first = {r["shard"]: r["place"] for r in sharded.groupBy("shard").agg(F.min("place").alias("place")).collect()}
    starts = _numbers([first.get(i, 0) for i in range(shards)])
    return sharded.withColumn("slot", F.col("place") - F.get(starts, F.col("shard"))).select(*named, "size", "shard", "slot")
