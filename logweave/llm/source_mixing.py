"""A mix of sources by target weights, drawn by Pareto order sampling.

Each source gets a target number of words.  Copies that its documents are
certain to get are allocated first.  The rest is a sample: every document draws
a random number, and its odds, divided by the odds of its inclusion
probability, rank it.  The first documents are taken until their words come
nearest to what is left of the target.

The ranking is never sorted as a whole.  Sums over narrow bands of ranks tell in
which band a source's target is reached, and only that band is put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.linking import stored
from logweave.workspace import new_folder

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BAND = 10_000
#: Up to so many sources, their targets are sent to all tasks; beyond, they are joined by shuffling.
BROADCAST_SOURCES = 100_000
_SEED = 7
_OWN, _PLAN = "mix own", "mix plan"  # working columns


def source_targets(sizes: DataFrame, weights: Sequence[float] | Mapping[str, float], share: float, most_copies: int) -> DataFrame:
    """``sizes`` (``source, source_size``) with each source's ``target``.

    Targets are in proportion to the weights and add up to ``share`` times all
    sizes.  None exceeds ``most_copies`` times its source's size; what is above
    goes to the other sources by weight.  Weights are given by source (absent
    ones get 0), or as a list that repeats over the sources in code-point
    order, null last.
    """
    if isinstance(weights, Mapping):
        known = F.create_map(*[F.lit(x) for source, w in weights.items() for x in (source, float(w))]) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(F.try_element_at(known, F.col("source")), F.lit(0.0))
    else:
        place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
        weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int"))
    cap = F.col("source_size") * F.lit(float(most_copies))
    # Fill all sources alike by weight: those that are full first come first.
    order = W.orderBy(F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("cap").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    total = F.sum("source_size").over(W.partitionBy()) * F.lit(float(share))
    leveled = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", F.when(F.col("weight") > 0, (total - full_before) / weight_left))
    full = F.col("cap") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(W.partitionBy())
    target = F.when(F.col("weight") <= 0, 0.0).when(full, F.col("cap")).otherwise(level * F.col("weight"))
    return leveled.withColumn("target", target).select("source", "source_size", "target")


def _certain_and_rank(most_copies: int) -> tuple[Column, Column]:
    """The copies that a document gets for certain, and its rank for one more: null if it may not have more."""
    own, plan = F.col(_OWN), F.col(_PLAN)
    copies = F.least(F.coalesce(plan["target"] * own["importance"] / F.nullif(plan["important_size"], F.lit(0.0)), F.lit(0.0)), F.lit(float(most_copies)))
    certain = F.floor(copies)
    chance = copies - certain
    odds = own["draw"] / (1 - own["draw"]) * (1 - chance) / F.nullif(chance, F.lit(0.0))
    rank = F.coalesce(odds / (1 + odds), 1 + own["draw"])  # without a chance: after all others, in random order
    return certain, F.when(certain < most_copies, rank)


def mix_sources(docs: DataFrame, weights: Sequence[float] | Mapping[str, float] = (1.0,), share: float = 1.0, most_copies: int = 2,
                importance: Column | None = None) -> DataFrame:
    """``docs`` with a struct ``mix``: how often each document is taken, and its source's target.

    Its fields: ``size`` (words of the text), ``source_size`` (of all texts of
    the source), ``target`` (see ``source_targets``) and ``copies`` (0 to
    ``most_copies``).  The words taken from a source differ from its target by
    at most half of one document.

    ``importance`` is how many times as often as others of its source a document
    should be taken; null and negative count as 0, and such documents come last.
    Every rerun draws the same documents, whatever the partitioning: the random
    number depends on ``doc_id``, source and text.  Null and empty texts have no
    words; a null source is one of its own.  Rows equal in those three columns
    are all taken equally often.  An existing column ``mix`` is replaced.
    """
    folder = new_folder(docs.sparkSession, "source-mix")
    source, text = F.col("source").cast("string"), F.col("text").cast("string")
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", source, text, F.lit(_SEED)), 11) + 0.5) / float(1 << 53)
    weight = F.lit(1.0) if importance is None else F.greatest(F.coalesce(importance.cast("double"), F.lit(0.0)), F.lit(0.0))
    own = F.struct(source.alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                   draw.alias("draw"), weight.alias("importance"))
    sizes = stored(docs.select(own.alias(_OWN)), folder, "sizes")

    totals = stored(sizes.select(f"{_OWN}.*").groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("importance")).alias("important_size"), F.count(F.lit(1)).alias("rows")), folder, "totals")
    few = totals.count() <= BROADCAST_SOURCES

    def planned(rows: DataFrame, sources: DataFrame) -> DataFrame:
        plan = sources.select(F.struct("*").alias(_PLAN))
        return rows.join(F.broadcast(plan) if few else plan, F.col(f"{_OWN}.source").eqNullSafe(F.col(f"{_PLAN}.source")))

    targets = source_targets(totals.select("source", "source_size"), weights, share, most_copies)
    plan = stored(_matched(totals.drop("source_size"), targets), folder, "targets")

    # The band of ranks in which a source reaches its target.
    certain, rank = _certain_and_rank(most_copies)
    bands = F.greatest(F.lit(1), F.floor(F.col(f"{_PLAN}.rows") / ROWS_PER_BAND))
    ranked = planned(sizes, plan).select(F.col(f"{_OWN}.source").alias("source"), F.col(f"{_OWN}.size").alias("size"), certain.alias("certain"), rank.alias("rank"),
                                         F.floor(rank * bands).alias("band"), F.col(f"{_PLAN}.target").alias("target")).where("size > 0")
    sums = ranked.groupBy("source", "band", "target").agg(
        F.sum("size").alias("words"), F.max("rank").alias("last"), F.sum(F.col("certain") * F.col("size")).alias("certain_words"))
    before = W.partitionBy("source").orderBy("band").rowsBetween(W.unboundedPreceding, -1)
    sums = sums.withColumn("left", F.col("target") - F.sum("certain_words").over(W.partitionBy("source"))).where("band is not null")
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).withColumn("last_before", F.max("last").over(before))
    reached = stored(sums.where(F.col("before") <= F.col("left")).groupBy("source").agg(
        F.max(F.struct("band", "left", "before", "last_before")).alias("at")).select("source", "at.*"), folder, "bands")

    # Inside that band, the last document whose middle word is still within the target.
    inside = reached.withColumnsRenamed({"source": "s", "band": "b"})
    inside = ranked.join(F.broadcast(inside) if few else inside, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b")))
    middle = F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("rank")) - F.sum("size").over(W.partitionBy("source", "rank")) / 2
    cuts = inside.withColumn("middle", middle).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("middle") <= F.col("left"), F.col("rank"))), F.first("last_before")).alias("cut"))
    plan = stored(_matched(plan, cuts), folder, "plan")

    copies = certain + F.coalesce(rank <= F.col(f"{_PLAN}.cut"), F.lit(False)).cast("int")
    mix = F.struct(F.col(f"{_OWN}.size").alias("size"), F.col(f"{_PLAN}.source_size").alias("source_size"), F.col(f"{_PLAN}.target").alias("target"), copies.cast("int").alias("copies"))
    return planned(docs.withColumn(_OWN, own), plan).withColumn("mix", mix).drop(_OWN, _PLAN)


def _matched(sources: DataFrame, more: DataFrame) -> DataFrame:
    """``sources`` with the columns that ``more`` has for the same source."""
    return sources.join(more.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
