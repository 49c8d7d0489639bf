"""Endpoint templates: endpoints that differ only in an id or a name, folded into one.

Paths form a tree of the pieces between their slashes.  From the root down,
where a node has too many different children, these stand for values and become
one child, ``*``, whose own children are then those of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.workspace import new_folder

ANY = "*"
#: Up to so many wide nodes of a level are sent to all tasks; beyond, they are joined by shuffling.
BROADCAST_NODES = 100_000


def endpoint_templates(v: DataFrame, most_values: int = 50) -> DataFrame:
    """``template, paths, requests, not_found`` of requests with ``endpoint`` and ``response_code``.

    A path is the endpoint up to the first ``?``.  Its pieces are settled from
    the first to the last: among the paths that agree in the pieces before, a
    piece with more than ``most_values`` different values becomes ``*``.  Each
    level of the tree is one pass over the distinct paths that are left to tell
    apart; their order and number of requests make no difference.
    """
    spark, folder = v.sparkSession, new_folder(v.sparkSession, "endpoint-templates")

    def folded(rows: DataFrame, level: int) -> DataFrame:
        """Merge rows of equal pieces, and write them, which cuts the lineage."""
        rows.groupBy("pieces").agg(*(F.sum(c).alias(c) for c in ("paths", "requests", "not_found"))).write.parquet(f"{folder}/level-{level}")
        return spark.read.parquet(f"{folder}/level-{level}")

    paths = v.groupBy(F.substring_index("endpoint", "?", 1).alias("path")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("response_code") == 404).alias("not_found"))
    rows = folded(paths.select(F.split("path", "/", -1).alias("pieces"), F.lit(1).alias("paths"), "requests", "not_found"), 0)
    level = 0
    # A level needs more than most_values paths to have a node with as many children.
    while rows.where(F.size("pieces") > level).count() > most_values:
        before, piece = F.slice("pieces", 1, level), F.get("pieces", F.lit(level))
        children = rows.where(F.size("pieces") > level).select(before.alias("node"), piece.alias("child")).distinct()
        wide = children.groupBy("node").count().where(F.col("count") > most_values).select("node")
        n_wide = wide.count()
        if n_wide:
            matched = rows.join(F.broadcast(wide) if n_wide <= BROADCAST_NODES else wide, (before == F.col("node")) & (F.size("pieces") > level), "left")
            settled = F.concat(before, F.array(F.lit(ANY)), F.slice("pieces", level + 2, F.greatest(F.size("pieces"), F.lit(1))))
            rows = folded(matched.withColumn("pieces", F.when(F.col("node").isNotNull(), settled).otherwise(F.col("pieces"))), level + 1)
        level += 1
    return rows.select(F.array_join("pieces", "/").alias("template"), "paths", "requests", "not_found")
