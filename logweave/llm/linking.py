"""From shared signatures to classes of linked items, without all pairs of a bucket.

A similarity join gives each item some signatures such that two items that
link share at least one.  A popular signature may be held by a large group of
near copies, whose pairs must not be written out.  So the links are found in
three passes over the buckets, the groups of items that share a signature:

1. Each item is compared with one pivot, the first item of most of its buckets.
2. In buckets that still hold several classes, each item is compared with the
   next one that may link to it.  That joins nearly all of a group of near
   copies through as many comparisons as it has items.
3. Items of one bucket that are still in different classes are compared pair
   by pair.

Two items of one bucket are then either in one class already or compared
directly, so the classes are those of the full link graph.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.workspace import new_folder

_FILTER_WORDS = 1 << 16
_BUFFER = 500_000


#: From a table of traits to a function that says which pairs of its rows may link.
Plausible = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below ``folder`` and read it back, which cuts its lineage."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _by_key(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the distinct (key, node) by key, and whether each starts a key."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    tied = np.append(same, False)[: len(keys)] | np.append(False, same)[: len(keys)]
    some = order[tied]  # most keys have one node, so few rows need the slower sort by both
    order[tied] = some[np.lexsort((nodes[some], keys[some]))]
    k, n = keys[order], nodes[order]
    starts = np.append(True, k[1:] != k[:-1])[: len(k)]
    fresh = starts | np.append(True, n[1:] != n[:-1])[: len(k)]
    return order[fresh], starts[fresh]


def _packed(keys: np.ndarray, nodes: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """Signatures as byte strings per group.

    Two nodes of a key go to the group of the key, which shows there that it is
    shared.  Further ones are known to be in a shared bucket and go anywhere,
    so that a popular key never gathers its nodes in one group.

    A key is reduced to its group and 32 more bits, and the bits alone are
    written in its own group.  Keys that become equal give a few candidates more.
    """
    keys = keys.view(np.uint64)
    keys = ((keys % np.uint64(groups)) << np.uint64(32) | keys >> np.uint64(32)).view(np.int64)
    order, starts = _by_key(keys, nodes)
    further = ~(starts | np.append(False, starts[:-1])[: len(starts)])
    for known, at in ((False, np.sort(order[~further])), (True, np.sort(order[further]))):
        k, n = keys[at], nodes[at]
        group = (n.view(np.uint64) % np.uint64(groups)).astype(np.int64) if known else k >> 32
        sort = np.argsort(group, kind="stable")
        k, n, (ids, begin) = k[sort], n[sort], np.unique(group[sort], return_index=True)
        k = k if known else k.astype(np.uint32)
        cut = lambda x: pa.array([part.tobytes() for part in np.split(x, begin[1:])][: len(ids)], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([known] * len(ids), pa.bool_()), cut(k), cut(n)],
                                         names=["group", "known", "keys", "nodes"])


def shared_signatures(docs: DataFrame, sign: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]], groups: int) -> DataFrame:
    """Rows ``(key, node)`` of all signatures that two or more nodes hold.

    ``sign`` turns batches of ``docs`` into arrays of keys and of their nodes,
    as signed 64-bit numbers.  Most signatures have no partner; they are
    shuffled once, packed, and end here.  A row may repeat.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in sign(batches):
            held.append(part)
            size += len(part[0])
            if size >= _BUFFER:
                yield from _packed(*map(np.concatenate, zip(*held)), groups)
                held, size = [], 0
        if size:
            yield from _packed(*map(np.concatenate, zip(*held)), groups)

    def unpack(table: pa.Table) -> pa.Table:
        def join(known: bool, name: str, kind: type = np.int64) -> np.ndarray:
            return np.frombuffer(b"".join(v for v, k in zip(table[name].to_pylist(), table["known"].to_pylist()) if k == known), kind)

        keys, nodes = join(False, "keys", np.uint32).astype(np.int64) | table["group"][0].as_py() << 32, join(False, "nodes")
        order, starts = _by_key(keys, nodes)
        shared = order[~(starts & np.append(starts[1:], True)[: len(starts)])]
        return pa.table({"key": np.concatenate([keys[shared], join(True, "keys")]), "node": np.concatenate([nodes[shared], join(True, "nodes")])})

    return docs.mapInArrow(pack, "group long, known boolean, keys binary, nodes binary").groupBy("group").applyInArrow(unpack, "key long, node long")


def components(links: DataFrame, folder: str, name: str) -> DataFrame:
    """Connected components of ``links(a, b)``: one row ``(node, label)`` per linked node.

    ``label`` is the smallest node of the component.  Large-star and
    small-star steps alternate until the links no longer change; each step is
    a grouped minimum and a join, so a hub is never gathered in one place.
    """
    edges = stored(_oriented(links), folder, f"{name}-0")
    seen, step = None, 0
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
        seen, step = mark, step + 1
        edges = stored(_small_star(_large_star(edges)), folder, f"{name}-{step}")


def likely_among(column: str, nodes: DataFrame) -> Column:
    """A condition that holds for all ``nodes`` and for few other 64-bit hashes.

    It looks up one bit per hash in a table of 512 KB, whatever the number of
    nodes, so that a join with them need not shuffle rows that find no partner.
    Spark computes the table as a scalar subquery: it is no part of the plan's text.
    """
    bit = lambda c: F.pmod(F.col(c), F.lit(64 * _FILTER_WORDS))
    words = nodes.select(bit("node").alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    every = nodes.sparkSession.range(_FILTER_WORDS).toDF("word").join(words, "word", "left").select("word", F.coalesce("bits", F.lit(0)).alias("bits"))
    table = every.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("table"))
    return F.getbit(F.get(table.scalar(), F.floor(bit(column) / 64).cast("int")), (bit(column) % 64).cast("int")) == 1


def _oriented(links: DataFrame) -> DataFrame:
    """Links as distinct rows with the larger node in ``a``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _oriented(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    tied = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _oriented(tied.unionByName(least.select("a", F.col("m").alias("b"))))


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole buckets, from rows sorted by key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("key").to_numpy()
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last or held and held[-1].column("key")[-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _candidates(batches: Iterator[pa.RecordBatch], plausible: Plausible, next_only: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes of one bucket and different labels that may link, or only the next such node for each."""
    for table in _whole_buckets(batches):
        key, node, label = (table[c].to_numpy() for c in ("key", "node", "label"))
        may_link = plausible(table)
        found, at, step = [np.zeros((2, 0), dtype=np.int64)], np.arange(len(key)), 0
        while len(at):
            step += 1
            at = at[: np.searchsorted(at, len(key) - step)]
            at = at[key[at] == key[at + step]]
            near = label[at] != label[at + step]
            near[near] = may_link(at[near], at[near] + step)
            found.append(np.stack([node[at[near]], node[at[near] + step]]))
            if next_only:
                at = at[~near]
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def linked_classes(members: DataFrame, about: DataFrame, plausible: Plausible, verify: Callable[[DataFrame], DataFrame], job: str) -> DataFrame:
    """Classes of items that link through shared signatures: rows ``(node, label)``.

    ``members(key, node)`` says which item holds which signature.  ``about``
    has a row per ``node`` with the traits that ``plausible`` needs: it gets a table
    with these columns and returns a function that says which of the pairs of rows at two
    arrays of places may link.  That is a cheap condition that no true link
    fails.  ``verify`` gets distinct pairs ``(a, b)`` and keeps those that
    really link.  Traits are shuffled with signatures, so they should be
    short: texts are better fetched by ``verify``.  Items without links are
    absent from the result.
    """
    folder = new_folder(members.sparkSession, job)
    about = stored(about, folder, "traits")

    def links(rows: DataFrame, name: str, next_only: bool = False) -> DataFrame:
        dealt = rows.join(about, "node").repartition("key").sortWithinPartitions("key", "node")
        pairs = dealt.mapInArrow(lambda batches: _candidates(batches, plausible, next_only), "a long, b long").distinct()
        return stored(verify(stored(pairs, folder, f"{name}-pairs")), folder, name)

    def unsettled(rows: DataFrame, classes: DataFrame) -> DataFrame:
        """The rows of buckets that still hold several classes, with their labels."""
        rows = rows.select("key", "node").join(classes, "node", "left").withColumn("label", F.coalesce("label", "node"))
        split = rows.groupBy("key").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo < hi").select("key")
        return rows.join(split, "key", "left_semi")

    pivots = members.groupBy("key").agg(F.min("node").alias("pivot"))
    stars = members.join(pivots, "key").where("node <> pivot").groupBy("node", "pivot").agg(F.count(F.lit(1)).alias("n"))
    likeliest = stars.groupBy("node").agg(F.max_by("pivot", F.struct("n", F.bitwise_not("pivot"))).alias("pivot"))
    first = links(likeliest.select(F.xxhash64("pivot", "node").alias("key"), F.explode(F.array("pivot", "node")).alias("node")).withColumn("label", F.col("node")), "first")
    # The smaller node of a pair is the pivot, which may have a pivot of its own.
    tied = first.alias("x").join(first.alias("y"), F.col("x.a") == F.col("y.b"), "left").select(F.col("x.b").alias("node"), F.coalesce("y.a", "x.a").alias("label"))
    rows = stored(unsettled(members, tied).distinct(), folder, "open")
    found = first.unionByName(links(rows, "next", next_only=True))
    classes = stored(components(found, folder, "step"), folder, "classes")
    rest = links(unsettled(rows, classes), "rest")
    return classes if rest.isEmpty() else components(found.unionByName(rest), folder, "last")
