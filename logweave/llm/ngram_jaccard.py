"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Candidates come from partition-and-enumerate signatures.  Two sets of similar
size with Jaccard similarity of at least t differ in a bounded number k of
elements.  The element domain is dealt into parts, each part into cells.  Not
every part can hold many of the k differences, so in some part all but a few
cells agree; every choice of that many agreeing cells of every part is a
signature.  Sets meet only inside a band of sizes, which fixes k.

A signature over few elements says little.  Each band has some spare parts, so
a set leaves out all signatures over fewer than n elements, for the largest n
that touches no more parts than are spare.  Of two sets that link, the one with
the larger n has an untouched part among those they agree in.  The signature
they share there holds at least n elements, so neither leaves it out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.linking import likely_among, linked_classes, shared_signatures, stored
from logweave.llm.text_arrays import mix, shingle_sets, slices
from logweave.workspace import new_folder

BAND_RATIO = 1.5
FEW_DIFFERENCES = 3
GROUP_SHINGLES = 500_000
#: Parities that are shuffled with signatures are folded to so many 64-bit words at most.
SKETCH_WORDS = 16


@dataclass(frozen=True)
class Band:
    """Sizes ``low`` to ``high``, whose linked sets differ in at most ``k`` elements."""

    number: int
    low: int
    high: int
    k: int
    parts: int
    spare: int
    choices: np.ndarray  # one row of 0/1 cells per signature of a part

    @staticmethod
    def make(number: int, low: int, percent: int) -> Band:
        high = max(low, math.floor(low * BAND_RATIO))
        k = 2 * high * (100 - percent) // (100 + percent)
        if k <= FEW_DIFFERENCES:
            parts, spare, cells, bad = 1, 0, k + 3, k
        else:
            parts, cells, bad = k // 2 + 1, 3, 1
            mean = 2 * low / (3 * parts)
            weak = 3 * parts * math.exp(-mean) * (1 + mean)
            spare = min(math.ceil(2 * weak), parts // 4)
        keep = [[int(c in chosen) for c in range(cells)] for chosen in combinations(range(cells), cells - bad)]
        return Band(number, low, high, k, parts + spare, spare, np.array(keep, dtype=np.uint64))


def signatures(elements: np.ndarray, band: Band) -> np.ndarray:
    """The signatures of one set of hashed elements in ``band``."""
    cells = band.choices.shape[1]
    spread = mix(elements ^ np.uint64(band.number + 1))
    at = ((spread >> np.uint64(32)) * np.uint64(band.parts * cells) >> np.uint64(32)).astype(np.int64)
    sums = np.zeros(band.parts * cells, dtype=np.uint64)
    np.add.at(sums, at, spread)
    counts = np.bincount(at, minlength=band.parts * cells).reshape(band.parts, cells)
    value = sums.reshape(band.parts, cells) @ band.choices.T
    held = counts @ band.choices.T.astype(np.int64)
    enough = np.partition(held.min(axis=1), band.spare)[band.spare]
    place = np.arange(value.size, dtype=np.uint64).reshape(value.shape) + np.uint64(band.number << 40)
    keys = mix(value + mix(place))
    return keys[held >= enough]


def _parity_bits(elements: np.ndarray) -> list[int]:
    """Parities of element counts, in 64 * 2**i bits, at least one per element.

    Two sets differ in at least as many elements as bits.  The exclusive or of
    its halves turns a vector into the one of half the length.
    """
    size = 64 << max(0, (len(elements) - 1) // 64).bit_length()
    odd = np.bincount((elements % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _bits_apart(x: Column, y: Column, percent: int) -> Column:
    """How many parities of two sets differ; for sizes of which one is at least ``percent`` hundredths of the other."""
    unequal = lambda a, b: a.bitwiseXOR(b)

    def folded(longer: Column, other: Column) -> Column:
        half = (F.size(longer) / 2).cast("int")
        return F.when(F.size(longer) > F.size(other), F.zip_with(F.slice(longer, 1, half), F.slice(longer, half + 1, half), unequal)).otherwise(longer)

    for _ in range(math.ceil(math.log2(100 / percent))):
        x, y = folded(x, y), folded(y, x)
    return F.aggregate(F.zip_with(x, y, unequal), F.lit(0), lambda total, word: total + F.bit_count(word))


def _near_sketches(sets: pa.Table, percent: int):
    """A function that says which pairs of ``sets`` may be similar, by their sizes and folded parities."""
    size, sketch = sets["size"].to_numpy(), sets["sketch"].combine_chunks()
    starts, words = sketch.offsets.to_numpy(), sketch.values.to_numpy().view(np.uint64)
    length = np.diff(starts)

    def folded(at: np.ndarray, n: int, to: int) -> np.ndarray:
        return np.bitwise_xor.reduce(words[starts[at][:, None] + np.arange(n)].reshape(len(at), n // to, to), axis=1)

    def may_link(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        near = 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
        close = np.flatnonzero(near)
        lengths = np.stack([length[i[close]], length[j[close]]])
        for m, n in np.unique(lengths, axis=1).T.tolist():
            some = close[(lengths[0] == m) & (lengths[1] == n)]
            x, y = i[some], j[some]
            apart = np.bitwise_count(folded(x, m, min(m, n)) ^ folded(y, n, min(m, n))).sum(axis=1, dtype=np.int64)
            near[some] = (100 + percent) * apart <= (100 - percent) * (size[x] + size[y])
        return near

    return may_link


def _identities(elements: np.ndarray) -> list[int]:
    """Two 64-bit hashes of a set."""
    whole = [int(np.bitwise_xor.reduce(mix(elements + np.uint64(s)), initial=np.uint64(len(elements)))) for s in (11, 23)]
    return np.array(whole, dtype=np.uint64).view(np.int64).tolist()


def _describe(batches, words: int):
    """Per document: set size, a 128-bit identity of the set, parities and the same folded to a short sketch."""
    folded = lambda bits: np.bitwise_xor.reduce(np.reshape(bits, (-1, min(len(bits), SKETCH_WORDS))), axis=0)
    for batch in batches:
        for first, part in slices(batch.column("text")):
            n, one, two, bits = zip(*((len(e), *_identities(e), _parity_bits(e)) for e in shingle_sets(part, words)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(first, len(part)) for c in ("doc_id", "row")), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(bits, pa.list_(pa.int64())), pa.array(map(folded, bits), pa.list_(pa.int64()))],
                names=["doc_id", "row", "n_shingles", "set_one", "set_two", "bits", "sketch"])


def _sign(batches, words: int, percent: int):
    """The signatures of each text's set, and the set's first identity beside each."""
    bands = [Band.make(0, 1, percent)]
    for batch in batches:
        for _, part in slices(batch.column("text")):
            for elements in shingle_sets(part, words):
                n = len(elements)
                while percent * bands[-1].low <= 100 * n:
                    bands.append(Band.make(len(bands), bands[-1].high + 1, percent))
                near = [b for b in bands if b.k and b.high >= n and 100 * n >= percent * b.low] if n else []
                if near:
                    keys = np.concatenate([signatures(elements, b) for b in near]).view(np.int64)
                    yield keys, np.full(len(keys), _identities(elements)[0])


def _similar(batches, words: int, percent: int):
    """Keep the pairs whose shingle sets reach the similarity, by exact counts."""
    for batch in batches:
        kept = []
        for first, left in slices(batch.column("text_a")):
            one = shingle_sets(left, words)
            for second, right in slices(batch.column("text_b").slice(first, len(left))):
                for i, other in enumerate(shingle_sets(right, words)):
                    mine = one[second + i]
                    both = len(mine) + len(other) - len(np.union1d(mine, other))
                    if both and 100 * both >= percent * (len(mine) + len(other) - both):
                        kept.append(first + second + i)
        yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(kept, pa.int64())) for c in ("a", "b")], names=["a", "b"])


def jaccard_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate classes of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id``.

    A document's set holds its distinct runs of ``words`` words, A-Z
    lower-cased.  Two documents link when their sets' intersection is at least
    ``percent`` hundredths of their union; ``component_id`` is the smallest
    ``doc_id`` that links reach, the document itself included.

    A text shorter than ``words`` words is one shingle; an empty, blank or
    null text has an empty set and links with nothing.  Repeated rows stay
    repeated.  A null ``doc_id`` links like any other row but never names a
    class that has another id; a class without ids is null.  Other columns are ignored.
    """
    return _classified(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def keep_first(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate class, and all others, with all columns of ``docs``.

    Kept is the one with the smallest ``doc_id``.  Documents without words
    are in no class and stay, as do those with a null ``doc_id`` in a class
    without ids.  Of rows that repeat one ``doc_id`` within a class, all stay.
    """
    found = _classified(docs, words, percent)
    dropped = found.where("doc_id is distinct from component_id").select("row").distinct()
    row = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.join(dropped, row == dropped["row"], "left_anti")


def _classified(docs: DataFrame, words: int, percent: int) -> DataFrame:
    folder = new_folder(docs.sparkSession, "ngram-jaccard")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    described = stored(texts.mapInArrow(
        lambda batches: _describe(batches, words),
        "doc_id long, row long, n_shingles long, set_one long, set_two long, bits array<long>, sketch array<long>"), folder, "sets")
    nodes = stored(described.where("n_shingles > 0").groupBy(F.col("set_one").alias("node"), "set_two").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("first_doc"), F.min("n_shingles").alias("size"), F.min("bits").alias("bits"), F.min("sketch").alias("sketch")), folder, "nodes")
    groups = 1 + (described.agg(F.sum("n_shingles")).first()[0] or 0) // GROUP_SHINGLES
    members = stored(shared_signatures(texts, lambda batches: _sign(batches, words, percent), groups), folder, "shared")

    def verify(pairs: DataFrame) -> DataFrame:
        side = lambda s: nodes.select(F.col("node").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("row", "size", "bits")))
        alike = (100 + percent) * _bits_apart(F.col("bits_a"), F.col("bits_b"), percent) <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
        pairs = stored(pairs.join(side("a"), "a").join(side("b"), "b").where(alike).select("a", "b", "row_a", "row_b"), new_folder(docs.sparkSession, "ngram-jaccard"), "pairs")
        rows = pairs.select(F.explode(F.array("row_a", "row_b")).alias("node"))
        some = texts.where(likely_among("row", rows))
        text = lambda s: some.select(F.col("row").alias(f"row_{s}"), F.col("text").alias(f"text_{s}"))
        return pairs.join(text("b"), "row_b").join(text("a"), "row_a").select("a", "b", "text_a", "text_b").mapInArrow(
            lambda batches: _similar(batches, words, percent), "a long, b long").distinct()

    traits = nodes.select("node", "size", "sketch").join(members.select("node"), "node", "left_semi")
    classes = linked_classes(members, traits, lambda some: _near_sketches(some, percent), verify, "ngram-jaccard")
    labelled = nodes.join(classes, "node", "left").select("node", "set_two", "first_doc", F.coalesce("label", "node").alias("label"))
    first = labelled.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    return described.join(labelled.join(first, "label").select(F.col("node").alias("set_one"), "set_two", "component_id"), ["set_one", "set_two"], "left").select(
        "doc_id", "row", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
