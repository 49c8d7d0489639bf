"""A text quality classifier: linear support vectors on naive Bayes features.

A text is a set of hashed n-gram indicators: its words, and runs of one to
three word shapes.  A shape keeps what kind of characters a word is made of
(lower case, capitals, digits, each symbol) and whether the word repeats the
one before.  Indicators are scaled by the log ratio of their class counts; a
linear hinge-loss model is fitted to them by dual coordinate descent, and its
margins are calibrated to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.text_arrays import POWERS, mix, slices, text_bytes, word_hashes

BITS = 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _kinds() -> np.ndarray:
    """A number per byte: white space 0, lower-case and non-ASCII letters 1, capitals 2, digits 3, symbols their own."""
    kind = np.arange(256, dtype=np.uint64) + np.uint64(4)
    kind[[0x20, *range(0x09, 0x0E)]] = 0
    kind[97:123] = kind[128:] = 1
    kind[65:91], kind[48:58] = 2, 3
    return kind


_KIND = _kinds()


def _shapes(part: pa.Array) -> np.ndarray:
    """A hash per word of its character kinds, runs of one kind taken once."""
    data, offsets = text_bytes(part)
    kind = _KIND[data]
    first = np.ones(len(kind), dtype=bool)
    first[1:] = kind[1:] != kind[:-1]
    first[offsets[:-1][offsets[:-1] < len(kind)]] = True
    starts = np.zeros(len(kind), dtype=bool)
    starts[offsets[:-1][offsets[:-1] < len(kind)]] = True
    starts[1:] |= kind[:-1] == 0
    starts &= kind > 0
    keep = first & (kind > 0)
    short, word = kind[keep], np.cumsum(starts)[keep] - 1
    if not len(short):
        return np.zeros(0, dtype=np.uint64)
    begin = np.searchsorted(word, np.arange(word[-1] + 2))
    up, down = POWERS.get(len(short) + 1)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(short) * up[: len(short)])])
    return mix((prefix[begin[1:]] - prefix[begin[:-1]]) * down[begin[:-1]])


def indicators(part: pa.Array) -> list[np.ndarray]:
    """The sorted distinct indicator numbers of each text."""
    words, bounds = word_hashes(part)
    shapes = _shapes(part)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = words[1:] == words[:-1]
    again[bounds[:-1][bounds[:-1] < len(words)]] = False
    shapes = np.where(again, np.uint64(1), shapes)
    runs, grams = shapes, [mix(words ^ np.uint64(5)), mix(shapes)]
    for size in (2, 3):
        runs = runs[:-1] * _STEP + shapes[size - 1 :] if len(runs) else runs
        grams.append(mix(runs + np.uint64(size)))
    shift = np.uint64(64 - BITS)
    found = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        parts = [g[lo : max(lo, hi - cut)] for g, cut in zip(grams, (0, 0, 1, 2))]
        found.append(np.unique(np.concatenate(parts) >> shift).astype(np.int64))
    return found


@dataclass
class QualityModel:
    """Per indicator the scale and the weight; the margin's bias and the calibration."""

    scale: np.ndarray
    weight: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    offset: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        norm = np.sqrt((self.scale[found] ** 2).sum())
        return float(self.weight[found].sum() / norm + self.bias) if norm else self.bias

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.offset, -35, 35))))


def _fit_margin(rows: list[np.ndarray], label: np.ndarray, cost: float, passes: int, seed: int) -> QualityModel:
    """Naive Bayes scales, then dual coordinate descent on the hinge loss."""
    counts = np.ones((2, 1 << BITS))
    for found, y in zip(rows, label):
        counts[y][found] += 1
    scale = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weight, bias = np.zeros(1 << BITS), 0.0
    values = [scale[f] / max(np.sqrt((scale[f] ** 2).sum()), 1e-9) for f in rows]
    alpha, sign = np.zeros(len(rows)), 2 * label - 1
    limit = cost * len(rows) / (2 * np.maximum(1, np.bincount(label, minlength=2)))[label]  # both classes weigh the same
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            found, x, y = rows[i], values[i], sign[i]
            slack = y * (weight[found] @ x + bias) - 1
            new = min(max(alpha[i] - slack / 2.0, 0.0), limit[i])  # x has length 1, the bias adds 1
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weight[found] += step * x
                bias += step
                alpha[i] = new
    return QualityModel(scale, weight * scale, bias)


def _calibrate(margins: np.ndarray, label: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, rows weighted to the classes' shares in the labels."""
    count = np.bincount(label, minlength=2)
    target = np.where(label == 1, (count[1] + 1) / (count[1] + 2), 1 / (count[0] + 2))
    weight = (share / np.maximum(count, 1))[label]
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -35, 35)))
        error, curve = weight * (p - target), weight * np.maximum(p * (1 - p), 1e-9)
        a, b, c = (curve * margins**2).sum() + 1e-6, (curve * margins).sum(), curve.sum() + 1e-6
        g, h = (error * margins).sum() + 1e-6 * slope, error.sum()
        det = a * c - b * b
        slope, offset = slope - (c * g - b * h) / det, offset - (a * h - b * g) / det
    return float(slope), float(offset)


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000, cost: float = 1.0, passes: int = 15) -> QualityModel:
    """Fit the model to ``labels(doc_id, quality)``, quality 1 for good texts and 0 for bad ones.

    The model is fitted on the driver to about ``rows_per_class`` labelled
    texts of each class, chosen by a hash of ``doc_id``; that bound keeps the
    fit the same size however many labels there are.  Labels that are null or
    not 0 or 1 are ignored.  With labels of one class only, or none, every
    score is that class's, or 0.5.
    """
    known = labels.select(F.col("doc_id"), F.col("quality").cast("int").alias("quality")).where("quality in (0, 1) and doc_id is not null")
    share = np.zeros(2)
    for row in known.groupBy("quality").count().collect():
        share[row["quality"]] = row["count"]
    if not share.all():
        offset = 0.0 if not share.any() else 35.0 if share[1] else -35.0
        return QualityModel(np.zeros(1 << BITS), np.zeros(1 << BITS), offset=offset)
    rate = F.when(F.col("quality") == 1, float(rows_per_class / share[1])).otherwise(float(rows_per_class / share[0]))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) < rate * (1 << 30))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                found = pa.array([f.astype(np.int32) for f in indicators(part)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(first, len(part)), found], names=["quality", "found"])

    table = texts.mapInArrow(describe, "quality int, found array<int>").toArrow()
    label = table.column("quality").to_numpy().astype(np.int64)
    rows = [f.values.to_numpy().astype(np.int64) for f in table.column("found")]
    order = sorted(range(len(rows)), key=lambda i: (label[i], len(rows[i]), rows[i].tobytes()))  # the order of arrival must not matter
    label, rows = label[order], [rows[i] for i in order]
    fold = np.random.default_rng(0).integers(0, 4, len(rows))
    margins = np.zeros(len(rows))
    for k in range(4):
        part = np.flatnonzero(fold != k)
        model = _fit_margin([rows[i] for i in part], label[part], cost, passes, k)
        for i in np.flatnonzero(fold == k):
            margins[i] = model.margin(rows[i])
    model = _fit_margin(rows, label, cost, passes, 9)
    model.slope, model.offset = _calibrate(margins, label, share / share.sum())
    return model


def score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good.  Null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(f) for _, part in slices(texts) for f in indicators(part)], pa.float64())

    return docs.withColumn(column, F.arrow_udf(run, "double")(F.col("text").cast("string")))
