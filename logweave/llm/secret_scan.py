"""Find secrets in text: fixed patterns, and a network that judges every other candidate.

Patterns catch assigned passwords, access keys and long hexadecimal strings.
Any other long token with a digit is a candidate.  A character convolutional
network looks at the candidate and the text around it.  It learns from
findings labelled by the patterns, half of them put behind other text, so that
it also knows secrets that no keyword announces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.text_arrays import slices

PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
_DIGIT = re.compile("[0-9]")
BEFORE, AFTER = 32, 48
WIDTH, FILTERS, CHARS = 5, 16, 128
Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(start, end, kind)`` of the fixed patterns, by start and then in the order of ``PATTERNS``."""
    spans = [(*m.span(), "assign") for m in PATTERNS["assign"].finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in PATTERNS["access"].finditer(text) if m.end() - m.start() >= 20]
    spans += [(*m.span(), "hex") for m in PATTERNS["hex"].finditer(text)]
    rank = list(PATTERNS).index
    return sorted(spans, key=lambda s: (s[0], rank(s[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of all long tokens that hold a digit."""
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])]


def surroundings(text: str, start: int) -> bytes:
    """The text around a candidate's start at fixed width; other than ASCII characters become one code."""
    part = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + text[start : start + AFTER].ljust(AFTER, "\0")
    return part.encode("ascii", "replace")


@dataclass
class SecretModel:
    """One convolution, its largest value before and in the candidate and its mean there, and a logistic unit."""

    filters: np.ndarray  # (width, characters, filters)
    shift: np.ndarray
    weight: np.ndarray
    bias: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 1.0

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        size = windows.shape[1] - WIDTH + 1
        found = np.maximum(sum(self.filters[k][windows[:, k : k + size]] for k in range(WIDTH)) + self.shift, 0)
        pooled = np.concatenate([found[:, :BEFORE].max(axis=1), found[:, BEFORE:].max(axis=1), found[:, BEFORE:].mean(axis=1)], axis=1)
        return found, pooled, pooled @ self.weight + self.bias

    def probability(self, windows: np.ndarray) -> np.ndarray:
        parts = [self._forward(windows[i : i + 512])[2] for i in range(0, len(windows), 512)]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate(parts) + self.offset, -35, 35)))

    def gradients(self, windows: np.ndarray, label: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        found, pooled, margin = self._forward(windows)
        error = (1 / (1 + np.exp(-np.clip(margin, -35, 35))) - label) * weight / len(label)
        back = error[:, None] * self.weight
        inside = found.shape[1] - BEFORE
        to_found = np.zeros_like(found)
        row, column = np.arange(len(label))[:, None], np.arange(FILTERS)
        to_found[row, found[:, :BEFORE].argmax(axis=1), column] += back[:, :FILTERS]
        to_found[:, BEFORE:] += back[:, None, 2 * FILTERS :] / inside
        to_found[row, BEFORE + found[:, BEFORE:].argmax(axis=1), column] += back[:, FILTERS : 2 * FILTERS]
        to_found *= found > 0
        filters = np.zeros_like(self.filters)
        for k in range(WIDTH):
            np.add.at(filters[k], windows[:, k : k + found.shape[1]].ravel(), to_found.reshape(-1, FILTERS))
        return [filters, to_found.sum(axis=(0, 1)), pooled.T @ error, error.sum(keepdims=True)]


def fit(windows: np.ndarray, label: np.ndarray, min_recall: float = 0.95, min_precision: float = 0.98, steps: int = 250) -> SecretModel | None:
    """Train on labelled windows and set the threshold on those held out.

    A fifth of the windows is held out.  On them the margins are calibrated to
    probabilities.  The threshold lies half-way between the lowest with
    ``min_precision`` and the highest that finds ``min_recall`` of the secrets.
    None if no threshold has both, or a class has fewer than ten windows: such
    a network would add more noise than findings.
    """
    if min(label.sum(), len(label) - label.sum()) < 10:
        return None
    rng = np.random.default_rng(2)
    held = np.zeros(len(label), dtype=bool)
    for value in (0, 1):
        of_class = rng.permutation(np.flatnonzero(label == value))
        held[of_class[: max(2, len(of_class) // 5)]] = True
    draw = lambda *shape: rng.standard_normal(shape) * 0.1
    model = SecretModel(draw(WIDTH, CHARS, FILTERS), np.zeros(FILTERS), draw(3 * FILTERS), np.zeros(1))
    weights = [model.filters, model.shift, model.weight, model.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    groups = [np.flatnonzero((label == value) & ~held) for value in (0, 1)]
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(g, 64) for g in groups])
        for w, g, m, v in zip(weights, model.gradients(windows[chosen], label[chosen], np.ones(len(chosen))), mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    margin, truth = np.concatenate([model._forward(windows[held][i : i + 512])[2] for i in range(0, held.sum(), 512)]), label[held]
    for _ in range(200):  # logistic calibration by gradient steps, kept near the margin's own scale
        p = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -35, 35)))
        model.slope -= 0.1 * float(((p - truth) * margin).mean() / (margin.std() ** 2 + 1) + 0.01 * (model.slope - 1))
        model.offset -= 0.1 * float((p - truth).mean())
    p = model.probability(windows[held])
    highest = float(np.sort(p[truth == 1])[int((1 - min_recall) * truth.sum())])
    precise = [t for t in np.unique(p) if t <= highest and truth[p >= t].mean() >= min_precision]
    if not precise:
        return None
    model.threshold = (float(precise[0]) + highest) / 2
    return model


def train(docs: DataFrame, texts: int = 20_000) -> SecretModel | None:
    """Learn from the pattern findings in about ``texts`` texts, chosen by a hash."""
    text = F.col("text").cast("string")
    total = docs.count()
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", text), F.lit(1 << 30)) < min(1.0, texts / max(total, 1)) * (1 << 30)).select(text.alias("text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, secret = [], []
            for text in (t or "" for t in batch.column("text").to_pylist()):
                known = pattern_spans(text)
                for start, end in candidates(text):
                    window, hit = surroundings(text, start), any(a < end and start < b for a, b, _ in known)
                    elsewhere = text[:BEFORE].rjust(BEFORE, "\0").encode("ascii", "replace")
                    found += [window, elsewhere + window[BEFORE:]]
                    secret += [hit, hit]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(secret, pa.bool_())], names=["window", "secret"])

    rows = sorted((bytes(r["window"]), r["secret"]) for r in chosen.mapInArrow(label, "window binary, secret boolean").distinct().collect())
    windows = np.frombuffer(b"".join(w for w, _ in rows), dtype=np.uint8).reshape(-1, BEFORE + AFTER) & 127
    return fit(windows, np.array([s for _, s in rows], dtype=np.int64))


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``start, end, kind``.

    Offsets are code points, ends exclusive.  ``kind`` is that of the pattern,
    or ``model`` for a candidate that only the network found.  Order is by
    start, then by kind.  Null and empty texts have none.  An existing column
    ``secrets`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            every: list[list[Span]] = []
            for _, part in slices(texts):
                spans, open_spans, windows = [], [], []
                for text in part.to_pylist():
                    known = pattern_spans(text)
                    for start, end in candidates(text) if model else ():
                        if not any(a < end and start < b for a, b, _ in known):
                            open_spans.append((len(spans), start, end))
                            windows.append(surroundings(text, start))
                    spans.append(known)
                if windows:
                    p = model.probability(np.frombuffer(b"".join(windows), dtype=np.uint8).reshape(len(windows), -1) & 127)
                    for (row, start, end), good in zip(open_spans, p >= model.threshold):
                        if good:
                            spans[row].append((start, end, "model"))
                every.extend(sorted(s, key=lambda x: x[0]) for s in spans)
            yield pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in every],
                           pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))

    return docs.withColumn("secrets", F.arrow_udf(run, "array<struct<start: int, end: int, kind: string>>")(F.col("text").cast("string")))


def redact(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``docs`` after ``find_secrets``, each found stretch of text replaced by ``mask``."""
    def run(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        clean = []
        for text, spans in zip(texts.to_pylist(), secrets.to_pylist()):
            end = len(text or "")
            for span in sorted(spans, key=lambda s: -s["end"]):
                if span["start"] < end:
                    text, end = text[: span["start"]] + mask * (span["end"] <= end) + text[min(span["end"], end) if span["end"] <= end else end :], span["start"]
            clean.append(text)
        return pa.array(clean, pa.string())

    return docs.withColumn("text", F.arrow_udf(run, "string")(F.col("text").cast("string"), F.col("secrets")))
