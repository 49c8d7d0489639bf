"""Language identification with a bidirectional gated recurrent network over bytes.

One network reads a text forwards, one backwards; at each byte both states
together give the probability of every language.  A text's probabilities are
the mean over its letters.  Texts are read whole, in pieces of fixed length
that are processed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.text_arrays import slices, text_bytes

PIECE = 128
HIDDEN = 8
_SIDE_BY_SIDE = 1024
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True


@dataclass
class LanguageModel:
    """Weights with a leading axis for the two directions; gates are update, reset, candidate."""

    languages: list[str]
    inputs: np.ndarray  # (2, 256, 3 * hidden), biases included
    state: np.ndarray  # (2, hidden, 3 * hidden)
    output: np.ndarray  # (2 * hidden, languages)
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _step(model: LanguageModel, letters: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """One time step of both directions: the new states and the gates."""
    size = before.shape[2]
    given = np.empty((2, before.shape[1], 3 * size), dtype=np.float32)
    for side in (0, 1):
        np.take(model.inputs[side], letters[side], axis=0, out=given[side], mode="clip")
    carried = before @ model.state
    gates = _sigmoid(given[:, :, : 2 * size] + carried[:, :, : 2 * size])
    update, reset = gates[:, :, :size], gates[:, :, size:]
    candidate = np.tanh(given[:, :, 2 * size :] + reset * carried[:, :, 2 * size :])
    return candidate + update * (before - candidate), update, reset, candidate, carried[:, :, 2 * size :]


def position_probabilities(model: LanguageModel, pieces: np.ndarray) -> np.ndarray:
    """Language probabilities at each byte of ``pieces`` (rows of equal length): (languages, length, rows)."""
    rows, length = pieces.shape
    size = model.state.shape[1]
    states = np.zeros((length, rows, 2 * size), dtype=np.float32)
    now = np.zeros((2, rows, size), dtype=np.float32)
    columns = np.ascontiguousarray(pieces.T)
    for t in range(length):
        now = _step(model, (columns[t], columns[length - 1 - t]), now)[0]
        states[t, :, :size], states[length - 1 - t, :, size:] = now
    scores = model.output.T @ states.reshape(-1, 2 * size).T + model.bias[:, None]
    scores = np.exp(scores - scores.max(axis=0))
    scores /= scores.sum(axis=0)
    return scores.reshape(-1, length, rows)


def text_probabilities(model: LanguageModel, part: pa.Array) -> np.ndarray:
    """Mean language probabilities over the letters of each text; zeros where there is none."""
    data, offsets = text_bytes(part)
    data = _FOLD[data]
    length = np.diff(offsets)
    count = -(-length // PIECE)
    owner = np.repeat(np.arange(len(part)), count)
    start = offsets[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * PIECE
    end = offsets[1:][owner]
    total, letters = np.zeros((len(part), len(model.languages))), np.zeros(len(part))
    for lo in range(0, len(owner), _SIDE_BY_SIDE):
        at = start[lo : lo + _SIDE_BY_SIDE, None] + np.arange(PIECE)
        inside = at < end[lo : lo + _SIDE_BY_SIDE, None]
        pieces = np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)
        weight = _LETTER[pieces].T.astype(np.float32)
        found = (position_probabilities(model, pieces) * weight).sum(axis=1)
        np.add.at(total, owner[lo : lo + _SIDE_BY_SIDE], found.T)
        np.add.at(letters, owner[lo : lo + _SIDE_BY_SIDE], weight.sum(axis=0))
    return total / np.maximum(letters, 1)[:, None]


def _gradients(model: LanguageModel, pieces: np.ndarray, language: np.ndarray) -> tuple[np.ndarray, ...]:
    """Backpropagation through time of the mean cross entropy over the letters."""
    rows, length = pieces.shape
    size = model.state.shape[1]
    columns, back = np.ascontiguousarray(pieces.T), np.ascontiguousarray(pieces[:, ::-1].T)
    states, saved = [np.zeros((2, rows, size), dtype=np.float32)], []
    for t in range(length):
        new, *gates = _step(model, (columns[t], back[t]), states[-1])
        states.append(new)
        saved.append(gates)
    run = np.stack(states[1:])
    both = np.concatenate([run[:, 0], run[::-1, 1]], axis=2).reshape(-1, 2 * size)
    scores = both @ model.output + model.bias
    p = np.exp(scores - scores.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(p)), np.tile(language, length)] -= 1
    weight = _LETTER[columns].astype(np.float32).ravel()
    p *= (weight / max(weight.sum(), 1))[:, None]
    to_state = (p @ model.output.T).reshape(length, rows, 2 * size)
    from_output = np.stack([to_state[:, :, :size], to_state[::-1, :, size:]], axis=1)
    inputs, state = np.zeros_like(model.inputs), np.zeros_like(model.state)
    error, every = np.zeros((2, rows, size), dtype=np.float32), []
    for t in reversed(range(length)):
        update, reset, candidate, carried = saved[t]
        error = error + from_output[t]
        to_candidate = error * (1 - update) * (1 - candidate**2)
        to_update = error * (states[t] - candidate) * update * (1 - update)
        to_reset = to_candidate * carried * reset * (1 - reset)
        given = np.concatenate([to_update, to_reset, to_candidate], axis=2)
        inner = np.concatenate([to_update, to_reset, to_candidate * reset], axis=2)
        state += states[t].transpose(0, 2, 1) @ inner
        error = error * update + inner @ model.state.transpose(0, 2, 1)
        every.append(given)
    every = np.stack(every[::-1])
    for side, letters in enumerate((columns, back)):
        order = np.argsort(letters.ravel(), kind="stable")
        found, first = np.unique(letters.ravel()[order], return_index=True)
        inputs[side][found] = np.add.reduceat(every[:, side].reshape(-1, 3 * size)[order], first, axis=0)
    return inputs, state, both.T @ p, p.sum(axis=0)


def fit(pieces: np.ndarray, language: np.ndarray, languages: list[str], steps: int = 400, rows: int = 128, rate: float = 0.02) -> LanguageModel:
    """Train on labelled pieces of text, every language drawn equally often."""
    rng = np.random.default_rng(1)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    model = LanguageModel(languages, draw(2, 256, 3 * HIDDEN), draw(2, HIDDEN, 3 * HIDDEN), draw(2 * HIDDEN, len(languages)), np.zeros(len(languages), np.float32))
    weights = [model.inputs, model.state, model.output, model.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_language = [np.flatnonzero(language == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        chosen = np.array([rng.choice(by_language[k]) for k in rng.integers(0, len(languages), rows)])
        now = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for w, g, m, v in zip(weights, _gradients(model, pieces[chosen], language[chosen]), mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train(docs: DataFrame, texts_per_language: int = 1000, piece: int = 48, pieces_per_text: int = 4) -> LanguageModel | None:
    """Learn the languages named in ``docs.lang``; None if no labelled text has letters.

    The network is trained on the driver, on pieces cut from random places of
    about ``texts_per_language`` texts of each language, chosen by a hash of
    ``doc_id`` and text; that bound keeps the training the same size on every
    corpus.
    """
    text = F.col("text").cast("string")
    known = docs.select("doc_id", text.alias("text"), F.col("lang").cast("string").alias("lang")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    rate = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, float(texts_per_language / n))))[F.col("lang")]
    chosen = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < rate * (1 << 30)).select("lang", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, found = [], []
            for name, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                data = _FOLD[np.frombuffer(text.encode(), dtype=np.uint8)]
                rng = np.random.default_rng(len(data))
                for at in rng.integers(0, max(1, len(data) - piece), pieces_per_text):
                    some = data[at : at + piece]
                    if _LETTER[some].any():
                        lang.append(name)
                        found.append(some.tobytes().ljust(piece, b"\0"))
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(found, pa.binary())], names=["lang", "piece"])

    rows = sorted((r["lang"], bytes(r["piece"])) for r in chosen.mapInArrow(cut, "lang string, piece binary").collect())
    if not rows:
        return None
    languages = sorted({lang for lang, _ in rows})
    number = {lang: i for i, lang in enumerate(languages)}
    pieces = np.frombuffer(b"".join(p for _, p in rows), dtype=np.uint8).reshape(-1, piece)
    return fit(pieces, np.array([number[lang] for lang, _ in rows]), languages)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model.  Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            names, scores = [], []
            for _, part in slices(texts):
                lettered = np.array([model is not None and any(map(str.isalpha, t)) for t in part.to_pylist()], dtype=bool)
                p = text_probabilities(model, part) if lettered.any() else np.zeros((len(part), 1))
                names.extend(model.languages[k] if ok else "und" for k, ok in zip(p.argmax(axis=1), lettered))
                scores.extend(np.where(lettered, np.minimum(p.max(axis=1), 1.0), 0.0).tolist())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    found = docs.withColumn("found_language", F.arrow_udf(run, "lang_pred string, score double")(F.col("text").cast("string")))
    return found.withColumn("lang_pred", F.col("found_language.lang_pred")).withColumn("score", F.col("found_language.score")).drop("found_language")
