"""Score texts with a hashed maximum-entropy language model.

The model predicts each token from the three before it.  Frequent words are
sorted into classes of equal size; all other words fall into classes by their
ending; one class stands for a repetition of the previous word.  A softmax
gives the class, and a second one the word within a class of frequent words,
so that a prediction costs two short sums instead of one over the vocabulary.
Both start from word frequencies and add weights of hashed features: the last
word, the last two, and each of the second and third last alone (skips).  Weights
and the words that have features of their own grow in number with the
vocabulary (see ``feature_bits``).

Training reads all texts.  Tasks run gradient steps on their share, and their
weights are averaged by how often each feature was updated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.linking import stored
from logweave.llm.text_arrays import slices, text_bytes
from logweave.workspace import new_folder

END = b""
SMOOTHING = 0.1
WORDS_PER_CLASS = 32
HEAD_CLASSES = 32
TAIL_CLASSES = 31
CLASSES = 1 + HEAD_CLASSES + TAIL_CLASSES
HEAD = WORDS_PER_CLASS * HEAD_CLASSES
#: One word has features of its own for so many weight rows.
ROWS_PER_WORD = 8
CHUNK = 1 << 10
STEP_TOKENS = 2048
_BATCH_TOKENS = 1 << 11


@dataclass
class Tokens:
    """The tokens of some texts in a row, as places in an array of distinct words."""

    words: pa.Array
    place: np.ndarray
    first: np.ndarray

    def again(self) -> np.ndarray:
        """Marks each word that equals the one before it in its text."""
        return np.append(False, self.place[1:] == self.place[:-1])[: len(self.place)] & ~self.first


def tokenized(column: pa.Array | pa.ChunkedArray, limit: int = 2_000_000) -> Iterator[Tokens]:
    """Words between ASCII white space, A-Z lower-cased, and one end (an empty word) of each text.

    Each item holds whole texts of at most ``limit`` bytes, or one longer text.
    """
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    for _, part in slices(column, limit):
        # The space put behind each text splits off the empty word.  Joining it also copies
        # the slice: ascii_lower misplaces the bytes of a sliced array (Arrow 23).
        apart = pc.binary_join_element_wise(part, nothing, space)
        split = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(apart)))
        coded, size = split.flatten().dictionary_encode(), pc.list_value_length(split).to_numpy()
        first = np.zeros(len(coded), dtype=bool)
        first[np.cumsum(size) - size] = True
        yield Tokens(coded.dictionary.cast(pa.large_binary()), coded.indices.to_numpy(), first)


def word_counts(docs: DataFrame) -> DataFrame:
    """``token, n`` over all texts, counted in tasks before they are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in tokenized(batch.column("text"), 16_000_000):
                yield pa.RecordBatch.from_arrays([found.words.cast(pa.binary()), pa.array(np.bincount(found.place), pa.int64())], names=["token", "n"])

    return docs.select("text").mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _tail_class(ending: bytes) -> int:
    return zlib.crc32(ending) % TAIL_CLASSES


@cache
def _tail_classes() -> np.ndarray:
    """Classes of all endings of two bytes, then those of words of a single byte."""
    endings = (bytes(e) for n in (2, 1) for e in product(range(256), repeat=n))
    return np.fromiter(map(_tail_class, endings), np.int64)


def feature_bits(vocabulary: int) -> int:
    """Binary logarithm of the number of weight rows: they double when the vocabulary grows eightfold.

    2**14 rows (6 MB) serve two million distinct words and 2**17 (50 MB) a billion.
    """
    return 10 + max(0, round(vocabulary.bit_length() / 3 - 3))


@dataclass
class Model:
    """Frequent words by rank, prior log probabilities and feature weights."""

    frequent: pa.Array
    total: int
    vocabulary: int
    tail_mass: np.ndarray
    class_prior: np.ndarray
    word_prior: np.ndarray
    class_weight: np.ndarray
    word_weight: np.ndarray

    def coded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """What each word is as a target and as context.

        Both are the rank of a frequent word, or the number of a word's tail
        class behind all ranks.  More words count as frequent in a context.
        """
        rank = pc.index_in(words, value_set=self.frequent).fill_null(len(self.frequent)).to_numpy().astype(np.int64)
        tail = np.flatnonzero(rank >= HEAD)
        data, offsets = text_bytes(words)
        end, size = offsets[1:][tail], np.diff(offsets)[tail]
        last = data[end - 1].astype(np.int64)
        kind = _tail_classes()[np.where(size > 1, data[end - 2] * np.int64(256) + last, 65536 + last)]
        target, context = rank.copy(), rank
        target[tail] = HEAD + kind
        context[tail] += np.where(rank[tail] == len(self.frequent), kind, 0)
        return target, context


def _features(context: np.ndarray, first: np.ndarray, rows: int) -> np.ndarray:
    """Weight rows, out of a power of two, of each token's context; ``first`` marks where texts begin."""
    place = np.arange(len(context))
    since = place - np.maximum.accumulate(np.where(first, place, 0))
    one, two, three = (np.where(since >= k, np.roll(context, k), (1 << 20) - 1).astype(np.uint64) for k in (1, 2, 3))
    keys = np.stack([one, two + np.uint64(1 << 40), three + np.uint64(2 << 40), (one << np.uint64(20)) + two + np.uint64(3 << 40)], axis=1)
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - rows.bit_length())).astype(np.int64)


def _targets(symbol: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each token, and its place in the class or -1."""
    head = symbol < HEAD
    kind = np.where(again, 0, np.where(head, 1 + symbol // WORDS_PER_CLASS, 1 + HEAD_CLASSES + symbol - HEAD))
    return kind, np.where(head & ~again, symbol % WORDS_PER_CLASS, -1)


def _word_rows(features: np.ndarray, kind: np.ndarray, rows: int) -> np.ndarray:
    """Rows of the word weights: the last word and the one before it, each with the class."""
    return ((features[:, :2] + 1) * 40503 + kind[:, None] * 7919) % rows


def _softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities from scores, which are overwritten."""
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def _log_chosen(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Log of the softmax probability of one column in each row of scores, which are overwritten."""
    x -= x.max(axis=1, keepdims=True)
    chosen = x[np.arange(len(x)), column].astype(float)
    np.exp(x, out=x)
    return chosen - np.log(x.sum(axis=1))


def _scores(weight: np.ndarray, rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """The prior plus the weights of each token's features."""
    total = weight.take(rows[:, 0], axis=0)
    for column in rows.T[1:]:
        total += weight.take(column, axis=0)
    total += prior
    return total


def _row_sums(rows: np.ndarray, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct feature rows, their summed gradients and how often each occurs.

    Rows that occur a few times take one occurrence after the other, all rows
    at once; frequent ones are summed one by one.
    """
    placed = np.sort(rows.ravel() << 20 | np.arange(rows.size))
    row, source = placed >> 20, (placed & ((1 << 20) - 1)) // rows.shape[1]
    start = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    count = np.diff(np.append(start, len(row)))
    total = gradient.take(source[start], axis=0)
    few = np.flatnonzero((count > 1) & (count <= 8))
    for turn in range(1, 8):
        few = few[count[few] > turn]
        total[few] += gradient.take(source[start[few] + turn], axis=0)
    for i in np.flatnonzero(count > 8).tolist():
        gradient.take(source[start[i] : start[i] + count[i]], axis=0).sum(axis=0, out=total[i])
    return row[start], total, count


def _log_probability(model: Model, some: Tokens, count: np.ndarray) -> np.ndarray:
    """log10 probability of each token; ``count`` is the frequency of each distinct word in training."""
    (target, context), again, found = model.coded(some.words), some.again(), [np.zeros(0)]
    for lo in range(0, len(some.place), _BATCH_TOKENS):
        here = slice(lo, lo + _BATCH_TOKENS)
        near = slice(max(0, lo - 3), here.stop)  # the context of the first token reaches three back
        features = _features(context[some.place[near]], some.first[near], len(model.class_weight))[lo - near.start :]
        found.append(_batch_log_probability(model, features, *_targets(target[some.place[here]], again[here]), count[some.place[here]]))
    return np.concatenate(found)


def _batch_log_probability(model: Model, features: np.ndarray, kind: np.ndarray, place: np.ndarray, count: np.ndarray) -> np.ndarray:
    p = _log_chosen(_scores(model.class_weight, features, model.class_prior), kind)
    head = np.flatnonzero(place >= 0)
    rows = _word_rows(features[head], kind[head], len(model.word_weight))
    p[head] += _log_chosen(_scores(model.word_weight, rows, model.word_prior[kind[head] - 1]), place[head])
    tail = np.flatnonzero(kind > HEAD_CLASSES)
    p[tail] += np.log((count[tail] + SMOOTHING) / model.tail_mass[kind[tail] - 1 - HEAD_CLASSES])
    return p / np.log(10)


class _Table:
    """Weights under adaptive gradient steps, with the number of updates of each row."""

    def __init__(self, weight: np.ndarray) -> None:
        self.weight, self.square = weight.copy(), np.full(len(weight), 1.0, dtype=np.float32)
        self.updates = np.zeros(len(weight), dtype=np.float32)

    def step(self, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        touched, total, count = _row_sums(rows, gradient)
        self.square[touched] += np.einsum("ij,ij->i", total, total) * (8 / total.shape[1])
        total *= (rate / np.sqrt(self.square[touched]))[:, None]
        self.weight[touched] -= total
        self.updates[touched] += count


def _learn(model: Model, some: Tokens, tables: tuple[_Table, _Table], rate: float) -> None:
    size, (symbol, context) = len(model.class_weight), (of_word[some.place] for of_word in model.coded(some.words))
    features, (kind, place) = _features(context, some.first, size), _targets(symbol, some.again())
    order = np.random.default_rng(len(kind)).permutation(len(kind))
    for lo in range(0, len(order), STEP_TOKENS):
        at = order[lo : lo + STEP_TOKENS]
        rows, k = features[at], kind[at]
        p = _softmax(_scores(tables[0].weight, rows, model.class_prior))
        p[np.arange(len(at)), k] -= 1
        tables[0].step(rows, p, rate)
        head = np.flatnonzero(place[at] >= 0)
        if len(head):
            rows = _word_rows(rows[head], k[head], size)
            p = _softmax(_scores(tables[1].weight, rows, model.word_prior[k[head] - 1]))
            p[np.arange(len(head)), place[at][head]] -= 1
            tables[1].step(rows, p, rate)


def _average(frames: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights and updates of one chunk over several tasks, rows weighted by their updates."""
    n = np.stack([np.frombuffer(x, np.float32) for x in frames["updates"]])
    w = np.stack([np.frombuffer(x, np.float16).reshape(n.shape[1], -1) for x in frames["weight"]])
    total = n.sum(axis=0)
    return (w * (n / np.maximum(total, 1))[:, :, None]).sum(axis=0).astype(np.float16), total


def train(docs: DataFrame, counts: DataFrame, rounds: int = 2, rate: float = 0.5) -> Model:
    """Learn a model from all texts of ``docs``, whose ``word_counts`` are given.

    Each round reads its share of the documents; tasks start it from the
    weights averaged in the round before.
    """
    spark = docs.sparkSession
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    rows = 1 << feature_bits(vocabulary)
    top = [(bytes(r["token"]), r["n"]) for r in counts.where(F.length("token") > 0).orderBy(F.desc("n"), "token").limit(max(HEAD, rows // ROWS_PER_WORD) - 1).collect()]
    ends = counts.where(F.length("token") == 0).first()
    top = sorted([*top, (END, ends["n"] if ends else 0)], key=lambda r: (-r[1], r[0]))
    frequent = pa.array([w for w, _ in top], pa.large_binary())
    kind = F.pmod(F.crc32(F.when(F.length("token") > 2, F.expr("substring(token, -2, 2)")).otherwise(F.col("token"))), F.lit(TAIL_CLASSES))
    tail_mass = np.full(TAIL_CLASSES, SMOOTHING)
    for row in counts.groupBy(kind.alias("kind")).agg(F.sum(F.col("n") + SMOOTHING).alias("mass")).collect():
        tail_mass[row["kind"]] += row["mass"]
    mass = np.full(HEAD, 1e-6)
    for i, (word, n) in enumerate(top[:HEAD]):
        mass[i] = n + SMOOTHING
        if word or ends:
            tail_mass[_tail_class(word[-2:])] -= n + SMOOTHING
    tail_mass = np.maximum(tail_mass, SMOOTHING)
    by_class = mass.reshape(HEAD_CLASSES, WORDS_PER_CLASS)
    prior = np.concatenate([[0.01 * mass.sum()], by_class.sum(axis=1), tail_mass])
    model = Model(frequent, total, vocabulary, tail_mass, np.log(prior / prior.sum()).astype(np.float32), np.log(by_class).astype(np.float32),
                  np.zeros((rows, CLASSES), np.float32), np.zeros((rows, WORDS_PER_CLASS), np.float32))

    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = shared.value
            tables = _Table(start.class_weight), _Table(start.word_weight)
            for batch in batches:
                for some in tokenized(batch.column("text")):
                    _learn(start, some, tables, rate / (1 + turn))
            part = TaskContext.get().partitionId()
            for t, table in enumerate(tables):
                for at in range(0, rows, CHUNK):
                    weight, updates = table.weight[at : at + CHUNK], table.updates[at : at + CHUNK]
                    if updates.any():
                        row = part, t, at, weight.astype(np.float16).tobytes(), updates.tobytes()
                        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)], names=names)

        kinds, names = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()), ["part", "table", "at", "weight", "updates"]
        schema = "part long, table long, at long, weight binary, updates binary"

        def merge(frames: pd.DataFrame) -> pd.DataFrame:
            weight, updates = _average(frames)
            return pd.DataFrame([(frames["part"][0] // 32, frames["table"][0], frames["at"][0], weight.tobytes(), updates.tobytes())], columns=names)

        share = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(rounds)) == turn).select("text")
        learned = share.mapInArrow(work, schema)
        near = learned.groupBy(F.floor(F.col("part") / 32), "table", "at").applyInPandas(merge, schema)
        for row in near.groupBy("table", "at").applyInPandas(merge, schema).toLocalIterator():
            weight, updates = np.frombuffer(bytes(row["weight"]), np.float16), np.frombuffer(bytes(row["updates"]), np.float32)
            table = (model.class_weight, model.word_weight)[row["table"]]
            table[row["at"] : row["at"] + CHUNK] = np.where(updates[:, None] > 0, weight.reshape(len(updates), -1), table[row["at"] : row["at"] + CHUNK])
    return model


def score(docs: DataFrame, model: Model, counts: DataFrame, block_bytes: int = 16_000_000) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every text.

    ``score`` is the model's log10 probability of the text and its end,
    ``base_score`` that of smoothed word frequencies.  The vocabulary grows
    with the corpus and is never broadcast: documents are scored in blocks of
    about ``block_bytes``, each joined with the counts of its own words.

    A null text counts as empty and consists of its end.  Repeated rows are
    scored each; other columns are ignored.
    """
    text = F.col("text").cast("string")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                          F.pmod(F.xxhash64("doc_id", text), F.lit(1 + size // block_bytes)).alias("block"))

    def vocabulary(table: pa.Table) -> pa.Table:
        words = pc.unique(pa.chunked_array([some.words for some in tokenized(table["text"], block_bytes)], pa.large_binary()))
        return pa.table({"block": pa.repeat(table["block"][0], len(words)), "token": words.cast(pa.binary())})

    known = blocked.groupBy("block").applyInArrow(vocabulary, "block long, token binary").join(counts, "token").select("block", "token", "n")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        model = shared.value
        vocabulary, known = words["token"].cast(pa.large_binary()), np.append(words["n"].to_numpy(), 0)
        base, columns = model.total + SMOOTHING * (model.vocabulary + 1), []
        for some in tokenized(texts["text"], block_bytes):
            count = known[pc.index_in(some.words, value_set=vocabulary).fill_null(-1).to_numpy()]
            begin, base_scores = np.flatnonzero(some.first), np.log10((count + SMOOTHING) / base)
            sums = (np.add.reduceat(x, begin) for x in ((count > 0).astype(np.int64)[some.place], base_scores[some.place], _log_probability(model, some, count)))
            columns.append([np.diff(np.append(begin, len(some.place))), *sums])
        n_tokens, n_known, base_score, score = map(np.concatenate, zip(*columns)) if columns else [np.zeros(0)] * 4
        return pa.table([texts["doc_id"], pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.repeat(pa.scalar(model.total, pa.int64()), len(texts)),
                         pa.array(base_score, pa.float64()), pa.array(score, pa.float64())], names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocked.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_corpus(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Learn from the texts of ``training`` and score those of ``docs``; see ``score``."""
    counts = stored(word_counts(training), new_folder(docs.sparkSession, "lm-scoring"), "counts")
    return score(docs, train(training, counts), counts)
