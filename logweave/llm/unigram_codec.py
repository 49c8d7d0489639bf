"""Unigram piece encoding and decoding.

A text is cut into vocabulary pieces so that the sum of their log scores is
largest.  Pieces are found with a double-array trie, the best cut with the
Viterbi algorithm, both for many words at once.  Spaces become the marker
U+2581, one of which is put before the text.  A character that no piece
covers is written as its UTF-8 bytes, so that decoding gives back every text
exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.text_arrays import slices

MARK = "▁"
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
_CHUNK = 100_000  # bytes of words that are cut at a time
_REMEMBERED = 300_000  # words whose pieces a task keeps


@dataclass
class Trie:
    """A double-array trie: the child of node n for byte c is base[n] + c if check says so."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # the piece that ends at a node, or -1

    @staticmethod
    def build(pieces: dict[bytes, int]) -> Trie:
        keys = sorted(pieces)
        size = 1 << 16
        base, check, piece = (np.full(size, fill, dtype=np.int32) for fill in (0, -1, -1))
        check[0], free_from = 0, 1
        todo = [(0, 0, len(keys), 0)]  # node, its first and last key, depth
        while todo:
            node, lo, hi, depth = todo.pop()
            if len(keys[lo]) == depth:
                piece[node] = pieces[keys[lo]]
                lo += 1
            starts = [i for i in range(lo, hi) if i == lo or keys[i][depth] != keys[i - 1][depth]]
            if not starts:
                continue
            letters = np.array([keys[i][depth] for i in starts])
            at, tries = max(free_from - int(letters[0]), 1), 0
            while True:
                if at + 512 > size:
                    base, check, piece = (np.concatenate([a, np.full(size, fill, dtype=np.int32)]) for a, fill in ((base, 0), (check, -1), (piece, -1)))
                    size *= 2
                if (check[at + letters] == -1).all():
                    break
                at, tries = at + 1, tries + 1
            base[node] = at
            check[at + letters] = node
            if tries > 64:  # the array is dense up to here: leave its last holes
                free_from = at
            while check[free_from] != -1:
                free_from += 1
            todo.extend((at + int(c), a, b, depth + 1) for c, a, b in zip(letters, starts, [*starts[1:], hi]))
        return Trie(base, check, piece)


@dataclass
class Vocabulary:
    """Pieces by id with their log scores.  ``pieces`` holds ``<0xNN>`` for all 256 bytes."""

    pieces: list[str]
    scores: np.ndarray
    usable: np.ndarray  # false for control and byte pieces, which text is never matched with
    byte_ids: np.ndarray = field(init=False)
    trie: Trie = field(init=False)

    def __post_init__(self) -> None:
        ids = {int(m[1], 16): i for i, p in enumerate(self.pieces) if (m := _BYTE_PIECE.fullmatch(p)) and not self.usable[i]}
        if len(ids) != 256:
            raise ValueError("the vocabulary lacks byte pieces")
        self.byte_ids = np.array([ids[b] for b in range(256)], dtype=np.int32)
        self.trie = Trie.build({p.encode(): i for i, p in enumerate(self.pieces) if self.usable[i]})

    @staticmethod
    def from_model(path: str) -> Vocabulary:
        """The pieces of a SentencePiece model file.

        Merge-rank models, whose scores are 0, -1, -2 and so on, get log
        scores from their ranks by Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        scores = np.array([model.get_score(i) for i in every])
        usable = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in every])
        if (scores[usable] == np.round(scores[usable])).all():
            scores = np.where(usable, -np.log(2.0 - scores) - math.log(math.log(len(every) + 2.0)), 0.0)
        return Vocabulary([model.id_to_piece(i) for i in every], scores, usable)


class Encoder:
    """Encodes slices of texts; keeps the pieces of the words it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        used = {p for p, ok in zip(vocabulary.pieces, vocabulary.usable) if ok}
        self.fallback = float(vocabulary.scores[vocabulary.usable].min()) - 10.0
        alone = "".join(c for c in "\n\t" if not any(c in p for p in used))
        # A word is cut off before a space, unless a piece spans such a place.
        crossing = any(MARK in p.lstrip(MARK) for p in used)
        self.units = re.compile(f"(?s).+" if crossing else f"{MARK}*[^{MARK}{alone}]+|{MARK}+" + (f"|[{alone}]" if alone else ""))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.start, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, units: list[str]) -> None:
        """Cut new words, in chunks, and remember their pieces."""
        units.sort(key=len, reverse=True)
        done = 0
        while done < len(units):
            last, total = done, 0
            while last < len(units) and (last == done or total < _CHUNK):
                total += len(units[last]) * 2
                last += 1
            flat, sizes = self.cut([u.encode() for u in units[done:last]])
            self.known.update(zip(units[done:last], range(len(self.start), len(self.start) + last - done)))
            self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(sizes) - sizes])
            self.size, self.flat = np.concatenate([self.size, sizes]), np.concatenate([self.flat, flat])
            done = last

    def cut(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The best pieces of each unit, all in a row, and how many each has."""
        trie, scores = self.vocabulary.trie, self.vocabulary.scores
        units = sorted(enumerate(units), key=lambda u: -len(u[1]))
        order, units = [i for i, _ in units], [u for _, u in units]
        length = np.array([len(u) for u in units])
        alive = np.searchsorted(-length, -np.arange(length[0] + 1), side="right")  # units with at least p bytes
        row = np.concatenate([[0], np.cumsum(alive)])  # cell (p, unit) is row[p] + unit: column-wise, longest units first
        cells = np.zeros(row[-1], dtype=np.int64)
        data, begin = np.frombuffer(b"".join(units), dtype=np.uint8), np.cumsum(length) - length
        for p in range(length[0]):
            n = alive[p + 1]
            cells[row[p] : row[p] + n] = data[begin[:n] + p]
        head = (cells & 0xC0) != 0x80
        width = np.where(cells < 0x80, 1, np.where(cells < 0xE0, 2, np.where(cells < 0xF0, 3, 4)))
        where = np.arange(row[-1])
        offset = np.searchsorted(row, where, side="right") - 1
        unit = where - row[offset]
        live = np.flatnonzero(head & (offset < length[unit]))
        alone = np.zeros(row[-1], dtype=bool)  # a piece covers just this character
        node, steps, depth = np.zeros(len(live), dtype=np.int64), [], 0
        while len(live):
            inside = offset[live] + depth < length[unit[live]]
            live, node = live[inside], node[inside]
            child = trie.base[node] + cells[row[offset[live] + depth] + unit[live]]
            good = (trie.check[child] == node) & (trie.base[node] > 0)
            live, node, depth = live[good], child[good], depth + 1
            ends = trie.piece[node] >= 0
            steps.append((depth, live[ends], trie.piece[node[ends]]))
            alone[live[ends][width[live[ends]] == depth]] = True
        for w in range(1, 5):
            bare = np.flatnonzero(head & ~alone & (width == w) & (offset + w <= length[unit]))
            steps.append((w, bare, np.full(len(bare), -1)))
        best, from_length, by = np.full(row[-1], -np.inf), np.zeros(row[-1], np.int64), np.full(row[-1], -1)
        best[: len(units)] = 0.0
        bounds = [np.searchsorted(at, row) for _, at, _ in steps]
        for p in range(length[0]):
            for (size, at, piece), bound in zip(steps, bounds):
                lo, hi = bound[p], bound[p + 1]
                if lo < hi:
                    a, b = at[lo:hi], piece[lo:hi]
                    gain = best[a] + np.where(b >= 0, scores[b], self.fallback)
                    to = row[p + size] + a - row[p]
                    better = gain > best[to]
                    to = to[better]
                    best[to], from_length[to], by[to] = gain[better], size, b[better]
        pieces: list[list[int]] = [[] for _ in units]
        end, who = length.copy(), np.arange(len(units))
        while len(who):
            cell = row[end[who]] + who
            size, got = from_length[cell], by[cell]
            for u, e, s, b in zip(who.tolist(), end[who].tolist(), size.tolist(), got.tolist()):
                pieces[u].extend([b] if b >= 0 else self.vocabulary.byte_ids[list(units[u][e - s : e][::-1])].tolist())
            end[who] -= size
            who = who[end[who] > 0]
        result: list[list[int]] = [[] for _ in units]
        for i, found in zip(order, pieces):
            result[i] = found[::-1]
        return np.array([i for r in result for i in r], dtype=np.int32), np.array([len(r) for r in result], dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts in a row, and where each text's ids end."""
        if len(self.known) > _REMEMBERED:
            self.forget()
        split = []
        for text in texts:
            if MARK in text:  # the marker itself is written as bytes, so that it is not read back as a space
                first, *others = text.split(MARK)
                units = self.units.findall(MARK + first.replace(" ", MARK))
                for other in others:
                    units += [None, *self.units.findall(other.replace(" ", MARK))]
                split.append(units)
            else:
                split.append(self.units.findall(MARK + text.replace(" ", MARK)) if text else [])
        new = {u for units in split for u in units if u is not None and u not in self.known}
        if new:
            self.learn(list(new))
        if None not in self.known:
            self.known[None] = len(self.start)
            self.start, self.size = np.append(self.start, len(self.flat)), np.append(self.size, 3)
            self.flat = np.concatenate([self.flat, self.vocabulary.byte_ids[list(MARK.encode())]])
        which = np.fromiter((self.known[u] for units in split for u in units), dtype=np.int64)
        sizes = self.size[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.repeat(self.start[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.cumsum([0] + [len(units) for units in split])][1:]


class Decoder:
    """Turns piece ids back into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.bytes = [p.replace(MARK, " ").encode() if ok else b"" for p, ok in zip(vocabulary.pieces, vocabulary.usable)]
        for b, i in enumerate(vocabulary.byte_ids.tolist()):
            self.bytes[i] = bytes([b])

    def decode(self, ids: list[int]) -> str:
        """The text; ids of control pieces add nothing, invalid UTF-8 gives U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of the text's best pieces.

    An empty text has no pieces; a null one has null.  An existing column
    ``piece_ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for texts in batches:
            yield pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(ids for _, ids in _encoded(encoder, texts))])

    return docs.withColumn("piece_ids", F.arrow_udf(run, "array<int>")(F.col("text").cast("string")))


def _encoded(encoder: Encoder, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Slices of texts, and their piece ids."""
    for first, part in slices(texts):
        ids, ends = encoder.encode(part.to_pylist())
        offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
        yield part, pa.ListArray.from_arrays(offsets, pa.array(ids), mask=texts.slice(first, len(part)).is_null())


def encode_checked(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encode``, with ``round_trip``: whether the ids decode to exactly the text.

    Both happen in one pass over each text, so that a task holds one vocabulary.
    A null text has null ids and counts as decoded.  Existing columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        for texts in batches:
            for part, ids in _encoded(encoder, texts):
                offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy()
                same = [decoder.decode(values[lo:hi].tolist()) == text.as_py() for lo, hi, text in zip(offsets[:-1], offsets[1:], part)]
                yield pa.StructArray.from_arrays([ids, pa.array(same)], ["ids", "same"])

    coded = F.arrow_udf(run, "struct<ids: array<int>, same: boolean>")(F.col("text").cast("string"))
    kept = [c for c in docs.columns if c.lower() not in ("piece_ids", "round_trip", "text pieces")]
    return docs.withColumn("text pieces", coded).select(*(F.col(f"`{c}`") for c in kept), F.col("text pieces.ids").alias("piece_ids"), F.col("text pieces.same").alias("round_trip"))


def decode(docs: DataFrame, vocabulary: Vocabulary, column: str = "decoded") -> DataFrame:
    """``docs`` with the text that ``piece_ids`` stand for; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(shared.value)
        for ids in batches:
            yield pa.array([None if not row.is_valid else decoder.decode(row.values.to_pylist()) for row in ids], pa.string())

    return docs.withColumn(column, F.arrow_udf(run, "string")(F.col("piece_ids")))
