"""Alignment of the token ids that two tokenizers give the same text.

Both id lists are cut wherever a token of either ends at the same byte.  Within
such a group, two tokens are linked if their bytes overlap.  Counted over a
corpus, links tell which ids of one vocabulary stand for which of the other.

Neither tokenizer joins a word with the space or line feed before the next one,
so a text is tokenized unit by unit, and each task tokenizes and aligns a unit
that many texts share only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.linking import stored
from logweave.llm.text_arrays import slices
from logweave.workspace import new_folder

MARK = "▁"
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
# Begins with white space, and ends before a space or line feed that follows anything but white space.
_UNIT = re.compile(r"\s*[^\s]+(?:[^\S \n]\s*\S*)*|\s+")
_REMEMBERED = 400_000  # units that a task keeps
#: Pairs that are looked up by broadcast; by their definition there can't be more.
FREQUENT_PAIRS = 1 << 19
_PAIR = 1 << 32


@dataclass(frozen=True)
class Tokenizers:
    """The files of a byte-level BPE (``tokenizers`` JSON) and of a SentencePiece model with byte fallback."""

    byte_level: str
    pieces: str


def _byte_level_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def align(ends_a: list[int], ends_b: list[int]) -> np.ndarray:
    """How many tokens of both lists end each group, from the bytes at which tokens end: rows ``(a, b)``, one per group."""
    index_a = dict(zip(ends_a, range(1, len(ends_a) + 1)))
    index_b = dict(zip(ends_b, range(1, len(ends_b) + 1)))
    common = sorted(index_a.keys() & index_b.keys())
    return np.array([[index_a[end] for end in common], [index_b[end] for end in common]], dtype=np.int64).T


def links(ends_a: np.ndarray, ends_b: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token places ``a, b`` of all links, in order, and how many links end each group.

    No inner token ends of a group coincide.  Its links therefore step to the
    next token of one list at each of these ends, and count one less than its
    tokens.
    """
    steps = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    steps = steps[np.diff(steps, prepend=0) > 0]
    return np.searchsorted(ends_a, steps), np.searchsorted(ends_b, steps), groups.sum(axis=1) - np.arange(1, len(groups) + 1)


class Aligner:
    """Tokenizes and aligns texts; remembers the units it has met."""

    def __init__(self, files: Tokenizers) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_level = Tokenizer.from_file(files.byte_level)
        self.byte_level.encode_special_tokens = True
        letters = _byte_level_letters()
        with open(files.byte_level, encoding="utf-8") as file:
            special = {t["id"]: t["content"].encode() for t in json.load(file).get("added_tokens", [])}
        spelled = {i: special.get(i) or bytes(map(letters.__getitem__, token)) for token, i in self.byte_level.get_vocab().items()}
        self.bytes_a = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.pieces = SentencePieceProcessor(model_file=files.pieces)
        pieces = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace(MARK, " ").encode() for p in pieces]
        self.size_a, self.size_b = (np.array([len(token) for token in side]) for side in (self.bytes_a, self.bytes_b))
        self.mark = self.pieces.piece_to_id(MARK)
        # Pieces across a space or with a line feed would tie neighbouring units together.
        self.whole = any(MARK in p.lstrip(MARK) or "\n" in p for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 3), np.int64)  # tokens of both lists and groups of a unit; -1 if it isn't spelled exactly
        self.pairs, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)  # linked id pairs of all units, and where a unit's end

    def spell(self, units: list[str]) -> list[list[int]]:
        """The pieces of units as they stand; the model itself puts a space before every text but an empty one."""
        found = self.pieces.encode([unit[1:] if unit[0] == " " else unit for unit in units], num_threads=1)
        for i, unit in enumerate(units):
            if unit[0] != " ":
                found[i] = found[i][1:] if found[i][0] == self.mark else found[i]
            elif unit == " ":
                found[i] = [self.mark]
        return found

    def exact(self, units: list[str], a: list[list[int]], b: list[list[int]]) -> list[bool]:
        """Whether the tokens of each unit spell it, by halving the list where they don't."""
        data = "".join(units).encode()
        if all(b"".join(map(side.__getitem__, chain.from_iterable(ids))) == data for side, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            return [True] * len(units)
        if len(units) == 1:
            return [False]
        half = len(units) // 2
        return self.exact(units[:half], a[:half], b[:half]) + self.exact(units[half:], a[half:], b[half:])

    def learn(self, units: list[str]) -> None:
        """Tokenize and align new units, end to end, and remember each one's part."""
        a = [tokens.ids for tokens in self.byte_level.encode_batch_fast(units, add_special_tokens=False)]
        b = self.spell(units)
        exact = np.array(self.exact(units, a, b))
        a, b = ([ids if ok else [] for ids, ok in zip(side, exact)] for side in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        ends_a, ends_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
        groups = align(ends_a.tolist(), ends_b.tolist())
        at_a, at_b, links_before = links(ends_a, ends_b, groups)

        def listed(ids: np.ndarray, ends: np.ndarray) -> list[str]:
            """The ids of each group."""
            if len(ids) == len(ends):
                return list(map(str, ids.tolist()))
            words, ends = list(map(str, ids.tolist())), ends.tolist()
            return [words[i] if j == i + 1 else ",".join(words[i:j]) for i, j in zip([0, *ends], ends)]

        texts = list(map("|".join, zip(listed(ids_a, groups[:, 0]), listed(ids_b, groups[:, 1]))))
        tokens = np.array([[len(x), len(y)] for x, y in zip(a, b)])
        group_ends = np.searchsorted(groups[:, 0], np.cumsum(tokens[:, 0]), side="right")
        cuts = group_ends.tolist()
        counts = np.column_stack([tokens, np.diff(group_ends, prepend=0)])
        counts[~exact] = -1
        self.known.update(zip(units, range(len(self.groups), len(self.groups) + len(units))))
        self.groups += [";".join(texts[i:j]) for i, j in zip([0, *cuts], cuts)]
        self.counts = np.concatenate([self.counts, counts])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.append(0, links_before)[group_ends]])
        self.pairs = np.concatenate([self.pairs, ids_a[at_a] * _PAIR + ids_b[at_b]])

    def read(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """Per text: the tokens of both lists, groups, their ids, and each linked id pair with its number of links."""
        if len(self.known) > _REMEMBERED:
            self.forget()
        split = [([" " + text] if self.whole else _UNIT.findall(" " + text)) if text else [] for text in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        if new:
            self.learn(list(new))
        nothing = np.zeros(0, np.int64)
        for units in split:
            places = list(map(self.known.__getitem__, units))
            at = np.array(places, np.int64)
            counts = self.counts[at]
            if not units or counts.min() < 0:
                yield 0, 0, 0, "", nothing, nothing
                continue
            n = self.ends[at + 1] - self.ends[at]
            skipped = np.repeat(self.ends[at] - (np.cumsum(n) - n), n)
            pairs, times = np.unique(self.pairs[skipped + np.arange(len(skipped))], return_counts=True)
            yield *counts.sum(axis=0).tolist(), ";".join(map(self.groups.__getitem__, places)), pairs, times


def align_texts(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """``docs`` with a struct ``aligned`` of the two tokenizers' ids for a space and the text.

    Its fields: ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups``
    (``a1,a2|b1;a3|b2,b3``: the ids of each group), ``pairs`` (the distinct
    linked id pairs, as a * 2**32 + b) and ``times`` (how many links each has).

    Strings of special tokens are plain text.  Null and empty texts, and those
    that one of the vocabularies does not spell exactly, have no tokens.  An
    existing column ``aligned`` is replaced.
    """
    schema = "struct<n_a: long, n_b: long, n_groups: long, groups: string, pairs: array<long>, times: array<int>>"

    def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
        offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), kind))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(files)
        for texts in batches:
            for _, part in slices(texts):
                n_a, n_b, n_groups, groups, pairs, times = zip(*aligner.read(part.to_pylist()))
                columns = [pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)]
                yield pa.StructArray.from_arrays([*columns, pa.array(groups, pa.string()), lists(pairs, pa.int64()), lists(times, pa.int32())],
                                                 ["n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    return docs.withColumn("aligned", F.arrow_udf(run, schema)(F.col("text").cast("string")))


def pair_counts(links: DataFrame) -> DataFrame:
    """``pair, documents, best``: how many rows of ``links`` (``pairs``) hold each id pair, and whether no pair of its first id has more."""
    counts = links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counts = stored(counts, new_folder(links.sparkSession, "token-alignment"), "pairs")
    first = F.shiftright("pair", 32)
    highest = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("highest"))  # a row per id of one vocabulary
    return counts.withColumn("first", first).join(F.broadcast(highest), "first").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def rate_links(links: DataFrame) -> DataFrame:
    """Tell for each row how common its links are in all rows.

    ``links`` has the columns ``pairs`` and ``times`` of ``align_texts`` and any
    others, which are kept.  ``n_links`` counts a row's links, ``count_sum``
    adds up for each link how many rows hold its id pair, and ``n_best`` counts
    those whose pair is the most common one of its first id, ties included.
    Repeated rows count each; a row with null lists has no links.  Existing
    columns of these names are replaced.
    """
    folder, row, names = new_folder(links.sparkSession, "token-alignment"), "link row", ["n_links", "n_best", "count_sum"]
    links = stored(links.drop(*names).withColumn(row, F.monotonically_increasing_id()), folder, "texts")
    counts = stored(pair_counts(links), folder, "counts")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    # Fewer than FREQUENT_PAIRS pairs can have more than this share of the total.
    frequent = F.col("documents") * FREQUENT_PAIRS > total
    looked_up = F.broadcast(counts.where(frequent))
    each = links.select(row, F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    rated = each.join(looked_up, "pair").unionByName(
        each.join(looked_up.select("pair"), "pair", "left_anti").join(counts.where(~frequent), "pair"))
    sums = rated.groupBy(row).agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                  F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return links.join(sums, row, "left").withColumns({name: F.coalesce(name, F.lit(0)) for name in names}).drop(row, "pairs", "times")
