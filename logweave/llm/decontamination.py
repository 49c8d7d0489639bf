"""Find benchmark passages in training text and remove them.

Every window of 13 consecutive words of a benchmark item is looked up in
every window of the documents.  The item texts are broadcast in blocks of
bounded size, one scan of the documents per block, so a benchmark of any size
works; usual ones fit into one block.  A hash hit is verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.linking import stored
from logweave.workspace import new_folder

BLOCK_CHARS = 4_000_000
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: str) -> list[bytes]:
    """The lower-cased words of a text: runs of ASCII letters, digits and anything beyond ASCII."""
    return text.encode().translate(_WORD_BYTES).split()


class PassageIndex:
    """The windows of a block of benchmark items, by hash of their word numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        texts = [words(text) for _, text in items]
        for w in (w for text in texts for w in text):
            self.numbers.setdefault(w, len(self.numbers) + 1)
        self.names = [name for name, _ in items]
        self.ids = np.array([self.numbers[w] for text in texts for w in text], dtype=np.uint64)
        found: dict[int, list[tuple[int, int]]] = {}
        at = 0
        for item, text in enumerate(texts):
            size = min(window, len(text))
            if size:
                found.setdefault(size, []).extend((start, item) for start in range(at, at + len(text) - size + 1))
            at += len(text)
        self.tables = []
        for size, places in found.items():
            start, item = np.array(places).T
            hashes = self.hashes(self.ids, start, size)
            order = np.argsort(hashes, kind="stable")
            self.tables.append((size, hashes[order], start[order], item[order]))

    @staticmethod
    def hashes(ids: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(len(start), dtype=np.uint64)
        for i in range(size):
            total = total * _STEP + ids[start + i]
        return total * _STEP

    def find(self, text: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words of a document lie in an occurring window, and of which items."""
        get = self.numbers.get
        ids = np.array([get(w, 0) for w in text], dtype=np.uint64)
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        hit, items = np.zeros(len(text) + 1, dtype=np.int64), set()
        for size, hashes, start, item in self.tables:
            at = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(text) >= size else []
            if not len(at):
                continue
            key = self.hashes(ids, at, size)
            low, high = np.searchsorted(hashes, key, "left"), np.searchsorted(hashes, key, "right")
            for place, lo, hi in zip(at[high > low], low[high > low], high[high > low]):
                same = [k for k in range(lo, hi) if np.array_equal(self.ids[start[k] : start[k] + size], ids[place : place + size])]
                if same:
                    hit[place] += 1
                    hit[place + size] -= 1
                    items.update(self.names[item[k]] for k in same)
        return np.cumsum(hit)[:-1] > 0, items


def _without(text: str, gone: np.ndarray) -> str:
    """The text without the words at these places, and without what stands between two of them."""
    hit, kept, at, last = set(gone.tolist()), [], 0, -2
    for i, word in enumerate(_WORD.finditer(text)):
        if i in hit:
            if last != i - 1:
                kept.append(text[at : word.start()])
            at, last = word.end(), i
    return "".join(kept) + text[at:]


def _scanner(items: Broadcast, window: int, cut: bool):
    """Searches texts for a block of items, given the words that earlier blocks hit.

    With ``cut``, it also returns the texts without hit words.  A step of its
    own for that would hold a second Python worker in each task.
    """
    def scan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = PassageIndex(items.value, window)
        for texts, earlier in batches:
            rows = []
            for text, before in zip(texts, earlier):
                split = words(text or "")
                hit, names = index.find(split)
                hit[np.asarray(before, dtype=np.int64)] = True
                places = np.flatnonzero(hit)
                rows.append((len(split), places.tolist(), sorted(names), _without(text, places) if cut and len(places) else None))
            yield pd.DataFrame(rows, columns=["n_words", "hit_words", "items", "rest"])

    # Marked so that a filter on the result stays above it; copied below, it would search every text twice.
    return F.pandas_udf(scan, "n_words long, hit_words array<int>, items array<string>, rest string").asNondeterministic()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a struct ``found``: ``n_words, hit_words, items``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words
    of a ``benchmark(item_id, text)`` item, or of a whole item that has fewer.
    ``hit_words`` are the positions of the hit words, ``items`` names the
    occurring items, sorted as strings.

    Null, empty and wordless texts are never hit and, as items, hit nothing.
    An item without id is named by the empty string; benchmark rows with one
    id are one item.  An existing column ``found`` is replaced.
    """
    return _searched(docs, benchmark, window, block_chars, cut=False).withColumn("found", F.col("found").dropFields("rest"))


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, block_chars: int, cut: bool) -> DataFrame:
    """``find_passages``, with a field ``rest``: with ``cut``, the text without hit words if it has any, else null."""
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.col("text").cast("string").alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    blocks = 1 + chars // block_chars
    text, found = F.col("text").cast("string"), None
    none = F.array().cast("array<int>")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block)
        scanner = _scanner(spark.sparkContext.broadcast([tuple(r) for r in part.toLocalIterator()]), window, cut and block == blocks - 1)
        here = scanner(text, none if found is None else F.col("found.hit_words"))
        if found is None:
            docs = docs.withColumn("found", here)
        else:
            names = F.array_sort(F.array_union("found.items", "more.items"))
            docs = docs.withColumn("more", here).withColumn("found", F.struct("more.n_words", "more.hit_words", names.alias("items"), "more.rest")).drop("more")
        found = F.col("found")
        if blocks > 1:
            docs = stored(docs, new_folder(spark, "decontamination"), f"block-{block}")
    return docs


def decontaminate(docs: DataFrame, benchmark: DataFrame, drop_percent: int = 5, window: int = 13) -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    A document of whose words at least ``drop_percent`` hundredths are hit is
    removed.  From any other the hit stretches of text are cut out.  See
    ``find_passages`` for what counts as hit.
    """
    marked = _searched(docs, benchmark, window, BLOCK_CHARS, cut=True)
    kept = marked.where((F.size("found.hit_words") == 0) | (100 * F.size("found.hit_words") < drop_percent * F.col("found.n_words")))
    return kept.select(*(F.coalesce("found.rest", F.col("text").cast("string")).alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns))
