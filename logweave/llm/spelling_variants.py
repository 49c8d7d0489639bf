"""Spelling variants: words one edit apart, found through variable-length grams.

A dictionary holds the grams of two to eight letters that many words share.
From every place of a word a gram grows letter by letter for as long as the
dictionary knows it, so common beginnings give long grams and rare ones short
grams.  An edit at one place can only affect the grams that cover it.  For each
place that leaves two sets of unaffected grams, one on either side, and the
rarest gram of each names a pair of gram lists.  Words one edit apart stand in
both lists of such a pair, at the same distance from the same end; the words
that two lists have in common are few, and are verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.linking import stored
from logweave.llm.text_arrays import mix, slices
from logweave.workspace import new_folder

LONGEST_GRAM = 8
#: A gram is in the dictionary if at least 2 ** 4 places hold it; more only if the dictionary would pass its bound.
LEAST_BITS = 4
DICTIONARY_SIZE = 1 << 20
#: A form is at least twice as frequent as its variant, so that no chain of forms has 64 words.
_DOUBLINGS = 6

_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")  # a-z and U+00C0 to U+00FF
_COUNTED = 500_000  # distinct words that a task counts before it passes them on
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in the whole texts.

    Words are maximal runs of ``[A-Za-z]`` and U+00C0 to U+00FF, with A-Z
    lower-cased.  Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            batch = pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for _, part in slices(batch.column(0)):
                for text in part.cast(pa.large_binary()).to_pylist():
                    counts.update(_RUN.findall(text.lower()))
                if len(counts) > _COUNTED:
                    yield flush()
        yield flush()

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _framed(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per word length, the rows of such words and their letters between two end marks, one byte each."""
    letters = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.array([len(w) for w in letters], dtype=np.int64)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        framed = np.empty((len(rows), length + 2), dtype=np.uint8)
        framed[:, 0], framed[:, -1] = 1, 2
        framed[:, 1:-1] = np.frombuffer(b"".join(letters[r] for r in rows.tolist()), dtype=np.uint8).reshape(len(rows), length)
        yield rows, framed


def _grams(framed: np.ndarray, size: int) -> np.ndarray:
    """The gram of ``size`` letters at each place, as a number."""
    places = framed.shape[1] - size + 1
    grams = np.zeros((len(framed), places), dtype=np.uint64)
    for i in range(size):
        grams = (grams << np.uint64(8)) | framed[:, i : i + places]
    return grams


def gram_dictionary(words: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per size, the frequent grams of all words in order, and how many places hold each.

    At most ``DICTIONARY_SIZE`` grams: where 16 places are too low a bar for
    that, the bar is the next power of two that is not.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(_framed(batch.column(0)))
            for size in range(2, LONGEST_GRAM + 1):
                grams = [_grams(framed, size).ravel() for _, framed in parts if framed.shape[1] >= size]
                if grams:
                    found, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), size, np.int32)), pa.array(found.view(np.int64)), pa.array(n)], ["size", "gram", "n"])

    counts = words.select("word").mapInArrow(run, "size int, gram long, n long").groupBy("size", "gram").agg(F.sum("n").alias("n"))
    frequent = stored(counts.where(F.col("n") >= 1 << LEAST_BITS), new_folder(words.sparkSession, "gram-dictionary"), "grams")
    bits = F.length(F.bin("n")) - 1
    per_bits = dict(frequent.groupBy(bits.alias("bits")).count().collect())
    bar = LEAST_BITS
    while sum(n for b, n in per_bits.items() if b >= bar) > DICTIONARY_SIZE:
        bar += 1
    kept = frequent.where(F.col("n") >= 1 << bar).toArrow()
    size, gram, n = (kept.column(c).to_numpy() for c in ("size", "gram", "n"))
    gram = gram.view(np.uint64)
    order = np.lexsort((gram, size))
    cuts = np.searchsorted(size[order], np.arange(2, LONGEST_GRAM + 2))
    return {q: (gram[order][lo:hi], n[order][lo:hi].astype(np.uint64)) for q, lo, hi in zip(range(2, LONGEST_GRAM + 1), cuts[:-1], cuts[1:])}


def _list_pairs(framed: np.ndarray, longer: int, dictionary: dict[int, tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The gram-list pairs of words of one length: their numbers and the word of each.

    ``longer`` is the length of the longer word of a pair.  If it is the words'
    own, one of their letters may be edited; if it is one more, a letter may be
    put in at any gap.
    """
    n, width = framed.shape
    before = np.full((n, width + 1), _NONE)  # rarest gram that ends before a place
    after = np.full((n, width + 2), _NONE)  # rarest gram that starts at a place or later
    growing = np.ones((n, width - 1), dtype=bool)
    for size in range(2, min(LONGEST_GRAM, width) + 1):
        grams = _grams(framed, size)
        places = grams.shape[1]
        growing = growing[:, :places]
        known, counts = dictionary[size]
        if len(known):
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            frequent = growing & (known[at] == grams)
            count = np.where(frequent, np.minimum(counts[at], np.uint64(65534)), np.uint64(0))
        else:
            frequent, count = np.zeros_like(growing), np.zeros_like(grams)
        label = mix(grams + _STEP * np.array([longer * 16 + size], dtype=np.uint64))
        from_start = np.arange(places, dtype=np.uint64) * np.uint64(2)
        from_end = (np.uint64(width) - np.arange(places, dtype=np.uint64)) * np.uint64(2) + np.uint64(1)
        for side, distance, first in ((before, from_start, size), (after, from_end, 0)):
            ranked = (count << np.uint64(48)) | (mix(label + distance * _STEP) >> np.uint64(16))
            side[:, first : first + places] = np.minimum(side[:, first : first + places], np.where(growing, ranked, _NONE))
        growing = frequent
    before = np.minimum.accumulate(before, axis=1)
    after = np.minimum.accumulate(after[:, ::-1], axis=1)[:, ::-1]
    own = longer == width - 2
    place = np.arange(1, width - 1 if own else width)
    pairs = np.sort(mix(before[:, place] * _STEP + after[:, place + own]), axis=1)
    fresh = np.ones(pairs.shape, dtype=bool)
    fresh[:, 1:] = pairs[:, 1:] != pairs[:, :-1]
    return pairs[fresh], np.nonzero(fresh)[0]


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: the pairs of ``words`` (``word, n``) exactly one edit apart, once each.

    An edit puts in, deletes or replaces one code point.  Words hold code
    points up to U+00FF, as those of ``word_counts`` do, and are distinct.
    """
    dictionary = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    def listed(may_be_shorter: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, framed in _framed(batch.column(0)):
                    length = framed.shape[1] - 2
                    for longer in (length, length + 1)[: 1 + may_be_shorter]:
                        lists, row = _list_pairs(framed, longer, dictionary.value)
                        at = pa.array(rows[row])
                        yield pa.RecordBatch.from_arrays([pa.array(lists.view(np.int64)), batch.column(0).take(at), batch.column(1).take(at)], ["lists", "word", "n"])

        return words.select("word", "n").mapInArrow(run, "lists long, word string, n long")

    longer, other = listed(False), listed(True).withColumnsRenamed({"word": "near", "n": "near_n"})
    one_way = (F.length("near") < F.length("word")) | ((F.length("near") == F.length("word")) & (F.col("near") < F.col("word")))
    close = longer.join(other.hint("merge"), "lists").where(one_way & (F.levenshtein("word", "near", 1) == 1))
    return close.select("word", "n", "near", "near_n").distinct()


def variant_forms(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """The usual form of every word of the texts: ``word, form, root, n, n_near, form_n``.

    Words (see ``word_counts``) shorter than ``least_letters`` or seen less
    often than ``least_count`` times are left out.  ``form`` is the most
    frequent word one edit away (of equals, the first in code-point order) if
    it is at least twice as frequent, else null.  ``root`` is where following
    forms ends: the word itself if it has no form.  Every occurrence counts,
    those in repeated rows too; other columns than ``text`` are not read.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "spelling-variants")
    counted = word_counts(docs).where((F.col("n") >= least_count) & (F.length("word") >= least_letters))
    words = stored(counted, folder, "words")
    pairs = near_words(words)
    # All tables here grow with the vocabulary, so they are merged: a broadcast would gather one in the driver's memory.
    sides = F.array(F.struct("word", "near", F.col("near_n").alias("near_n"), F.col("n").alias("n")),
                    F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("near_n").alias("n")))
    best = pairs.select(F.inline(sides)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= 2 * F.col("n")
    forms = stored(words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")), folder, "forms")
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for i in range(_DOUBLINGS):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root")), folder, f"roots-{i}")
    return forms.join(steps.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
