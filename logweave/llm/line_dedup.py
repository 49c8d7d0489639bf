"""Near-duplicate lines by a segment-partition edit join.

Lines at most k edits apart are one class.  Edits are counted in characters,
and in longer lines also in words, with a k that grows with the line, so that a
few replaced words do not part two copies.  Each line is cut
into k + 1 segments of nearly equal length.  k edits leave one of them intact,
so a line within k edits of another holds one of the other's segments as a
substring, shifted by no more than the edits before and after it allow.  A
line therefore indexes its own segments and probes, for each length it could
match, the substrings at those few places.  Candidates are verified with a
banded bit-parallel edit distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.edit_distance import code_points, sequences_within, within
from logweave.llm.linking import likely_among, linked_classes, shared_signatures, stored
from logweave.llm.text_arrays import POWERS, mix, slices, word_hashes
from logweave.workspace import new_folder

#: Lines whose signatures are matched in one task at a time.
GROUP_LINES = 50_000
#: Sets signatures of equal text but different places apart.
_KIND = np.uint64(0xD6E8FEB86659FD93)


def lines_of(docs: DataFrame) -> DataFrame:
    """One row per non-blank line: ``doc_id, row, line_no, line, node``.

    ``line`` is normalised: lower case, runs of spaces, tabs and carriage returns
    as one space, none at the ends.  ``row`` identifies the document row and ``node`` the line's
    text, by hashes of 64 bits.
    """
    text = F.col("text").cast("string")

    def tidy(line: Column) -> Column:
        gaps = F.contains(line, F.lit("  ")) | F.contains(line, F.lit("\t")) | F.contains(line, F.lit("\r"))  # cheaper to look for than to replace
        return F.lower(F.trim(F.when(gaps, F.regexp_replace(line, "[ \t\r]+", " ")).otherwise(line)))

    # Tidied inside the array, so that later filters on the lines do not repeat the work.
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("doc_id").cast("long"), text).alias("row"),
                       F.posexplode(F.transform(F.split(text, "\n"), tidy)).alias("line_no", "line")).where("line <> ''").withColumn("node", F.xxhash64("line"))


def _segment(length: np.ndarray, i: int, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """Where segment ``i`` of a line of ``length`` begins, and how long it is."""
    size, longer = length // pieces, length % pieces
    plain = pieces - longer
    return i * size + np.maximum(0, i - plain), size + (i >= plain)


def word_edits(words: np.ndarray) -> np.ndarray:
    """How many word edits link lines of so many words: one from 8 words on, and one more for each doubling."""
    return np.maximum(np.frexp(words)[1] - 3, 0)


def _places(edits: int) -> np.ndarray:
    """Rows ``less, segment, move``: how much shorter the other line is, which of its segments is intact, and how far it is shifted."""
    return np.array([(less, i, move) for less in range(edits + 1) for i in range(edits + 1)
                     for move in range(max(-i, less - (edits - i)), min(i, less + (edits - i)) + 1)]).T


def _signatures(node: np.ndarray, symbols: np.ndarray, starts: np.ndarray, allowed):
    """Arrays of keys and their nodes for sequences of symbols; ``allowed`` gives the edits by the shorter one's length."""
    length, begin = np.diff(starts), starts[:-1]
    up, down = POWERS.get(len(symbols) + 1)
    prefix = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(mix(symbols.astype(np.uint64) + np.uint64(1)) * up[: len(symbols)], out=prefix[1:])
    most = allowed(length)
    for edits in range(1, int(most.max(initial=0)) + 1):
        pieces, (less, segment, move) = edits + 1, _places(edits)
        some = np.flatnonzero((most >= edits) & (allowed(length - edits) <= edits))
        meets = np.stack([allowed(length[some] - n) == edits for n in range(pieces)], axis=1)
        row, place = np.nonzero(meets[:, less])
        row, segment = some[row], segment[place]
        target = length[row] - less[place]
        at, size = _segment(target, segment, pieces)
        at += move[place]
        fits = (at >= 0) & (at + size <= length[row])
        row, lo, size, kind = row[fits], (begin[row] + at)[fits], size[fits], (target * pieces + segment)[fits]
        text = (prefix[lo + size] - prefix[lo]) * down[lo]
        yield mix(text ^ kind.astype(np.uint64) * _KIND).view(np.int64), node[row]


def _segment_keys(batches, edits: int):
    """Signatures of the lines of each batch, as arrays of keys and of their nodes."""
    for batch in batches:
        nodes = batch.column("node").to_numpy()
        for first, part in slices(batch.column("line")):
            node, some = np.unique(nodes[first : first + len(part)], return_index=True)
            lines = part.take(pa.array(some))
            for symbols, allowed in ((code_points(lines), lambda n: np.full(len(n), edits)), (word_hashes(lines), word_edits)):
                yield from _signatures(node, *symbols, allowed)


def _parities(symbols: np.ndarray, starts: np.ndarray) -> pa.Array:
    """64 parities of the symbols' counts in each sequence; an edit changes at most two."""
    bits = np.uint64(1) << (mix(symbols.astype(np.uint64)) & np.uint64(63))
    return pa.array(np.bitwise_xor.reduceat(np.append(bits, np.uint64(0)), starts[:-1]).view(np.int64))


def _line_traits(batches):
    """The line's length and parities in characters and in words, and the word edits it allows."""
    for batch in batches:
        for first, part in slices(batch.column("line")):
            chars, words = code_points(part), word_hashes(part)
            n_words = np.diff(words[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(first, len(part)), pa.array(np.diff(chars[1])), _parities(*chars),
                 pa.array(n_words), _parities(*words), pa.array(word_edits(n_words).astype(np.int64))],
                names=["node", "size", "bits", "n_words", "word_bits", "word_edits"])


def _near_traits(lines: pa.Table, edits: int):
    """A function that says which pairs of ``lines`` may be within the edits allowed, by their traits."""
    size, n_words, allowed = (lines[c].to_numpy() for c in ("size", "n_words", "word_edits"))
    bits, word_bits = (lines[c].to_numpy().view(np.uint64) for c in ("bits", "word_bits"))

    def may_link(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        near = lambda size, bits, k: (np.abs(size[i] - size[j]) <= k) & (np.bitwise_count(bits[i] ^ bits[j]) <= 2 * k)
        return near(size, bits, edits) | near(n_words, word_bits, np.minimum(allowed[i], allowed[j]))

    return may_link


def _close(batches, edits: int):
    """Keep the pairs of lines within the edits allowed in characters or in words."""
    def sides(pairs):
        for first, one in slices(pairs.column("one")):
            yield first, one, pairs.column("two").slice(first, len(one)).cast(pa.large_string())

    for batch in batches:
        near, open_pairs = np.zeros(batch.num_rows, dtype=bool), np.zeros(batch.num_rows, dtype=bool)
        for first, one, two in sides(batch):
            allowed = word_edits(np.minimum(*(np.diff(word_hashes(side)[1]) for side in (one, two))))
            for k in np.unique(allowed[allowed > 0]):
                some = np.flatnonzero(allowed == k)
                near[first + some] = sequences_within(*(word_hashes(side.take(pa.array(some))) for side in (one, two)), int(k))
            x, y = (_parities(*code_points(side)).to_numpy().view(np.uint64) for side in (one, two))
            open_pairs[first : first + len(one)] = np.bitwise_count(x ^ y) <= 2 * edits
        # Characters take several times as many steps as words, so the few pairs that need them are compared together.
        rest = np.flatnonzero(open_pairs & ~near)
        for first, one, two in sides(batch.take(pa.array(rest))):
            near[rest[first : first + len(one)]] = within(one, two, edits)
        yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(near)) for c in ("a", "b")], names=["a", "b"])


def line_classes(docs: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """The class of every non-blank line: ``doc_id, line_no, class_id, first_doc_id, duplicate``.

    Lines are compared in normal form (see ``lines_of``).  Lines of at least
    ``min_chars`` characters link when at most ``max_edits`` edits apart, or
    when at most as many words apart as ``word_edits`` allows for the shorter
    one; shorter ones only when equal, as two edits turn a short line into any
    other.  Links are transitive.  ``duplicate`` is false for the class's first
    line, by ``doc_id`` and then ``line_no``; ``first_doc_id`` is its document.

    Null, empty and blank texts have no lines.  Rows with a null ``doc_id``
    come last in that order; of rows repeated in full, each copy's first line
    is a first line.  Other columns are ignored.
    """
    return _classified(docs, lines_of(docs), max_edits, min_chars).select(
        "doc_id", "line_no", F.col("label").alias("class_id"), F.col("first.doc_id").alias("first_doc_id"), "duplicate")


def _classified(docs: DataFrame, lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    folder = new_folder(lines.sparkSession, "line-dedup")
    long_lines = lines.where(F.length("line") >= max(min_chars, max_edits + 1)).select("node", "line")
    text = F.col("text").cast("string")
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))  # far cheaper than to count the lines themselves
    groups = 1 + (docs.agg(F.sum(breaks + 1)).first()[0] or 0) // GROUP_LINES
    shared = shared_signatures(long_lines, lambda batches: _segment_keys(batches, max_edits), groups)
    members = stored(shared, folder, "shared")
    nodes = members.select("node").distinct()
    texts = stored(long_lines.where(likely_among("node", nodes)).join(nodes, "node", "left_semi").groupBy("node").agg(F.min("line").alias("line")), folder, "texts")

    def verify(pairs: DataFrame) -> DataFrame:
        side = lambda node, line: texts.select(F.col("node").alias(node), F.col("line").alias(line))
        return pairs.join(side("a", "one"), "a").join(side("b", "two"), "b").select("a", "b", "one", "two").mapInArrow(
            lambda batches: _close(batches, max_edits), "a long, b long")

    traits = texts.mapInArrow(_line_traits, "node long, size long, bits long, n_words long, word_bits long, word_edits long")
    classes = linked_classes(members, traits, lambda some: _near_traits(some, max_edits), verify, "line-dedup")
    return _with_first(lines.drop("line").join(classes, "node", "left").withColumn("label", F.coalesce("label", "node")))


def _with_first(lines: DataFrame, last: Column | None = None) -> DataFrame:
    """Adds the place of the first line of each class, and whether a line is another one.

    Lines for which ``last`` holds come after all others.
    """
    place = F.struct((F.lit(False) if last is None else last).alias("last"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "line_no", "row")
    first = lines.groupBy("label").agg(F.min(place).alias("first"))
    return lines.join(first, "label").withColumn("duplicate", ~place.eqNullSafe(F.col("first")))


def _copies(lines: DataFrame, percent: int) -> DataFrame:
    """The ``row`` of each document that holds nearly the same lines as one earlier document."""
    sizes = lines.groupBy("row").agg(F.sum("size").alias("size"))
    common = lines.where("duplicate and first.row <> row").groupBy("row", F.col("first.row").alias("earlier")).agg(F.sum("size").alias("common"))
    return (common.join(sizes, "row").join(sizes.select(F.col("row").alias("earlier"), F.col("size").alias("earlier_size")), "earlier")
            .where(100 * F.col("common") >= percent * F.greatest("size", "earlier_size")).select("row").distinct())


def drop_repeated_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20, copy_percent: int = 70) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line, all columns kept.

    Only lines of at least ``min_chars`` characters are removed.  A document
    is a copy if lines that one earlier document held first make up at least
    ``copy_percent`` hundredths of the characters of each of the two.  Copies are left
    intact for document-level deduplication instead of being cut to scraps.
    As that may drop them, a line that a copy holds stays in the first other
    document that holds it.  Texts without removed lines, null texts included,
    stay as they are.
    """
    lines = lines_of(docs).withColumn("size", F.length("line"))
    found = stored(_classified(docs, lines, max_edits, min_chars), new_folder(docs.sparkSession, "line-dedup"), "lines")
    copies = _copies(found, copy_percent).withColumn("copy", F.lit(True))
    marked = found.drop("first", "duplicate").join(copies, "row", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    gone = _with_first(marked, F.col("copy")).where(f"duplicate and not copy and size >= {min_chars}")
    cut = gone.groupBy("row").agg(F.collect_set("line_no").alias("gone"))
    text = F.col("text").cast("string")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("cut.gone", i)), "\n")
    return docs.alias("docs").join(cut.alias("cut"), F.xxhash64(F.col("docs.doc_id").cast("long"), F.col("docs.text").cast("string")) == F.col("cut.row"), "left").select(
        *(F.when(F.col("cut.row").isNull(), text).otherwise(kept).alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns))
