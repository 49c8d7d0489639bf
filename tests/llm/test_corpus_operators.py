"""The corpus operators against brute force, exact round trips and held-out labels.

All texts are invented for the tests.  ``ODD`` adds to each table null, empty,
blank and long texts, a repeated row, a null id and columns whose names the
operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweave.llm import (
    decontamination,
    language_id,
    line_dedup,
    line_frequency,
    linking,
    lm_scoring,
    ngram_jaccard,
    quality_classifier,
    secret_scan,
    sharding,
    unigram_codec,
)
from logweave.llm.edit_distance import within
from logweave.llm.linking import stored

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in ("bal", "den", "fo", "gus", "hin", "jor", "kel")]
SCHEMA = "doc_id long, text string, source string, lang string, found string, score double, size long, row string, label string"


def _text(rng, n, words=WORDS):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [_text(rng, n) for n in (3, 7, 20, 40, 60, 90, 150, 400)]
    near = []
    for text in base[2:]:
        for edits in (1, 2, 3, 6):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            near.append(" ".join(words))
    odd = [None, "", " \n\t ", "x", _text(rng, 6000), base[3], base[3].upper(), "é€😀 " * 9]
    lines = ["\n".join([base[5], _text(rng, 30), base[6][:-1]]), base[5] + "\n" + base[4] + "x"]
    return base + near + odd + lines


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"host{i % 2}", "aa", "x", 1.0, 1, "r", "l") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[5], None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(items, linked):
    parent = {i: i for i in items}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(items, 2):
        if linked(a, b):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in items}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (2, 50)])
def test_jaccard_classes_match_brute_force(docs, texts, words, percent):
    sets = {}
    for i, text in enumerate(texts):
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()
    linked = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    expected = _components(range(len(texts)), linked)
    got = ngram_jaccard.jaccard_classes(docs, words, percent).collect()
    assert len(got) == docs.count()
    for row in got:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])
        else:
            assert row.component_id == expected[5]


def test_long_texts_link_across_sizes_and_unrelated_ones_are_told_apart(spark):
    rng = random.Random(9)
    base = [_text(rng, n).split() for n in (3900, 4090, 8180)]
    texts = [w for b in base for w in (b, b + _text(rng, len(b) // 12).split(), b[: int(len(b) * 0.7)] + _text(rng, int(len(b) * 0.3)).split())]
    sets = [{tuple(t[j : j + 5]) for j in range(len(t) - 4)} for t in texts]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    expected = _components(range(len(texts)), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert {r.doc_id: r.component_id for r in ngram_jaccard.jaccard_classes(docs).collect()} == expected and len(set(expected.values())) == 6
    hashed = [np.array([hash(e) & (2**64 - 1) for e in s], np.uint64) for s in sets]
    pairs = [(i, j) for i, j in combinations(range(len(sets)), 2) if 80 * max(len(sets[i]), len(sets[j])) <= 100 * min(len(sets[i]), len(sets[j]))]
    bits = spark.createDataFrame([(i, j, ngram_jaccard._parity_bits(hashed[i]), ngram_jaccard._parity_bits(hashed[j])) for i, j in pairs], "i int, j int, x array<long>, y array<long>")
    apart = {(r.i, r.j): r.n for r in bits.select("i", "j", ngram_jaccard._bits_apart(F.col("x"), F.col("y"), 80).alias("n")).collect()}
    for (i, j), n in apart.items():
        assert n <= len(sets[i] ^ sets[j])
        assert sets[i] & sets[j] or 180 * n > 20 * (len(sets[i]) + len(sets[j]))


def test_unrelated_sets_share_no_signatures():
    rng, band = np.random.default_rng(5), ngram_jaccard.Band.make(12, 400, 80)
    keys = [set(ngram_jaccard.signatures(rng.integers(0, 2**63, 420).astype(np.uint64), band).tolist()) for _ in range(40)]
    assert min(map(len, keys)) > 0 and len(set().union(*keys)) == sum(map(len, keys))


def test_near_copies_of_a_bucket_are_chained_instead_of_paired():
    node = np.arange(300)
    rows = pa.table({"key": np.where(node < 297, 1, 2), "node": node, "label": node})
    pairs = lambda next_only: sum(b.num_rows for b in linking._candidates(iter(rows.to_batches(max_chunksize=70)), lambda _: lambda i, j: np.ones(len(i), dtype=bool), next_only))
    assert (pairs(True), pairs(False)) == (296 + 2, 297 * 296 // 2 + 3)


def test_keep_first_keeps_one_of_each_class(docs, texts):
    kept = ngram_jaccard.keep_first(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in ngram_jaccard.jaccard_classes(docs).collect() if r.doc_id == r.component_id}
    assert {r.doc_id for r in kept.collect()} == ids


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance_matches_the_full_matrix():
    rng = random.Random(2)
    pairs = [("".join(rng.choices("abé", k=rng.randrange(12))), "".join(rng.choices("abé", k=rng.randrange(12)))) for _ in range(3000)]
    left, right = (pa.array(side) for side in zip(*pairs))
    for k in (0, 1, 2, 4):
        assert within(left, right, k).tolist() == [_distance(a, b) <= k for a, b in pairs]


def test_line_classes_match_brute_force(spark):
    rng = random.Random(6)
    base = [_text(rng, n) for n in (4, 5, 5, 9)]
    lines = ["short", "shorx", " ", *base]
    for text in base:
        for edits in (1, 2, 3, 4):
            chars = list(text)
            for _ in range(edits):
                at = rng.randrange(len(chars))
                chars[at : at + 1] = rng.choice(["", "q", chars[at] + "z"])
            lines.append("".join(chars))
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)] + [(99, None)], "doc_id long, text string")
    tidy = [re.sub("[ \t\r]+", " ", line).strip().lower() for line in lines]
    linked = lambda a, b: tidy[a] == tidy[b] or min(len(tidy[a]), len(tidy[b])) >= 20 and _distance(tidy[a], tidy[b]) <= 2
    expected = _components([i for i, t in enumerate(tidy) if t], linked)
    got = line_dedup.line_classes(docs).collect()
    assert {r.doc_id: r.first_doc_id for r in got} == expected
    assert all(r.duplicate == (expected[r.doc_id] != r.doc_id) for r in got)


def test_lines_are_signed_together_for_each_number_of_edits():
    words, starts = np.arange(1000, dtype=np.uint64), np.arange(0, 1001, 100)
    signed = list(line_dedup._signatures(np.arange(10), words, starts, line_dedup.word_edits))
    assert len(signed) <= line_dedup.word_edits(np.array([100]))[0] and {n for _, nodes in signed for n in nodes.tolist()} == set(range(10))


def test_long_lines_link_across_replaced_words(spark):
    rng = random.Random(13)
    lines = []
    for n in (7, 8, 15, 17, 33, 70):
        base = _text(rng, n).split()
        lines.append(base)
        for edits in (1, 2, 3, 4, 5):
            words = list(base)
            for _ in range(edits):
                at = rng.randrange(len(words))
                words[at : at + 1] = rng.choice([[], ["replaced"], [words[at], "added"]])
            lines.append(words)
    allowed = lambda n: max(0, n.bit_length() - 3)
    linked = lambda a, b: _distance(lines[a], lines[b]) <= allowed(min(len(lines[a]), len(lines[b]))) or _distance(" ".join(lines[a]), " ".join(lines[b])) <= 2
    got = line_dedup.line_classes(spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.first_doc_id for r in got} == _components(range(len(lines)), linked)


def test_repeated_lines_are_cut_from_original_documents_only(spark):
    rng = random.Random(8)
    shared, one, two = (_text(rng, n) for n in (12, 30, 30))
    docs = spark.createDataFrame([(1, f"{shared}\n{one}", "a"), (2, f"{two}\n{shared}", "b"), (3, f"{shared}\n{one}", "c"), (4, None, "d")], "doc_id long, text string, label string")
    got = {r.doc_id: (r.text, r.label) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: (f"{shared}\n{one}", "a"), 2: (two, "b"), 3: (f"{shared}\n{one}", "c"), 4: (None, "d")}


def test_lines_of_copies_stay_in_the_next_document_that_holds_them(spark):
    rng = random.Random(9)
    body, extra, own = _text(rng, 60), _text(rng, 9), _text(rng, 70)
    docs = spark.createDataFrame([(1, body), (2, f"{body}\n{extra}"), (3, f"{own}\n{extra}"), (4, f"{extra}\n{own} more")], "doc_id long, text string")
    cut = line_dedup.drop_repeated_lines(docs)
    assert {r.doc_id: r.text for r in cut.collect()} == {1: body, 2: f"{body}\n{extra}", 3: f"{own}\n{extra}", 4: f"{extra}\n{own} more"}
    assert {r.doc_id for r in ngram_jaccard.keep_first(cut).collect()} == {1, 3}


def test_documents_made_of_several_others_are_cut(spark):
    rng = random.Random(10)
    one, two, three = (_text(rng, 30) for _ in range(3))
    docs = spark.createDataFrame([(1, one), (2, two), (3, f"{one}\n{two}\nend"), (4, f"{three}\n{three}\n{three}")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {1: one, 2: two, 3: "end", 4: three}


def test_frequent_template_lines_link_only_within_the_edits(spark):
    """Lines that share most words with many others, most of them too far to link."""
    rng = random.Random(11)
    frame = _text(rng, 16).split()
    lines = [" ".join(frame[:12] + _text(rng, 6).split()) for _ in range(40)]
    lines += [" ".join(["replaced", *line.split()[1:]]) for line in lines[::4]]
    allowed = lambda n: max(0, n.bit_length() - 3)
    words = [line.split() for line in lines]
    linked = lambda a, b: _distance(words[a], words[b]) <= allowed(min(len(words[a]), len(words[b]))) or _distance(lines[a], lines[b]) <= 2
    got = line_dedup.line_classes(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.first_doc_id for r in got} == _components(range(len(lines)), linked)


def test_quality_measures_match_brute_force(docs, texts, spark):
    repeated = ["a b c d e f a b c d e", "x " * 40, "one two\none two\n\n \none two # $"]
    docs = docs.unionByName(spark.createDataFrame([(100 + i, t, "h", "", "", 0.0, 0, "", "") for i, t in enumerate(repeated)], SCHEMA))
    for row in line_frequency.quality_rules(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_frequent_lines_reject_only_depleted_documents_and_not_copies(spark):
    rng = random.Random(1)
    menu = _text(rng, 40)
    copied = "\n".join(_text(rng, 15) for _ in range(4))
    rows = [(i, menu + "\n" + _text(rng, 60), "h") for i in range(30)]
    rows += [(100 + i, menu + "\n" + _text(rng, 2), "h") for i in range(3)]
    rows += [(200 + i, copied, "h") for i in range(40)]
    got = {r.doc_id: r.kept for r in line_frequency.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, kept in got.items() if not kept} == {100, 101, 102}


def test_columns_named_like_working_columns_keep_their_values(spark):
    names = ["row", "host", "words", "lines", "Windows", "key", "tie", "range", "place", "end", "group_end", "group_size", "a.b"]
    docs = spark.createDataFrame([(i, "a", "one line\nand another", *(f"{n} {i}" for n in names)) for i in range(3)], ["doc_id", "source", "text", *names])
    for out in (line_frequency.quality_rules(docs), sharding.shard_by_size(docs, 2)):
        assert out.columns[: len(docs.columns)] == docs.columns
        assert sorted(tuple(r)[: len(docs.columns)] for r in out.collect()) == sorted(map(tuple, docs.collect()))


def test_pages_that_share_most_lines_are_distinct_documents(spark):
    rng = random.Random(10)
    menu = "\n".join(_text(rng, 10) for _ in range(10))
    footer = _text(rng, 40)
    rows = [(i, f"{menu}\n{_text(rng, 12)}", "menu") for i in range(30)]
    rows += [(100 + i, f"{_text(rng, 12)}\n{footer}", "footer") for i in range(30)]
    rows += [(200 + i, f"{rows[30][1]}\n{_text(random.Random(11), 200)}", "footer") for i in range(90)]  # copies of one long text with the footer
    got = {r.doc_id: r.kept for r in line_frequency.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, kept in got.items() if kept} == set(range(200, 290))


def test_frequent_lines_are_removed_from_the_texts(spark):
    rng = random.Random(12)
    menu, own = "Home | News | About us", [_text(rng, 30) for _ in range(22)]
    rows = [(i, f"{menu}\n{text}\n\n  {menu.upper()} \n\tend {i}", "h") for i, text in enumerate(own)]
    rows += [rows[0], (50, f"{menu}\n{own[0]}", "other"), (51, None, "h"), (52, "", "h"), (53, menu, "h")]
    got = line_frequency.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    expected = {i: f"{text}\n\n\tend {i}" for i, text in enumerate(own)} | {50: rows[-4][1], 51: None, 52: "", 53: ""}
    assert len(got) == len(rows) and {r.doc_id: r.rest for r in got} == expected
    assert {r.doc_id: r.frequent_chars for r in got} == {i: 2 * len(menu) for i in range(22)} | {50: 0, 51: 0, 52: 0, 53: len(menu)}


@pytest.mark.parametrize("block_chars", [4_000_000, 60])
def test_passages_match_brute_force(docs, texts, spark, block_chars):
    items = [(1, " ".join(texts[6].split()[10:40])), (2, " ".join(texts[7].split()[5:18])), (3, "KABAL, loden"), (None, None), (3, "?!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in decontamination.find_passages(docs, benchmark, block_chars=block_chars).collect():
        words, hit, names = split(row.text), set(), set()
        for name, text in items:
            item = split(text)
            size = min(13, len(item))
            for i in range(len(item) - size + 1 if item else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == item[i : i + size]:
                        hit |= set(range(j, j + size))
                        names.add(str(name))
        assert (row.found.n_words, row.found.hit_words, row.found["items"]) == (len(words), sorted(hit), sorted(names))


def test_decontamination_searches_each_text_once(spark, capsys):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    decontamination.decontaminate(docs, spark.createDataFrame([("q", "four five")], "item_id string, text string")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1  # the search also cuts, so a task needs one Python worker


def test_passages_of_several_blocks_are_cut_together(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 20)
    rest = _text(random.Random(8), 200)
    docs = spark.createDataFrame([(1, f"one two, three four; {rest} five six!"), (2, "one two"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two"), ("b", "three four"), ("c", "five six"), ("d", "seven")], "item_id string, text string")
    got = {r.doc_id: r.text for r in decontamination.decontaminate(docs, items).collect()}
    assert got == {1: f"; {rest} !", 3: None}


def test_line_texts_are_not_shuffled_with_signatures(spark, monkeypatch):
    kept, rng = {}, random.Random(21)

    def noted(df, folder, name):
        kept[name] = df.schema.simpleString()
        return stored(df, folder, name)

    monkeypatch.setattr(linking, "stored", noted)
    line = _text(rng, 40)
    docs = spark.createDataFrame([(1, line), (2, line + "x"), (3, line + " " + _text(rng, 30)), (4, _text(rng, 30))], "doc_id long, text string")
    assert {r.doc_id: r.first_doc_id for r in line_dedup.line_classes(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    assert {"traits", "open"} <= kept.keys() and not [name for name, schema in kept.items() if "string" in schema]


def test_decontamination_drops_documents_or_cuts_spans(spark):
    rng = random.Random(3)
    item, before, after = _text(rng, 15), _text(rng, 300), _text(rng, 100)
    docs = spark.createDataFrame([(1, f"{before}. {item}! {after}"), (2, f"so: {item}"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in decontamination.decontaminate(docs, spark.createDataFrame([("q", item)], "item_id string, text string")).collect()}
    assert got == {1: f"{before}. ! {after}", 3: None}


@pytest.fixture(scope="module")
def vocabulary():
    return unigram_codec.Vocabulary.from_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_decode_to_the_text(docs, vocabulary, spark):
    marks = spark.createDataFrame([(i, t, "", "", "", 0.0, 0, "", "") for i, t in enumerate(["a▁b", "▁", "  a\n\n b ", "\x00\x7f", "日本語"])], SCHEMA)
    coded = unigram_codec.decode(unigram_codec.encode(docs.unionByName(marks), vocabulary), vocabulary)
    assert coded.where("not (decoded <=> text)").count() == 0


def test_pieces_are_checked_in_the_same_pass(docs, vocabulary):
    plain = {(r["doc_id"], r["text"]): r["piece_ids"] for r in unigram_codec.encode(docs, vocabulary).collect()}
    checked = unigram_codec.encode_checked(docs.withColumn("round_trip", F.lit("old")), vocabulary)
    assert checked.columns == [*docs.columns, "piece_ids", "round_trip"]
    for r in checked.collect():
        assert r["round_trip"] is True and r["piece_ids"] == plain[r["doc_id"], r["text"]]


def test_pieces_have_the_largest_score(vocabulary):
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if vocabulary.usable[i]}
    encoder = unigram_codec.Encoder(vocabulary)
    for text in ("information retrieval", "unbelievable", "zzqx kel", "naïve 😀"):
        marked = "▁" + text.replace(" ", "▁")
        best = [0.0] + [-np.inf] * len(marked)
        for end in range(1, len(marked) + 1):
            for start in range(end):
                piece = marked[start:end]
                score = vocabulary.scores[ids[piece]] if piece in ids else encoder.fallback if end - start == 1 else -np.inf
                best[end] = max(best[end], best[start] + score)
        found, _ = encoder.encode([text])
        in_bytes = sum(c not in ids for c in marked)
        total = sum(vocabulary.scores[i] for i in found if vocabulary.usable[i]) + in_bytes * encoder.fallback
        assert total == pytest.approx(best[-1])


def test_shards_are_even_gapless_and_keep_small_groups(spark):
    rng = random.Random(9)
    rows = [(i, _text(rng, rng.randrange(5, 60))) for i in range(3000)] + [(5000 + i, "one large group of equal texts") for i in range(1500)]
    rows += [(9000 + i, f"group {i // 3}") for i in range(300)] + [(None, None), (None, None)]
    placed = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and len(sizes) == 8 and sizes.max() - sizes.min() <= 0.02 * sizes.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert (placed[placed.text.str.startswith("group", na=False)].groupby("text").shard.nunique() == 1).all()


def test_quality_classifier_on_held_out_texts(spark):
    rng = random.Random(5)
    good = [_text(rng, 40) + "." for _ in range(150)]
    bad = [" ".join(w + "%%" for w in _text(rng, 40).split()) if i % 2 else " ".join([rng.choice(WORDS)] * 40) for i in range(150)]
    rows = [(i, t) for i, t in enumerate(good + bad)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(7, None), (None, 1)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()}
    right = [(scored[i] >= 0.5) == (i < 150) for i in range(0, 300, 3)]
    assert sum(right) >= 97 and scored[1000] == scored[1001] and all(0 <= s <= 1 for s in scored.values())


def test_quality_classifier_without_labels(docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_classifier.score(docs, quality_classifier.train(docs, none)).collect()} == {0.5}


def test_language_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    draw = lambda *shape: rng.standard_normal(shape) * 0.4
    model = language_id.LanguageModel(["a", "b"], draw(2, 256, 9), draw(2, 3, 9), draw(6, 2), draw(2))
    pieces, language = rng.integers(97, 122, (4, 7)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss():
        p = language_id.position_probabilities(model, pieces)
        return -np.log(p[language, :, np.arange(4)]).mean()

    for weight, gradient in zip((model.inputs, model.state, model.output, model.bias), language_id._gradients(model, pieces, language)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, step = weight[at], 1e-2
        weight[at] = kept + step
        up = loss()
        weight[at] = kept - step
        down = loss()
        weight[at] = kept
        assert (up - down) / (2 * step) == pytest.approx(gradient[at], rel=0.02)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    kinds = {"aa": ["the", "and", "with", "shore"], "bb": ["für", "und", "groß", "licht"]}
    rows = [(i, _text(rng, 30, kinds[lang]), lang) for i in range(200) for lang in ("aa", "bb")]
    model = language_id.train(spark.createDataFrame(rows[:300], "doc_id long, text string, lang string"))
    odd = [(900, None, None), (901, "12 !?", "aa"), (902, "", "aa")]
    got = language_id.identify(spark.createDataFrame(rows[300:] + odd, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in got)


def _tokens(text):
    """Lower-cased words and the end of a text."""
    return [*(text or "").encode().lower().split(), b""]


def test_tokens_of_sliced_columns():
    texts = ["dropped", None, "", " \n", "B\x0bb  a\x1cC\n", "É é", "a a"]
    for column in (pa.array(texts, pa.string())[1:], pa.chunked_array([texts[1:]], pa.large_string())):
        found = list(lm_scoring.tokenized(column, limit=6))
        words = [word for some in found for word in some.words.take(pa.array(some.place)).to_pylist()]
        assert words == [word for text in texts[1:] for word in _tokens(text)]
        assert sum(some.first.sum() for some in found) == 6
        assert sum(some.again().sum() for some in found) == 2


def test_language_model_grows_with_the_vocabulary():
    assert [lm_scoring.feature_bits(n) for n in (0, 10**4, 2 * 10**6, 10**9)] == [10, 12, 14, 17]


def test_language_model_beats_word_frequencies_and_base_is_exact(spark):
    rng = random.Random(3)
    texts = [" ".join(w for _ in range(25) for w in rng.choice([("ka", "lo", "mi"), ("nu", "pe", "ra")])) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(900, None), (901, "NU unseen")], "doc_id long, text string")
    training = docs.where("doc_id < 250")
    count = Counter(w for t in texts[:250] for w in _tokens(t))
    total = sum(count.values())
    got = {r.doc_id: r for r in lm_scoring.score_corpus(docs, training).collect()}
    for i, row in got.items():
        tokens = _tokens(texts[i] if i < 900 else None if i == 900 else "NU unseen")
        base = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in count for w in tokens), total)
        assert row.base_score == pytest.approx(base)
    assert sum(got[i].score for i in range(250, 300)) > 0.8 * sum(got[i].base_score for i in range(250, 300))


def test_secret_patterns():
    key, digest = "AKIA" + "Q7" * 9, hashlib.sha1(b"made up").hexdigest()  # credentials invented for the test
    text = f'é Password = "hunter42x"; api-key: no token:ab {key} {digest} AKIAB'
    spans = [(text[a:b], kind) for a, b, kind in secret_scan.pattern_spans(text)]
    assert spans == [('Password = "hunter42x', "assign"), (key, "access"), (digest, "hex")]


def test_network_finds_secrets_without_keyword(spark):
    rng = random.Random(12)
    secret = lambda: "".join(rng.choices("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJ", k=30)) + "7"  # invented
    plain = lambda: "/".join(rng.choice(WORDS) for _ in range(5)) + "/2"
    rows = [(i, f"{_text(rng, 5)} token = {secret()} {_text(rng, 3)} {plain()}") for i in range(200)]
    model = secret_scan.train(spark.createDataFrame(rows, "doc_id long, text string"))
    tests = [(i, _text(rng, 5) + " " + (secret() if i % 2 else plain())) for i in range(60)] + [(60, None), (62, "")]
    found = {r.doc_id: len(r.secrets) for r in secret_scan.find_secrets(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert sum(found[i] for i in range(1, 60, 2)) >= 24 and sum(found[i] for i in range(0, 63, 2)) <= 2


def test_operators_on_an_empty_table(empty, spark, vocabulary):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        ngram_jaccard.jaccard_classes(empty), line_dedup.line_classes(empty), line_frequency.quality_rules(empty), sharding.shard_by_size(empty),
        decontamination.find_passages(empty, benchmark), unigram_codec.encode(empty, vocabulary), lm_scoring.score_corpus(empty, empty),
        quality_classifier.score(empty, quality_classifier.train(empty, labels)), language_id.identify(empty, language_id.train(empty)),
        secret_scan.find_secrets(empty, secret_scan.train(empty)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_operators_on_odd_rows_keep_every_row(docs, vocabulary):
    n = docs.count()
    results = [
        line_frequency.quality_rules(docs), sharding.shard_by_size(docs), lm_scoring.score_corpus(docs, docs), language_id.identify(docs, language_id.train(docs)),
        secret_scan.find_secrets(docs, secret_scan.train(docs)), line_dedup.drop_repeated_lines(docs), unigram_codec.encode(docs, vocabulary),
    ]
    assert [r.count() for r in results] == [n] * len(results)
    assert docs.where(F.col("text").isNull()).count() == 1
