"""Spelling variants against a comparison of every two words.  All words are invented."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.llm import spelling_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, least_letters=5, least_count=3):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts = Counter(w.translate(lower) for t in texts if t for w in RUN.findall(t))
    words = {w: n for w, n in counts.items() if n >= least_count and len(w) >= least_letters}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 2 * words[w] else None

    def root(w):
        while form[w] is not None:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def mutate(rng, word, letters):
    at = rng.randrange(len(word) + 1)
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :]])


@pytest.fixture(scope="module")
def texts():
    """Families of words one to three edits apart; short, long and repetitive ones too."""
    rng, letters = random.Random(11), "abeikéÿo"
    words = []
    for length in (4, 5, 6, 7, 9, 14, 40):
        for _ in range(12):
            family = ["".join(rng.choice(letters) for _ in range(length))]
            family += [mutate(rng, rng.choice(family), letters) for _ in range(12)]
            words += family
    words += ["a" * n for n in range(4, 12)] + ["ab" * n for n in range(2, 6)] + ["x" * 3000, "x" * 3001]
    copies = [w if i % 3 else w.upper() for w in words for i in range(rng.choice([1, 3, 4, 9, 30]))]
    rng.shuffle(copies)
    lines = [" ".join(copies[i : i + 50]) for i in range(0, len(copies), 50)]
    return [*lines, lines[0], None, "", " \n", "12 _ 34", "ĀkabekoŸ kabeko-kabeko 'kabeko"]


def found(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


@pytest.mark.parametrize("bits", [0, 2, 4, 30])
def test_forms_match_a_comparison_of_all_words(spark, texts, monkeypatch, bits):
    """Whatever grams the dictionary holds, none included, no near word is missed."""
    monkeypatch.setattr(spelling_variants, "LEAST_BITS", bits)
    docs = spark.createDataFrame([(t, "a", 1) for t in texts], "text string, word string, n long").repartition(5)
    result = spelling_variants.variant_forms(docs)
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert result.count() == len(expected(texts))
    assert found(result) == expected(texts)


def test_shorter_words_and_other_limits(spark, texts):
    some = texts[:6] + ["a b ab ba I i", "a b c"]
    docs = spark.createDataFrame([(t,) for t in some], "text string")
    assert found(spelling_variants.variant_forms(docs, least_letters=1, least_count=1)) == expected(some, 1, 1)


def test_a_small_dictionary_keeps_all_near_words(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling_variants, "DICTIONARY_SIZE", 20)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert found(spelling_variants.variant_forms(docs)) == expected(texts)


def test_chains_of_forms_lead_to_their_root(spark):
    chain = ["kabelo" + "x" * i for i in range(12)]
    text = " ".join(w for i, w in enumerate(chain) for _ in range(3 * 2**i if i < 11 else 7000))
    docs = spark.createDataFrame([(text,)], "text string")
    assert {r[2] for r in spelling_variants.variant_forms(docs).select("word", "form", "root").collect()} == {chain[-1]}


def test_no_texts(spark):
    docs = spark.createDataFrame([(None,)], "text string")
    assert spelling_variants.variant_forms(docs).count() == 0
    assert spelling_variants.variant_forms(docs.where(F.lit(False))).count() == 0


def test_tables_of_words_are_not_broadcast(spark, capsys):
    spelling_variants.variant_forms(spark.createDataFrame([("kabelo " * 3,)], "text string")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
