"""Token alignment against whole-text tokenization.  All texts are invented."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logweave.llm import queries, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = token_alignment.Tokenizers(os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model"))
BYTE_LEVEL = Tokenizer.from_file(FILES.byte_level)
BYTE_LEVEL.encode_special_tokens = True
PIECES = SentencePieceProcessor(model_file=FILES.pieces)
ALIGNER = token_alignment.Aligner(FILES)


def tokens(text):
    """The ids and bytes of both tokenizers for the whole text at once; none if they don't spell it."""
    if not text:
        return [], []
    a = BYTE_LEVEL.encode(" " + text, add_special_tokens=False).ids
    letters = token_alignment._byte_level_letters()
    bytes_a = [bytes(letters[c] for c in BYTE_LEVEL.id_to_token(i)) for i in a]
    b = PIECES.encode(text)
    bytes_b = [bytes([int(p[3:5], 16)]) if PIECES.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [PIECES.id_to_piece(i)]]
    whole = (" " + text).encode()
    if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return [], []
    return list(zip(a, bytes_a)), list(zip(b, bytes_b))


def spans(listed):
    at, found = 0, []
    for i, data in listed:
        found.append((i, at, at + len(data)))
        at += len(data)
    return found


def brute(text):
    """Groups as text, and the id pair of every two tokens with a byte in common."""
    a, b = map(spans, tokens(text))
    ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
    groups, start = [], 0
    for end in ends:
        part = [",".join(str(i) for i, lo, hi in side if start < hi <= end) for side in (a, b)]
        groups.append("|".join(part))
        start = end
    pairs = [(i, j) for i, lo, hi in a for j, low, high in b if lo < high and low < hi]
    return len(a), len(b), groups, pairs


def check(text):
    n_a, n_b, groups, pairs = brute(text)
    found_a, found_b, n_groups, listed, codes, times = next(ALIGNER.read([text]))
    assert (found_a, found_b, n_groups, listed) == (n_a, n_b, len(groups), ";".join(groups))
    assert {(c >> 32, c & 0xFFFFFFFF): n for c, n in zip(codes.tolist(), times.tolist())} == Counter(pairs)


ODD = ["", " ", "  ", "\n", "a", "a ", " a", "a  b", "a \n b", "a\n\nb\n", "a\tb c\t d", "don't  stop", "<|endoftext|> x <s></s>", "naïve café 日本語 😀😀 é", "x▁y",
       "tail   ", "a\r\nb", "\x1c a\x1fb c", "a᠎ b​ c  d e", "é ́x", "0x41<0x41>", "z" * 3000, "=" * 500 + " " * 500 + "\n" * 300]


@pytest.mark.parametrize("text", ODD)
def test_units_align_like_the_whole_text(text):
    check(text)


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t'aesthin.,AB1€é▁"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text_aligns_like_the_whole_text(text):
    check(text)


@pytest.mark.parametrize("frequent", [1, 50, 1 << 19])
def test_links_are_rated_over_the_corpus(spark, monkeypatch, frequent):
    """However few pairs are looked up by broadcast, sums cover all links."""
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    rng = random.Random(3)
    words = ["the", "quickly", "naïve", "unfoldable", "xylo", "don't", "in", "\n", "counterexample", "日本"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    texts += [texts[0], None, "", "x▁y"]
    docs = spark.createDataFrame([(i, t, i, "r", 1) for i, t in enumerate(texts)], "doc_id long, text string, pair long, row string, n_links long")
    rate = lambda rows: token_alignment.rate_links(token_alignment.align_texts(rows, FILES).select("*", "aligned.pairs", "aligned.times"))
    documents = Counter(p for t in texts for p in set(brute(t)[3]))
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    rated = rate(docs.repartition(3))
    assert sorted(rated.columns) == sorted([*docs.columns, "aligned", "n_best", "count_sum"])
    rows = rated.collect()
    assert len(rows) == len(texts)
    for r in rows:
        _, _, groups, pairs = brute(texts[r["doc_id"]])
        assert (r["text"], r["pair"], r["row"], r["aligned"]["groups"]) == (texts[r["doc_id"]], r["doc_id"], "r", ";".join(groups))
        assert (r["n_links"], r["count_sum"]) == (len(pairs), sum(documents[p] for p in pairs))
        assert r["n_best"] == sum(documents[p] == highest[p[0]] for p in pairs)


def test_no_rows(spark):
    docs = spark.createDataFrame([(None,)], "text string")
    for rows, n in ((docs, 1), (docs.where(F.lit(False)), 0)):
        rated = token_alignment.rate_links(token_alignment.align_texts(rows, FILES).select("aligned.*")).collect()
        assert [(r["n_a"], r["groups"], r["n_links"], r["n_best"]) for r in rated] == [(0, "", 0, 0)] * n


def test_the_job_lists_every_document(spark, sf_small):
    found = {r["doc_id"]: r for r in queries.document_token_alignment(spark, sf_small).collect()}
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(docs)
    for r in docs[:40]:
        n_a, n_b, groups, pairs = brute(r["text"])
        row = found[r["doc_id"]]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (n_a, n_b, len(groups), len(pairs))
        assert row["groups_sha256"] == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
