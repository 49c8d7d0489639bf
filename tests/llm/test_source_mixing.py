"""Source mixing against a plain computation of the targets and of the sample.  All texts are invented."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.llm import queries, source_mixing

SCHEMA = "doc_id long, text string, source string, size long, mix string, band long"


def targets(sizes, weights, share, most):
    """Reshare what is above a source's limit until none is above."""
    total, fixed = share * sum(sizes.values()), {s: 0.0 for s, w in weights.items() if w <= 0}
    while True:
        free = {s: w for s, w in weights.items() if s not in fixed}
        left = total - sum(fixed.values())
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        above = {s: most * sizes[s] for s in free if shares[s] > most * sizes[s] * (1 + 1e-12)}
        if not above:
            return fixed | shares
        fixed |= above


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    found = []
    for source, n, longest in (("b", 900, 40), ("a", 150, 200), ("é", 60, 9), ("Z", 5, 30), (None, 80, 30), ("tiny", 1, 4), ("void", 3, 0)):
        found += [(source, " ".join(["w"] * rng.randint(0, longest))) for _ in range(n)]
    found += [("a", None), ("b", ""), ("b", " \n\t"), ("b", "x" * 5000), ("é", "w w w")]
    rows = [(i, text, source, -1, "own", i % 3) for i, (source, text) in enumerate(found)]
    return [*rows, rows[3], rows[3], (None, "a b c", "b", 0, "own", 0)]


def by_source(rows, mixed):
    taken, longest, sizes = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in mixed:
        taken[r["source"]] += r["mix"]["size"] * r["mix"]["copies"]
    for _, text, source, *_ in rows:
        sizes[source] += words(text)
        longest[source] = max(longest[source], words(text))
    return taken, longest, sizes


@pytest.mark.parametrize("per_band", [7, 10_000])
@pytest.mark.parametrize("share, most", [(1.5, 2), (0.3, 1), (1.0, 3), (9.0, 2)])
def test_sources_reach_their_targets(spark, rows, monkeypatch, per_band, share, most):
    monkeypatch.setattr(source_mixing, "ROWS_PER_BAND", per_band)
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mixing.mix_sources(docs.repartition(4), (3, 1, 2), share, most)
    assert set(mixed.columns) == set(docs.columns)
    result = mixed.collect()
    assert sorted((r["doc_id"] or -1, r["text"] or "", r["size"], r["band"]) for r in result) == sorted((r[0] or -1, r[1] or "", r[3], r[5]) for r in rows)
    taken, longest, sizes = by_source(rows, result)
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    wanted = {s: min(t, most * sizes[s]) for s, t in targets(sizes, weights, share, most).items()} if share < most else {s: most * sizes[s] for s in sizes}
    for r in result:
        assert r["mix"]["size"] == words(r["text"]) and r["mix"]["source_size"] == sizes[r["source"]]
        assert r["mix"]["target"] == pytest.approx(wanted[r["source"]])
        assert 0 <= r["mix"]["copies"] <= most
    for source, target in wanted.items():
        # Three equal rows share a rank, so they count as one document.
        assert abs(taken[source] - target) <= max(longest[source], 3 * words(rows[3][1]) * (source == "b")) / 2 + 1e-6


def test_reruns_and_partitions_draw_the_same(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    draw = lambda n: sorted((r["doc_id"] or -1, r["mix"]["copies"]) for r in source_mixing.mix_sources(docs.repartition(n), (3, 1, 2), 1.5).collect())
    assert draw(1) == draw(6)


def test_many_sources_are_joined_by_shuffling(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    draw = lambda: sorted((r["doc_id"] or -1, r["mix"]["copies"]) for r in source_mixing.mix_sources(docs, (3, 1, 2), 1.5).collect())
    expected = draw()
    monkeypatch.setattr(source_mixing, "BROADCAST_SOURCES", 0)
    assert draw() == expected


def test_inclusion_follows_importance(spark):
    """Documents of importance 3 are taken three times as often as those of importance 1."""
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"), (F.col("id") % 2 * 2 + 1).alias("value"))
    mixed = source_mixing.mix_sources(docs, share=0.3, importance=F.col("value"))
    rate = {r["value"]: r["rate"] for r in mixed.groupBy("value").agg(F.avg("mix.copies").alias("rate")).collect()}
    assert rate[1] == pytest.approx(0.15, abs=0.02) and rate[3] == pytest.approx(0.45, abs=0.02)
    certain = source_mixing.mix_sources(docs, share=1.0, importance=F.col("value"))
    copies = {(r["value"], r["mix"]["copies"]) for r in certain.collect()}
    assert copies == {(1, 0), (1, 1), (3, 1), (3, 2)}  # 0.5 and 1.5 copies each


def test_weights_by_name(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    taken, _, sizes = by_source(rows, source_mixing.mix_sources(docs, {"a": 1.0, "b": 1.0}, 0.5).collect())
    assert {s for s, n in taken.items() if n} == {"a", "b"} and abs(taken["a"] - taken["b"]) < 5200


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")
    assert source_mixing.mix_sources(docs.where(F.lit(False))).count() == 0
    assert source_mixing.mix_sources(docs).first()["mix"].asDict() == {"size": 0, "source_size": 0, "target": 0.0, "copies": 0}


def test_the_job_lists_every_document(spark, sf_small):
    result = queries.document_mix(spark, sf_small)
    assert result.columns == ["doc_id", "size", "source_size", "target", "taken"]
    assert result.count() == spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert result.where("taken > 2 * size").count() == 0
