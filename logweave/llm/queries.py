"""Ready-made jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

Each applies one operator to the whole ``documents`` table and reduces its
result to a few columns per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    decontamination,
    language_id,
    line_dedup,
    line_frequency,
    lm_scoring,
    ngram_jaccard,
    quality_classifier,
    secret_scan,
    sharding,
    source_mixing,
    token_alignment,
    unigram_codec,
)
from logweave.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", list(columns))


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def piece_model_path() -> str:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents under a model of nine tenths of them, and under word frequencies."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    scores = lm_scoring.score_corpus(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = _documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.drop("lang"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every line of every document."""
    return line_dedup.line_classes(_documents(spark, data_dir, "doc_id", "text"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures, the verdict of the quality rules and a digest of the text without frequent lines for every document."""
    return line_frequency.quality_rules(_documents(spark, data_dir, "doc_id", "text", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "frequent_chars",
        F.sha2("rest", 256).alias("rest_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document, and how many of each kind the patterns found."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "model")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    docs, benchmark = _documents(spark, data_dir, "doc_id", "text"), read_table(spark, data_dir, "benchmark", ["item_id", "text"])
    found = decontamination.find_passages(docs, benchmark)
    n_hit = F.size("found.hit_words").cast("long")
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        ((n_hit > 0) & (20 * n_hit >= F.col("found.n_words"))).alias("contaminated"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    vocabulary = unigram_codec.Vocabulary.from_model(piece_model_path())
    docs = unigram_codec.encode_checked(_documents(spark, data_dir, "doc_id", "text"), vocabulary)
    return docs.select("doc_id", F.size("piece_ids").alias("n_pieces"), "round_trip", "piece_ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their runs of three words."""
    return ngram_jaccard.jaccard_classes(_documents(spark, data_dir, "doc_id", "text"), words=3, percent=90)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of them."""
    docs, labels = _documents(spark, data_dir, "doc_id", "text"), read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    scored = quality_classifier.score(docs, quality_classifier.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document in 40 shards of nearly equal size."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    placed = sharding.shard_by_size(docs.withColumn("text_crc32", F.crc32(F.coalesce(F.col("text"), F.lit("")))), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the token ids of a byte-level and a piece vocabulary line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = token_alignment.Tokenizers(os.path.join(folder, "byte_bpe_50k.json"), piece_model_path())
    aligned = token_alignment.align_texts(_documents(spark, data_dir, "doc_id", "text"), files)
    groups = F.col("aligned.groups")
    rated = token_alignment.rate_links(aligned.select(
        "doc_id", "aligned.n_a", "aligned.n_b", "aligned.n_groups", "aligned.pairs", "aligned.times", F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256")))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 3, 1 and 2 in turn and is half as large again as the corpus."""
    mixed = source_mixing.mix_sources(_documents(spark, data_dir, "doc_id", "text", "source"), weights=(3, 1, 2), share=1.5, most_copies=2)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
