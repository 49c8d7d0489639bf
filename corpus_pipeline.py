"""From raw documents to training tokens in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.  All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import decontamination, line_dedup, ngram_jaccard, quality_classifier, unigram_codec
from logweave.llm.linking import stored
from logweave.llm.queries import piece_model_path
from logweave.sources.tables import read_table
from logweave.workspace import new_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from all labels, rejects."""
    model = quality_classifier.train(docs, read_table(spark, data_dir, "labels", ["doc_id", "quality"]))
    return quality_classifier.score(docs, model, "text quality").where("`text quality` >= 0.3").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line of the corpus out of all documents but whole copies."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, and all documents outside groups."""
    return ngram_jaccard.keep_first(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop contaminated documents and cut stray benchmark passages out of the others."""
    clean = decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of each text, with a check that they decode to it."""
    vocabulary = unigram_codec.Vocabulary.from_model(piece_model_path())
    coded = unigram_codec.encode_checked(docs, vocabulary)
    return coded.select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"), "round_trip")


STAGES = [
    ("quality", keep_good_texts),
    ("line-dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), folder, name)
    return docs
