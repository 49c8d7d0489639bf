"""Quality rules: text statistics, and lines that recur across a host's documents.

Menus, footers and licence notes appear in many documents of one host.  Lines
are hashed and counted per host by the number of distinct documents that hold
them.  The frequent ones are removed from the texts, and a document of which
little is left is rejected.  All of it runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import set_aside

WINDOW = 5


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def _text_measures(docs: DataFrame) -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and ``lines(hash, size)``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    out = (docs.withColumn("words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
           .withColumn("full_lines", F.filter(F.split(text, "\n"), has_word))
           .withColumn("word_chars", F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"))
           .withColumn("n_symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")))
    window = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))))
    out = out.select(
        *docs.columns, "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("full_lines", lambda line: F.struct(_line_hash(line).alias("hash"), F.length(F.trim(line)).alias("size"))).alias("lines"),
        F.when(F.size("words") >= WINDOW, window).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    out = out.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    twice = lambda x, j: (F.get("placed", j - 1)["hash"] == x["hash"]) | (F.get("placed", j + 1)["hash"] == x["hash"])
    # A repeated window covers five words, less those that the repeated window before it covers.
    repeated = F.array_sort(F.transform(F.filter("placed", lambda x, j: F.coalesce(twice(x, j), F.lit(False))), lambda x: x["at"]))
    covered = F.aggregate(repeated, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                          lambda acc, at: F.struct((acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"), at.alias("last")), lambda acc: acc["n"])
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "placed")


def _host(prefix: str = "") -> Column:
    return F.coalesce(F.col(f"{prefix}source").cast("string"), F.lit(""))


def quality_rules(docs: DataFrame, max_documents: int = 20, min_left_percent: int = 30) -> DataFrame:
    """``docs`` with text measures, ``base_failed``, ``frequent_chars``, ``rest`` and ``kept``.

    ``base_failed`` marks texts of fewer than ten words and texts of which
    more than a fifth of the words lie in repeated runs of five.

    A line, in lower case and trimmed, is frequent if more than
    ``max_documents`` distinct documents of its ``source`` hold it.  Documents
    with equal texts count as one, so copies do not make their own lines
    frequent.  ``rest`` is the text without its frequent lines, all other lines
    as they were, and ``frequent_chars`` counts the characters of the removed
    ones.  ``kept`` is false if ``base_failed``, or if fewer than
    ``min_left_percent`` hundredths of the characters in lines are left without
    them.

    A null text has no words and no lines, and its ``rest`` is null.  Rows without ``source`` form one
    host.  Repeated rows get equal results.  Existing columns of these names
    are replaced.
    """
    own = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "frequent_chars", "rest", "kept")
    docs, named = set_aside(docs.drop(*own), ("doc_id", "source", "text"))
    row = F.xxhash64(F.col("doc_id"), _host(), F.col("text").cast("string"))
    measured = _text_measures(docs.withColumn("row", row).withColumn("host", _host()))
    hashes = F.array_distinct(F.transform("lines", lambda line: line["hash"]))
    held = measured.select("host", F.xxhash64(F.col("text").cast("string")).alias("document"), F.explode(hashes).alias("hash"))
    frequent = held.groupBy("host", "hash").agg(F.count_distinct("document").alias("documents")).where(f"documents > {max_documents}").select("host", "hash")
    held = measured.select("row", "host", F.explode(hashes).alias("hash"))
    removed = held.join(frequent, ["host", "hash"]).groupBy("row").agg(F.collect_set("hash").alias("gone"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # Only the text is carried to its frequent lines; it is cut into lines again where there are any.
    text = F.col("text").cast("string")
    lines, frequent_line = F.split(text, "\n"), lambda line: F.array_contains("gone", _line_hash(line))
    rest = F.array_join(F.filter(lines, lambda line: ~frequent_line(line)), "\n")
    lost = F.aggregate(F.filter(lines, frequent_line), F.lit(0).cast("long"), lambda n, line: n + F.length(F.trim(line)))
    all_chars = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line["size"])
    return (measured.withColumn("all_chars", all_chars).drop("lines").join(removed, "row", "left")
            .withColumn("frequent_chars", F.when(F.col("gone").isNull(), 0).otherwise(lost).cast("long"))
            .withColumn("rest", F.when(F.col("gone").isNull(), text).otherwise(rest)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (100 * (F.col("all_chars") - F.col("frequent_chars")) >= min_left_percent * F.col("all_chars")))
            .select(*named, *own))
