"""Quality rules for documents: fixed counts, and how much a text reads like trusted ones.

Two multinomial distributions over hashed word n-grams are counted: one over a
trusted sample, one over the whole corpus. A document's score is its mean
log-likelihood ratio between the two over all its n-grams, so that length
doesn't matter; documents under a fixed limit are dropped. All of it is
DataFrame expressions: nothing but one row of bucket counts leaves the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE, TRIMMED = r"[\x20\x09-\x0D]+", " \t\n\x0b\f\r"
BUCKETS = 8192
#: The trusted distribution is counted over so many texts at most, chosen by hash.
TRUSTED_TEXTS = 5000
#: Least mean log-likelihood ratio of a document that is kept.
LEAST_RATIO = -0.12


def _hashed(docs: DataFrame) -> DataFrame:
    """``docs`` with the fingerprints of all words in order."""
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(TRIMMED))
    words = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, SPACE))
    return docs.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w)))


#: Hash buckets of a word and of it with the next one, inside a function over (hash, position).
ONE = f"pmod(h, {BUCKETS // 2})"
TWO = f"{BUCKETS // 2} + pmod(h ^ shiftleft(hashes[i + 1], 1), {BUCKETS // 2})"
PAIRS = "slice(hashes, 1, greatest(size(hashes) - 1, 0))"


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each bucket's share in the trusted texts to its share in all texts.

    ``trusted`` has the ``doc_id`` of texts known to be good; a bounded sample
    of them is used. Without any, every ratio is 0.
    """
    sample = trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_TEXTS)
    counts = (_hashed(docs.select("doc_id", "text").join(
                F.broadcast(sample.select(F.col("doc_id").alias("good_id"))), F.col("doc_id") == F.col("good_id"), "left"))
              .select(F.col("good_id").isNotNull().cast("long").alias("good"), 
                      F.expr(f"explode(concat(transform(hashes, h -> {ONE}), transform({PAIRS}, (h, i) -> {TWO})))").alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good")).collect())
    everything, good = sum(r.n for r in counts), sum(r.good for r in counts)
    weights = [0.0] * BUCKETS
    for r in counts if good else ():
        weights[r.bucket] = math.log((r.good + 0.5) / (good + BUCKETS / 2)) - math.log((r.n + 0.5) / (everything + BUCKETS / 2))
    return weights


def _repeated_words(starts: Column) -> Column:
    """Words covered by three-word windows that start at these sorted positions."""
    gaps = F.zip_with(F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), starts,
                      lambda b, a: F.when(b.isNotNull(), F.least(b - a, F.lit(3).cast("long"))).otherwise(3))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def quality_rules(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Counts, base rules and verdict of every document.

    Columns: doc_id, n_words, word_chars, n_symbols (of ``#*$%&|<>``), n_dup_lines
    (lines with a word that equal an earlier one), n_repeat_words (words in
    three-word windows found twice or more), base_failed (under 50 words, or over
    half of them repeated), kept, ratio. A NULL text has no words and fails.
    """
    weights = F.split(F.lit(",".join(f"{w:.6f}" for w in bucket_weights(docs, trusted))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # Fingerprints of three-word windows whose low bits are the window's position, so that plain numbers are sorted.
    windows = F.expr("""sort_array(transform(slice(hashes, 1, greatest(size(hashes) - 2, 0)),
                        (h, i) -> (xxhash64(h, hashes[i + 1], hashes[i + 2]) & ~low) | i))""")
    starts = F.expr("""sort_array(transform(filter(windows, (w, i) -> (w & ~low) = (get(windows, i - 1) & ~low)
                       or (w & ~low) = (get(windows, i + 1) & ~low)), w -> w & low))""")
    counted = (_hashed(docs.select("doc_id", "text"))
               .withColumn("lines", lines)
               .withColumn("weights", weights)
               .select("doc_id", "hashes", F.size("hashes").cast("long").alias("n_words"),
                       F.char_length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
                       F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       F.expr(f"""aggregate(transform(hashes, h -> weights[{ONE}]), 0D, (a, b) -> a + b)
                                  + aggregate(transform({PAIRS}, (h, i) -> weights[{TWO}]), 0D, (a, b) -> a + b)""").alias("ratio"),
                       F.expr("shiftleft(1L, length(bin(size(hashes)))) - 1").alias("low"))
               .withColumn("windows", windows))
    grams = F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    return (counted.withColumn("starts", starts)
            .withColumn("n_repeat_words", _repeated_words(F.col("starts")))
            .withColumn("ratio", F.col("ratio") / grams)
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO)).alias("kept"), "ratio"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document; documents labelled good and not toxic are the trusted ones."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0")
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"), trusted)
