"""Removal of multi-line passages that repeat across documents.

A passage of several lines repeats exactly if all its pairs of neighbouring
lines do. So every line forms a chunk with the next one, chunks overlap, and a
repeated passage is found whole wherever it begins or ends. Chunk hashes find
the repeats; before anything is removed, the chunks' bytes are compared by
grouping on their text. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _cut(docs: DataFrame) -> DataFrame:
    """``docs`` with its lines and the numbers, from 1, of those that hold a word."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    worded = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.get("lines", i - 1).rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumn("lines", lines).withColumn("worded", worded)


def _span(no: str) -> str:
    """SQL for the lines of chunk ``no``: a line with words, the next such line and blank ones between."""
    return f"slice(lines, worded[{no}], worded[{no} + 1] - worded[{no}] + 1)"


#: Words that a passage must have to be removed; shorter ones, such as closing brackets, belong to ordinary text and code.
LEAST_WORDS = 12


def remove_repeated_chunks(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Keeps each passage of two or more lines and ``least_words`` words only where it comes first, by doc_id and place.

    One row per input row: doc_id, n_lines, removed_chunks (passages),
    removed_lines and the remaining text. Every line stays where the documents
    first have it. A NULL text reads as empty; rows equal in id and text count as
    one document and stay alike.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.col("text").cast("string")).withColumn("row", F.xxhash64("doc_id", "text"))
    dealt = docs.repartition(parts, "row")  # read twice below with the same columns, shuffled once
    chunks = (_cut(docs).where("size(worded) > 1")
              .select("row", F.posexplode(F.expr(f"transform(sequence(0, size(worded) - 2), k -> xxhash64({_span('k')}))")).alias("no", "key")))
    repeated = chunks.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    found = chunks.join(repeated, "key", "left_semi").groupBy("row").agg(F.collect_set("no").alias("found"))

    compared = _cut(dealt.join(found, "row")).select("doc_id", "row", F.inline(F.expr(
        f"transform(found, k -> struct(k as no, array_join({_span('k')}, '\\n') as chunk))")))
    first = (compared.groupBy("chunk").agg(F.min(F.struct("doc_id", "row", "no")).alias("first"))
             .groupBy("first.row").agg(F.collect_set("first.no").alias("first")))
    none = F.array().cast("array<int>")
    again = found.join(first, "row", "left").select("row", "found", F.coalesce("first", none).alias("first"))

    # In a run of one line, the second chunk shares a line with the first and is no repeat of it.
    gone = f"""filter(array_except(found, first), k ->
               not (k > 0 and {_span('k')} = {_span('(k - 1)')} and array_contains(first, k - 1)))"""
    # Neighbouring chunks make one passage.
    passages = f"""filter(transform(array_except(gone, transform(gone, k -> k + 1)), (k, i) ->
                       struct(worded[k] as first, worded[array_except(gone, transform(gone, k -> k - 1))[i] + 1] as last)), p ->
                   regexp_count(array_join(slice(lines, p.first, p.last - p.first + 1), '\n'), '[^\\\\x20\\\\x09-\\\\x0D]+') >= {least_words})"""
    left = "array_except(sequence(1, size(lines)), flatten(transform(passages, p -> sequence(p.first, p.last))))"
    return (_cut(dealt.join(again, "row", "left")).withColumn("gone", F.coalesce(F.array_sort(F.expr(gone)), none))
            .withColumn("passages", F.expr(passages)).withColumn("left", F.expr(f"transform({left}, i -> lines[i - 1])"))
            .select("doc_id", F.size("lines").alias("n_lines"), F.size("passages").alias("removed_chunks"),
                    (F.size("lines") - F.size("left")).alias("removed_lines"), F.array_join("left", "\n").alias("text")))


def documents_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the multi-line passages that came before it."""
    return remove_repeated_chunks(spark.read.parquet(f"{folder}/documents.parquet"))
