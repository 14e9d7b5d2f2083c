"""From raw documents to token ids: the corpus operators one after the other.

Each stage gets all rows that the one before it kept, as a table of its own, so
a lost executor costs a part of one stage. ``run`` does them all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.decontaminate import without_leaks
from recordlens.llm.jaccard_join import link_similar
from recordlens.llm.language_id import identify_languages
from recordlens.llm.mixture import mixed_documents
from recordlens.llm.token_store import tokenize_documents
from recordlens.session import work_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language that the corpus is labelled with."""
    return identify_languages(docs, whole=True).where("lang_pred <> 'und'").select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the least id of each group that shares 80 percent of its five-word shingles."""
    kept = link_similar(docs, percent=80, width=5).where("doc_id <=> component_id").select(F.col("doc_id").alias("kept"))
    once = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"), "doc_id")
    return (once.join(kept, F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi").dropDuplicates(["doc_id", "row"])
            .select("document.*"))


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and drops documents so that the sources reach their shares."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the documents' token ids and returns where each one's lie."""
    return tokenize_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", no_benchmark),
    ("mixing sources", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = work_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
