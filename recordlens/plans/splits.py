"""Jobs that split the registry and encode the ready-made split files.

``split_people`` may hold the same person in two splits (a leaked re-split);
such rows count once in each split. Rows equal in (record_id, split) are copies
of one row and are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.functions.text import md5_bucket, code_points
from recordlens.models import features as feats
from recordlens.operators import ranking, vocab
from recordlens.operators.aggregate import distinct_count_by
from recordlens.operators.records import distinct_records
from recordlens.operators.splits import assign_splits as add_splits
from recordlens.session import work_folder
from recordlens.sources import sinks
from recordlens.sources.delimited import read_exact_splits
from recordlens.sources.tables import person_records, split_people

#: The registry split: 70% train, 10% validation, 20% test.
REGISTRY_WEIGHTS = {"train": 0.7, "validation": 0.1, "test": 0.2}
SPLIT_SEED = 42
HASH_BUCKETS = 50


def split_rows(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``split_people`` projected to (record_id, split, cols), one row per (record, split)."""
    return distinct_records(split_people(spark, folder), "split", *cols)


def assign_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic 70/10/20 assignment of each registry record."""
    records = person_records(spark, folder).select("record_id").distinct()
    return add_splits(records, "record_id", REGISTRY_WEIGHTS, SPLIT_SEED)


def write_split_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes train / validation / test text folders and reports their sizes.

    Each distinct record is written once, as a headerless tab-separated line in
    the registry's column order (NULL as an empty field).
    """
    records = add_splits(person_records(spark, folder).distinct(), "record_id", REGISTRY_WEIGHTS, SPLIT_SEED)
    sinks.write_split_folders(records, work_folder(spark, "split_files"))
    named = add_splits(distinct_records(person_records(spark, folder), "first_name"), "record_id", REGISTRY_WEIGHTS, SPLIT_SEED)
    sizes = ranking.count_by(named, "split", name="n_records")
    names = distinct_count_by(named, "split", "first_name", "n_first_names")
    return sizes.join(names, "split").select("split", "n_records", "n_first_names")


def split_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The ready-made splits delivered as tab-separated text folders and read back from these, value for value."""
    path = work_folder(spark, "split_delivery")
    sinks.write_exact_split_folders(split_people(spark, folder).distinct(), path)
    return read_exact_splits(spark, path)


def first_names_per_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct given names per split (NULL counts as one value)."""
    rows = split_rows(spark, folder, "first_name")
    sizes = ranking.count_by(rows, "split", name="n_rows")
    names = distinct_count_by(rows, "split", "first_name", "n_first_names")
    return sizes.join(names, "split").select("split", "n_rows", "n_first_names")


def split_leakage_check(spark: SparkSession, folder: str) -> DataFrame:
    """People present in two or more splits, with their splits and row count."""
    rows = split_rows(spark, folder)
    per = rows.groupBy("record_id").agg(F.sort_array(F.collect_set("split")).alias("splits"),
                                        F.count(F.lit(1)).alias("n_rows"))
    return per.where(F.size("splits") >= 2)


def preview_split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty rows by record and split; a row that is there twice counts once."""
    cols = ["id_number", "first_name", "last_name", "gender", "birth_date", "addr_city", "addr_district"]
    rows = split_rows(spark, folder, *cols).select("record_id", "split", *cols)
    return ranking.preview_rows(rows, ["record_id", "split"], 20)


def frequency_index(spark: SparkSession, folder: str) -> DataFrame:
    """Residence districts indexed most frequent first over all split rows."""
    return vocab.frequency_index(split_rows(spark, folder, "addr_district"), "addr_district", "n", "idx")


def dense_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Training districts coded 1.. in code-point order; 0 stays free for unseen values."""
    train = split_rows(spark, folder, "addr_district").where(F.col("split") == "train")
    return vocab.dense_dictionary(train, "addr_district", "code")


def district_codes_by_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each split row's residence district replaced by its training dictionary code (0 if unseen)."""
    rows = split_rows(spark, folder, "addr_district")
    dictionary = vocab.dense_dictionary(rows.where(F.col("split") == "train"), "addr_district", "code")
    return vocab.lookup_codes(rows, "addr_district", dictionary, "code").select("record_id", "split", "code")


def one_hot_districts(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot residence district per split row, flattened to (row, feature, 1.0)."""
    rows = split_rows(spark, folder, "addr_district")
    encoding = feats.one_hot(rows, "addr_district")
    encoded = encoding.transform(rows)
    flat = encoded.select("record_id", "split", F.explode("features").alias("f"))
    return flat.select("record_id", "split", F.col("f.j").cast("int").alias("feature"), F.col("f.x").alias("value"))


def assembled_id_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal indices of registration district, birth date and gender, flattened by position."""
    cols = ("reg_district", "birth_date", "gender")
    rows = split_rows(spark, folder, *cols)
    encoding = feats.ordinal(rows, cols)
    indexed = encoding.indexed(rows)
    entries = F.array(*[F.struct(F.lit(p).alias("position"), F.col(f"_idx{p}").cast("double").alias("value"))
                        for p in range(len(cols))])
    flat = indexed.select("record_id", "split", F.explode(entries).alias("e"))
    return flat.select("record_id", "split", "e.position", "e.value")


def _bucket_counts(rows: DataFrame, tokens) -> DataFrame:
    flat = rows.select("record_id", "split", F.explode(tokens).alias("token")).where(F.col("token").isNotNull())
    buckets = flat.select("record_id", "split", md5_bucket("token", HASH_BUCKETS).alias("bucket"))
    return buckets.groupBy("record_id", "split", "bucket").agg(F.count(F.lit(1)).cast("double").alias("count"))


def hashed_name_features(spark: SparkSession, folder: str) -> DataFrame:
    """Whole given and family names hashed into 50 md5 buckets, per split row."""
    rows = split_rows(spark, folder, "first_name", "last_name")
    return _bucket_counts(rows, F.array("first_name", "last_name"))


def hashed_district_characters(spark: SparkSession, folder: str) -> DataFrame:
    """Code points of the residence district hashed into 50 md5 buckets, per split row."""
    rows = split_rows(spark, folder, "addr_district")
    return _bucket_counts(rows, code_points("addr_district"))
