"""Data-quality and sketch jobs over the registry extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.functions import dates
from recordlens.functions.text import edge_space
from recordlens.operators.records import distinct_records
from recordlens.session import work_folder
from recordlens.sources.tables import NUMERIC_COLUMNS, PERSON_COLUMNS, person_records, split_people

#: The distinct-count sketch keeps 2 to this power hashes; its relative error is 0.8%.
SKETCH_BITS = 14
#: Accuracy of the quantile sketch; its rank error is at most n / accuracy.
QUANTILE_ACCURACY = 1000


def dedupe_person_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per registry record, written as a Parquet table and read back from it."""
    records = person_records(spark, folder).distinct()
    path = work_folder(spark, "person_records_deduped")
    records.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def column_defects(people: DataFrame, *keys: str) -> DataFrame:
    """NULL, empty and edge-space counts for each of the 17 columns, in one pass; per value of ``keys``, if any."""
    def bits(test) -> Column:
        """One bit for each column that passes the test."""
        return sum((F.coalesce(test(c), F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(PERSON_COLUMNS)), F.lit(0))

    texts = [c for c in PERSON_COLUMNS if c not in NUMERIC_COLUMNS]
    tests = {"n_null": lambda c: F.col(c).isNull(), "n_empty": lambda c: (F.col(c) == "") if c in texts else F.lit(False),
             "n_edge_space": lambda c: edge_space(c) if c in texts else F.lit(False)}
    # Copies of a record are dropped after the tests, so that no long text is shuffled.
    records = people.select(*keys, "record_id", *[bits(t).alias(n) for n, t in tests.items()]).distinct()
    totals = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"), *[
        F.array(*[F.count_if(F.col(n).bitwiseAND(1 << i) > 0) for i in range(len(PERSON_COLUMNS))]).alias(n) for n in tests])
    return totals.select(*keys, "n_records", F.posexplode(F.array(*[F.lit(c) for c in PERSON_COLUMNS])).alias("i", "column_name"), *tests).select(
        *keys, "column_name", "n_records", *[F.get(n, F.col("i")).alias(n) for n in tests])


def person_record_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, empty and edge-space counts for each column of the registry."""
    return column_defects(person_records(spark, folder))


def split_people_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The same counts for each ready-made split, to show whether dirt differs between them."""
    return column_defects(split_people(spark, folder), "split")


def duplicate_id_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """National ids carried by two or more records, with those record ids.

    Ids are counted first; only ids held twice or more have their record ids
    gathered, so no list is built for the unique ids that make up the table.
    """
    pairs = distinct_records(person_records(spark, folder).where(F.col("id_number").isNotNull()), "id_number")
    shared = pairs.groupBy("id_number").agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") >= 2)
    holders = pairs.join(shared, "id_number", "left_semi")
    lists = holders.groupBy("id_number").agg(F.sort_array(F.collect_list("record_id")).alias("record_ids"))
    return shared.join(lists, "id_number").select("id_number", "n_records", "record_ids")


def invalid_id_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose id number is missing, not 11 digits, or odd."""
    records = distinct_records(person_records(spark, folder), "id_number")
    idn = F.col("id_number")
    reason = (F.when(idn.isNull(), F.lit("missing"))
              .when(~idn.between(10_000_000_000, 99_999_999_999), F.lit("length"))
              .when(F.pmod(idn, F.lit(2)) == 1, F.lit("odd")))
    return records.withColumn("reason", reason).where(F.col("reason").isNotNull())


def approx_distinct_last_names_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct family names per city from one mergeable sketch, exact up to thousands of names.

    The sketch keeps the least hashes of a city's names, so small sets are held
    whole and sketches of all tasks merge; NULL names don't count.
    """
    people = distinct_records(person_records(spark, folder).where(F.col("addr_city").isNotNull()),
                              "addr_city", "last_name")
    names = F.theta_sketch_estimate(F.theta_sketch_agg("last_name", SKETCH_BITS))
    return people.groupBy("addr_city").agg(F.count(F.lit(1)).alias("n_records"),
                                           F.coalesce(names, F.lit(0)).cast("bigint").alias("n_last_names_est"))


def approx_age_quartiles_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of known non-negative ages per city from a mergeable quantile sketch."""
    people = distinct_records(person_records(spark, folder).where(F.col("addr_city").isNotNull()),
                              "addr_city", "birth_date")
    ages = people.withColumn("age", dates.age("birth_date")).where(F.col("age") >= 0)
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    stats = ages.groupBy("addr_city").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return stats.select("addr_city", "n", *[F.col("_q")[i].cast("int").alias(name)
                                            for i, name in enumerate(("p25", "p50", "p75"))])


def approx_top_last_names(spark: SparkSession, folder: str) -> DataFrame:
    """Family names held by about 1% of records or more, with their counts.

    Names are counted with partial aggregation (the name vocabulary, not the rows,
    reaches the reducers) and kept when their share reaches 0.75%, midway between
    the 0.5% floor and the 1% guarantee; counts are exact.
    """
    people = distinct_records(person_records(spark, folder), "last_name")
    total = people.agg(F.count(F.lit(1))).scalar()
    counts = people.where(F.col("last_name").isNotNull()).groupBy("last_name").agg(F.count(F.lit(1)).alias("n_est"))
    return counts.where(F.col("n_est") >= total * F.lit(0.0075))
