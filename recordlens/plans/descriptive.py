"""Descriptive jobs over the registry extract (``person_records``).

Each job is a function of ``(spark, folder)`` that reads ``person_records`` from
the folder and returns a DataFrame. Rows repeating a ``record_id`` are copies of
one record, so every job first takes the distinct records projected to the
columns it needs (see :func:`recordlens.operators.records.distinct_records`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordlens.functions import dates
from recordlens.functions.text import binary_label, digit_suffix, joined_code_points
from recordlens.operators import aggregate, ranking
from recordlens.operators.records import distinct_records
from recordlens.sources import sinks
from recordlens.sources.tables import person_records
from recordlens.session import cut_lineage, work_folder

MALE, FEMALE = "E", "K"


def _people(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return distinct_records(person_records(spark, folder), *cols)


# ---------------------------------------------------------------- histograms

def gender_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per gender value as stored; NULL is its own row."""
    return ranking.count_by(_people(spark, folder, "gender"), "gender")


def gender_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Female ('K') to male ('E') records, with both counts."""
    ratio = aggregate.category_ratio(_people(spark, folder, "gender"), "gender", FEMALE, MALE)
    return ratio.select(F.col("n_num").alias("n_k"), F.col("n_den").alias("n_e"), "ratio")


def age_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per age band as of 2018; unknown or negative ages are 'censored'."""
    return aggregate.age_band_histogram(_people(spark, folder, "birth_date"))


def age_band_counts_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Records per residence city, gender and age band (NULL city left out)."""
    people = _people(spark, folder, "addr_city", "gender", "birth_date").where(F.col("addr_city").isNotNull())
    return aggregate.age_band_histogram(people, keys=("addr_city", "gender"))


def birth_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per raw month token; invalid months kept, missing ones 'censored'."""
    return aggregate.month_histogram(_people(spark, folder, "birth_date"))


def month_validity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose birth month is valid, out of range, malformed or missing."""
    return aggregate.month_validity_counts(_people(spark, folder, "birth_date"))


# ---------------------------------------------------------------- per-record columns

def ages_and_bands(spark: SparkSession, folder: str) -> DataFrame:
    people = _people(spark, folder, "birth_date")
    age = dates.age("birth_date")
    return people.select("record_id", age.alias("age"), dates.age_band(age).alias("band"))


def birth_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    people = _people(spark, folder, "birth_date")
    return people.select("record_id", dates.birth_day("birth_date").alias("day"),
                         dates.birth_month("birth_date").alias("month"),
                         dates.birth_year("birth_date").alias("year"))


def birth_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _people(spark, folder, "birth_date").select("record_id", dates.date_key("birth_date").alias("date_key"))


def birth_month_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _people(spark, folder, "birth_date").select("record_id", dates.month_token("birth_date").alias("month"))


def id_digit_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    people = _people(spark, folder, "id_number")
    return people.select("record_id", *[digit_suffix("id_number", d).alias(f"last_{d}") for d in (1, 2, 3)])


def gender_binary_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _people(spark, folder, "gender").select("record_id", binary_label("gender", MALE).alias("label"))


def name_characters(spark: SparkSession, folder: str) -> DataFrame:
    """One row per code point of given name followed by family name, 1-based position."""
    people = _people(spark, folder, "first_name", "last_name")
    chars = people.select("record_id", F.posexplode(joined_code_points("first_name", "last_name")))
    return chars.select("record_id", (F.col("pos") + 1).cast("int").alias("position"),
                        F.col("col").alias("character"))


# ---------------------------------------------------------------- rankings

def earliest_born_male(spark: SparkSession, folder: str) -> DataFrame:
    """The male record with the smallest imputed birth-date key, ties by record_id."""
    cols = ("first_name", "last_name", "gender", "birth_date")
    males = distinct_records(person_records(spark, folder).where(F.col("gender") == MALE), *cols)
    top = ranking.earliest_records(males, dates.date_key("birth_date"), "record_id", 1, "date_key")
    return top.select("record_id", *cols, "date_key")


def top_name_characters(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent code points across all given and family names."""
    people = _people(spark, folder, "first_name", "last_name")
    chars = people.select(F.explode(joined_code_points("first_name", "last_name")).alias("character"))
    return ranking.top_values(chars, "character", 3)


def _top_names_by_gender(spark, folder, name: str, n: int) -> DataFrame:
    people = distinct_records(person_records(spark, folder).where(F.col("gender").isin(MALE, FEMALE)),
                              "gender", name)
    return ranking.top_items_per_group(people, "gender", name, n).select("gender", name, "n", "rank")


def top_last_names_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return _top_names_by_gender(spark, folder, "last_name", 10)


def top_first_names_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return _top_names_by_gender(spark, folder, "first_name", 5)


def top_last_names_overall(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_values(_people(spark, folder, "last_name"), "last_name", 10)


def mean_age_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, count and mean of known non-negative ages per residence city."""
    people = _people(spark, folder, "addr_city", "birth_date").where(F.col("addr_city").isNotNull())
    stats = aggregate.mean_by(aggregate.known_ages(people), "addr_city", "age")
    return stats.select("addr_city", "age_sum", "n", F.col("mean_age").alias("mean_age"))


def youngest_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The five residence cities with the lowest mean age."""
    stats = mean_age_by_city(spark, folder)
    return ranking.lowest_groups(stats, "addr_city", "mean_age", 5).select("addr_city", "mean_age", "n", "rank")


def _items_in_top_cities(people: DataFrame, item: str, k: int, n: int) -> DataFrame:
    ranked = ranking.top_items_in_top_groups(people, "addr_city", item, k, n, group_rank="city_rank")
    return ranked.select("addr_city", "population", "city_rank", item, "n", "item_rank")


def top_birth_months_in_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Two most common month tokens in the ten most populous cities; 'censored' competes."""
    people = _people(spark, folder, "addr_city", "birth_date").withColumn("month", dates.month_token("birth_date"))
    return _items_in_top_cities(people, "month", 10, 2)


def top_first_names_in_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    return _items_in_top_cities(_people(spark, folder, "addr_city", "first_name"), "first_name", 10, 3)


def top_last_names_in_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Three most common family names in the ten most populous cities."""
    return _items_in_top_cities(_people(spark, folder, "addr_city", "last_name"), "last_name", 10, 3)


def ranked_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The family-names-in-top-cities ranking as a plain-text report, written as a text folder."""
    ranked = top_last_names_in_top_cities(spark, folder)
    cities = ranking.top_values(_people(spark, folder, "addr_city"), "addr_city", 10, rank="city_rank")
    lines = sinks.ranked_report_lines(ranked, "addr_city", "last_name", "n", "city_rank", "item_rank",
                                      "top_last_names_in_top_cities", cities)
    path = work_folder(spark, "ranked_report_text")
    sinks.write_text_lines(lines, path)
    return lines


def last_name_lists_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per residence city, every family name with its count, as one nested row."""
    return aggregate.collect_item_counts(_people(spark, folder, "addr_city", "last_name"), "addr_city", "last_name")


def distinct_addr_districts(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate.distinct_values(person_records(spark, folder), "addr_district")


# ---------------------------------------------------------------- profiles

def city_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Residents, male share, mean age, missing birth years and top family name per city."""
    people = _people(spark, folder, "addr_city", "gender", "birth_date", "last_name").where(
        F.col("addr_city").isNotNull())
    age = dates.age("birth_date")
    stats = people.groupBy("addr_city").agg(
        F.count(F.lit(1)).alias("residents"),
        F.try_divide(F.count_if(F.col("gender") == MALE).cast("double"),
                     F.count_if(F.col("gender").isin(MALE, FEMALE)).cast("double")).alias("share_e"),
        F.avg(F.when(age >= 0, age)).alias("mean_age"),
        F.count_if(dates.birth_year("birth_date").isNull()).alias("n_missing_year"),
    )
    top = ranking.top_items_per_group(people, "addr_city", "last_name", 1).select(
        "addr_city", F.col("last_name").alias("top_last_name"))
    return stats.join(top, "addr_city", "left").select(
        "addr_city", "residents", "share_e", "mean_age", "n_missing_year", "top_last_name")


def migration_flows(spark: SparkSession, folder: str) -> DataFrame:
    """People living outside their registration city, per (registration, residence) pair."""
    people = _people(spark, folder, "reg_city", "addr_city").where(
        F.col("reg_city").isNotNull() & F.col("addr_city").isNotNull())
    pairs = ranking.count_by(people, "reg_city", "addr_city")
    # One row per city pair; the per-city window holds at most one row per residence city.
    totals = F.sum("n").over(Window.partitionBy("reg_city"))
    flows = pairs.withColumn("share", F.col("n") / totals)
    return flows.where(F.col("reg_city") != F.col("addr_city")).select("reg_city", "addr_city", "n", "share")


def shared_district_names(spark: SparkSession, folder: str) -> DataFrame:
    """District names found in two or more cities."""
    people = _people(spark, folder, "addr_city", "addr_district").where(
        F.col("addr_city").isNotNull() & F.col("addr_district").isNotNull())
    pairs = ranking.count_by(people, "addr_district", "addr_city")
    per_name = pairs.groupBy("addr_district").agg(F.count(F.lit(1)).alias("n_cities"),
                                                  F.sum("n").cast("bigint").alias("n_records"))
    return per_name.where(F.col("n_cities") >= 2)


def name_gender_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Given names used by both genders, with their male share."""
    people = _people(spark, folder, "first_name", "gender").where(
        F.col("first_name").isNotNull() & F.col("gender").isin(MALE, FEMALE))
    counts = people.groupBy("first_name").agg(F.count_if(F.col("gender") == MALE).alias("n_e"),
                                              F.count_if(F.col("gender") == FEMALE).alias("n_k"))
    both = counts.where((F.col("n_e") > 0) & (F.col("n_k") > 0))
    return both.withColumn("share_e", F.col("n_e") / (F.col("n_e") + F.col("n_k")))


def birth_city_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per birth city: people born there, and how many still live or are registered there.

    Cities are compared as stored; NULL residence or registration cities count as
    elsewhere. One aggregation over distinct records, keyed by the birth city,
    with partial aggregation absorbing a city that holds many of the records.
    """
    people = _people(spark, folder, "birth_city", "addr_city", "reg_city").where(F.col("birth_city").isNotNull())
    stays = people.groupBy("birth_city").agg(
        F.count(F.lit(1)).alias("n_born"),
        F.count_if(F.col("addr_city") == F.col("birth_city")).alias("n_living_there"),
        F.count_if(F.col("reg_city") == F.col("birth_city")).alias("n_registered_there"))
    return stays.withColumns({
        "share_living_there": F.col("n_living_there") / F.col("n_born"),
        "share_registered_there": F.col("n_registered_there") / F.col("n_born"),
    })


def distinctive_last_names_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """The three family names most typical of each city: n * ln(n / expected) weighs how common and how far over-represented.

    All totals come from one table of (city, name) counts.
    """
    people = _people(spark, folder, "addr_city", "last_name").where("addr_city is not null and last_name is not null")
    counts = cut_lineage(people.groupBy("addr_city", "last_name").agg(F.count("*").alias("n")))
    cities, names = (counts.groupBy(c).agg(F.sum("n").alias(f"{c}_n")) for c in ("addr_city", "last_name"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    expected = F.col("addr_city_n").cast("double") * F.col("last_name_n") / F.lit(float(total))
    scored = (counts.join(cities, "addr_city").join(names, "last_name").withColumn("expected", expected)
              .withColumn("score", F.round(F.col("n") * F.log(F.col("n") / F.col("expected")), 6)).where("score > 0"))
    best = Window.partitionBy("addr_city").orderBy(F.desc("score"), "last_name")
    return (scored.withColumn("item_rank", F.row_number().over(best)).where("item_rank <= 3")
            .select("addr_city", "item_rank", "last_name", "n", "expected", "score"))
