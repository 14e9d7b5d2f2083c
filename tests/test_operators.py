"""Operators on small rows built here, including the awkward ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordlens.functions import dates
from recordlens.operators import ranking, vocab
from recordlens.operators.records import distinct_records

# Invented records: (record_id, first_name, last_name, gender, birth_date, addr_city),
# then the expected age, band, month token and date key as of 2018.
EDGE = [
    (1, "ARO", "VEXA", "E", "5/3/2000", "CITY_A", 18, "0-18", "3", 200155),
    (2, "BELI", "VEXA", "K", "1/1/1999", "CITY_A", 19, "19-28", "1", 199051),
    (3, "ARO", "TULM", "E", "31/2/1990", "CITY_A", 28, "19-28", "2", 190131),
    (4, "BELI", "TULM", "K", "9/01/1989", "CITY_A", 29, "29-38", "01", 189059),
    (5, "ARO KEN", "VEXA", "E", "//1980", "CITY_B", 38, "29-38", "censored", 180631),
    (6, "CIRA", "ORN", "K", "2/0/1979", "CITY_B", 39, "others", "0", 179002),
    (7, "ARO", "ORN", "E", "2/14/1970", "CITY_B", 48, "others", "14", 170702),
    (8, "CIRA", "ORN", "K", "2/3/", "CITY_B", None, "censored", "3", 218152),
    (9, "DOV", "VEXA", "E", "7/7/1969", "CITY_C", 49, "49-55", "7", 169357),
    (10, "BELI", "TULM", "K", "7/7/1963", "CITY_C", 55, "49-55", "7", 163357),
    (11, "DOV", "TULM", "E", "7/7/1962", "CITY_C", 56, "others", "7", 162357),
    (12, "CIRA", "VEXA", "K", "7/7/1959", "CITY_D", 59, "others", "7", 159357),
    (13, "DOV", "ORN", "E", "7/7/1958", "CITY_D", 60, "60-", "7", 158357),
    (14, "DOV", "ORN", "E", "//1400", "CITY_E", 618, "60-", "censored", -399369),
    (15, "BELI", "VEXA", "K", "1/1/2020", "CITY_E", -2, "censored", "1", 220051),
]
SCHEMA = ("record_id long, first_name string, last_name string, gender string, birth_date string, "
          "addr_city string, age int, band string, month string, date_key long")


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE, SCHEMA)


def test_date_columns(edge):
    out = edge.select(
        "record_id", "age", "band", "month", "date_key",
        dates.age("birth_date").alias("a"), dates.age_band(dates.age("birth_date")).alias("b"),
        dates.month_token("birth_date").alias("m"), dates.date_key("birth_date").alias("k")).collect()
    for r in out:
        assert (r["a"], r["b"], r["m"], r["k"]) == (r["age"], r["band"], r["month"], r["date_key"]), r


def test_partial_dates_and_odd_tokens(spark):
    # Made-up birth dates covering every defect: NULL, empty, missing parts, extra parts, letters.
    rows = [(1, None), (2, ""), (3, "//"), (4, "1/2/3/4"), (5, "x/1a/1980"), (6, "1234567890/1/1")]
    df = dates.with_date_parts(spark.createDataFrame(rows, "id int, birth_date string"))
    got = {r["id"]: (r["day"], r["month"], r["year"]) for r in df.collect()}
    assert got == {1: (None, None, None), 2: (None, None, None), 3: (None, None, None),
                   4: (1, 2, 3), 5: (None, None, 1980), 6: (None, 1, 1)}
    status = {r["id"]: r["s"] for r in df.select("id", dates.month_status("birth_date").alias("s")).collect()}
    assert status == {1: "missing", 2: "missing", 3: "missing", 4: "valid", 5: "malformed", 6: "valid"}


def test_earliest_male_is_record_14(edge):
    males = edge.where(F.col("gender") == "E")
    top = ranking.earliest_records(males, dates.date_key("birth_date"), "record_id").collect()
    assert [r["record_id"] for r in top] == [14]


def test_top_items_in_top_groups(edge):
    got = ranking.top_items_in_top_groups(edge, "addr_city", "last_name", k=2, n=1).collect()
    assert sorted((r["addr_city"], r["population"], r["last_name"], r["n"], r["item_rank"]) for r in got) == [
        ("CITY_A", 4, "TULM", 2, 1), ("CITY_B", 4, "ORN", 3, 1)]
    one = ranking.top_items_in_top_groups(edge, "addr_city", "last_name", k=1, n=1).collect()
    assert [r["addr_city"] for r in one] == ["CITY_A"]


def test_rankings_break_ties_by_value(spark):
    # Made-up counts with ties at every rank.
    df = spark.createDataFrame([("g", v) for v in "BBAACCD"] + [("h", None)] * 5, "grp string, item string")
    top = ranking.top_values(df, "item", 2).collect()
    assert [(r["item"], r["n"], r["rank"]) for r in top] == [("A", 2, 1), ("B", 2, 2)]
    per = ranking.top_items_per_group(df, "grp", "item", 3).collect()
    assert [(r["item"], r["rank"]) for r in sorted(per, key=lambda r: r["rank"])] == [("A", 1), ("B", 2), ("C", 3)]


def test_distinct_records_drops_copies_only(spark):
    df = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (3, None), (3, None)], "record_id long, v string")
    assert sorted(distinct_records(df, "v").collect()) == sorted(
        spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "record_id long, v string").collect())


def test_positions_match_a_global_sort(spark):
    # Many ties on the count and values sharing first letters, over several buckets.
    values = [(f"{chr(65 + i % 7)}{i:03d}", i % 5) for i in range(300)]
    df = spark.createDataFrame(values, "v string, n long").repartition(7)
    got = {r["v"]: r["idx"] for r in vocab.index_counts(df, "v", "n", "idx").collect()}
    expected = {v: i for i, (v, _) in enumerate(sorted(values, key=lambda t: (-t[1], t[0])))}
    assert got == expected


def test_dense_dictionary_and_lookup(spark):
    train = spark.createDataFrame([("B",), ("A",), ("B",), (None,), ("C",)], "d string")
    codes = {r["d"]: r["code"] for r in vocab.dense_dictionary(train, "d").collect()}
    assert codes == {"A": 1, "B": 2, "C": 3}
    rows = spark.createDataFrame([(1, "A"), (2, "Z"), (3, None)], "id int, d string")
    looked = {r["id"]: r["code"] for r in vocab.lookup_codes(rows, "d", vocab.dense_dictionary(train, "d"), "code").collect()}
    assert looked == {1: 1, 2: 0, 3: 0}


def test_positions_are_dealt_over_tasks(spark):
    """A million values with one initial: no task numbers them all."""
    values = spark.range(1_000_000).select(F.concat(F.lit("A"), F.col("id").cast("string")).alias("v"))
    placed = vocab.global_positions(values, [F.asc("v")]).cache()
    assert placed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 300_000
    assert placed.agg(F.min("idx"), F.max("idx"), F.countDistinct("idx")).first() == (0, 999_999, 1_000_000)
    before = {r.idx: r.v for r in placed.where("idx < 3").collect()}
    assert before == {0: "A0", 1: "A1", 2: "A10"}
    placed.unpersist()
