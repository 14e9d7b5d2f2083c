"""Jobs that keep the registry in order: cleaned records, completed genders, address histories."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordlens.functions import dates
from recordlens.functions.text import WHITE_SPACE
from recordlens.models import bayes
from recordlens.models import features as feats
from recordlens.operators.corrections import spelling_corrections
from recordlens.operators.records import dedupe_records, distinct_records
from recordlens.plans.outputs import materialize
from recordlens.session import cut_lineage
from recordlens.sources import lines as rl
from recordlens.sources.tables import NUMERIC_COLUMNS, PERSON_COLUMNS, person_records, record_lines

#: Columns of a residence address.
ADDRESS_COLUMNS = ("addr_city", "addr_district", "neighborhood", "street", "door_no")
#: Text that stands for a missing value.
NULL_TEXT = "<NULL>"


# ---------------------------------------------------------------- cleaned records

def composed(people: DataFrame, columns: list[str]) -> DataFrame:
    """The columns in Unicode normal form C, for which Spark has no function; each batch's distinct texts are composed once."""

    def compose(column: pa.Array) -> pa.Array:
        coded = column.dictionary_encode()
        return pa.array([unicodedata.normalize("NFC", text) for text in coded.dictionary.to_pylist()], column.type).take(coded.indices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([compose(column) if name in columns else column
                                              for name, column in zip(batch.schema.names, batch.columns)], batch.schema.names)
    return people.mapInArrow(run, people.schema)


def cleaned_text(col: str) -> Column:
    """Text without white space at its ends and with single spaces inside; NULL if nothing or ``<NULL>`` is left."""
    text = F.trim(F.regexp_replace(col, f"[{WHITE_SPACE}]+", " "))
    return F.when((text != "") & (text != NULL_TEXT), text)


def calendar_date(col: str, last_year: int = dates.AS_OF_YEAR) -> tuple[Column, Column]:
    """The date that ``d/m/y`` text names, if there is one, and its year, if from 1 to ``last_year``."""
    day, month, year = dates.birth_day(col), dates.birth_month(col), dates.birth_year(col)
    known = F.when(year.between(1, last_year), year)
    text = F.format_string("%04d-%02d-%02d", known, month, day)
    return F.when(month.between(1, 12) & day.between(1, 31) & known.isNotNull(), F.try_to_date(text, "yyyy-MM-dd")), known


def clean_people(people: DataFrame) -> DataFrame:
    """One row per record with uniform text, NULL for missing values and a real birth date."""
    texts = [c for c in PERSON_COLUMNS if c not in (*NUMERIC_COLUMNS, "birth_date")]
    date, year = calendar_date("birth_date")
    rows = composed(dedupe_records(people.select(*PERSON_COLUMNS)), texts)
    return rows.withColumns({c: cleaned_text(c) for c in texts} | {"birth_date": date, "birth_year": year})


def clean_person_records(spark: SparkSession, folder: str) -> DataFrame:
    """The registry made ready for analysis, written as a table."""
    return materialize(spark, clean_people(person_records(spark, folder)), "clean_person_records")


def last_name_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Rare family names within one edit of a common one, and that name as their correction."""
    names = distinct_records(person_records(spark, folder), "last_name").where(F.col("last_name").rlike(f"[^{WHITE_SPACE}]"))
    counts = names.groupBy(F.col("last_name").alias("value"), F.col("last_name").alias("spelling")).agg(F.count("*").alias("n"))
    return spelling_corrections(composed(counts, ["spelling"])).withColumnRenamed("value", "last_name")


# ---------------------------------------------------------------- completed genders

def complete_missing_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Missing genders filled in from given names; ``source`` tells where each gender comes from.

    Names are counted per gender and each distinct name is scored once. Only ids and
    names of records without a gender are joined to the scores; the whole records are
    shuffled and read once, by record id, and meet the scores there.
    The registry is written with the completed column; this returns its verdicts.
    """
    people = dedupe_records(person_records(spark, folder))
    known = distinct_records(person_records(spark, folder), "gender", "first_name").where("gender is not null")
    counts = cut_lineage(known.groupBy("gender", "first_name").agg(F.count("*").alias("n")))
    names = feats.one_hot(counts, "first_name", weight="n", drop_last=False)
    encoded = cut_lineage(names.transform(counts))
    model = bayes.fit(encoded, "gender", names.dimension)
    scored = bayes.score(model, encoded.where("first_name is not null")).select("features", "predicted", "probability")
    lists = encoded.where("first_name is not null").select("first_name", "features").distinct()
    verdicts = bayes.join_lists(lists, scored, ["features"]).drop("features")

    missing = person_records(spark, folder).where("gender is null").select("record_id", "first_name")
    found = dedupe_records(missing.join(verdicts, "first_name").select("record_id", "predicted", "probability"))
    given = F.col("gender").isNotNull()
    completed = people.join(found, "record_id", "left").withColumns({
        "gender": F.coalesce("gender", "predicted"),
        "source": F.when(given, "given").when(F.col("predicted").isNull(), "unknown").otherwise("name"),
        "probability": F.when(~given, F.col("probability"))})
    registry = materialize(spark, completed.select(*PERSON_COLUMNS, "source", "probability"), "completed_registry")
    return registry.select("record_id", "gender", "source", "probability")


# ---------------------------------------------------------------- address histories

def address_periods(people: DataFrame, lines: DataFrame) -> DataFrame:
    """Each record's residence addresses in order, with the days from and to which they held.

    The registry row comes first, then the record's lines in delivery order. Lines
    with the address of the one before open no period. Only addresses and
    delivery orders are shuffled, and a record's rows are read as a sorted stream.
    """
    address = [F.coalesce(c, F.lit("")).alias(c) for c in ADDRESS_COLUMNS]
    first = people.select("record_id", *address).distinct().select(
        "record_id", F.lit(None).cast("struct<batch_day:date,received_at:timestamp,line_id:bigint>").alias("order"), *ADDRESS_COLUMNS)
    later = rl.parse_lines(lines.withColumn("order", rl.line_order()).where("order.batch_day is not null"), keep=("order",))
    in_order = Window.partitionBy("record_id").orderBy("order")  # NULL, the registry row, first
    now = F.struct(*ADDRESS_COLUMNS)
    moves = (first.union(later.select("record_id", "order", *ADDRESS_COLUMNS))
             .withColumn("before", F.lag(now).over(in_order)).where(~now.eqNullSafe(F.col("before"))))
    return moves.select(
        "record_id", F.row_number().over(in_order).alias("version"), *ADDRESS_COLUMNS,
        F.col("order.batch_day").alias("valid_from"), F.lead("order.batch_day").over(in_order).alias("valid_to"))


def address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every person's residence addresses over time, written as a table."""
    periods = address_periods(person_records(spark, folder), record_lines(spark, folder))
    return materialize(spark, periods, "address_history")


# ---------------------------------------------------------------- populations over time

def population_by_month(people: DataFrame, lines: DataFrame) -> DataFrame:
    """Residents, arrivals and departures per city and month, while lines were delivered.

    Someone who moves within a month counts once, from the city of the month
    before to that of their last line. Residents are the registry's plus all moves
    so far, so a month never looks at people who stay.
    """
    city = F.nullif("addr_city", F.lit("")).alias("city")
    home = people.select("record_id", city).distinct()
    delivered = rl.parse_lines(lines.withColumn("order", rl.line_order()).where("order.batch_day is not null"), keep=("order",))
    month = F.trunc("order.batch_day", "month").alias("month")
    last = cut_lineage(delivered.groupBy("record_id", month).agg(F.max(F.struct("order", city)).alias("last")).select("record_id", "month", "last.city"))
    before = F.lag(F.struct("city")).over(Window.partitionBy("record_id").orderBy("month"))
    moves = (last.withColumn("before", before).join(home.withColumnRenamed("city", "home"), "record_id", "left")
             .withColumn("origin", F.when(F.col("before").isNull(), F.col("home")).otherwise(F.col("before.city")))
             .where(~F.col("origin").eqNullSafe(F.col("city"))))
    ends = F.inline(F.array(F.struct("city", F.lit(1).alias("arrived"), F.lit(0).alias("left")), 
                           F.struct(F.col("origin").alias("city"), F.lit(0).alias("arrived"), F.lit(1).alias("left"))))
    flows = cut_lineage(moves.select("month", ends).where("city is not null").groupBy("city", "month").agg(
        F.sum("arrived").alias("arrivals"), F.sum("left").alias("departures")))
    registered = home.where("city is not null").groupBy("city").agg(F.count("*").alias("registered"))

    span = last.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    cities = flows.select("city").distinct().join(registered, "city", "full_outer").crossJoin(F.broadcast(span))
    so_far = Window.partitionBy("city").orderBy("month")
    return (cities.select("city", "registered", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
            .join(flows, ["city", "month"], "left").fillna(0, ["registered", "arrivals", "departures"])
            .withColumn("residents", F.col("registered") + F.sum(F.col("arrivals") - F.col("departures")).over(so_far))
            .where("residents > 0 or arrivals > 0 or departures > 0")
            .select("month", F.col("city").alias("addr_city"), "residents", "arrivals", "departures"))


def city_population_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How each city's population changed while record lines were delivered."""
    return population_by_month(person_records(spark, folder), record_lines(spark, folder))


# ---------------------------------------------------------------- releases for outsiders

#: Columns of a release that describe people.
DESCRIPTION = ("gender", "birth_from", "birth_to", "addr_city", "addr_district")
#: Least number of people that share a published description.
LEAST_PEOPLE = 10


def anonymous_groups(people: DataFrame, least: int = LEAST_PEOPLE) -> DataFrame:
    """Counts of people by description, as detailed as ``least`` people to each allow.

    Each level describes people less closely than the one before and takes in
    those whom no earlier level could release. Only counts by description go from
    level to level, never records.
    """
    year, nothing = F.col("birth_from"), F.lit(None)
    decade = F.floor(year / 10) * 10
    coarser = [{}, {"birth_from": decade.cast("int"), "birth_to": (decade + 9).cast("int"), "addr_district": nothing.cast("string")},
               {"addr_city": nothing.cast("string")}]
    groups = people.withColumn("n_people", F.lit(1))
    released = []
    for level, columns in enumerate(coarser, 1):
        groups = cut_lineage(groups.withColumns(columns).groupBy(*DESCRIPTION).agg(F.sum("n_people").alias("n_people")))
        released.append(groups.where(F.col("n_people") >= least).select(F.lit(level).alias("level"), *DESCRIPTION, "n_people"))
        groups = groups.where(F.col("n_people") < least)
    return reduce(DataFrame.union, released)


def anonymised_registry(spark: SparkSession, folder: str) -> DataFrame:
    """A release of the registry in which every description fits ten people or more, written as a table of its own."""
    people = distinct_records(person_records(spark, folder), "gender", "birth_date", "addr_city", "addr_district")
    year = dates.birth_year("birth_date")
    described = people.select("gender", year.alias("birth_from"), year.alias("birth_to"), "addr_city", "addr_district")
    return materialize(spark, anonymous_groups(described), "anonymised_registry")
