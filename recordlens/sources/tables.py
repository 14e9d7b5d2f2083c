"""The registry's tables and their column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The 17 columns of a person record, in delivery order.
PERSON_COLUMNS = (
    "record_id", "id_number", "first_name", "last_name", "parent_name_1", "parent_name_2",
    "gender", "birth_city", "birth_date", "reg_city", "reg_district", "addr_city",
    "addr_district", "neighborhood", "street", "door_no", "extra",
)

#: Columns that hold numbers; every other person column is text.
NUMERIC_COLUMNS = ("record_id", "id_number")

PERSON_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in NUMERIC_COLUMNS else T.StringType()) for c in PERSON_COLUMNS]
)

SPLIT_PEOPLE_SCHEMA = T.StructType(PERSON_SCHEMA.fields + [T.StructField("split", T.StringType())])

RECORD_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def person_records(spark: SparkSession, folder: str) -> DataFrame:
    """The registry extract. Rows repeating a ``record_id`` are copies of one record."""
    return read_table(spark, folder, "person_records")


def split_people(spark: SparkSession, folder: str) -> DataFrame:
    """Ready-made train / validation / test rows; a person may sit in two splits."""
    return read_table(spark, folder, "split_people")


def record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivered lines with their file, line number and arrival time."""
    return read_table(spark, folder, "record_lines")
