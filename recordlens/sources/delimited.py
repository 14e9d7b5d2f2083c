"""Readers for headerless delimited person files."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordlens.functions.text import EMPTY_NAME, unescaped
from recordlens.sources.tables import PERSON_SCHEMA


def read_text_records(spark: SparkSession, path: str, fields: dict[str, int], sep: str = "\t",
                      folders: tuple[str, ...] = ()) -> DataFrame:
    """Reads text lines and picks fields by position: ``{name: position}``.

    ``folders`` names columns to take from subfolders called ``name=value``, as text.

    No quoting: a ``"`` is text and an empty field stays ``''``. A line with too
    few fields gives NULL for the missing ones.
    """
    parts = F.split(F.col("value"), re.escape(sep), -1)
    schema = T.StructType([T.StructField(name, T.StringType()) for name in ("value", *folders)])
    lines = spark.read.schema(schema).option("lineSep", "\n").text(path) if folders else spark.read.text(path)
    return lines.select(*[F.get(parts, pos).alias(name) for name, pos in fields.items()], *folders)


def read_delimited(spark: SparkSession, path, schema: T.StructType | None = PERSON_SCHEMA,
                   sep: str = "\t", corrupt_column: str | None = None) -> DataFrame:
    """Headerless delimited files read with a declared schema (no inference scan by default).

    Quoting is off, so a stray ``"`` cannot swallow the following fields, and the
    literal ``<NULL>`` reads as NULL. With ``corrupt_column``, lines with the wrong
    number of fields keep their text in that column instead of failing the read.
    Passing ``schema=None`` infers types, which costs an extra pass over the files.
    """
    reader = (spark.read.option("sep", sep).option("header", "false").option("quote", "")
              .option("nullValue", "<NULL>").option("mode", "PERMISSIVE"))
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    if corrupt_column:
        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenates tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def read_splits(spark: SparkSession, paths: dict[str, str], schema: T.StructType = PERSON_SCHEMA,
                sep: str = "\t") -> DataFrame:
    """Ready-made split files, one path per split name, as one table with a ``split`` column."""
    parts = [read_delimited(spark, path, schema, sep).withColumn("split", F.lit(name))
             for name, path in paths.items()]
    return union_all(*parts)


def read_exact_splits(spark: SparkSession, path: str) -> DataFrame:
    """The people that :func:`recordlens.sources.sinks.write_exact_split_folders` wrote, value for value."""
    fields = read_text_records(spark, path, {c: i for i, c in enumerate(PERSON_SCHEMA.names)}, folders=("split",))
    split = F.when(F.col("split") == EMPTY_NAME, "").otherwise(unescaped("split"))
    return fields.select(*[unescaped(f.name).cast(f.dataType).alias(f.name) for f in PERSON_SCHEMA], split.alias("split"))
