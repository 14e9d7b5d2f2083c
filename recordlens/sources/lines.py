"""Parsing and validating raw tab-separated record lines.

A delivered line carries the 17 person fields separated by tabs, with no header
and no quoting. A line loses one trailing carriage return before it is split;
``"`` is ordinary text. All checks are native expressions, so a line is parsed
once, inside whole-stage code generation, and malformed lines never stop a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.sources.tables import NUMERIC_COLUMNS, PERSON_COLUMNS

#: Fields in a well-formed line.
FIELD_COUNT = len(PERSON_COLUMNS)
#: A record_id or id_number field: 1 to 18 ASCII digits, which always fits a long.
ID_FIELD = r"^[0-9]{1,18}\z"
#: Where a file name carries its batch day.
BATCH_DAY_PATTERN = r"batch_day=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def line_fields(line="line") -> Column:
    """The line without one trailing carriage return, split at every tab."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(col, "\r\\z", ""), "\t", -1)


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def malformed_reason() -> Column:
    """Reason a line (with ``_fields`` attached) is malformed, or NULL when it is well-formed."""
    record_id, id_number = _field(0), _field(1)
    return (
        F.when(F.size("_fields") != FIELD_COUNT, F.lit("field_count"))
        .when(~record_id.rlike(ID_FIELD), F.lit("bad_record_id"))
        .when((id_number != "") & ~id_number.rlike(ID_FIELD), F.lit("bad_id_number"))
    )


def batch_day(file_name="file_name") -> Column:
    """The ``batch_day=YYYY-MM-DD`` date of a file name, NULL when it has none or names no real day."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    text = F.regexp_extract(col, BATCH_DAY_PATTERN, 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def with_validation(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``_fields`` and ``reason`` (NULL for a well-formed line)."""
    return lines.withColumn("_fields", line_fields(line)).withColumn("reason", malformed_reason())


def typed_fields() -> list[Column]:
    """The 17 person columns from ``_fields``: ids as longs (empty id_number NULL), text as delivered."""
    cols = []
    for i, name in enumerate(PERSON_COLUMNS):
        value = _field(i)
        if name in NUMERIC_COLUMNS:
            value = F.when(value.rlike(ID_FIELD), value.cast("bigint"))
        cols.append(value.alias(name))
    return cols


def parse_lines(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Well-formed lines as typed person rows, preceded by the ``keep`` columns."""
    checked = with_validation(lines).where(F.col("reason").isNull())
    return checked.select(*keep, *typed_fields())


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with their reason: field_count, bad_record_id or bad_id_number."""
    checked = with_validation(lines).where(F.col("reason").isNotNull())
    return checked.select("line_id", "file_name", "line_no", "reason", "line")


def line_order() -> Column:
    """Delivery order of a line: batch day, then arrival, then line id."""
    return F.struct(batch_day("file_name").alias("batch_day"), F.col("received_at"), F.col("line_id"))
