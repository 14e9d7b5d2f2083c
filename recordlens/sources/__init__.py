"""Readers and writers."""

from recordlens.sources.delimited import read_delimited, read_splits, read_text_records, union_all
from recordlens.sources.tables import (
    PERSON_COLUMNS,
    PERSON_SCHEMA,
    RECORD_LINE_SCHEMA,
    person_records,
    read_table,
    record_lines,
    split_people,
)

__all__ = [
    "read_delimited", "read_splits", "read_text_records", "union_all", "PERSON_COLUMNS",
    "PERSON_SCHEMA", "RECORD_LINE_SCHEMA", "person_records", "read_table", "record_lines",
    "split_people",
]
