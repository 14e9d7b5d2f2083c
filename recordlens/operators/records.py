"""Record identity: one row per record from tables that hold repeated copies."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Column that identifies a registry record; rows sharing it are copies.
RECORD_KEY = "record_id"


def distinct_records(df: DataFrame, *cols: str, key: str = RECORD_KEY) -> DataFrame:
    """One row per record, projected to ``key`` and ``cols``.

    Rows that repeat a record key are exact copies, so the distinct projected rows
    are one per record. Projecting first means only the needed columns are read
    from Parquet and shuffled, and partial aggregation drops copies that share a
    map partition before the shuffle. Keyed by the near-unique record id, the
    shuffle has no hot partition.
    """
    return df.select(key, *[c for c in cols if c != key]).distinct()


def dedupe_records(df: DataFrame, key: str = RECORD_KEY) -> DataFrame:
    """All columns, one row per record key (repeated copies dropped)."""
    return df.dropDuplicates([key])
