"""Vocabularies: frequency indices, dense dictionaries and code lookups.

A vocabulary holds one row per distinct value, so its size follows the number of
distinct values, not the rows. Positions in a total order are computed without a
global window: rows are dealt into sorted ranges, numbered range by range in
parallel, and shifted by the sizes of the ranges before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordlens.session import cut_lineage

#: ``monotonically_increasing_id`` counts a partition's rows in its lower bits.
_ROW_BITS = 33


def global_positions(df: DataFrame, order: list[Column], name: str = "idx") -> DataFrame:
    """Adds the 0-based position of each row in ``order``, which must be a strict total order.

    Ranges are cut by sampled quantiles, so no value or prefix that many rows
    share gathers them in one task. Only the table of range sizes, one row a
    range, is ordered as a whole.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(df.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", _ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
               .select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")))
    within = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    # One row a range: broadcast.
    return rows.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        name, (F.col("_offset") + within).cast("int")).drop("_id", "_part", "_offset")


def frequency_index(df: DataFrame, col: str, count: str = "n", name: str = "idx") -> DataFrame:
    """Non-NULL values of ``col`` with their row count and a 0-based index, most frequent first.

    Ties go to the smaller value in code-point order, as Spark's ``StringIndexer``
    with ``frequencyDesc`` does; indices are 0..V-1 without gaps.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count))
    return index_counts(counts, col, count, name)


def index_counts(counts: DataFrame, col: str, count: str = "n", name: str = "idx") -> DataFrame:
    """Indexes a (value, count) table: count descending, then value ascending."""
    return global_positions(counts, [F.desc(count), F.asc(col)], name)


def dense_dictionary(df: DataFrame, col: str, name: str = "code") -> DataFrame:
    """Distinct non-NULL values coded 1, 2, ... in ascending code-point order; 0 stays free for unseen."""
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    ranked = global_positions(values, [F.asc(col)], "_pos")
    return ranked.select(col, (F.col("_pos") + 1).cast("int").alias(name))


#: Vocabularies of at most this many bytes are broadcast to the rows they code.
BROADCAST_BYTES = 64 << 20
#: What a broadcast row takes besides its text.
_ROW_BYTES = 64


def measure(vocab: DataFrame, col: str, limit: int | None = None) -> tuple[int, bool]:
    """The number of values, and whether their table is small enough to broadcast."""
    n, size = vocab.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(col)), F.lit(0))).first()
    return n, size + n * _ROW_BYTES <= (BROADCAST_BYTES if limit is None else limit)


def lookup_codes(df: DataFrame, col: str, vocab: DataFrame, code: str, default: int = 0, limit: int | None = None) -> DataFrame:
    """Replaces ``col`` by its vocabulary code; NULL and unseen values get ``default``.

    The vocabulary is written once to the checkpoint folder and measured. Within
    ``limit`` bytes it is broadcast, so a value shared by a large share of
    the rows never gathers them in one task; beyond it both sides are shuffled
    and adaptive execution splits a hot value's partition.
    """
    side = cut_lineage(vocab.select(col, code))
    if measure(side, col, limit)[1]:
        side = F.broadcast(side)
    joined = df.join(side, col, "left")
    return joined.withColumn(code, F.coalesce(F.col(code), F.lit(default)).cast("int"))
