"""Counting and ranking: top-k values, top-k per group, nested top-k.

Ties are always broken by value ascending (Spark compares strings by code
point), so every ranking is deterministic. Rankings are computed on counts,
never on raw rows: the count is a partial-plus-final hash aggregate, and the
per-group window only ever sees one row per (group, item).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per simple or composite key, NULL keys included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_values(df: DataFrame, col: str, k: int, count: str = "n", rank: str = "rank") -> DataFrame:
    """The ``k`` most frequent non-NULL values with their counts and 1-based rank.

    ``orderBy`` next to ``limit`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition, so no task sorts all values.
    """
    counts = count_by(df.where(F.col(col).isNotNull()), col, name=count)
    top = counts.orderBy(F.desc(count), F.asc(col)).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(F.desc(count), F.asc(col))).cast("int"))


def rank_within(counts: DataFrame, group, order: list[Column], n: int, rank: str) -> DataFrame:
    """Keeps the first ``n`` rows of each group in ``order`` and numbers them 1..n.

    Filtering ``row_number() <= n`` lets Spark insert a partial group limit before
    the shuffle, so a large group sends at most ``n`` rows per map partition.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return counts.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)


def top_items_per_group(df: DataFrame, group, item: str, n: int, count: str = "n",
                        rank: str = "rank") -> DataFrame:
    """The ``n`` most frequent non-NULL items in each group; ties never add rows.

    A NULL item is counted, ranked last and dropped after the window rather than
    filtered first: the filter would otherwise be pushed into the scan, and a job
    that also aggregates ``df`` another way would read and shuffle it twice.
    """
    groups = [group] if isinstance(group, str) else list(group)
    counts = count_by(df, *groups, item, name=count)
    order = [F.col(item).isNull().asc(), F.desc(count), F.asc(item)]
    return rank_within(counts, groups, order, n, rank).where(F.col(item).isNotNull())


def top_items_in_top_groups(df: DataFrame, group: str, item: str, k: int, n: int,
                            population: str = "population", group_rank: str = "group_rank",
                            count: str = "n", item_rank: str = "item_rank") -> DataFrame:
    """The top ``n`` items in each of the ``k`` largest groups.

    Group size counts every row of the group, NULL items included; NULL groups are
    left out. One aggregate counts (group, item) pairs; the group sizes are summed
    from those pairs, the ``k`` largest taken with a bounded top-k, and broadcast
    (at most ``k`` rows) to pick their pairs before the per-group ranking.
    """
    pairs = count_by(df.where(F.col(group).isNotNull()), group, item, name=count)
    sizes = pairs.groupBy(group).agg(F.sum(count).alias(population))
    top_groups = sizes.orderBy(F.desc(population), F.asc(group)).limit(k)
    top_groups = top_groups.withColumn(
        group_rank, F.row_number().over(Window.orderBy(F.desc(population), F.asc(group))).cast("int"))
    chosen = pairs.join(F.broadcast(top_groups), group)
    # NULL items are ranked last and dropped after the window, so both uses of
    # `pairs` stay one plan and Spark computes the pair counts once.
    ranked = rank_within(chosen, group, [F.col(item).isNull().asc(), F.desc(count), F.asc(item)], n, item_rank)
    ranked = ranked.where(F.col(item).isNotNull())
    return ranked.select(group, population, group_rank, item, count, item_rank)


def lowest_groups(stats: DataFrame, key: str, value: str, k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` groups with the lowest ``value``, ties by key ascending, numbered 1..k."""
    order = [F.asc(value), F.asc(key)]
    top = stats.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def earliest_records(df: DataFrame, key: Column, id_col: str, k: int = 1, key_name: str = "key") -> DataFrame:
    """The ``k`` rows with the smallest key, ties by ``id_col``; a bounded top-k, no full sort."""
    return df.withColumn(key_name, key).orderBy(F.asc(key_name), F.asc(id_col)).limit(k)


def keep_top_categories(df: DataFrame, col: str, n: int = 20) -> DataFrame:
    """Whole rows whose ``col`` is among the ``n`` most frequent non-NULL values.

    The top values are at most ``n`` rows, so they are broadcast to a left-semi join
    that filters the table where it lies. NULL never matches.
    """
    top = top_values(df, col, n).select(col)
    return df.join(F.broadcast(top), col, "left_semi")


def preview_rows(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in the given order, as a bounded top-k."""
    return df.orderBy(*order_by).limit(n)
