"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.session import cut_lineage


def connected_components(links: DataFrame, links_per_task: int | None = None) -> DataFrame:
    """The least node that each linked node reaches, as (node, component).

    ``links`` has two long columns, a and b. Each round hangs every node's
    greater neighbours, then its lesser ones, on the least node around it; the
    links shrink to stars in a number of rounds that follows the logarithm of
    the longest path. Nodes without links to others have no row. With
    ``links_per_task``, few links are kept in few files from round to round.
    """
    if links_per_task:
        links = cut_lineage(links)
        tasks = 1 + links.count() // links_per_task

    def cut(df: DataFrame) -> DataFrame:
        return cut_lineage(df.coalesce(tasks) if links_per_task else df)

    links = cut(links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    # A node with one link, to a lesser node, follows that node and takes no part in the rounds.
    single = links.select("a").union(links.select("b")).groupBy("a").agg(F.count("*").alias("n")).where("n = 1").select(F.col("a").alias("single"))
    leaves = cut(links.join(single, F.col("a") == F.col("single"), "left_semi"))
    core = _rounds(cut(links.join(single, F.col("a") == F.col("single"), "left_anti")), cut)
    hung = leaves.join(core, F.col("b") == F.col("node"), "left").select("a", F.coalesce("component", "b"))
    roots = leaves.select("b").distinct().join(core, F.col("b") == F.col("node"), "left_anti").select("b", "b")
    return cut(core.union(hung).union(roots))


def _rounds(links: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = cut(both.join(least, "a").where("b > a").select("b", "least").union(least.where("a > least")).distinct().toDF("a", "b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = cut(links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), "least").where("a > least").distinct().toDF("a", "b"))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            roots = links.select("b").distinct()
            return cut(links.union(roots.select("b", "b")).toDF("node", "component"))
        before = now
