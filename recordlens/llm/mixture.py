"""Mixing of sources to target weights, in output shards that each hold the same blend.

Documents are dealt into blocks by hash. A source that should give more words
than it has is passed over several times, the last pass taking only some blocks.
How many blocks each output shard gets of each source is drawn from a splitting
tree: the blocks of all sources are split between two halves of the shards by a
multivariate hypergeometric draw, and each half in turn, so that the quotas of
all shards add up exactly. The shards then take disjoint blocks of a permuted
list and shuffle them locally. Everything follows from hashes and fixed seeds.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlens.session import cut_lineage

#: A source is dealt into a block for each so many documents, and into so many blocks at most.
DOCS_PER_BLOCK, MOST_BLOCKS = 64, 4096
#: A source gives at most so many times its own size.
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: list[int], weights: list[int] | None = None) -> list[float]:
    """Words each source should give: all sizes shared by weight, none over ``MOST_REPEATS`` times its own.

    What a source can't give is shared among the others by weight, until none is above its limit.
    Weights default to 1, 2, 3, repeating.
    """
    weights = weights or [i % 3 + 1 for i in range(len(sizes))]
    target, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= MOST_REPEATS * sizes[i]}
        for i in full or open_:
            target[i] = float(MOST_REPEATS * sizes[i]) if full else unit * weights[i]
        rest -= sum(target[i] for i in full)
        open_ = open_ - full if full else set()
    return target


def shard_quotas(blocks: list[int], shards: int, seed: int = 0) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); shards get as many blocks, give or take one."""
    quotas = np.zeros((shards, len(blocks)), np.int64)

    def split(first: int, last: int, left: np.ndarray) -> None:
        if last - first == 1:
            quotas[first] = left
            return
        middle = (first + last) // 2
        share = int(left.sum()) * (middle - first) // (last - first)
        draw = np.random.default_rng([seed, first, last]).multivariate_hypergeometric(left, share, method="marginals")
        split(first, middle, draw)
        split(middle, last, left - draw)

    split(0, shards, np.asarray(blocks, np.int64))
    return quotas


def _rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table out of values known to the driver."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _hash(*columns: str | Column) -> Column:
    return F.xxhash64(F.lit("mixture"), *columns)


def mix_sources(docs: DataFrame, shards: int = 64) -> DataFrame:
    """How often each document enters the mix, and in which shards.

    One row per input row: doc_id, size (words; NULL text has none), source_size,
    target (words its source should give), taken (words it gives, repeats
    counted), shards (one entry for each time it is taken) and row (a fingerprint
    of id and text). A NULL source is a source of its own. One row for each
    source, and for each source and shard, passes the driver.
    """
    spark = docs.sparkSession
    sized = cut_lineage(docs.select("doc_id", F.col("source").cast("string"), F.xxhash64("doc_id", "text").alias("row"),
                                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    plan = []
    for no, (row, target) in enumerate(zip(totals, source_targets([r["size"] for r in totals]))):
        passes = min(int(target // row["size"]), MOST_REPEATS) if row["size"] else 0
        plan.append({"source": row.source, "no": no, "source_size": row["size"], "target": target, "passes": passes,
                     "rest": target - passes * row["size"], "blocks": min(-(-row.docs // DOCS_PER_BLOCK), MOST_BLOCKS)})
    plan_table = _rows(spark, plan, "source:string,no:int,source_size:long,target:double,passes:int,rest:double,blocks:int")
    docs = (sized.join(plan_table.withColumnRenamed("source", "planned"), F.col("source").eqNullSafe(F.col("planned")))
            .withColumn("order", _hash("row"))
            .withColumn("block", F.pmod(_hash("order"), "blocks").cast("int")))

    # Where each block starts in its source's permuted order, and which passes take it.
    earlier = Window.partitionBy("no").orderBy(_hash("no", "block"), "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut_lineage(docs.groupBy("no", "block", "passes", "rest").agg(F.sum("size").alias("words"))
                         .withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
                         .withColumn("draws", F.col("passes") + (F.col("start") < F.col("rest")).cast("int")))
    drawn = {r.no: r.n for r in blocks.groupBy("no").agg(F.sum("draws").alias("n")).collect()}
    quotas = shard_quotas([drawn.get(p["no"], 0) for p in plan], shards)
    ends = np.cumsum(quotas, axis=0)
    spans = [{"no": no, "shard": s, "low": int(ends[s, no] - quotas[s, no]), "high": int(ends[s, no])}
             for s, no in zip(*np.nonzero(quotas))]
    spans = _rows(spark, [{k: int(v) for k, v in x.items()} for x in spans], "no:int,shard:int,low:long,high:long")
    turn = Window.partitionBy("no").orderBy(_hash("no", "block", "pass"), "block", "pass")
    dealt = (blocks.where("draws > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), "draws")))
             .withColumn("turn", F.row_number().over(turn) - 1).alias("b")
             .join(spans.alias("s"), F.expr("b.no = s.no and turn >= low and turn < high"))
             .groupBy("b.no", "block").agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("dealt")))

    within = Window.partitionBy("no", "block").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (docs.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(blocks.select("no", "block", "start"), ["no", "block"])
              .join(dealt, ["no", "block"], "left")
              # The last pass ends at the document whose middle lies at the rest.
              .withColumn("times", F.col("passes") + (F.col("start") + F.col("before") + F.col("size") / 2 < F.col("rest")).cast("int")))
    return placed.select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"),
        F.coalesce(F.transform(F.slice("dealt", 1, F.col("times")), lambda x: x["shard"]), F.array().cast("array<int>")).alias("shards"), "row")


def mixed_documents(docs: DataFrame, shards: int = 64) -> DataFrame:
    """The mix itself: every column of ``docs``, a row for each time it is taken, shard by shard in random order."""
    taken = (mix_sources(docs, shards).where("size(shards) > 0").groupBy(F.col("row").alias("taken"))
             .agg(F.flatten(F.collect_list("shards")).alias("shards")))
    whole = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row")).dropDuplicates(["row"])
    return (whole.join(taken, F.col("row") == F.col("taken")).select("document", F.posexplode("shards").alias("copy", "shard"), "row")
            .repartition("shard").sortWithinPartitions("shard", _hash("row", "copy")).select("document.*"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each document in a mix of all sources, weighing 1, 2, 3, repeating."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
