"""Fitting, scoring and judging Naive Bayes on aggregated examples.

Examples are aggregated before anything else: one row per distinct
(split, label, input values) with a count ``n``. Vocabularies, count tables and
accuracy are all computed from that table, so the raw rows are read and shuffled
once, with map-side combining, and every later join works on distinct values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.models import bayes
from recordlens.models.features import FittedEncoding
from recordlens.session import cut_lineage


def aggregate_examples(rows: DataFrame, label: Column | str, inputs, split: str = "split",
                       label_name: str = "label") -> DataFrame:
    """``(split, label, inputs..., n)``: rows counted per distinct combination."""
    label_col = F.col(label) if isinstance(label, str) else label
    inputs = [inputs] if isinstance(inputs, str) else list(inputs)
    return rows.groupBy(F.col(split).alias("split"), label_col.alias(label_name), *inputs).agg(
        F.count(F.lit(1)).alias("n"))


@dataclass
class Judged:
    """Per-example verdicts: ``examples`` plus smoothing, predicted, probability, n_higher."""

    model: bayes.NaiveBayesModel
    rows: DataFrame


def judge(examples: DataFrame, encoding: FittedEncoding, label: str = "label", train: str = "train",
          smoothing=(1.0,), with_rank: bool = False) -> Judged:
    """Fits on the ``train`` split and scores every example.

    With ``with_rank``, adds ``n_higher``: labels scoring strictly above the true
    label (NULL when training never saw it). That comparison needs the scores of
    every label, so it is computed per distinct (feature list, label) pair.
    """
    return judge_encoded(cut_lineage(encoding.transform(examples)), encoding.dimension, label, train, smoothing, with_rank)


def judge_encoded(encoded: DataFrame, dimension: int, label: str = "label", train: str = "train",
                  smoothing=(1.0,), with_rank: bool = False) -> Judged:
    """:func:`judge` for examples that have their feature lists; they are read several times."""
    model = bayes.fit(encoded.where(F.col("split") == train), label, dimension, smoothing, "n")
    verdicts = bayes.predict(model, encoded, "features", label if with_rank else None)
    keys = ["features", label] if with_rank else ["features"]
    return Judged(model, bayes.join_lists(encoded, verdicts, keys))


def accuracy_by_split(judged: DataFrame, label: str = "label", top_k: int | None = None,
                      keys=("smoothing",)) -> DataFrame:
    """``n_rows``, ``n_correct``, ``accuracy`` (and top-k hits) per split, in one aggregation."""
    n = F.col("n")
    correct = F.col("predicted").eqNullSafe(F.col(label))
    aggs = [F.sum(n).cast("bigint").alias("n_rows"),
            F.sum(F.when(correct, n).otherwise(0)).cast("bigint").alias("n_correct")]
    if top_k:
        hit = F.coalesce(F.col("n_higher") < top_k, F.lit(False))
        aggs.append(F.sum(F.when(hit, n).otherwise(0)).cast("bigint").alias(f"n_top{top_k}"))
    out = judged.groupBy(*keys, "split").agg(*aggs)
    out = out.withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
    if top_k:
        out = out.withColumn(f"top{top_k}_accuracy", F.col(f"n_top{top_k}") / F.col("n_rows"))
    return out


def top_k_curve(judged: DataFrame, ks=range(1, 11), keys=()) -> DataFrame:
    """Hits at each ``k``: a row hits when fewer than ``k`` labels score strictly higher.

    Counts are first reduced to a histogram of ``n_higher`` per split, so the
    curve for all ``k`` comes from one small table.
    """
    hist = judged.groupBy(*keys, "split", "n_higher").agg(F.sum("n").alias("_n"))
    per_k = hist.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in ks])))
    hit = F.coalesce(F.col("n_higher") < F.col("k"), F.lit(False))
    curve = per_k.groupBy(*keys, "split", "k").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.sum(F.when(hit, F.col("_n")).otherwise(0)).cast("bigint").alias("n_hits"))
    return curve.withColumn("top_k_accuracy", F.col("n_hits") / F.col("n_rows"))
