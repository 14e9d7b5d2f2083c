"""Jobs that choose features and parameters for the classifiers from count tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.functions.text import split_bucket
from recordlens.models.kernel import SCORE_DECIMALS
from recordlens.operators.records import distinct_records
from recordlens.operators.vocab import global_positions, lookup_codes
from recordlens.plans.outputs import log_accuracy, materialize
from recordlens.plans.splits import SPLIT_SEED, split_rows
from recordlens.session import cut_lineage
from recordlens.sources.tables import NUMERIC_COLUMNS, PERSON_COLUMNS, split_people

FOLDS = 5
SMOOTHING = (0.1, 1.0, 10.0, 100.0)
#: What the single columns predict.
LABELS = ("addr_city", "reg_city", "birth_city", "gender", "last_name")
#: Rows whose values are counted at once inside a task.
COUNTED_ROWS = 500_000
#: Counts of value pairs that a task adds up, at most; more data takes more tasks.
COUNTS_PER_TASK = 4_000_000


# ---------------------------------------------------------------- cross-validation

def fold_counts(rows: DataFrame, label: str, feature: str, folds: int = FOLDS) -> DataFrame:
    """Rows per fold, label and feature value; the fold follows from the record id alone."""
    return rows.where(F.col(label).isNotNull()).groupBy(
        split_bucket("record_id", SPLIT_SEED, folds).alias("fold"), F.col(label).alias("label"), F.col(feature).alias("value")).agg(
        F.count("*").alias("n"))


def cross_validate(counts: DataFrame, smoothing=SMOOTHING, folds: int = FOLDS) -> DataFrame:
    """Rows and correct predictions per smoothing and fold of a Naive Bayes model on one feature.

    The rows are counted once: the model that leaves a fold out has the total
    counts less the fold's own. Each value that occurs in a fold is scored once
    for it, with every label, so this suits labels with few values.
    """
    counts = cut_lineage(counts)
    n_valued = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    own = counts.groupBy("fold", "label").agg(F.sum("n").alias("own_n"), n_valued.alias("own_s"))
    every = counts.groupBy("label").agg(F.sum("n").alias("n"), n_valued.alias("s"))
    labels = (every.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1)))).join(own, ["fold", "label"], "left")
              .select("fold", "label", (F.col("n") - F.coalesce("own_n", F.lit(0))).alias("n"), (F.col("s") - F.coalesce("own_s", F.lit(0))).alias("s"))
              .where("n > 0"))
    sizes = labels.groupBy("fold").agg(F.sum("n").alias("n_all"), F.count("*").alias("k"))

    values = counts.groupBy("fold", "value").agg(F.sum("n").alias("own"))
    elsewhere = counts.where("value is not null").groupBy("value").agg(F.sum("n").alias("total"))
    values = cut_lineage(values.join(elsewhere, "value", "left").select("fold", "value", (F.coalesce("total", "own") > F.col("own")).alias("seen")))
    # Values that only the fold itself has are unknown to its model.
    unknown = values.where("value is not null and not seen").groupBy("fold").agg(F.count("*").alias("unknown"))
    models = labels.join(sizes, "fold").join(unknown, "fold", "left").withColumn(
        "v", F.lit(elsewhere.count()) - F.coalesce("unknown", F.lit(0))).drop("unknown")

    total = counts.groupBy("label", "value").agg(F.sum("n").alias("total"))
    held = (values.join(models, "fold").join(total, ["label", "value"], "left")
            .join(counts.withColumnRenamed("n", "own"), ["fold", "label", "value"], "left")
            .withColumn("x", F.coalesce("total", F.lit(0)) - F.coalesce("own", F.lit(0)))
            .withColumn("a", F.explode(F.array(*[F.lit(float(a)) for a in smoothing]))))
    score = F.expr("ln((n + a) / (n_all + k * a)) + if(seen, ln((x + a) / (s + v * a)), 0)")
    best = held.groupBy("fold", "value", "a").agg(F.min(F.struct(-F.round(score, SCORE_DECIMALS), "label")).alias("best")).select(
        F.col("fold").alias("_fold"), F.col("value").alias("_value"), "a", F.col("best.label").alias("predicted"))
    judged = counts.join(best, (F.col("fold") == F.col("_fold")) & F.col("value").eqNullSafe(F.col("_value")))
    return judged.groupBy(F.col("a").alias("smoothing"), "fold").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("predicted") == F.col("label"), F.col("n")).otherwise(0)).alias("n_correct"))


def cross_validate_gender_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold accuracy of gender from given name for four smoothing values; starts the metrics log afresh with it."""
    rows = split_rows(spark, folder, "gender", "first_name")
    result = cut_lineage(cross_validate(fold_counts(rows, "gender", "first_name")))
    sums = result.groupBy("smoothing").agg(F.sum("n_correct").alias("correct"))
    best = sums.agg(F.min(F.struct(-F.col("correct"), "smoothing")).alias("b")).select(F.col("b.smoothing").alias("chosen"))
    result = result.join(F.broadcast(best)).select(
        "smoothing", "fold", "n_rows", "n_correct", (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
        (F.col("smoothing") == F.col("chosen")).alias("best"))
    result = materialize(spark, result, "cross_validate_gender_smoothing")
    log_accuracy(spark, result.withColumn("split", F.concat(F.lit("fold_"), "fold")), "cross_validate_gender_smoothing",
                 param_col="smoothing", mode="overwrite")
    return result


# ---------------------------------------------------------------- single columns

def majority_accuracy(rows: DataFrame, labels, features, train: str = "train") -> DataFrame:
    """How often each feature's value predicts each label by that value's commonest label in training.

    All pairs of a label and a feature are counted in one aggregation over the
    unpivoted rows, with numbers in place of texts: each value's place in
    code-point order. Each group of equal
    values then gives its commonest label together with that label's rows in
    every split. Ties go to the label first in code-point order; a NULL or
    unseen value predicts the commonest label of all training rows.
    """
    columns = list(dict.fromkeys([*labels, *features]))
    named = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("value")) for c in columns])
    seen = cut_lineage(rows.select("split", F.explode(named).alias("p")).select("split", "p.*").where("value is not null")
                       .groupBy("label", "value", "split").agg(F.count("*").alias("n")))
    labelled = F.sum(F.when(F.col("label").isin(*labels), F.col("n")).otherwise(0))
    sizes = {r.split: r.n for r in seen.groupBy("split").agg(labelled.alias("n")).sort("split").collect()}
    splits = list(sizes)  # one column of counts for each
    trained = F.sum(F.when(F.col("split") == train, F.col("n")).otherwise(0))
    codes = global_positions(seen.groupBy("label", "value").agg(trained.alias("n")), [F.asc("label"), F.asc("value")], "place")
    codes = cut_lineage(codes.withColumn("code", F.col("place") + 1))
    overall = {r.label: -r.best.code for r in codes.where("n > 0").groupBy("label").agg(
        F.max(F.struct("n", (-F.col("code")).alias("code"))).alias("best")).collect()}

    coded = rows
    for c in columns:
        coded = lookup_codes(coded, c, codes.where(F.col("label") == c).select(F.col("value").alias(c), F.col("code").alias(f"code_{c}")), f"code_{c}").drop(c)
    pairs = [(y, x) for y in labels for x in features if x != y]
    n = [f"n{i}" for i in range(len(splits))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of each split per pair and values, added up over COUNTED_ROWS rows at a time."""
        def tally(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            split = table["split"].to_numpy()
            coded = {x: np.unique(table[f"x_{x}"].fill_null(0).to_numpy(), return_inverse=True) for x in features}
            null = {x: table[f"x_{x}"].is_null().to_numpy() for x in features}
            for i, (y, x) in enumerate(pairs):
                (values, at), label = coded[x], table[f"y_{y}"].to_numpy().astype(np.int64)
                use = label > 0
                key = ((at * 2 + null[x]) * (label.max() + 1) + label)[use]
                kinds, place = np.unique(key, return_inverse=True)
                at, label = np.divmod(kinds, label.max() + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(kinds), i, np.int32)), pa.array(values[at // 2], mask=at % 2 == 1), pa.array(label.astype(np.int32)),
                     *[pa.array(np.bincount(place[split[use] == k], minlength=len(kinds)).astype(np.int64)) for k in range(len(n))]], ["pair", "x", "y", *n])

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= COUNTED_ROWS:
                yield from tally(held)
                held, rows = [], 0
        if rows:
            yield from tally(held)

    split = F.coalesce(*[F.when(F.col("split").eqNullSafe(F.lit(s)), i) for i, s in enumerate(splits)], F.lit(-1)).alias("split")
    tasks = -(-sum(sizes.values()) * len(features) // COUNTS_PER_TASK) or 1
    # Dealt out first: a task's counts hardly repeat, so adding them up before the shuffle would only fill its memory.
    counts = (coded.select(split, *[F.col(f"code_{y}").alias(f"y_{y}") for y in labels],
                           *[F.expr(f"nullif(code_{x}, 0)").cast("long").alias(f"x_{x}") for x in features])
              .mapInArrow(count, ", ".join(["pair int, x long, y int", *[f"{c} long" for c in n]]))
              .repartition(tasks, "pair", "x", "y").groupBy("pair", "x", "y").agg(F.count("*").alias("parts"), *[F.sum(c).alias(c) for c in n]))

    known = F.col(n[splits.index(train)]) if train in splits else F.lit(0)
    common = F.array(*[F.lit(overall.get(y, 0)) for y, _ in pairs])[F.col("pair")]
    values = counts.groupBy("pair", "x").agg(
        F.max(F.struct(known.alias("known"), (-F.col("y")).alias("y"), *n)).alias("best"), *[F.sum(c).alias(c) for c in n],
        *[F.sum(F.when(F.col("y") == common, F.col(c)).otherwise(0)).alias(f"common_{c}") for c in n])
    learned = F.col("x").isNotNull() & (F.col("best.known") > 0)
    judged = F.array(*[F.struct(F.lit(s).cast("string").alias("split"), F.col(c).alias("n"), F.when(learned, F.col(f"best.{c}")).otherwise(
        F.col(f"common_{c}")).alias("correct")) for s, c in zip(splits, n)]) if n else F.array().cast("array<struct<split:string,n:bigint,correct:bigint>>")
    return (values.select("pair", F.explode(judged).alias("j")).groupBy("pair", "j.split")
            .agg(F.sum("j.n").alias("n_rows"), F.sum("j.correct").alias("n_correct")).where("n_rows > 0")
            .select(F.array(*[F.lit(y) for y, _ in pairs])[F.col("pair")].alias("label"), F.array(*[F.lit(x) for _, x in pairs])[F.col("pair")].alias("feature"),
                    "split", "n_rows", "n_correct", (F.col("n_correct") / F.col("n_rows")).alias("accuracy")))


def single_column_predictors(spark: SparkSession, folder: str) -> DataFrame:
    """How well each single column predicts cities, gender and family name, for choosing features."""
    texts = [c for c in PERSON_COLUMNS if c not in NUMERIC_COLUMNS]
    return majority_accuracy(distinct_records(split_people(spark, folder), "split", *texts), LABELS, texts)
