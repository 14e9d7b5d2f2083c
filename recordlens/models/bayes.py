"""Multinomial Naive Bayes as sparse count tables.

With smoothing ``a``, ``N`` training rows, ``K`` labels seen in training, ``D``
feature dimensions, ``n_c`` rows of label ``c``, ``s_cj`` the weight of label
``c`` on feature ``j`` and ``S_c`` the sum of ``s_cj``::

    log_prior_c = ln((n_c + a) / (N + K a))
    log_theta_cj = ln((s_cj + a) / (S_c + D a))
    score_c(x) = log_prior_c + sum_j x_j log_theta_cj

Only non-zero ``s_cj`` are stored. Writing ``theta0_c = ln(a / (S_c + D a))`` for
a feature the label never saw, ``log_theta_cj = theta0_c + ln((s_cj + a) / a)``,
so a score is ``log_prior_c + L theta0_c`` (``L`` = total weight of ``x``) plus a
sparse correction from the features the label did see. The model is therefore
``K`` class rows plus the non-zero counts: its size follows the label and feature
vocabularies, never the number of rows.

Scoring works on distinct feature lists, not rows. Lists that share a rare feature
are put into the same group of a bounded number of scores, each group gets the counts of the features that its
lists hold, and a vectorised NumPy kernel scores it, so the list-by-label product
is never materialised as rows or shuffled. Several smoothing values are fitted and
scored in the same pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.models import kernel
from recordlens.operators.vocab import global_positions, measure
from recordlens.session import cut_lineage

#: Decimals kept before ranking scores (see :mod:`recordlens.models.kernel`).
SCORE_DECIMALS = kernel.SCORE_DECIMALS


@dataclass
class NaiveBayesModel:
    """Fitted count tables.

    ``classes``: smoothing, label, label_idx, n_c, s_total, log_prior, log_theta0.
    ``deltas``: smoothing, j, label_idx, s, delta (non-zero counts only).
    ``labels``: K.
    """

    label: str
    dimension: int
    classes: DataFrame
    deltas: DataFrame
    smoothing: tuple[float, ...]
    labels: int


def _as_tuple(smoothing) -> tuple[float, ...]:
    values = smoothing if isinstance(smoothing, (list, tuple)) else (smoothing,)
    return tuple(float(a) for a in values)


def _smoothing_values(smoothing) -> Column:
    """One output row per smoothing value (a generator over the parameter list)."""
    return F.explode(F.array(*[F.lit(a) for a in _as_tuple(smoothing)]))


def fit(train: DataFrame, label: str, dimension: int, smoothing=(1.0,),
        weight: str | None = "n", features: str = "features") -> NaiveBayesModel:
    """Fits one model per smoothing value on (possibly aggregated) training rows.

    ``train`` holds ``label``, the feature list and a row ``weight`` (a count when
    rows were aggregated); ``dimension`` is D. Labels must be non-NULL. The count
    tables are small and read by every later step, so each is written once to the
    checkpoint folder.
    """
    w = F.col(weight) if weight else F.lit(1)
    class_counts = train.groupBy(label).agg(F.sum(w).cast("double").alias("n_c"))
    entries = train.select(label, w.alias("_w"), F.explode(features).alias("_f"))
    sums = entries.groupBy(label, F.col("_f.j").alias("j")).agg(F.sum(F.col("_w") * F.col("_f.x")).alias("s"))
    totals = sums.groupBy(label).agg(F.sum("s").alias("s_total"))
    a = F.col("smoothing")
    labels = global_positions(class_counts.join(totals, label, "left").fillna(0.0, ["s_total"]), [F.asc(label)], "label_idx")
    n_rows, n_labels = labels.agg(F.sum("n_c"), F.count("*")).first()
    classes = cut_lineage(
        labels.withColumn("smoothing", _smoothing_values(smoothing))
        .withColumn("log_prior", F.log((F.col("n_c") + a) / (F.lit(n_rows or 0.0) + F.lit(n_labels) * a)))
        .withColumn("log_theta0", F.log(a / (F.col("s_total") + F.lit(dimension) * a)) if dimension else F.lit(0.0)))
    deltas = cut_lineage(
        sums.where(F.col("s") != 0)
        .withColumn("smoothing", _smoothing_values(smoothing))
        .join(classes.select("smoothing", label, "label_idx"), ["smoothing", label])
        .select("smoothing", "j", "label_idx", "s", F.log((F.col("s") + a) / a).alias("delta")))
    return NaiveBayesModel(label, dimension, classes, deltas, _as_tuple(smoothing), n_labels)


def parameters(model: NaiveBayesModel) -> DataFrame:
    """Dense ``(smoothing, label, feature j, log_prior, log_theta)`` for features ``0..D-1``.

    Features a label never saw get ``log_theta0``. The output is K x D rows by
    definition (each label row generates its D feature ids), so it is meant for
    inspecting models over one-hot features of a single column.
    """
    label = model.label
    if model.dimension <= 0:
        return model.classes.select("smoothing", label, F.lit(0).cast("bigint").alias("j"), "log_prior",
                                    F.col("log_theta0").alias("log_theta")).limit(0)
    ids = model.classes.withColumn(
        "j", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(model.dimension - 1).cast("bigint"))))
    joined = ids.join(model.deltas.select("smoothing", "label_idx", "j", "delta"),
                      ["smoothing", "label_idx", "j"], "left")
    theta = F.col("log_theta0") + F.coalesce(F.col("delta"), F.lit(0.0))
    return joined.select("smoothing", label, "j", "log_prior", theta.alias("log_theta"))


#: Scores (lists x labels) and feature lists per scoring group. They bound a group's
#: memory, whatever the size of the model: it needs at most one count for each score
#: and feature of a list.
CELLS_PER_GROUP = 4_000_000
LISTS_PER_GROUP = 16384
#: Groups that take a feature's counts from one row; more groups get them from several tasks.
GROUPS_PER_COPY = 256
#: Places of a feature list that are looked at to tell which holds the rarest features.
PLACES = 8


def _model_rows(model: NaiveBayesModel) -> DataFrame:
    """One row per smoothing value and feature: its ``labels`` and their corrections ``a``.

    Feature ``kernel.BASE`` stands for what every list needs: all labels in order, with
    priors ``a`` and ``log_theta0`` as ``b``.
    """
    counts = model.deltas.select("smoothing", "j", "label_idx", F.col("delta").alias("a"), F.lit(None).cast("double").alias("b"))
    base = model.classes.select("smoothing", F.lit(kernel.BASE).cast("bigint").alias("j"), "label_idx",
                                F.col("log_prior").alias("a"), F.col("log_theta0").alias("b"))
    rows = counts.unionByName(base).groupBy("smoothing", "j").agg(
        F.sort_array(F.collect_list(F.struct("label_idx", "a", "b"))).alias("_c"))
    return rows.select("smoothing", "j", F.col("_c.label_idx").alias("labels"), F.col("_c.a").alias("a"),
                       F.when(F.col("j") == kernel.BASE, F.col("_c.b")).alias("b"))


def join_lists(rows: DataFrame, verdicts: DataFrame, keys: list[str]) -> DataFrame:
    """Joins rows to verdicts on their feature list, the first of ``keys``, and the other keys.

    Both sides are sorted by a hash of the list; comparing whole lists takes many times as long.
    """
    listed = F.xxhash64(keys[0])
    return rows.withColumn("_list", listed).join(verdicts.withColumn("_list", listed), ["_list", *keys]).drop("_list")


def _rare_feature(pairs: DataFrame, features: str) -> Column:
    """A list's feature at the place where lists differ most, such as the one with the largest vocabulary."""
    at = [F.get(features, F.lit(p))["j"] for p in range(PLACES)]
    kinds = pairs.agg(*[F.approx_count_distinct(j) for j in at]).first()
    return at[kinds.index(max(kinds))]


def predict(model: NaiveBayesModel, pairs: DataFrame, features: str = "features", label: str | None = "label") -> DataFrame:
    """Top label, its probability and the true label's rank for distinct (feature list, label) pairs.

    Returns ``smoothing``, the list, the label, ``predicted`` (top score, ties to
    the first label in label order), ``probability`` (softmax weight of the top
    label) and ``n_higher`` (labels scoring strictly above the given label; NULL
    when training never saw it).

    Pairs are sorted by a rare feature and cut into groups of at most ``LISTS_PER_GROUP``
    pairs or ``CELLS_PER_GROUP`` scores, whichever is less, so that the counts of most
    features go to one group only. Each group is joined to the counts
    of its own features and scored by a vectorised NumPy kernel
    (``cogroup().applyInPandas``). What is shuffled and held grows with the scores
    to compute, never with the whole model times the groups.
    """
    spark = pairs.sparkSession
    cols = [features] + ([label] if label else [])
    keyed = pairs.select(*cols).distinct().withColumn("smoothing", _smoothing_values(model.smoothing))
    names = model.classes.select("smoothing", "label_idx", F.col(model.label).alias("_name"))
    if measure(names.select(F.col("_name").cast("string")), "_name")[1]:
        names = F.broadcast(names)  # else all pairs with the same top label would meet in one task
    if label:
        keyed = keyed.join(names.withColumnRenamed("_name", label), ["smoothing", label], "left")
    else:
        keyed = keyed.withColumn("label_idx", F.lit(None).cast("int"))
    order = [F.col("smoothing"), _rare_feature(pairs, features), F.xxhash64(*cols)]
    keyed = cut_lineage(keyed.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("_pid", F.monotonically_increasing_id()))
    size = max(1, min(LISTS_PER_GROUP, CELLS_PER_GROUP // max(model.labels, 1)))
    # Ids count up within a partition: those that agree but for their last bits are neighbours.
    lists = keyed.select(
        "_pid", "smoothing",
        F.transform(features, lambda e: e["j"]).alias("fj"), F.transform(features, lambda e: e["x"]).alias("fx"),
        F.coalesce(F.col("label_idx"), F.lit(-1)).cast("bigint").alias("_true"),
        F.shiftright("_pid", size.bit_length() - 1).alias("_group"))
    groups = lists.select("smoothing", "_group").distinct().count()
    copy = F.pmod(F.xxhash64("_group"), F.lit(-(-groups // GROUPS_PER_COPY) or 1))
    base = F.array(F.lit(kernel.BASE).cast("bigint"))
    needed = lists.select("smoothing", "_group", copy.alias("_copy"), F.explode(F.concat(base, "fj")).alias("j")).distinct()
    # A feature that all groups need is first copied for every GROUPS_PER_COPY of them, so no task hands it to all.
    copies = needed.select("smoothing", "j", "_copy").distinct().join(_model_rows(model), ["smoothing", "j"])
    parts = needed.join(copies, ["smoothing", "j", "_copy"]).select(
        F.col("_group").alias("_to"), F.col("smoothing").alias("_for"), "j", "labels", "a", "b")
    # Scoring is CPU-bound on few bytes: an explicit partition count keeps the
    # groups apart instead of letting adaptive execution merge them.
    tasks = min(max(groups, 1), int(spark.conf.get("spark.sql.shuffle.partitions")))
    lists = lists.repartition(tasks, "_group", "smoothing")
    parts = parts.repartition(tasks, "_to", "_for")
    verdicts = (lists.groupBy("_group", "smoothing").cogroup(parts.groupBy("_to", "_for"))
                .applyInPandas(kernel.score_block, "_pid long, _best long, probability double, n_higher long"))
    out = (keyed.join(verdicts, "_pid")
           .join(names.select("smoothing", F.col("label_idx").alias("_best"), F.col("_name").alias("predicted")), ["smoothing", "_best"], "left")
           .withColumn("n_higher", F.when(F.col("n_higher") >= 0, F.col("n_higher").cast("int"))))
    return out.select("smoothing", *cols, "predicted", "probability", "n_higher")


def score(model: NaiveBayesModel, feature_lists: DataFrame, features: str = "features") -> DataFrame:
    """Top label and its probability for each distinct feature list, per smoothing value."""
    return predict(model, feature_lists, features, None).drop("n_higher")
