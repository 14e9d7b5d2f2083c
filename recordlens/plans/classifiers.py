"""Classification jobs over the ready-made split files (``split_people``).

Every job aggregates its examples first (one row per distinct split, label and
input values, with a count), fits vocabularies and models on that table, and
judges each distinct example once. Accuracy rows are appended to the shared
metrics log, as the original scripts appended to their result logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordlens.functions.text import binary_label, digit_suffix
from recordlens.models import bayes, evaluation, logistic, many_labels
from recordlens.models import features as feats
from recordlens.operators.ranking import top_values
from recordlens.operators.records import distinct_records
from recordlens.operators.splits import assign_splits as add_splits
from recordlens.plans.outputs import log_accuracy, materialize
from recordlens.plans.splits import SPLIT_SEED, split_rows
from recordlens.session import cut_lineage, work_folder
from recordlens.sources import sinks
from recordlens.sources.delimited import read_splits
from recordlens.sources.tables import split_people

HASH_BUCKETS = 50
SMOOTHING_SWEEP = (0.1, 1.0, 10.0, 100.0)
REG_SWEEP = (0.01, 0.1, 1.0, 10.0)
HOLDOUT = {"train": 0.8, "test": 0.2}
SUFFIX_HOLDOUT = {"train": 0.7, "test": 0.3}
TOP_LAST_NAMES = 20


def _examples(rows: DataFrame, label: Column | str, inputs) -> DataFrame:
    # Read by the vocabulary, the fit and the evaluation: aggregate once and keep.
    return cut_lineage(evaluation.aggregate_examples(rows, label, inputs))


def _labelled(examples: DataFrame) -> DataFrame:
    return examples.where(F.col("label").isNotNull())


def _accuracy_columns(df: DataFrame, top_k: bool, *keys: str) -> DataFrame:
    cols = [*keys, "split", "n_rows", "n_correct", "accuracy"]
    if top_k:
        cols += ["n_top5", "top5_accuracy"]
    return df.select(*cols)


# ---------------------------------------------------------------- one-hot district models

def _one_hot_judged(spark, folder, label: str, feature: str, with_rank: bool, smoothing=(1.0,)):
    return _rows_judged(split_rows(spark, folder, label, feature), label, feature, with_rank, smoothing)


def _rows_judged(rows: DataFrame, label: str, feature: str, with_rank: bool = False, smoothing=(1.0,)):
    examples = _examples(rows, label, feature)
    encoding = feats.one_hot(examples, feature, weight="n")
    return evaluation.judge(_labelled(examples), encoding, smoothing=smoothing, with_rank=with_rank), encoding


def _city_from_district(spark, folder, label, feature, run) -> DataFrame:
    judged, _ = _one_hot_judged(spark, folder, label, feature, with_rank=True)
    result = evaluation.accuracy_by_split(judged.rows, top_k=5)
    result = materialize(spark, _accuracy_columns(result, True), run)
    log_accuracy(spark, result, run, 1.0)
    return result


def predict_addr_city(spark: SparkSession, folder: str) -> DataFrame:
    """Residence city from one-hot residence district; top-1 and top-5 accuracy per split."""
    return _city_from_district(spark, folder, "addr_city", "addr_district", "predict_addr_city")


def predict_reg_city(spark: SparkSession, folder: str) -> DataFrame:
    """Registration city from one-hot registration district; top-1 and top-5 accuracy per split."""
    return _city_from_district(spark, folder, "reg_city", "reg_district", "predict_reg_city")


def top_k_accuracy_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Top-k accuracy, k = 1..10, of the district-to-city model per split."""
    judged, _ = _one_hot_judged(spark, folder, "addr_city", "addr_district", with_rank=True)
    return evaluation.top_k_curve(judged.rows).select("split", "k", "n_rows", "n_hits", "top_k_accuracy")


def addr_city_nb_model(spark: SparkSession, folder: str) -> DataFrame:
    """The district-to-city model's log prior and log likelihood per (city, feature)."""
    examples = _examples(split_rows(spark, folder, "addr_city", "addr_district"), "addr_city", "addr_district")
    encoding = feats.one_hot(examples, "addr_district", weight="n")
    train = encoding.transform(_labelled(examples).where(F.col("split") == "train"))
    params = bayes.parameters(bayes.fit(train, "label", encoding.dimension))
    return params.select(F.col("label").alias("addr_city"), F.col("j").cast("int").alias("feature"),
                         "log_prior", "log_theta")


def _join_verdicts(rows: DataFrame, verdicts: DataFrame, keys: list[str]) -> DataFrame:
    """Attaches per-(input, label) verdicts to rows with a null-safe equi-join on ``keys``."""
    renamed = verdicts.select(*[F.col(c).alias(f"_v_{c}") if c in keys else F.col(c) for c in verdicts.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_v_{k}")) for k in keys]
    return rows.join(renamed, cond).drop(*[f"_v_{k}" for k in keys])


def _addr_city_rows(spark, folder, with_rank: bool) -> DataFrame:
    judged, _ = _one_hot_judged(spark, folder, "addr_city", "addr_district", with_rank=with_rank)
    cols = ["label", "addr_district", "predicted", "probability"] + (["n_higher"] if with_rank else [])
    verdicts = judged.rows.select(*cols).distinct()
    rows = split_rows(spark, folder, "addr_city", "addr_district").where(F.col("addr_city").isNotNull())
    rows = rows.withColumnRenamed("addr_city", "label")
    return _join_verdicts(rows, verdicts, ["label", "addr_district"])


def addr_city_nb_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted residence city and its probability for every split row."""
    return _addr_city_rows(spark, folder, False).select("record_id", "split", "predicted", "probability")


def addr_city_top_k_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Cities ranked strictly above the true city, per split row, and the top-5 hit."""
    rows = _addr_city_rows(spark, folder, True)
    return rows.select("record_id", "split", "n_higher",
                       F.coalesce(F.col("n_higher") < 5, F.lit(False)).alias("hit_at_5"))


def predict_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Gender from one-hot given name; accuracy per split."""
    judged, _ = _one_hot_judged(spark, folder, "gender", "first_name", with_rank=False)
    result = materialize(spark, _accuracy_columns(evaluation.accuracy_by_split(judged.rows), False),
                         "predict_gender")
    log_accuracy(spark, result, "predict_gender", 1.0)
    return result


def predict_gender_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`predict_gender` from delivered text files: one tab-separated folder for each split, read with a declared schema."""
    path = work_folder(spark, "delivered_splits")
    sinks.write_split_folders(split_people(spark, folder).distinct(), path)
    people = read_splits(spark, {split: f"{path}/split={split}" for split in ("train", "validation", "test")})
    judged, _ = _rows_judged(distinct_records(people, "split", "gender", "first_name"), "gender", "first_name")
    result = materialize(spark, _accuracy_columns(evaluation.accuracy_by_split(judged.rows), False), "predict_gender_from_files")
    log_accuracy(spark, result, "predict_gender_from_files", 1.0)
    return result


def classifier_metrics_log(spark: SparkSession, folder: str, mode: str = "append") -> DataFrame:
    """Runs the three one-hot classifiers and logs their accuracy in one metrics table.

    ``mode='overwrite'`` starts the table afresh.
    """
    runs = (("addr_city_from_district", "addr_city", "addr_district"),
            ("reg_city_from_district", "reg_city", "reg_district"),
            ("gender_from_first_name", "gender", "first_name"))
    parts = []
    for run, label, feature in runs:
        judged, _ = _one_hot_judged(spark, folder, label, feature, with_rank=False)
        acc = evaluation.accuracy_by_split(judged.rows)
        parts.append(acc.select(F.lit(run).alias("run"), F.col("smoothing").alias("param"),
                                "split", "n_rows", "accuracy"))
    result = parts[0].unionByName(parts[1]).unionByName(parts[2])
    result = materialize(spark, result, "classifier_metrics_log")
    log_accuracy(spark, result, "", run_col="run", param_col="param", mode=mode)
    return result


# ---------------------------------------------------------------- hashed names

def _hashed_gender_examples(spark, folder) -> DataFrame:
    """Names hashed first and counted then: at most splits x labels x buckets^2 rows, whatever the data size."""
    rows = split_rows(spark, folder, "gender", "first_name", "last_name").withColumn("label", binary_label("gender", "E"))
    encoded = feats.hashed_tokens(("first_name", "last_name"), HASH_BUCKETS).transform(rows)
    return cut_lineage(encoded.groupBy("split", "label", "features").agg(F.count(F.lit(1)).alias("n")))


def _hashed_gender_accuracy(spark, folder, smoothing) -> DataFrame:
    judged = evaluation.judge_encoded(_hashed_gender_examples(spark, folder), HASH_BUCKETS, smoothing=smoothing)
    return evaluation.accuracy_by_split(judged.rows)


def predict_gender_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Male or not from whole given and family names hashed into 50 buckets."""
    result = _accuracy_columns(_hashed_gender_accuracy(spark, folder, (1.0,)), False)
    result = materialize(spark, result, "predict_gender_hashed")
    log_accuracy(spark, result, "predict_gender_hashed", 1.0)
    return result


def nb_smoothing_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed-name gender accuracy per split for smoothing 0.1, 1, 10 and 100, fitted in one pass."""
    result = _accuracy_columns(_hashed_gender_accuracy(spark, folder, SMOOTHING_SWEEP), False, "smoothing")
    result = materialize(spark, result, "nb_smoothing_sweep")
    log_accuracy(spark, result, "nb_smoothing_sweep", param_col="smoothing")
    return result


# ---------------------------------------------------------------- re-split problems

def _resplit(rows: DataFrame, weights) -> DataFrame:
    return add_splits(rows.drop("split"), "record_id", weights, SPLIT_SEED).drop("bucket")


def predict_birth_city(spark: SparkSession, folder: str) -> DataFrame:
    """Birth city from registration and residence city, one-hot and ordinal; 80/20 split."""
    rows = _resplit(split_rows(spark, folder, "birth_city", "reg_city", "addr_city"), HOLDOUT)
    examples = _examples(rows, "birth_city", ["reg_city", "addr_city"])
    labelled = _labelled(examples)
    onehot = feats.one_hot(examples, ("reg_city", "addr_city"), weight="n")
    parts = []
    for name, encoding in (("onehot", onehot), ("ordinal", feats.as_mode(onehot, "ordinal"))):
        judged = evaluation.judge(labelled, encoding, with_rank=True)
        acc = evaluation.accuracy_by_split(judged.rows, top_k=5)
        parts.append(_accuracy_columns(acc.withColumn("encoding", F.lit(name)), True, "encoding"))
    result = materialize(spark, parts[0].unionByName(parts[1]), "predict_birth_city")
    log_accuracy(spark, result.withColumn("run", F.concat(F.lit("predict_birth_city_"), "encoding")),
                 "", 1.0, run_col="run")
    return result


def predict_id_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the last 1-3 id digits follow from district, birth date and gender; 70/30 split."""
    cols = ("reg_district", "birth_date", "gender")
    base = split_rows(spark, folder, "id_number", *cols).where(
        F.col("split").isin("train", "validation") & F.col("id_number").isNotNull())
    rows = _resplit(base, SUFFIX_HOLDOUT)
    # One aggregation by the last three digits serves every digit count: the
    # shorter suffixes are re-aggregated from it, and the vocabularies, fitted
    # over the same rows, are shared by all six models.
    finest = _examples(rows, digit_suffix("id_number", 3), list(cols))
    onehot = feats.one_hot(finest, cols, weight="n")
    parts = []
    for digits in (1, 2, 3):
        examples = finest if digits == 3 else cut_lineage(
            finest.groupBy("split", (F.col("label") % (10 ** digits)).cast("int").alias("label"), *cols)
            .agg(F.sum("n").alias("n")))
        for name, encoding in (("ordinal", feats.as_mode(onehot, "ordinal")), ("onehot", onehot)):
            judged = evaluation.judge(examples, encoding)
            acc = evaluation.accuracy_by_split(judged.rows)
            parts.append(_accuracy_columns(
                acc.withColumns({"digits": F.lit(digits), "encoding": F.lit(name)}), False, "digits", "encoding"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    result = materialize(spark, result, "predict_id_suffix")
    run = F.concat(F.lit("predict_id_suffix_"), F.col("digits").cast("string"), F.lit("_"), F.col("encoding"))
    log_accuracy(spark, result.withColumn("run", run), "", 1.0, run_col="run")
    return result


def _top_last_name_rows(spark, folder, resplit: bool) -> DataFrame:
    rows = split_rows(spark, folder, "last_name", "addr_district")
    if resplit:
        rows = _resplit(rows, HOLDOUT)
    top = top_values(rows, "last_name", TOP_LAST_NAMES).select("last_name")
    # At most TOP_LAST_NAMES rows: broadcast to a semi-join.
    return rows.join(F.broadcast(top), "last_name", "left_semi")


def predict_last_name_top20(spark: SparkSession, folder: str) -> DataFrame:
    """One of the 20 commonest family names from one-hot residence district; 80/20 split."""
    rows = _top_last_name_rows(spark, folder, resplit=True)
    examples = _examples(rows, "last_name", "addr_district")
    encoding = feats.one_hot(examples, "addr_district", weight="n")
    judged = evaluation.judge(examples, encoding, with_rank=True)
    result = _accuracy_columns(evaluation.accuracy_by_split(judged.rows, top_k=5), True)
    result = materialize(spark, result, "predict_last_name_top20")
    log_accuracy(spark, result, "predict_last_name_top20", 1.0)
    return result


def predict_last_name_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Any family name from the hashed characters of the residence district."""
    rows = split_rows(spark, folder, "last_name", "addr_district")
    examples = _labelled(_examples(rows, "last_name", "addr_district"))
    encoding = feats.hashed_characters("addr_district", HASH_BUCKETS)
    judged = evaluation.judge(examples, encoding)
    result = _accuracy_columns(evaluation.accuracy_by_split(judged.rows), False)
    result = materialize(spark, result, "predict_last_name_hashed")
    log_accuracy(spark, result, "predict_last_name_hashed", 1.0)
    return result


def single_code_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes on one dictionary code, which reduces to the majority class."""
    tasks = (("district_to_city", "addr_district", "addr_city"), ("name_to_gender", "first_name", "gender"))
    parts = []
    for task, feature, label in tasks:
        rows = split_rows(spark, folder, label, feature)
        examples = _labelled(_examples(rows, label, feature))
        encoding = feats.single_code(examples.where(F.col("split") == "train"), feature)
        judged = evaluation.judge(examples, encoding)
        acc = evaluation.accuracy_by_split(judged.rows).withColumn("task", F.lit(task))
        parts.append(_accuracy_columns(acc, False, "task"))
    result = materialize(spark, parts[0].unionByName(parts[1]), "single_code_baseline")
    log_accuracy(spark, result.withColumn("run", F.concat(F.lit("single_code_"), "task")), "", 1.0, run_col="run")
    return result


# ---------------------------------------------------------------- fit on train only, save and reload

def _train_vocab_gender(spark, folder):
    rows = split_rows(spark, folder, "gender", "first_name")
    examples = _labelled(_examples(rows, "gender", "first_name"))
    encoding = feats.one_hot(examples.where(F.col("split") == "train"), "first_name", weight="n",
                             drop_last=False)
    return rows, examples, encoding


def fit_on_train_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Name encoding and gender model fitted together on training rows only; every row scored."""
    rows, examples, encoding = _train_vocab_gender(spark, folder)
    judged = evaluation.judge(examples, encoding)
    verdicts = judged.rows.select("first_name", "label", "predicted").distinct()
    rows = rows.where(F.col("gender").isNotNull()).withColumnRenamed("gender", "label")
    return _join_verdicts(rows, verdicts, ["label", "first_name"]).select("record_id", "split", "predicted")


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the name-to-gender model, loads it back and scores every row with the loaded copy."""
    from recordlens.models import store

    rows, examples, encoding = _train_vocab_gender(spark, folder)
    encoded = encoding.transform(examples)
    model = bayes.fit(encoded.where(F.col("split") == "train"), "label", encoding.dimension)
    path = work_folder(spark, "gender_name_model")
    store.save(model, encoding, path)
    loaded_model, loaded_encoding = store.load(spark, path)
    re_encoded = loaded_encoding.transform(examples)
    scored = bayes.score(loaded_model, re_encoded).select("features", "predicted")
    verdicts = bayes.join_lists(re_encoded, scored, ["features"]).select("first_name", "label", "predicted").distinct()
    rows = rows.where(F.col("gender").isNotNull()).withColumnRenamed("gender", "label")
    return _join_verdicts(rows, verdicts, ["label", "first_name"]).select("record_id", "split", "predicted")


# ---------------------------------------------------------------- logistic regression

def _logistic_accuracy(judged: DataFrame, keys=("reg",)) -> DataFrame:
    n = F.col("n")
    correct = F.col("prediction") == F.col("label")
    out = judged.groupBy(*keys, "split").agg(F.sum(n).cast("bigint").alias("n_rows"),
                                             F.sum(F.when(correct, n).otherwise(0)).cast("bigint").alias("n_correct"))
    return out.withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def predict_gender_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Male or not from one-hot given name, unregularised logistic regression without intercept."""
    rows = split_rows(spark, folder, "gender", "first_name")
    examples = _examples(rows, binary_label("gender", "E"), "first_name")
    encoding = feats.one_hot(examples, "first_name", weight="n")
    vectors = logistic.one_hot_vectors(examples, encoding)
    judged = logistic.fit_and_judge(vectors, (0.0,))
    result = materialize(spark, _logistic_accuracy(judged).select("split", "n_rows", "n_correct", "accuracy"),
                         "predict_gender_logistic")
    log_accuracy(spark, result, "predict_gender_logistic", 0.0)
    return result


def logistic_reg_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed-name gender logistic regression for L2 0.01, 0.1, 1 and 10; best on validation marked."""
    vectors = logistic.hashed_vectors(_hashed_gender_examples(spark, folder), "features", HASH_BUCKETS)
    judged = logistic.fit_and_judge(vectors.drop("features"), REG_SWEEP)
    acc = _logistic_accuracy(judged)
    # Four rows per split: the window over the small result picks the best validation reg.
    val = F.when(F.col("split") == "validation", F.col("accuracy"))
    best_acc = F.max(val).over(Window.partitionBy())
    first_best = F.min(F.when(val == best_acc, F.col("reg"))).over(Window.partitionBy())
    result = acc.withColumn("best", F.coalesce(F.col("reg") == first_best, F.lit(False)))
    result = materialize(spark, result.select("reg", "split", "n_rows", "n_correct", "accuracy", "best"),
                         "logistic_reg_sweep")
    log_accuracy(spark, result, "logistic_reg_sweep", param_col="reg")
    return result


def predict_last_name_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """One of the 20 commonest family names from one-hot district, multinomial logistic regression."""
    rows = _top_last_name_rows(spark, folder, resplit=False)
    examples = _labelled(_examples(rows, "last_name", "addr_district"))
    labels = examples.where(F.col("split") == "train").select("label").distinct()
    labels = labels.withColumn("label_idx", (F.row_number().over(Window.orderBy("label")) - 1).cast("double"))
    # At most TOP_LAST_NAMES labels, so the label table is broadcast.
    indexed = examples.join(F.broadcast(labels), "label", "left")
    encoding = feats.one_hot(examples, "addr_district", weight="n")
    # Labels never seen in training get -1, which no prediction can equal.
    vectors = logistic.one_hot_vectors(indexed.fillna(-1.0, ["label_idx"]), encoding)
    judged = logistic.fit_and_judge(vectors, (0.1,), family="multinomial", label="label_idx")
    judged = judged.withColumn("label", F.col("label_idx")).drop("label_idx")
    acc = _logistic_accuracy(judged, keys=())
    result = materialize(spark, acc.select("split", "n_rows", "n_correct", "accuracy"),
                         "predict_last_name_logistic")
    log_accuracy(spark, result, "predict_last_name_logistic", 0.1)
    return result


def predict_last_name_hashed_logistic(spark: SparkSession, folder: str, reg: float = 0.1) -> DataFrame:
    """Any family name from the hashed characters of the residence district, multinomial logistic regression."""
    rows = split_rows(spark, folder, "last_name", "addr_district")
    encoding = feats.hashed_characters("addr_district", HASH_BUCKETS)
    encoded = encoding.transform(_labelled(_examples(rows, "last_name", "addr_district")))
    # Districts with the same counts are one example.
    examples = cut_lineage(encoded.withColumn("x", F.array(*feats.hashed_counts(F.col("features"), HASH_BUCKETS)))
                           .groupBy("split", "label", "x").agg(F.sum("n").alias("n")))
    model = many_labels.fit(examples.where(F.col("split") == "train"), reg, HASH_BUCKETS)
    judged = many_labels.with_prediction(examples, model)
    result = _logistic_accuracy(judged, keys=()).withColumn("objective", F.lit(model.objective).cast("double"))
    result = materialize(spark, result, "predict_last_name_hashed_logistic")
    log_accuracy(spark, result, "predict_last_name_hashed_logistic", reg)
    return result
