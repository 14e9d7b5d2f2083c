"""Naive Bayes, encoders and logistic regression on rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordlens.models import bayes, evaluation, many_labels
from recordlens.models import features as feats
from recordlens.models import store


@pytest.fixture(scope="module")
def toy(spark):
    # (feature, label): (a, X) three times, (a, Y) once, (b, Y) twice; one unseen value to score.
    rows = [("train", "X", "a")] * 3 + [("train", "Y", "a")] + [("train", "Y", "b")] * 2 + [("test", "X", "c")]
    df = spark.createDataFrame(rows, "split string, label string, feature string")
    return evaluation.aggregate_examples(df, "label", "feature")


def test_posteriors_of_the_toy_model(toy):
    train = toy.where(F.col("split") == "train")
    encoding = feats.one_hot(train, "feature", weight="n", drop_last=False)
    judged = evaluation.judge(toy, encoding, with_rank=True)
    got = {r["feature"]: (r["predicted"], r["probability"]) for r in judged.rows.collect()}
    assert got["a"][0] == "X" and got["a"][1] == pytest.approx(2 / 3)
    assert got["b"][0] == "Y" and got["b"][1] == pytest.approx(3 / 4)
    assert got["c"][0] == "X" and got["c"][1] == pytest.approx(1 / 2)
    priors = {r["label"]: r["log_prior"] for r in judged.model.classes.collect()}
    assert priors == pytest.approx({"X": np.log(0.5), "Y": np.log(0.5)})


def test_rank_of_true_label_counts_strictly_higher_only(spark):
    # Three labels with equal priors and equal likelihoods: every label ties.
    rows = [("train", lab, "a") for lab in ("P", "Q", "R")] + [("test", "Q", "a"), ("test", "Z", "a")]
    df = evaluation.aggregate_examples(spark.createDataFrame(rows, "split string, label string, f string"), "label", "f")
    judged = evaluation.judge(df, feats.one_hot(df, "f", weight="n", drop_last=False), with_rank=True)
    got = {(r["split"], r["label"]): (r["predicted"], r["n_higher"]) for r in judged.rows.collect()}
    assert got[("test", "Q")] == ("P", 0)
    assert got[("test", "Z")] == ("P", None)
    acc = {r["split"]: r for r in evaluation.accuracy_by_split(judged.rows, top_k=1).collect()}
    assert acc["test"]["n_correct"] == 0 and acc["test"]["n_top1"] == 1


def test_scores_do_not_depend_on_grouping(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = [("train" if i % 4 else "test", f"L{rng.integers(0, 12)}", f"v{rng.integers(0, 30)}", f"w{rng.integers(0, 5)}")
            for i in range(600)]
    df = spark.createDataFrame(rows, "split string, label string, f string, g string")
    ex = evaluation.aggregate_examples(df, "label", ["f", "g"])
    encoding = feats.one_hot(ex, ("f", "g"), weight="n")
    encoded = encoding.transform(ex).cache()
    train = [r for r in encoded.collect() if r["split"] == "train"]
    labels = sorted({r["label"] for r in train})
    counts, rows_of = np.zeros((len(labels), encoding.dimension)), np.zeros(len(labels))
    for r in train:
        rows_of[labels.index(r["label"])] += r["n"]
        for f in r["features"]:
            counts[labels.index(r["label"]), f["j"]] += r["n"] * f["x"]
    prior = np.log((rows_of + 1) / (rows_of.sum() + len(labels)))
    theta = np.log((counts + 1) / (counts.sum(1, keepdims=True) + encoding.dimension))
    model = bayes.fit(encoded.where(F.col("split") == "train"), "label", encoding.dimension)
    for cells, copies in ((1_000_000, 256), (100, 3)):  # one group, then one for every few lists
        monkeypatch.setattr(bayes, "CELLS_PER_GROUP", cells)
        monkeypatch.setattr(bayes, "GROUPS_PER_COPY", copies)
        got = bayes.predict(model, encoded).collect()
        assert len(got) == encoded.select("features", "label").distinct().count()
        for r in got:
            scores = np.round(prior + sum((theta[:, f["j"]] * f["x"] for f in r["features"]), np.zeros(len(labels))), 9)
            assert r["predicted"] == labels[scores.argmax()]
            assert r["probability"] == pytest.approx(1 / np.exp(scores - scores.max()).sum())
            assert r["n_higher"] == (scores > scores[labels.index(r["label"])]).sum()


def test_verdicts_reach_rows_without_sorting_lists_or_gathering_labels(spark):
    rows = [("train", "XYZ"[i % 3], f"v{i % 7}", f"w{i % 5}") for i in range(40)]
    ex = evaluation.aggregate_examples(spark.createDataFrame(rows, "split string, label string, f string, g string"), "label", ["f", "g"])
    encoding = feats.one_hot(ex, ("f", "g"), weight="n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with large tables
    try:
        judged = evaluation.judge(ex, encoding).rows
        plan = judged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sorts = [line.split("Sort [")[1] for line in plan.splitlines() if "Sort [" in line]
    assert sorts and all(s.startswith("_list") for s in sorts if "features" in s)
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "_best" in line]
    assert judged.count() == ex.count()


def test_saved_model_scores_the_same(spark, tmp_path):
    rows = [("train", "X", "a"), ("train", "Y", "b"), ("train", "X", "b"), ("test", "Y", "b")]
    ex = evaluation.aggregate_examples(spark.createDataFrame(rows, "split string, label string, f string"), "label", "f")
    encoding = feats.one_hot(ex, "f", weight="n", drop_last=False)
    encoded = encoding.transform(ex)
    model = bayes.fit(encoded.where(F.col("split") == "train"), "label", encoding.dimension, smoothing=(0.5, 2.0))
    path = str(tmp_path / "model")
    store.save(model, encoding, path)
    loaded, loaded_encoding = store.load(spark, path)
    before = sorted(bayes.score(model, encoded).collect())
    after = sorted(bayes.score(loaded, loaded_encoding.transform(ex)).collect())
    assert before == after


def test_hashed_encodings(spark):
    df = spark.createDataFrame([("ABC", "CBA"), (None, "X")], "a string, b string")
    tokens = feats.hashed_tokens(("a", "b")).transform(df).collect()
    assert [len(r["features"]) for r in tokens] == [2, 1]
    chars = feats.hashed_characters("a").transform(df).select("a", "features").collect()
    anagram = feats.hashed_characters("b").transform(df).select("features").collect()
    assert chars[0]["features"] == anagram[0]["features"]
    assert chars[1]["features"] == []


def _newton(x, y, w, reg):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (w * (p - y)) / w.sum() + reg * beta
        hess = (x * (w * p * (1 - p))[:, None]).T @ x / w.sum() + reg * np.eye(x.shape[1])
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_many_labels_ties_and_nothing_to_learn(spark):
    schema = "label string, x array<double>, n long"
    rows = spark.createDataFrame([("b", [1.0, 0.0], 2), ("a", [1.0, 0.0], 2), ("c", [0.0, 1.0], 3), ("d", [0.0, 0.0], 9)], schema)
    found = {tuple(r.x): r.prediction for r in many_labels.with_prediction(rows, many_labels.fit(rows, 0.1, 2)).collect()}
    assert found == {(1.0, 0.0): "a", (0.0, 1.0): "c", (0.0, 0.0): "a"}  # without features all labels are alike
    nothing = many_labels.fit(rows.where("n < 0"), 0.1, 2)
    assert nothing.objective is None
    assert {r.prediction for r in many_labels.with_prediction(rows, nothing).collect()} == {None}
