"""Logistic regression jobs against the laws they must satisfy."""

from __future__ import annotations

import numpy as np
import pytest

from recordlens.plans import classifiers
from tests import brute_bayes as bb


def test_unregularised_gender_beats_majority_on_named_rows(spark, sf001):
    result = {r["split"]: r for r in classifiers.predict_gender_logistic(spark, sf001).collect()}
    people = bb.split_rows(sf001)
    vocab = bb.frequency_index(people["first_name"])
    last = len(vocab) - 1
    train = people[people["split"] == "train"]
    named = train[train["first_name"].map(lambda v: v is not None and vocab.get(v, last) < last)]
    share = max((named["gender"] == "E").mean(), 1 - (named["gender"] == "E").mean())
    assert result["train"]["accuracy"] >= share * len(named) / len(train) - 1e-9
    assert result["train"]["n_rows"] == len(train)


def _hashed(people):
    x = np.zeros((len(people), 50))
    for r, row in enumerate(people[["first_name", "last_name"]].itertuples(index=False)):
        for v in row:
            if v is not None:
                x[r, bb.md5_bucket(v, 50)] += 1
    return x


def _newton(x, y, reg):
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (p - y) / len(y) + reg * beta
        hess = (x * (p * (1 - p))[:, None]).T @ x / len(y) + reg * np.eye(x.shape[1])
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_regularisation_sweep_matches_newton(spark, sf001):
    result = {(r["reg"], r["split"]): r for r in classifiers.logistic_reg_sweep(spark, sf001).collect()}
    people = bb.split_rows(sf001)
    x = _hashed(people)
    y = (people["gender"] == "E").to_numpy(dtype=float)
    train = (people["split"] == "train").to_numpy()
    best = {}
    for reg in (0.01, 0.1, 1.0, 10.0):
        beta = _newton(x[train], y[train], reg)
        predicted = (x @ beta > 0).astype(float)
        for sp in ("train", "validation", "test"):
            rows = (people["split"] == sp).to_numpy()
            accuracy = (predicted[rows] == y[rows]).mean()
            assert result[(reg, sp)]["accuracy"] == pytest.approx(accuracy, abs=0.01)
            assert result[(reg, sp)]["n_rows"] == rows.sum()
        best[reg] = result[(reg, "validation")]["accuracy"]
    top = max(best.values())
    chosen = min(r for r, a in best.items() if a == top)
    assert all(result[(reg, sp)]["best"] == (reg == chosen) for reg in best for sp in ("train", "validation", "test"))


def test_multinomial_last_names_match_exact_optimiser(spark, sf001):
    """Plain gradient descent: with an L2 strength of 0.1 it reaches the optimum quickly."""
    result = {r["split"]: r for r in classifiers.predict_last_name_logistic(spark, sf001).collect()}
    people = bb.split_rows(sf001)
    top = list(bb.frequency_index(people["last_name"]))[:20]
    people = people[people["last_name"].isin(top)]
    vocab = bb.frequency_index(people["addr_district"])
    # A last slot for the rarest value and NULL, whose weights stay 0.
    slot = np.array([min(vocab.get(v, len(vocab)), len(vocab) - 1) for v in people["addr_district"]])
    y = np.array([sorted(top).index(v) for v in people["last_name"]])
    train = (people["split"] == "train").to_numpy()
    seen = np.zeros((len(vocab), 20))
    np.add.at(seen, (slot[train], y[train]), 1 / train.sum())
    weights = np.zeros_like(seen)
    for _ in range(2000):
        odds = np.exp(weights)
        gradient = seen.sum(1, keepdims=True) * odds / odds.sum(1, keepdims=True) - seen + 0.1 * weights
        gradient[-1] = 0
        weights -= 2 * gradient
    assert abs(gradient).max() < 1e-12
    predicted = weights.argmax(1)[slot]
    for split in ("train", "validation", "test"):
        rows = (people["split"] == split).to_numpy()
        assert result[split]["n_rows"] == rows.sum()
        assert result[split]["accuracy"] == pytest.approx((predicted[rows] == y[rows]).mean(), abs=0.01)


def test_any_last_name_from_hashed_characters_matches_plain_descent(spark, sf001):
    """Every label and row by itself, without the merging that the job relies on."""
    result = {r["split"]: r for r in classifiers.predict_last_name_hashed_logistic(spark, sf001).collect()}
    people = bb.split_rows(sf001)
    people = people[people["last_name"].notna()]
    vectors = np.zeros((len(people), 50))
    for row, text in enumerate(people["addr_district"]):
        for c in text or "":
            vectors[row, bb.md5_bucket(c, 50)] += 1
    train = (people["split"] == "train").to_numpy()
    names = sorted(set(people["last_name"][train]))
    place = {name: i for i, name in enumerate(names)}
    y = np.array([place.get(name, -1) for name in people["last_name"]])
    points, at = np.unique(vectors, axis=0, return_inverse=True)
    seen = np.zeros((len(points), len(names)))
    np.add.at(seen, (at[train], y[train]), 1 / train.sum())
    weights, share = np.zeros((50, len(names))), seen.sum(1, keepdims=True)
    for _ in range(300):
        scores = points @ weights
        odds = np.exp(scores - scores.max(1, keepdims=True))
        gradient = points.T @ (share * odds / odds.sum(1, keepdims=True) - seen) + 0.1 * weights
        weights -= gradient
        if (gradient ** 2).sum() < 1e-14:
            break
    scores = points @ weights
    top = scores.max(1)
    loss = share[:, 0] @ (top + np.log(np.exp(scores - top[:, None]).sum(1))) - (seen * scores).sum() + 0.05 * (weights ** 2).sum()
    predicted = np.round(scores, 9).argmax(1)[at]
    for split in ("train", "validation", "test"):
        rows = (people["split"] == split).to_numpy()
        assert result[split]["objective"] == pytest.approx(loss, abs=1e-7)
        assert result[split]["n_rows"] == rows.sum()
        assert abs(result[split]["n_correct"] - (predicted[rows] == y[rows]).sum()) <= 1
