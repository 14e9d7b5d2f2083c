"""Naive Bayes jobs agree with a direct single-machine implementation."""

from __future__ import annotations

import pytest

from recordlens.plans import classifiers
from recordlens.plans.outputs import metrics_table
from recordlens.sources import sinks
from tests import brute_bayes as bb


def by_key(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}


def check(result, expected, top_k=False):
    for sp, exp in expected.items():
        got = result[sp]
        assert got["n_rows"] == exp["n_rows"], (sp, got, exp)
        assert got["n_correct"] == exp["n_correct"], (sp, got, exp)
        assert got["accuracy"] == pytest.approx(exp["n_correct"] / exp["n_rows"])
        if top_k:
            assert got["n_top5"] == exp["n_top"], (sp, got, exp)
    assert set(result) == set(expected)


def _district_task(folder, label, feature):
    people = bb.split_rows(folder)
    lists, d = bb.one_hot(people, [feature])
    keep = people[label].notna().to_numpy()
    people = people[keep].reset_index(drop=True)
    lists = [l for l, k in zip(lists, keep) if k]
    train = (people["split"] == "train").to_numpy()
    model = bb.Model([l for l, t in zip(lists, train) if t], list(people[label][train]), d)
    predicted, probability, higher = model.judge(lists, list(people[label]))
    return people, model, predicted, probability, higher


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,label,feature", [
    (classifiers.predict_addr_city, "addr_city", "addr_district"),
    (classifiers.predict_reg_city, "reg_city", "reg_district"),
])
def test_city_from_district(spark, request, folder_name, job, label, feature):
    folder = request.getfixturevalue(folder_name)
    people, _, predicted, _, higher = _district_task(folder, label, feature)
    expected = bb.accuracy(list(people["split"]), list(people[label]), predicted, higher, 5)
    check(by_key(job(spark, folder), "split"), expected, top_k=True)


def test_addr_city_rows(spark, sf001):
    people, model, predicted, probability, higher = _district_task(sf001, "addr_city", "addr_district")
    scores = by_key(classifiers.addr_city_nb_scores(spark, sf001), "record_id", "split")
    hits = by_key(classifiers.addr_city_top_k_hits(spark, sf001), "record_id", "split")
    assert len(scores) == len(people) == len(hits)
    for i, row in enumerate(people.itertuples(index=False)):
        key = (row.record_id, row.split)
        assert scores[key]["predicted"] == predicted[i]
        assert scores[key]["probability"] == pytest.approx(probability[i], rel=1e-6)
        assert hits[key]["n_higher"] == higher[i]
        assert hits[key]["hit_at_5"] == (higher[i] is not None and higher[i] < 5)


def test_addr_city_model_table(spark, sf001):
    _, model, _, _, _ = _district_task(sf001, "addr_city", "addr_district")
    table = by_key(classifiers.addr_city_nb_model(spark, sf001), "addr_city", "feature")
    k, d = model.log_theta.shape
    assert len(table) == k * d
    for c, label in enumerate(model.labels):
        for j in (0, d // 2, d - 1):
            row = table[(label, j)]
            assert row["log_prior"] == pytest.approx(model.log_prior[c], abs=1e-9)
            assert row["log_theta"] == pytest.approx(model.log_theta[c, j], abs=1e-9)


def test_top_k_curve(spark, sf001):
    people, _, _, _, higher = _district_task(sf001, "addr_city", "addr_district")
    curve = by_key(classifiers.top_k_accuracy_curve(spark, sf001), "split", "k")
    for (sp, k), row in curve.items():
        rows = [h for h, s in zip(higher, people["split"]) if s == sp]
        assert row["n_rows"] == len(rows)
        assert row["n_hits"] == sum(h is not None and h < k for h in rows)
    for sp in set(people["split"]):
        hits = [curve[(sp, k)]["n_hits"] for k in range(1, 11)]
        assert hits == sorted(hits)


def test_gender_from_name(spark, sf001):
    people, _, predicted, _, _ = _district_task(sf001, "gender", "first_name")
    expected = bb.accuracy(list(people["split"]), list(people["gender"]), predicted)
    check(by_key(classifiers.predict_gender(spark, sf001), "split"), expected)


def _hashed_gender(folder, smoothing):
    people = bb.split_rows(folder)
    lists, d = bb.hashed_tokens(people, ["first_name", "last_name"])
    labels = [1.0 if g == "E" else 0.0 for g in people["gender"]]
    train = (people["split"] == "train").to_numpy()
    model = bb.Model([l for l, t in zip(lists, train) if t], [y for y, t in zip(labels, train) if t], d, smoothing)
    predicted, _, _ = model.judge(lists, labels)
    return bb.accuracy(list(people["split"]), labels, predicted)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_gender_hashed(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    check(by_key(classifiers.predict_gender_hashed(spark, folder), "split"), _hashed_gender(folder, 1.0))


def test_smoothing_sweep(spark, sf001):
    result = by_key(classifiers.nb_smoothing_sweep(spark, sf001), "smoothing", "split")
    for a in (0.1, 1.0, 10.0, 100.0):
        check({sp: r for (s, sp), r in result.items() if s == a}, _hashed_gender(sf001, a))


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_birth_city(spark, request, folder_name):
    sf001 = request.getfixturevalue(folder_name)
    people = bb.split_rows(sf001)
    people = people.assign(split=bb.resplit(people["record_id"], 8000))
    result = by_key(classifiers.predict_birth_city(spark, sf001), "encoding", "split")
    for name in ("onehot", "ordinal"):
        if name == "onehot":
            lists, d = bb.one_hot(people, ["reg_city", "addr_city"])
        else:
            lists, d = bb.ordinal(people, ["reg_city", "addr_city"])
        keep = people["birth_city"].notna().to_numpy()
        rows = people[keep].reset_index(drop=True)
        lists = [l for l, k in zip(lists, keep) if k]
        train = (rows["split"] == "train").to_numpy()
        model = bb.Model([l for l, t in zip(lists, train) if t], list(rows["birth_city"][train]), d)
        predicted, _, higher = model.judge(lists, list(rows["birth_city"]))
        expected = bb.accuracy(list(rows["split"]), list(rows["birth_city"]), predicted, higher, 5)
        check({sp: r for (e, sp), r in result.items() if e == name}, expected, top_k=True)


def test_id_suffix(spark, sf001):
    people = bb.split_rows(sf001)
    people = people[people["split"].isin(["train", "validation"]) & people["id_number"].notna()].reset_index(drop=True)
    people = people.assign(split=bb.resplit(people["record_id"], 7000))
    cols = ["reg_district", "birth_date", "gender"]
    result = by_key(classifiers.predict_id_suffix(spark, sf001), "digits", "encoding", "split")
    for digits in (1, 2, 3):
        labels = [int(v) % 10 ** digits for v in people["id_number"]]
        for name in ("ordinal", "onehot"):
            lists, d = bb.ordinal(people, cols) if name == "ordinal" else bb.one_hot(people, cols)
            train = (people["split"] == "train").to_numpy()
            model = bb.Model([l for l, t in zip(lists, train) if t], [y for y, t in zip(labels, train) if t], d)
            predicted, _, _ = model.judge(lists, labels)
            expected = bb.accuracy(list(people["split"]), labels, predicted)
            check({sp: r for (g, e, sp), r in result.items() if g == digits and e == name}, expected)


def _top20(people):
    counts = people["last_name"].dropna().value_counts()
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    return people[people["last_name"].isin([v for v, _ in ordered])].reset_index(drop=True)


def test_last_name_top20(spark, sf001):
    people = bb.split_rows(sf001)
    people = _top20(people.assign(split=bb.resplit(people["record_id"], 8000)))
    lists, d = bb.one_hot(people, ["addr_district"])
    train = (people["split"] == "train").to_numpy()
    model = bb.Model([l for l, t in zip(lists, train) if t], list(people["last_name"][train]), d)
    predicted, _, higher = model.judge(lists, list(people["last_name"]))
    expected = bb.accuracy(list(people["split"]), list(people["last_name"]), predicted, higher, 5)
    check(by_key(classifiers.predict_last_name_top20(spark, sf001), "split"), expected, top_k=True)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_last_name_hashed(spark, request, folder_name):
    sf001 = request.getfixturevalue(folder_name)
    people = bb.split_rows(sf001)
    people = people[people["last_name"].notna()].reset_index(drop=True)
    lists, d = bb.hashed_characters(people, "addr_district")
    train = (people["split"] == "train").to_numpy()
    model = bb.Model([l for l, t in zip(lists, train) if t], list(people["last_name"][train]), d)
    predicted, _, _ = model.judge(lists, list(people["last_name"]))
    expected = bb.accuracy(list(people["split"]), list(people["last_name"]), predicted)
    check(by_key(classifiers.predict_last_name_hashed(spark, sf001), "split"), expected)


def test_single_code_is_majority(spark, sf001):
    people = bb.split_rows(sf001)
    result = by_key(classifiers.single_code_baseline(spark, sf001), "task", "split")
    for task, label in (("district_to_city", "addr_city"), ("name_to_gender", "gender")):
        rows = people[people[label].notna()]
        train_counts = rows[rows["split"] == "train"][label].value_counts()
        majority = sorted(train_counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        for sp, group in rows.groupby("split"):
            got = result[(task, sp)]
            assert got["n_rows"] == len(group)
            assert got["n_correct"] == int((group[label] == majority).sum())


def _train_vocab_gender(folder):
    people = bb.split_rows(folder)
    people = people[people["gender"].notna()].reset_index(drop=True)
    train_rows = people[people["split"] == "train"]
    lists, d = bb.one_hot(people, ["first_name"], vocab_rows=train_rows, drop_last=False)
    train = (people["split"] == "train").to_numpy()
    model = bb.Model([l for l, t in zip(lists, train) if t], list(people["gender"][train]), d)
    predicted, _, _ = model.judge(lists, list(people["gender"]))
    return {(r, s): p for r, s, p in zip(people["record_id"], people["split"], predicted)}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job", [classifiers.fit_on_train_scoring, classifiers.model_save_reload])
def test_fit_on_train(spark, request, folder_name, job):
    folder = request.getfixturevalue(folder_name)
    expected = _train_vocab_gender(folder)
    got = {(r["record_id"], r["split"]): r["predicted"] for r in job(spark, folder).collect()}
    assert got == expected


def test_metrics_log(spark, sf001):
    result = by_key(classifiers.classifier_metrics_log(spark, sf001), "run", "split")
    people, _, predicted, _, _ = _district_task(sf001, "addr_city", "addr_district")
    expected = bb.accuracy(list(people["split"]), list(people["addr_city"]), predicted)
    for sp, exp in expected.items():
        row = result[("addr_city_from_district", sp)]
        assert row["n_rows"] == exp["n_rows"]
        assert row["accuracy"] == pytest.approx(exp["n_correct"] / exp["n_rows"])
        assert row["param"] == 1.0


def test_gender_from_delivered_files_equals_gender_from_table(spark, sf001):
    from_files, from_table = (sorted(map(tuple, job(spark, sf001).collect())) for job in (classifiers.predict_gender_from_files, classifiers.predict_gender))
    assert from_files == from_table


def test_metrics_log_is_started_afresh_when_asked(spark, sf001):
    def logged():
        return {(r["run"], r["n_rows"] is not None) for r in sinks.read_metrics(spark, metrics_table(spark)).collect()}

    runs = {(run, True) for run in ("addr_city_from_district", "reg_city_from_district", "gender_from_first_name")}
    classifiers.predict_gender(spark, sf001)
    classifiers.classifier_metrics_log(spark, sf001)
    assert logged() > runs
    classifiers.classifier_metrics_log(spark, sf001, mode="overwrite")
    assert logged() == runs
