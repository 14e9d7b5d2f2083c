"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from recordlens.plans import quality
from tests.brute_bayes import read


def records(folder):
    return read(folder, "person_records").drop_duplicates(subset=["record_id"])


def years(dates: pd.Series) -> pd.Series:
    def year(text):
        if text is None:
            return None
        parts = text.split("/")
        if len(parts) < 3:
            return None
        token = parts[2]
        return int(token) if token.isascii() and token.isdigit() and 1 <= len(token) <= 9 else None
    return dates.map(year)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_distinct_last_names(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    people = records(folder)
    people = people[people["addr_city"].notna()]
    got = {r["addr_city"]: r for r in quality.approx_distinct_last_names_by_city(spark, folder).collect()}
    assert set(got) == set(people["addr_city"])
    for city, group in people.groupby("addr_city"):
        exact = group["last_name"].dropna().nunique()
        assert got[city]["n_records"] == len(group)
        if exact <= 100:
            assert got[city]["n_last_names_est"] == exact
        else:
            assert abs(got[city]["n_last_names_est"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_age_quartiles(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    people = records(folder)
    people = people[people["addr_city"].notna()].assign(age=lambda d: 2018 - years(d["birth_date"]))
    people = people[people["age"].notna() & (people["age"] >= 0)]
    got = {r["addr_city"]: r for r in quality.approx_age_quartiles_by_city(spark, folder).collect()}
    assert set(got) == set(people["addr_city"])
    for city, group in people.groupby("addr_city"):
        ages = np.sort(group["age"].to_numpy())
        n = len(ages)
        assert got[city]["n"] == n
        values = [got[city][c] for c in ("p25", "p50", "p75")]
        assert values == sorted(values)
        for q, v in zip((0.25, 0.5, 0.75), values):
            ranks = np.nonzero(ages == v)[0] + 1
            target = math.ceil(q * n)
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9, (city, q, v)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_heavy_hitters(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    people = records(folder)
    total = len(people)
    exact = people["last_name"].dropna().value_counts()
    got = {r["last_name"]: r["n_est"] for r in quality.approx_top_last_names(spark, folder).collect()}
    for name, count in exact.items():
        if count >= 0.01 * total:
            assert name in got
        if count < 0.005 * total:
            assert name not in got
    for name, estimate in got.items():
        assert abs(estimate - exact[name]) <= 0.001 * total
