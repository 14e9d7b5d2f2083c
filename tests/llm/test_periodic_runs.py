"""Runs of repeated words, against a search of every start and period."""

from __future__ import annotations

import random

import pytest

from recordlens.llm.periodic_runs import periodic_runs


def brute(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            whole = words[i:end + period]
            if len(whole) >= max(12, 2 * period) and not any(whole[d:] == whole[:-d] for d in range(1, period)):
                found.append((i, len(whole), period))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs) -> str:
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def made_up_texts(rng: random.Random) -> list[str]:
    texts = ["", " \n", "one", "a " * 11, "a " * 12, " a\tb\n" * 40, "abababa " * 30, "a b a b a b a a b a b a b a"]
    for _ in range(150):
        letters = rng.choice([1, 2, 3, 40])
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = [f"w{rng.randrange(letters)}" for _ in range(rng.randrange(1, 80))]
            words += (part * 5)[:int(len(part) * rng.uniform(1, 5))] if rng.random() < 0.6 else part
            words += words[-rng.randrange(1, len(words) + 1):] if rng.random() < 0.3 else []
        texts.append(rng.choice([" ", "\r\n", "  "]).join(words[:600]))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_search_of_all_periods(spark, seed):
    texts = made_up_texts(random.Random(seed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        runs = brute(text.split())
        assert ([tuple(r) for r in rows[i].runs], rows[i].n_words) == (runs, len(text.split())), text
        assert rows[i].collapsed == collapsed(text.split(), runs)


def test_long_period_in_a_very_long_text(spark):
    part = " ".join(f"w{i}" for i in range(70000))
    row = periodic_runs(spark.createDataFrame([(1, f"start {part} {part} {part} end")], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 210000, 70000)]
    assert row.collapsed == f"start {part} end"


def test_empty_table_nulls_and_clashing_columns(spark):
    schema = "doc_id string, text string, runs string, collapsed int"
    assert periodic_runs(spark.createDataFrame([], schema)).collect() == []
    rows = [("x", None, "r", 1), ("x", None, "r", 1), (None, "a  b", None, None)]
    got = sorted((tuple(r) for r in periodic_runs(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [("x", 0, [], ""), ("x", 0, [], ""), (None, 2, [], "a b")] or got == [(None, 2, [], "a b"), ("x", 0, [], ""), ("x", 0, [], "")]
