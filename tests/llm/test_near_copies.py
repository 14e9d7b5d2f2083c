"""Groups of near copies, against all pairs; sketches, against exact similarities."""

from __future__ import annotations

import random

import numpy as np
import pytest

from recordlens.llm import near_copies
from recordlens.llm.near_copies import group_near_copies
from recordlens.llm.text import mix
from tests.llm.test_jaccard_join import brute, made_up_texts


@pytest.mark.parametrize("percent, width", [(85, 3), (80, 5)])
def test_equals_all_pairs(spark, percent, width):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_copies(docs, percent, width).collect()}
    assert got == {i: (n, c, i == c) for i, (n, c) in enumerate(brute(texts, percent, width))}


def test_large_group_gives_few_links(spark, monkeypatch):
    """Two thousand copies of an invented text, each with words of its own, and as many unlike texts."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(100)]
    texts = []
    for i in range(2000):
        copy = base[:]
        copy[rng.randrange(100)] = f"x{i}"
        texts += [" ".join(copy), " ".join(f"y{rng.randrange(10 ** 6)}" for _ in range(20))]
    seen = []
    link = near_copies.link_families
    monkeypatch.setattr(near_copies, "link_families", lambda *a: seen.append(link(*a)) or seen[-1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in group_near_copies(docs, 85, 3).where("component_id = 0").orderBy("doc_id").collect()] == list(range(0, 4000, 2))
    assert seen[0].count() < 2000


def test_likely_similarity():
    grams = mix(np.arange(1, 30001, dtype=np.uint64))
    for shared, alone in ((2000, 500), (9000, 100), (300, 2000)):
        a, b = grams[:shared + alone], np.concatenate([grams[:shared], grams[20000:20000 + 3 * alone]])
        rows = near_copies.sketches(np.concatenate([a, b]), np.array([0, len(a)]))
        found = near_copies.likely_similarity(rows[:1], rows[1:], np.array([len(a)]), np.array([len(b)]))
        assert found[0] == pytest.approx(shared / (shared + 4 * alone), abs=0.15)


def test_sketches_merge_by_the_greater_registers():
    grams = mix(np.arange(1, 501, dtype=np.uint64))
    parts = near_copies.sketches(grams, np.array([0, 200]))
    assert (np.maximum(*parts) == near_copies.sketches(grams, np.array([0]))[0]).all()


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string, sketch string, row string"
    assert group_near_copies(spark.createDataFrame([], schema)).collect() == []
    rows = [(7, "a b c d e f", "", ""), (7, "a b c d e f", "", ""), (3, "A b c d e f", None, ""), (None, "x", "", ""), (9, None, "", ""), (8, " \n", "", "")]
    got = sorted((tuple(r) for r in group_near_copies(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(3, 2, 3, True), (7, 2, 3, False), (7, 2, 3, False), (8, 0, 8, True), (9, 0, 9, True), (None, 1, None, True)]


def test_very_long_texts(spark):
    text = " ".join(f"w{i}" for i in range(200000))
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (3, text[:400000])], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in group_near_copies(docs).collect()} == {1: 1, 2: 1, 3: 3}
