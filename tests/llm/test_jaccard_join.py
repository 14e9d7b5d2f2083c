"""Groups of similar documents, against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from recordlens.llm import set_links
from recordlens.llm.jaccard_join import link_similar


def brute(texts: list[str | None], percent: int, width: int = 4) -> list[tuple[int, int]]:
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set())
    group = list(range(len(sets)))

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def made_up_texts() -> list[str | None]:
    """Families of texts invented for the test, with edits that put many pairs close to the limit."""
    rng = random.Random(5)
    word = lambda: rng.choice(["la", "of", "the"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two three", "one two three four", "a b c d e"]
    shared = [word() for _ in range(25)]
    for _ in range(14):
        base = [word() for _ in range(rng.choice([6, 12, 40, 90, 200]))]
        for _ in range(rng.choice([1, 3, 12])):
            copy = base[:]
            for _ in range(rng.randrange(1 + len(base) // 18)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[:len(copy) - rng.randrange(1 + len(copy) // 12)]))
            base = copy if rng.random() < 0.5 else base  # chains as well as stars
        texts.append(" ".join(base + shared))
    return texts + texts[10:14]


@pytest.mark.parametrize("family_bytes", [64 << 20, 3000])
def test_equals_all_pairs(spark, monkeypatch, family_bytes):
    monkeypatch.setattr(set_links, "FAMILY_BYTES", family_bytes)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()}
    assert got == dict(enumerate(brute(texts, 85)))


def test_large_family_gives_fewer_links_than_sets():
    rng = np.random.default_rng(1)
    base = np.arange(200)
    sets = [np.unique(np.concatenate([rng.choice(base, 190, False), rng.integers(1000, 10 ** 6, 5)])) for _ in range(500)]
    links = set_links.family_links(np.arange(500), np.array([len(s) for s in sets]), sets, 85)
    assert len(links) == 499


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert link_similar(spark.createDataFrame([], schema)).collect() == []
    rows = [(7, "a b c d e"), (7, "a b c d e"), (3, "A b c d e"), (None, "x"), (9, None)]
    got = sorted((tuple(r) for r in link_similar(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(3, 2, 3), (7, 2, 3), (7, 2, 3), (9, 0, 9), (None, 1, None)]
