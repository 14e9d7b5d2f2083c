"""Choice of features: the accuracy of single columns against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter

from recordlens.plans import selection


def test_majority_accuracy(spark, monkeypatch):
    monkeypatch.setattr(selection, "COUNTED_ROWS", 50)
    monkeypatch.setattr(selection, "COUNTS_PER_TASK", 200)
    rng = random.Random(3)
    pick = lambda *values: rng.choice(values)
    rows = [(pick("train", "train", "test", None), pick("a", "b", "ç", None), pick("", "x", "y", None), pick("k", "k" * 90, None)) for _ in range(400)]
    rows += [("test", "only here", "new", "new")]
    names, want = ("split", "p", "q", "r"), {}
    for y, x in (("p", "q"), ("p", "r"), ("q", "p"), ("q", "r")):
        use = [(r[0], r[names.index(y)], r[names.index(x)]) for r in rows if r[names.index(y)] is not None]
        first = lambda found: min(Counter(found).items(), key=lambda c: (-c[1], c[0]))[0]
        overall = first([label for split, label, _ in use if split == "train"])
        guess = {value: first([b for s, b, v in use if s == "train" and v == value]) for split, _, value in use if split == "train" and value is not None}
        for split in {s for s, _, _ in use}:
            mine = [guess.get(v, overall) == b for s, b, v in use if s == split]
            want[y, x, split] = (len(mine), sum(mine), sum(mine) / len(mine))
    df = selection.majority_accuracy(spark.createDataFrame(rows, "split string, p string, q string, r string").repartition(3), ("p", "q"), ("p", "q", "r"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()} == want
    # Rows are added up before the shuffle, not copied for each pair of columns. Their counts are dealt out
    # without being gathered in memory once more, to tasks that grow in number with the rows.
    plan = df._jdf.queryExecution().executedPlan().toString()
    dealt = re.search(r"Exchange hashpartitioning\(pair#\d+, x#\d+L?, y#\d+, (\d+)\), REPARTITION_BY_NUM.*\n[ :]*\+- MapInArrow", plan)
    labelled = sum(r[i] is not None for r in rows for i in (1, 2))
    assert dealt and int(dealt[1]) == -(-labelled * 3 // 200)


def test_majority_accuracy_without_rows(spark):
    assert selection.majority_accuracy(spark.createDataFrame([], "split string, p string, q string"), ("p",), ("p", "q")).count() == 0
