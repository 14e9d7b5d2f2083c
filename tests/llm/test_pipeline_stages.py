"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from corpus_pipeline import one_of_each_group


def test_near_copies_with_two_changed_words_go(spark):
    words = [f"w{i}" for i in range(100)]
    near = [f"x{i}" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 five-word shingles are shared
    far = [f"y{i}" if i in (20, 50, 80) else w for i, w in enumerate(words)]  # 81 of 111
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))], "doc_id long, text string")
    assert sorted(r.doc_id for r in one_of_each_group(spark, docs, "").collect()) == [1, 3]
