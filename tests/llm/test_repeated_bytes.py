"""Removal of repeated byte strings, against a count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from recordlens.llm.repeated_bytes import remove_repeated_bytes


def brute(texts: list[str | None], length: int) -> list[tuple]:
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(r), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(r, gone) if not g)).hexdigest()))
    return out


def made_up_texts(seed: int = 3) -> list[str | None]:
    """Texts invented for the test: shared passages of lengths around the limit, copies, repeats, gaps."""
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choice("abcdefgé \n") for _ in range(n))
    passages = [noise(n) for n in (150, 190, 199, 200, 201, 230, 260, 320, 700)]
    texts = [None, "", "short", "la " * 300, "x" * 450, *(noise(rng.randrange(900)) for _ in range(10))]
    for _ in range(60):
        text = noise(rng.randrange(120))
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            text += p[rng.randrange(40):] + noise(rng.randrange(60))
        texts.append(text)
    near = list(noise(1500))
    for _ in range(12):  # near copies, each with a few changed letters
        copy = near[:]
        for _ in range(4):
            copy[rng.randrange(len(copy))] = "#"
        texts.append("".join(copy))
    return texts + texts[20:30]


def test_equals_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_bytes(docs.repartition(5), 200).collect()}
    want = brute(texts, 200)
    assert got == dict(enumerate(want))
    assert any(w[2] > 1 for w in want)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_bytes(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "ab" * 40 + "c" * 30 + "d" * 100)] * 2 + [(None, "e" * 150 + "f" * 100)]
    got = sorted(remove_repeated_bytes(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert [(r.doc_id, r.n_removed) for r in got] == [(1, 210), (1, 210), (None, 0)]
