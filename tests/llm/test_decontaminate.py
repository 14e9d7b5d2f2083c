"""Search for benchmark items, with items planted in made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa

from recordlens.llm.decontaminate import ItemIndex, edit_distance, find_leaks, without_leaks


def test_edit_distance_equals_table():
    rng = random.Random(1)
    for _ in range(200):
        item, text = (bytes(rng.choice(b"abc") for _ in range(rng.randrange(low, 12))) for low in (1, 0))
        row = [0] * (len(text) + 1)  # a stretch may begin anywhere
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert edit_distance(item, text) == min(row)


def test_small_benchmarks_take_little_memory():
    index = ItemIndex([1], pa.array(["one made up question of eight words only"]))
    assert sum(maybe.nbytes for maybe in index.maybe) < 100_000


def test_finds_planted_items_and_spares_others(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [prose(rng.randrange(12, 60)) for _ in range(40)]
    docs, planted = [], set()
    for i in range(240):
        text = prose(rng.randrange(5, 300))
        if i % 3 == 0:
            k = rng.randrange(len(items))
            words = items[k][:]
            for _ in range(len(words) // 12 if i % 2 else 0):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            at = rng.randrange(len(text))
            text[at:at] = [w.upper() for w in words]
            planted.add((i, k))
        docs.append((i, "\n".join([" ".join(text[:9]), " ".join(text[9:])]), "kept"))
    docs += [(900, None, None), (901, "", "x"), (None, " ".join(items[0]), "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(99, None), (98, "too short")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert (None, 0) in found and found - {(None, 0)} <= planted
    assert len(found) >= 0.97 * len(planted)
    left = without_leaks(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in found}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_finds_all_items_with_a_fifth_of_the_words_misspelt(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(5, 9)))
    items, docs = [], []
    for length in (5, 6, 7, 9, 12, 20, 36, 60):
        for share in (0, 0.12, 0.2):
            for _ in range(12):
                item = [word() for _ in range(length)]
                copy = item[:]
                for k in rng.sample(range(length), int(share * length)):
                    copy[k] = "x" + copy[k][1:]  # a wrong letter, made up for the test
                docs.append((len(items), " ".join([word() for _ in range(rng.randrange(9))] + copy + [word() for _ in range(9)])))
                items.append((len(items), " ".join(item)))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(len(items))}
