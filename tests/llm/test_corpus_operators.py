"""Corpus operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from recordlens.llm.components import connected_components
from recordlens.llm.language_id import identify_languages
from recordlens.llm.language_model import score_texts
from recordlens.llm.licenses import TEMPLATES, find_licenses
from recordlens.llm.line_chunks import remove_repeated_chunks
from recordlens.llm.mixture import mix_sources, mixed_documents, shard_quotas, source_targets
from recordlens.llm.quality_ratio import quality_rules
from recordlens.llm.token_store import PerfectHash, WordEncoder, document_keys, tokenize_documents

SCHEMA = "doc_id long, text string, lang string, source string, size long, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"aa": "ka ri to mu ne", "bb": "schl ung ein ver keit", "cc": "eau oux ment é ière"}


def prose(rng: random.Random, lang: str, n: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    made = [(i, prose(rng, lang := "aa bb cc".split()[i % 3], rng.randrange(3, 160)), lang, f"s{i % 4}", 0, "x") for i in range(200)]
    odd = [(500, None, None, None, 0, None), (501, "", "aa", None, 1, ""), (502, " \n\t", "aa", "s1", 1, ""), (503, "1 2 3 !", None, "s1", 1, ""),
           (504, "ka ri " * 6000, "aa", "s2", 1, ""), (None, "ka ri to", "aa", "s2", 1, "")]
    return made + odd + made[:3]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1040)]
    group = {x: x for link in links for x in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    want = {n: c for n, c in group.items() if any(n in link and link[0] != link[1] for link in links)}
    assert {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} == want


def test_languages(docs, rows, empty):
    got = identify_languages(docs, whole=True).collect()
    assert len(got) == len(rows) and identify_languages(empty).count() == 0
    labelled = [r for r in got if r.document.lang and r.held_out and re.search("[a-z]", r.document.text or "")]
    assert sum(r.lang_pred == r.document.lang for r in labelled) >= 0.9 * len(labelled) > 0
    assert {r.lang_pred for r in got if r.doc_id in (500, 501, 502, 503)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)


def test_language_with_long_texts_only(spark):
    rng = random.Random(5)
    made = [(i, prose(rng, lang, 4000 if lang == "bb" else 60), lang) for i in range(60) for lang in ["aa bb".split()[i % 2]]]
    assert min(len(text) for _, text, lang in made if lang == "bb") > 16_384
    got = identify_languages(spark.createDataFrame(made, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: lang for i, _, lang in made}


def test_language_model(docs, rows, empty):
    tokens = {r: [w.lower() for w in WORD.findall(r[1] or "")] + ["\n"] for r in rows}
    held = {r: r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 1 for r in rows}
    count = Counter(w for r in rows if not held[r] for w in tokens[r])
    total, kinds = sum(count.values()), len(count)
    want = sorted((str(r[0]), held[r], len(tokens[r]), sum(w in count for w in tokens[r]), total,
                   round(sum(math.log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens[r]), 5)) for r in rows)
    got = score_texts(docs).collect()
    assert sorted((str(r.doc_id), *tuple(r)[1:5], round(r.base_score, 5)) for r in got) == want
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)
    assert score_texts(empty).count() == 0


def test_language_model_knows_rare_pairs(spark):
    rng = random.Random(8)
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    made = []
    for i in (i for i in range(300) if not held(i)):
        chain = [rng.randrange(4000)]
        while len(chain) < 40:  # two words can follow each word
            chain.append((chain[-1] * 7 + rng.randrange(2)) % 4000)
        made.append((i, " ".join(f"w{n}" for n in chain)))
    times = Counter(pair for _, text in made for pair in zip(text.split(), text.split()[1:]))
    once = [p for p in sorted(times) if times[p] == 1 and p[::-1] not in times][:50]
    ids = [i for i in range(1000, 2000) if held(i)][:100]
    # Texts of two words in an order that occurs once in training, and in the other one.
    asked = [(i, " ".join(p)) for i, p in zip(ids, once + [p[::-1] for p in once])]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(made + asked, "doc_id long, text string")).collect()}
    known, unknown = (sum(score[i] for i in part) for part in (ids[:50], ids[50:]))
    assert known > unknown + 25


def test_mixture(docs, rows, empty):
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and mix_sources(empty).count() == 0
    taken, target, largest = Counter(), {}, defaultdict(int)
    source = {r[0]: r[3] for r in rows}
    for r in got:
        assert r.size == len(WORD.findall(next(x[1] or "" for x in rows if x[0] == r.doc_id))) and r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    assert mixed_documents(docs).columns == docs.columns


def test_targets_and_quotas():
    assert source_targets([100, 100, 100]) == [50, 100, 150]
    capped = source_targets([10, 1, 1000])
    assert capped[1] == 3 and capped[0] == 30 and sum(capped) == pytest.approx(1011)
    quotas = shard_quotas([7, 0, 90, 3], 8)
    assert quotas.sum(0).tolist() == [7, 0, 90, 3] and set(quotas.sum(1)) <= {12, 13} and (quotas >= 0).all()


def test_quality_rules(spark, docs, rows, empty):
    junk = [(900 + i, " ".join(f"{w}%%%" for w in r[1].split()), None, None, 0, "") for i, r in enumerate(rows[:30])]
    trusted = spark.createDataFrame([(i,) for i in range(0, 200, 2)], "doc_id long")
    got = quality_rules(docs.union(spark.createDataFrame(junk, SCHEMA)), trusted).collect()
    texts = {r[0]: r[1] or "" for r in rows + junk}
    for r in got:
        words = WORD.findall(texts[r.doc_id])
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
        if not r.base_failed:
            assert r.kept == (r.doc_id < 900)
    assert quality_rules(empty, trusted).count() == 0


def test_line_chunks(spark, empty):
    rng = random.Random(6)
    line = lambda: prose(rng, "aa", 8)
    passage = [line() for _ in range(14)]
    texts = ["\n".join([line() for _ in range(rng.randrange(4))] + passage * (i % 2) + [line()]) for i in range(10)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "", "\n\n\n\n\n\n"])], "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    for i, text in enumerate(texts):
        if i in (0, 1, 2, 4, 6, 8):
            assert got[i].text == text  # the passage stays where it comes first
        else:
            assert got[i].removed_lines >= 6 and set(text.split("\n")) - set(got[i].text.split("\n")) <= set(passage)
    assert (got[10].text, got[11].text, got[12].text) == ("", "", "\n\n\n\n\n\n")
    assert remove_repeated_chunks(empty).count() == 0


def test_short_repeated_passages_go_whole(spark):
    rng = random.Random(8)
    line = lambda: prose(rng, "bb", 8)
    texts, want = [], []
    for i in range(60):
        passage = [line() for _ in range(2 + i % 5)]
        if i % 2:
            passage[1:1] = [""]
        for again in range(2):
            before, after = ([line() for _ in range(rng.randrange(1, 4))] for _ in range(2))
            texts.append("\n".join(before + passage + after))
            want.append((again, again * len(passage), "\n".join(before + passage * (not again) + after)))
    texts += ["x\nx\nx", "y\ny\ny\ny", "p q\nr", "s\nr\np q"]
    want += [(0, 0, "x\nx\nx"), (1, 2, "y\ny"), (0, 0, "p q\nr"), (0, 0, "s\nr\np q")]
    got = remove_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), least_words=1).orderBy("doc_id").collect()
    assert [(r.removed_chunks, r.removed_lines, r.text) for r in got] == want


def test_code_keeps_its_closing_lines(spark):
    """Made-up functions that share only how they end, and a shared passage of two long lines."""
    ends = ["    }\n  }\n}", "    except Error:\n        pass\n    return None"]
    shared = "\n".join(" ".join(f"w{i}{k}" for i in range(8)) for k in range(2))
    texts = [f"call {name} of {i}\n{end}" for i, end in enumerate(ends) for name in ("a", "b")] + [f"one\n{shared}\ntwo", f"three\n{shared}\nfour"]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string, lines string, gone int")
    got = [r.text for r in remove_repeated_chunks(docs).orderBy("doc_id").collect()]
    assert got == [*texts[:5], "three\nfour", ""]


def test_licenses(spark, docs, empty):
    texts = ["so\nReleased under the MIT License.\nend", "Licensed under the Apache License, Version 2.0.", "my licence plate is lost", None,
             "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\ndocumentation "
             "files (the \"Software\"), to deal in this Software without restriction, including"]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license, r.line) for r in got] == [(0, "MIT", 1), (1, "Apache", 0), (4, "MIT notice", 0)]
    assert got[2].differences == ["the > this"]
    assert find_licenses(docs).count() == find_licenses(empty).count() == 0


def test_licenses_in_comments_mid_line_and_wrapped(spark):
    notice = TEMPLATES["GPL notice"].replace("*", "2").split()
    wrapped = lambda sign: "\n".join(sign + " ".join(notice[i:i + 9]) for i in range(0, len(notice), 9))
    texts = ["# Released under the MIT License", "some words before it. Released under the MIT License. Licensed under CC BY 4.0 and more",
             f"/*\n{wrapped(' * ')}\n */", wrapped("dnl "), "x\n// This Source Code\n// Form is subject to the terms of the Mozilla\n// Public License, v. 2.0.",
             "so: This is free and\nunencumbered software released\ninto the public domain.", "well, " + " ".join(["That", *notice[1:]]),
             "Released under the terms of a license",
             "Licensed under an Apache License, Version 2.0. Released under the MIT License."]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.line, len(r.differences)) for r in got) == [
        (0, "MIT", 0, 0), (1, "CC-BY", 0, 0), (1, "MIT", 0, 0), (2, "GPL notice", 1, 0), (3, "GPL notice", 0, 0), (4, "MPL", 1, 0),
        (5, "Public domain", 0, 0), (6, "GPL notice", 0, 1), (8, "Apache", 0, 1), (8, "MIT", 0, 0)]


def test_short_licence_notices_and_headings(spark):
    found = {"// SPDX-License-Identifier: Apache-2.0": "Apache", "# SPDX-License-Identifier: (GPL-2.0-only OR MIT)": "GPL",
             "This project is licensed under the MIT License": "MIT", "Licensed under the MIT license.": "MIT", "## MIT License\n\nCopyright": "MIT",
             "words\n\nThe MIT License (MIT)\n": "MIT", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL", "Mozilla Public License Version 2.0\n": "MPL",
             "It is distributed under the GNU Affero General Public License": "AGPL", "Distributed under the Boost Software License, Version 1.0.": "BSL",
             "Licensed under the GNU Lesser General Public License": "LGPL", "released under the CC0 license": "CC0"}
    mentions = ["We compare the MIT License with the Apache License.", "many prefer the\nMIT License", "the license identifier was lost",
                "MIT License is a short text", "under the GNU General Public License there are duties", "\n\n", "MIT License."]
    texts = [*found, *mentions]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(found.values()))


def test_token_store(docs, rows, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, want = Tokenizer.from_file(file), 0, []
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((r[0], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted((tuple(r) for r in tokenize_documents(docs, file).collect()), key=lambda r: r[1]) == want
    assert tokenize_documents(empty, file).count() == 0


def test_many_new_words_are_encoded_in_bounded_calls():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    asked, encode = [], encoder._encode
    encoder._encode = lambda text: asked.append(len(text.split())) or encode(text)
    rng = random.Random(5)
    text = " ".join("".join(rng.choice("abcdefgh") for _ in range(7)) + rng.choice(["", ",", "0"]) for _ in range(40_000))  # made-up words
    want = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, f"<u{encoder.width}")
    assert encoder([text.encode()]) == [want.tobytes()]
    assert max(asked) <= encoder.WORDS_AT_ONCE


def test_words_are_not_encoded_again_after_many_others():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    made = [bytes(w) for w in itertools.islice(itertools.product(b"abcdefghijklmnopqrstuvwxyzAB", repeat=4), 510_000)]  # made-up words
    first, then = b" ".join(made[:255_000]), b" ".join(made[255_000:])
    ids, _ = encoder([first, b""]), encoder([then])
    encode, asked = encoder._encode, []
    encoder._encode = lambda text: asked.extend(text.split()) or encode(text)
    assert encoder([b"", first, b" \n"]) == [b"", ids[0], b""]
    assert not set(asked) - {encoder.BETWEEN}


def test_perfect_hash():
    keys = document_keys(np.arange(5000) // 2, np.arange(5000) % 2)
    assert sorted(PerfectHash.build(keys)(keys)) == list(range(5000))
    assert len(PerfectHash.build(keys[:0])(keys[:0])) == 0
