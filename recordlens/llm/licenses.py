"""Search for licence notices by how well a template explains a passage.

A notice within the accepted differences has some part of its template's wording
unchanged, so wherever such a part stands, in mid-line, wrapped or behind comment
signs, a passage begins that may be the notice. It is compressed alone and with each licence's wording as dictionary; the
more a template shrinks it, the more of its wording they share. The best few
templates are then compared with the passage word by word, which confirms the
licence and lists every difference in wording. A licence's name alone counts only
as a heading: texts that merely mention a licence have no notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache, reduce

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices as projects write them. ``*`` stands for any word, such as a year or a version.
TEMPLATES = {
    "Apache": "Licensed under the Apache License, Version *",
    "BSL notice": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                  "accompanying documentation covered by this license",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "CC0 notice": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "CC-BY": "Licensed under CC BY *",
    "CC-BY-NC": "Licensed under CC BY-NC *",
    "CC-BY-SA": "Licensed under CC BY-SA *",
    "GPL": "This work is licensed under the GNU General Public License, version *",
    "GPL notice": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published by the Free Software Foundation; either version * of the License, or (at your "
                  "option) any later version",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "LGPL": "This work is licensed under the GNU Lesser General Public License, version *",
    "MIT": "Released under the MIT License",
    "MIT notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the \"Software\"), to deal in the Software without restriction",
    "MPL": "This Source Code Form is subject to the terms of the Mozilla Public License, v. *",
    "Public domain": "This is free and unencumbered software released into the public domain",
}
#: Licences' names in sentences and headings, by their standard identifier without its version.
NAMES = {
    "AGPL": ("GNU Affero General Public License",),
    "Apache": ("Apache License",),
    "BSD": ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License"),
    "BSL": ("Boost Software License",),
    "CC0": ("CC0 License", "Creative Commons Zero License"),
    "EPL": ("Eclipse Public License",),
    "GPL": ("GNU General Public License",),
    "ISC": ("ISC License",),
    "LGPL": ("GNU Lesser General Public License",),
    "MIT": ("MIT License",),
    "MPL": ("Mozilla Public License",),
    "Zlib": ("zlib License",),
}
#: What puts a work under a licence, before the licence's name.
GRANTS = ("Licensed under the", "Released under the", "Distributed under the", "Available under the")
#: The standard one-line notice, which names a licence by its identifier.
IDENTIFIER = "SPDX-License-Identifier: *"
#: Templates compared word by word for each passage, and the largest share of words that may differ.
COMPARED, MOST_DIFFERENT = 6, 0.15
#: No word may differ from templates with fewer words, unless they have a ``*``.
SHORT = 12

#: A word without the comment and markup signs around it, and the comment signs that are words.
_WORD = re.compile(r"[^\s#*/;%<>!|=+~_`\\-](?:\S*[^\s#*/;%<>!|=+~_`\\-])?")
_SIGN_WORD = re.compile(r"^[ \t]*(?:dnl|@?rem)[ \t]", re.IGNORECASE | re.MULTILINE)

_RESULT = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("line", pa.int32()), ("reduction", pa.float64()),
                     ("differences", pa.list_(pa.string())), ("passage", pa.string())])


def _words(text: str) -> list[str]:
    return [w for w in (x.strip(".,;:()\"'").lower() for x in text.split()) if w]


def most_changed(want: list[str]) -> int:
    """Words of a template that may differ."""
    return int(MOST_DIFFERENT * len(want)) if len(want) >= SHORT or "*" in want else 0


def unchanged_parts(template: str) -> list[list[tuple[int, str]]]:
    """Words of a template with their places, in so many parts that accepted differences can't touch all."""
    want = _words(template)
    fixed = [(i, w) for i, w in enumerate(want) if w != "*"]
    n = min(most_changed(want) + 1, len(fixed))
    return [fixed[len(fixed) * k // n:len(fixed) * (k + 1) // n] for k in range(n)]


def _rarest(part: list[tuple[int, str]]) -> tuple[int, str]:
    """The longest word of a part, which few texts have."""
    return max(part, key=lambda x: len(x[1]))


def differences(template: str, passage: str) -> tuple[list[str], float]:
    """Changes of wording from template to passage, and the share of words they touch; ``*`` fits any word."""
    want, have = _words(template), _words(passage)
    have = ["*" if i < len(want) and want[i] == "*" else w for i, w in enumerate(have)]
    found, changed = [], 0
    for kind, a, b, c, d in SequenceMatcher(None, want, have, autojunk=False).get_opcodes():
        if kind != "equal" and not (b == len(want) and a == b):  # words after the notice aren't part of it
            found.append(f"{' '.join(want[a:b]) or '-'} > {' '.join(have[c:d]) or '-'}")
            changed += max(b - a, d - c)
    return found, changed / max(len(want), 1)


def wordings() -> dict[str, str]:
    """The licence that each known wording of a notice stands for."""
    grants = {f"{grant} {name}": licence for licence, names in NAMES.items() for name in names for grant in GRANTS}
    return grants | {text: licence for licence, text in TEMPLATES.items()} | {IDENTIFIER: "identifier"}


def heading(words: list[str]) -> str | None:
    """The licence that a heading of these normalised words names, with or without its version or short form."""
    words = words[1:] if words[:1] == ["the"] else words
    for licence, names in NAMES.items():
        for name in map(_words, names):
            rest = words[len(name):]
            if words[:len(name)] == name and all(w in ("version", licence.lower()) or re.fullmatch(r"v?[0-9.]+", w) for w in rest):
                return licence
    return None


class Matcher:
    """Names the licence of a passage; equal passages are compared once."""

    def __init__(self, texts: dict[str, str]):
        self.licences = texts
        self.sizes = {text: len(text.split()) for text in texts}
        self.limits = {text: most_changed(_words(text)) / size for text, size in self.sizes.items()}
        self.longest = max(self.sizes.values())
        make = lambda **k: zstandard.ZstdCompressor(level=19, write_content_size=False, write_checksum=False, write_dict_id=False, **k)
        self.alone = make()
        self.given = {}
        for text in texts:
            wording = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.given[text] = make(dict_data=wording)
        self.match = lru_cache(100_000)(self._match)
        self.parts: dict[str, list] = {}
        for text in texts:
            parts = unchanged_parts(text)
            for part in parts:
                place, word = _rarest(part)
                # Words added or left out before a part move the notice's beginning.
                moved = len(parts) - 1 if part[0][0] else 0
                self.parts.setdefault(word, []).append((place, part, range(-moved, moved + 1)))

    def starts(self, words: list[str]) -> list[int]:
        """Where in a text's normalised words a notice may begin."""
        found = set()
        for at, word in enumerate(words):
            for place, part, moves in self.parts.get(word, ()):
                begin = at - place
                if begin + part[0][0] >= 0 and begin + part[-1][0] < len(words) and all(words[begin + i] == w for i, w in part):
                    found.update(begin + k for k in moves if begin + k >= 0)
        return sorted(found)

    def notices(self, text: str) -> Iterator[tuple[str, int, float, list[str], str]]:
        """Licence, line, size reduction, differences and wording of each notice in ``text``."""
        words, places, above = [], [], []
        text = _SIGN_WORD.sub("", text)
        for no, line in enumerate(text.split("\n")):
            here = [w for w in _WORD.findall(line) if _words(w)]
            if here and not above and len(here) < SHORT and not here[-1].endswith((".", ",")) and (name := heading(_words(" ".join(here)))):
                yield name, no, self.reduction(" ".join(here), f"{GRANTS[0]} {NAMES[name][0]}"), [], " ".join(here)
            above = here
            words += here
            places += [no] * len(here)
        open_, starts = 0, self.starts([_words(w)[0] for w in words])
        passage = lambda start: self.match(" ".join(words[start:start + self.longest]))
        for k, start in enumerate(starts):
            if start < open_ or not (best := passage(start)):
                continue
            reach = start + round(best[0] * self.sizes[best[1]])
            for later in starts[k + 1:]:  # the same notice may fit better from a few words on
                if later > reach:
                    break
                if (other := passage(later)) and other[0] < best[0]:
                    best, start = other, later
            _, template, gain, changes, block = best
            name = self.licences[template]
            if template == IDENTIFIER:
                name = re.sub(r"-[0-9].*", "", block.split()[-1].strip("()\"',"))
            yield name, places[start], gain, changes, block
            open_ = start + len(block.split())

    def reduction(self, block: str, template: str) -> float:
        """Share of the block's compressed size that the template saves."""
        if template not in self.given:
            return 0.0
        raw = block.lower().encode()
        before = len(self.alone.compress(raw))
        return (before - len(self.given[template].compress(raw))) / before

    def _match(self, passage: str) -> tuple[float, str, float, list[str], str] | None:
        """Share of differing words, template, size reduction, differences and wording of the notice that ``passage`` begins with."""
        words, best = passage.split(), None
        ranked = [(self.reduction(block, text), text, block) for text, size in self.sizes.items() if (block := " ".join(words[:size]))]
        for gain, text, block in sorted(ranked, reverse=True)[:COMPARED]:
            found, share = differences(text, block)
            # Of two that fit alike, the longer one says more.
            if share <= self.limits[text] + 1e-9 and (best is None or (share, -self.sizes[text]) < (best[0], -self.sizes[best[1]])):
                best = share, text, gain, found, block
        return best


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """One row for each licence notice in a text.

    Columns: doc_id, license, line (from 0), reduction (share of the passage's
    compressed size that the template saves), differences in wording, passage.
    A notice may begin anywhere in a line and run over several; comment signs are
    no part of it. A licence's name counts where it stands alone on a line that
    begins the text or follows an empty line. Texts without a notice, and NULL, have
    no row. ``templates`` gives the wording of each licence to look for in place of
    :func:`wordings`.
    """
    known = {text: name for name, text in templates.items()} if templates else wordings()
    # A text with a notice has all the words of some unchanged part; nearly all parts speak of a license.
    parts = {tuple(sorted({w for _, w in part}, key=lambda w: (-len(w), w))) for text in known for part in unchanged_parts(text)}
    needed = {("license",)} | {part for part in parts if not any("license" in w for w in part)}
    has = lambda text: reduce(Column.__or__, [reduce(Column.__and__, [F.contains(text, F.lit(w)) for w in part]) for part in sorted(needed)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(known)
        for batch in batches:
            out = [(doc_id, *notice) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                   for notice in matcher.notices(text)]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out) if out else [[]] * 6, _RESULT)], schema=_RESULT)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.exists(F.array(F.lower("text")), has))
            .mapInArrow(run, "doc_id long, license string, line int, reduction double, differences array<string>, passage string"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
