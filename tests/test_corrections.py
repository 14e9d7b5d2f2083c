"""Spelling corrections against a comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata

import duckdb

from recordlens.operators.corrections import spelling_corrections
from recordlens.plans import registry

SPACES = "\t\n\x0b\x0c\r \x85      　" + "".join(map(chr, range(0x2000, 0x200B)))


def within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def all_pairs(counts: dict[str, int]) -> set[tuple]:
    form = {name: unicodedata.normalize("NFC", name) for name in counts}
    common = sorted((name for name in counts if counts[name] >= 20), key=lambda name: (-counts[name], name))
    found = set()
    for name, n in counts.items():
        best = next((c for c in common if counts[c] >= 20 * n and within_one_edit(form[name], form[c])), None)
        if best is not None:
            found.add((name, n, best, counts[best]))
    return found


def test_corrections_equal_all_pairs(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choices("abç ", k=rng.randrange(1, 6))): rng.choice((1, 2, 3, 20, 40, 60, 900)) for _ in range(400)}
    counts |= {"x" * 3000: 30, "x" * 3001: 1, "ab" * 50: 40, "ba" * 50: 1}
    values = spark.createDataFrame([(name, name, n) for name, n in counts.items()], "value string, spelling string, n long")
    assert {tuple(r) for r in spelling_corrections(values).collect()} == all_pairs(counts)
    assert spelling_corrections(values.where("n < 0")).count() == 0


def test_family_names_equal_all_pairs(spark, sf001, odd, tmp_path):
    # Made-up names: composed and decomposed letters, a stray space, only white space.
    made = tmp_path / "made"
    made.mkdir()
    names = ["Çınar"] * 40 + ["Çınar", "Çınar ", "Cinar", "　", "", None]
    spark.createDataFrame(list(enumerate(names)), "record_id long, last_name string").write.parquet(str(made / "person_records.parquet"))
    for folder in (sf001, odd, str(made)):
        path = f"{folder}/person_records.parquet" + ("/*.parquet" if folder == str(made) else "")
        rows = duckdb.sql(f"SELECT last_name, count(DISTINCT record_id) FROM '{path}' WHERE last_name IS NOT NULL GROUP BY 1").fetchall()
        expected = all_pairs({name: n for name, n in rows if name.strip(SPACES)})
        result = registry.last_name_corrections(spark, folder)
        assert result.columns == ["last_name", "n", "correction", "n_correction"]
        assert {tuple(r) for r in result.collect()} == expected
        assert expected
