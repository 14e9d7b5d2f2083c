"""Jobs on rows at the edges: empty text, copies, line ends in dates, impossible days, one category."""

from __future__ import annotations

import datetime

import pytest

from recordlens.plans import classifiers, descriptive, ingest, quality, registry, splits
from recordlens.sources.tables import PERSON_COLUMNS

KINDS = ", ".join(f"{c} {'long' if c in ('record_id', 'id_number') else 'string'}" for c in PERSON_COLUMNS)


@pytest.fixture
def table(spark, tmp_path):
    """Writes made-up rows, given by the columns that matter, as a table of a folder."""
    def write(name: str, rows: list[dict], extra: str = "") -> str:
        schema = KINDS + extra
        names = [c.split()[0] for c in schema.split(", ")]
        spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_empty_names_have_no_characters(spark, table):
    folder = table("person_records", [{"record_id": 1, "first_name": "", "last_name": ""}, {"record_id": 2, "first_name": "Aİ"}])
    assert [(r.record_id, r.character) for r in descriptive.name_characters(spark, folder).orderBy("position").collect()] == [(2, "A"), (2, "İ")]
    assert {r.character for r in descriptive.top_name_characters(spark, folder).collect()} == {"A", "İ"}


def test_date_parts_with_line_ends_are_missing(spark, table):
    folder = table("person_records", [{"record_id": i, "birth_date": d} for i, d in enumerate(["5/3/1980\r", "5/3/1980\u0085", "5/3/1980"])])
    years = {r.record_id: r.year for r in descriptive.birth_date_parts(spark, folder).collect()}
    assert years == {0: None, 1: None, 2: 1980}


def test_report_keeps_a_city_without_names(spark, table):
    folder = table("person_records", [{"record_id": i, "addr_city": "A"} for i in range(3)] + [{"record_id": 9, "addr_city": "B", "last_name": "X"}])
    lines = [r.text for r in descriptive.ranked_report_text(spark, folder).orderBy("line_no").collect()]
    assert lines[1:] == ["-" * 10, "A", "-" * 10, "B", "X   1"]


def test_copies_of_split_rows_count_once(spark, table):
    rows = [{"record_id": 1, "split": s} for s in ("train", "train", "test")] + [{"record_id": 2, "split": "test"}]
    folder = table("split_people", rows, ", split string")
    assert splits.preview_split_rows(spark, folder).count() == 3
    assert [(r.record_id, r.n_rows) for r in splits.split_leakage_check(spark, folder).collect()] == [(1, 2)]


def test_one_district_predicts_from_the_priors(spark, table):
    rows = [{"record_id": i, "reg_city": "A" if i % 3 else "B", "reg_district": "D", "split": "train"} for i in range(9)]
    folder = table("split_people", rows, ", split string")
    assert [r.accuracy for r in classifiers.predict_reg_city(spark, folder).where("split = 'train'").collect()] == [pytest.approx(2 / 3)]


def test_impossible_batch_day_and_second_run(spark, tmp_path):
    line = "\t".join(["1", "", *["x"] * 15])
    rows = [(1, f"incoming/batch_day={d}/part-0", i, datetime.datetime(2018, 3, 1), f"{line}{i}") for i, d in enumerate(["2018-02-31", "2018-02-28"])]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no int, received_at timestamp, line string").write.parquet(f"{tmp_path}/record_lines.parquet")
    assert [r.n_lines for r in ingest.late_lines_by_batch(spark, str(tmp_path)).collect()] == [1]
    assert [ingest.ingest_record_lines(spark, str(tmp_path)).count() for _ in range(2)] == [2, 2]


def test_quality_report_shuffles_no_texts(spark, table):
    folder = table("person_records", [{"record_id": 1, "extra": " x"}] * 2 + [{"record_id": 2, "extra": ""}])
    report = quality.person_record_quality_report(spark, folder)
    row = report.where("column_name = 'extra'").first()
    assert (row.n_records, row.n_null, row.n_empty, row.n_edge_space) == (2, 0, 1, 1)
    exchanges = [x for x in report._jdf.queryExecution().executedPlan().toString().split("\n") if "hashpartitioning" in x]
    assert exchanges and not any("extra#" in x for x in exchanges)


def test_completed_genders_read_whole_records_once(spark, table, monkeypatch):
    people = [(1, "ADA", "K"), (1, "ADA", "K"), (2, "ADA", "K"), (3, "ADA", "K"), (4, "BEN", "E"), (5, "ADA", None), (5, "ADA", None),
              (6, None, None), (7, "NEW", None), (8, None, "E")]
    folder = table("person_records", [dict(zip(("record_id", "first_name", "gender"), p)) for p in people])
    plans, write = [], registry.materialize
    monkeypatch.setattr(registry, "materialize", lambda spark, df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(spark, df, name))
    found = {r.record_id: (r.gender, r.source, r.probability) for r in registry.complete_missing_genders(spark, folder).collect()}
    assert found == {**{i: ("K", "given", None) for i in (1, 2, 3)}, **{i: ("E", "given", None) for i in (4, 8)},
                     5: ("K", "name", pytest.approx(16 / 21)), 6: (None, "unknown", None), 7: (None, "unknown", None)}
    assert sum("FileScan" in line and "street" in line for line in plans[0].split("\n")) == 1
