"""Delimited files, record lines, ingest, merge and the continuous load."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recordlens.plans import ingest
from recordlens.sources import delimited, layers as layers_module, lines as rl, sinks
from recordlens.sources.layers import LayeredTable
from recordlens.sources.tables import PERSON_COLUMNS, RECORD_LINE_SCHEMA, SPLIT_PEOPLE_SCHEMA
from recordlens.streaming import record_stream as rs

UTC = dt.timezone.utc


def person(record_id, city="CITY_A", first="ARO", extra="<NULL>", id_number="10000000002"):
    # A made-up person with 17 tab-separated fields.
    fields = [str(record_id), id_number, first, "VEXA", "BELI", "DOV", "E", "CITY_B", "5/3/1980",
              "CITY_B", "D_1", city, "D_2", "QUARTER 4", "STREET 9", "12", extra]
    return "\t".join(fields)


def line_rows():
    t = dt.datetime(2018, 1, 1, 8, tzinfo=UTC)

    def day(d):
        return f"incoming/batch_day=2018-01-{d:02d}/part-00000"

    return [
        (1, day(1), 1, t, person(11)),
        (2, day(1), 2, t + dt.timedelta(hours=1), person(12, city="CITY_C")),
        (3, day(1), 3, t + dt.timedelta(hours=2), person(11)),                       # redelivered text
        (4, day(2), 1, t + dt.timedelta(days=1), person(11, city="CITY_D")),       # a move
        (5, day(1), 4, t + dt.timedelta(days=3), person(11, city="CITY_E")),       # late, older batch day
        (6, day(2), 2, t + dt.timedelta(days=1, hours=1), person(13) + "\r"),      # trailing CR
        (7, day(2), 3, t + dt.timedelta(days=1, hours=2), "1\t2\t3"),               # too few fields
        (8, day(2), 4, t + dt.timedelta(days=1, hours=3), person(14) + "\textra"),  # extra field
        (9, day(2), 5, t + dt.timedelta(days=1, hours=4), person("1x4")),           # letter in record_id
        (10, day(2), 6, t + dt.timedelta(days=1, hours=5), ""),                     # empty line
        (11, day(3), 1, t + dt.timedelta(days=2), person(15, first='"ARO')),        # stray quote is text
        (12, day(3), 2, t + dt.timedelta(days=2, hours=1), person(16, id_number="12a")),
        (13, day(3), 3, t + dt.timedelta(days=2, hours=2), person(17, id_number="")),
    ]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(line_rows(), RECORD_LINE_SCHEMA)


def test_validation_reasons(lines):
    got = {r["line_id"]: r["reason"] for r in rl.malformed_lines(lines).collect()}
    assert got == {7: "field_count", 8: "field_count", 9: "bad_record_id", 10: "field_count", 12: "bad_id_number"}


def test_parse_keeps_text_exactly(lines):
    parsed = {r["line_id"]: r for r in rl.parse_lines(lines).collect()}
    assert set(parsed) == {1, 2, 3, 4, 5, 6, 11, 13}
    assert parsed[11]["first_name"] == '"ARO' and parsed[1]["extra"] == "<NULL>"
    assert parsed[6]["extra"] == "<NULL>" and parsed[13]["id_number"] is None


def _line_ids(spark, table) -> list[int]:
    return sorted(r["line_id"] for r in ingest.ingested_lines(spark, table).collect())


def test_ingest_is_idempotent(spark, lines, tmp_path):
    table, quarantine = str(tmp_path / "rows"), str(tmp_path / "quarantine")
    for _ in range(2):
        ingest.ingest_lines(spark, lines, table, quarantine)
        assert _line_ids(spark, table) == [1, 2, 4, 5, 6, 11, 13]
        assert LayeredTable(spark, quarantine).read().count() == 5
        assert LayeredTable(spark, table).n_layers == LayeredTable(spark, quarantine).n_layers == 1


def test_earlier_delivery_of_a_known_text_counts(spark, lines, tmp_path):
    table, quarantine = str(tmp_path / "rows"), str(tmp_path / "quarantine")
    ingest.ingest_lines(spark, lines.where("line_id <> 1"), table, quarantine)
    assert 3 in _line_ids(spark, table)
    ingest.ingest_lines(spark, lines.where("line_id = 1"), table, quarantine)
    assert _line_ids(spark, table) == [1, 2, 4, 5, 6, 11, 13]


def test_interrupted_first_load_is_taken_up(spark, lines, tmp_path):
    table = tmp_path / "rows"
    for name in ("log", "layer-0"):  # what a write leaves that never finished
        (table / name / "_temporary" / "0").mkdir(parents=True)
    ingest.ingest_lines(spark, lines, str(table), str(tmp_path / "quarantine"))
    assert _line_ids(spark, str(table)) == [1, 2, 4, 5, 6, 11, 13]


def test_merge_takes_latest_line_by_batch_day(spark, lines, tmp_path):
    base = spark.createDataFrame([(11, "CITY_Z"), (99, "CITY_Y"), (99, "CITY_Y")], "record_id long, addr_city string")
    for c in PERSON_COLUMNS:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("bigint" if c == "id_number" else "string"))
    table = str(tmp_path / "registry")

    def merge(some):
        return {r["record_id"]: (r["addr_city"], r["source"]) for r in ingest.merge_updates(spark, base, some, table).collect()}

    assert merge(lines.where("line_id < 3"))[11] == ("CITY_A", "line")
    merged = merge(lines)
    assert merged[11] == ("CITY_D", "line")   # the late line does not win
    assert merged[99] == ("CITY_Y", "base") and merged[12] == ("CITY_C", "line")
    assert sorted(merged) == [11, 12, 13, 15, 17, 99]
    layers = LayeredTable(spark, table).n_layers
    assert merge(lines) == merge(lines.where("line_id = 5")) == merged and LayeredTable(spark, table).n_layers == layers


def test_merged_registry_is_read_without_a_shuffle(spark, lines, tmp_path):
    base = spark.createDataFrame([(None, "CITY_N"), (11, None), (99, None), (99, None)], "record_id long, addr_city string")
    base = base.withColumns({c: F.lit(None).cast("bigint" if c == "id_number" else "string") for c in PERSON_COLUMNS if c not in base.columns})
    for some in (lines, lines.where("line_id = 5")):  # the second run changes nothing
        merged = ingest.merge_updates(spark, base, some, str(tmp_path / "registry"))
        assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
        rows = [(r.record_id, r.addr_city, r.source) for r in merged.collect()]
        assert {(None, "CITY_N", "base"), (11, "CITY_D", "line"), (99, None, "base")} < set(rows)
        assert len(rows) == len({r[0] for r in rows}) == 7


def test_many_layers_become_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers_module, "MOST_LAYERS", 3)
    table = LayeredTable(spark, str(tmp_path / "t"))
    for i in range(5):
        table.add(spark.range(i, i + 2), lambda rows: rows.distinct())
    assert table.n_layers == 2 and sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4, 4, 5]


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, RECORD_LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_stream_resumes_without_loss_or_duplicates(spark, lines, tmp_path):
    landing, sink, checkpoint = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "cp")
    rows = line_rows()
    _land(spark, landing, rows[:5], "a")
    source = os.path.join(landing, "*")
    rs.run_to_end(rs.start_ingest(rs.read_line_stream(spark, source, 1), sink, checkpoint))
    rs.run_to_end(rs.start_city_counts(rs.read_line_stream(spark, source, 1), sink + "_c", checkpoint + "_c"))
    _land(spark, landing, rows[5:9], "b")
    _land(spark, landing, rows[9:], "c")
    # Restarted with the same folders: only the new files are read.
    rs.run_to_end(rs.start_ingest(rs.read_line_stream(spark, source, 1), sink, checkpoint))
    rs.run_to_end(rs.start_city_counts(rs.read_line_stream(spark, source, 1), sink + "_c", checkpoint + "_c"))
    streamed = sorted(r["line_id"] for r in rs.ingested_rows(spark, sink).collect())
    assert streamed == [1, 2, 4, 5, 6, 11, 13]
    assert sorted(r["line_id"] for r in rs.quarantined_lines(spark, sink).collect()) == [7, 8, 9, 10, 12]
    cities = {r["addr_city"]: r["n"] for r in rs.city_counts(spark, sink + "_c").collect()}
    assert cities == {"CITY_D": 1, "CITY_C": 1, "CITY_A": 3}


def test_batch_day_counts_stream(spark, tmp_path):
    landing, sink, checkpoint = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "cp")
    _land(spark, landing, line_rows(), "a")
    rs.run_to_end(rs.start_batch_day_counts(rs.read_line_stream(spark, os.path.join(landing, "*")), sink, checkpoint))
    got = {str(r["batch_day"]): (r["n_well_formed"], r["n_malformed"]) for r in rs.batch_day_counts(spark, sink).collect()}
    assert got == {"2018-01-01": (3, 0), "2018-01-02": (2, 4), "2018-01-03": (2, 1)}


def test_malformed_tsv(spark, tmp_path):
    path = tmp_path / "people.tsv"
    # Made-up lines: a stray quote, too few fields, too many fields.
    path.write_text('1\t"A\t\t<NULL>\n2\tB\n3\tC\tx\ty\tz\n')
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.StringType()), T.StructField("d", T.StringType())])
    rows = delimited.read_delimited(spark, str(path), schema, corrupt_column="_corrupt_record").collect()
    got = {r["a"]: (r["b"], r["c"], r["d"], r["_corrupt_record"] is not None) for r in rows}
    assert got == {1: ('"A', None, None, False), 2: ("B", None, None, True), 3: ("C", "x", "y", True)}


def test_text_records_keep_empty_fields(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text('7\t\t"Q\n8\n')
    rows = delimited.read_text_records(spark, str(path), {"id": 0, "empty": 1, "quoted": 2}).collect()
    assert [tuple(r) for r in rows] == [("7", "", '"Q'), ("8", None, None)]


def test_report_and_split_folders_round_trip(spark, tmp_path):
    ranked = spark.createDataFrame([("CITY_A", 1, "TULM", 2, 1), ("CITY_A", 1, "VEXA", 1, 2), ("CITY_B", 2, "ORN", 3, 1)],
                                   "g string, gr int, item string, n long, ir int")
    path = str(tmp_path / "report")
    sinks.write_ranked_report(ranked, path, "g", "item", "n", "gr", "ir", "title")
    text = [r["value"] for r in spark.read.text(path).collect()]
    assert text == ["title", "----------", "CITY_A", "TULM   2", "VEXA   1", "----------", "CITY_B", "ORN   3"]

    people = spark.createDataFrame([(i, "train" if i % 2 else "test") for i in range(10)], "record_id long, split string")
    for c in PERSON_COLUMNS[1:]:
        people = people.withColumn(c, F.lit(None).cast("bigint" if c == "id_number" else "string"))
    people = people.withColumn("first_name", F.lit("ARO"))
    out = str(tmp_path / "splits")
    sinks.write_split_folders(people, out)
    back = delimited.read_splits(spark, {s: f"{out}/split={s}" for s in ("train", "test")})
    assert sorted((r["record_id"], r["split"], r["first_name"], r["last_name"]) for r in back.collect()) == sorted(
        (i, "train" if i % 2 else "test", "ARO", None) for i in range(10))


def test_metrics_append_and_overwrite(spark, tmp_path):
    path = str(tmp_path / "metrics")
    rows = spark.createDataFrame([("train", 0.5), ("test", 0.25)], "split string, accuracy double")
    sinks.write_metrics(sinks.metrics_rows(rows, "run_a", 1.0), path)
    sinks.write_metrics(sinks.metrics_rows(rows, "run_b", 2.0), path)
    assert sinks.read_metrics(spark, path).count() == 4
    sinks.write_metrics(sinks.metrics_rows(rows, "run_c", 3.0), path, "overwrite")
    assert {r["run"] for r in sinks.read_metrics(spark, path).collect()} == {"run_c"}


def test_exact_split_files_keep_odd_text(spark, tmp_path):
    """Made-up values with everything that could end a field, a line or an escape."""
    odd = [None, "", " ", "<NULL>", "\\N", "\\", "\\\\t", "a\tb", "a\nb\r", "\r\n", '"', "\\n", "\\\n", "\u2028\u0085", "\U0001F600", "\\E", "\x00", "1"]
    rows = [(i, None if i % 2 else i, *[odd[(i + k) % len(odd)] for k in range(15)], split)
            for i in range(len(odd)) for split in ("train", "", "a/b=c", "007", "\\E")]
    people = spark.createDataFrame(rows, SPLIT_PEOPLE_SCHEMA)
    sinks.write_exact_split_folders(people, str(tmp_path / "out"))
    back = delimited.read_exact_splits(spark, str(tmp_path / "out"))
    assert back.schema == people.schema
    assert sorted(map(str, back.collect())) == sorted(map(str, people.collect()))
