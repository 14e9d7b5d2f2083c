"""Streaming jobs over delivered record lines.

Each job reads ``record_lines`` as a file stream, runs until everything
available is processed (``availableNow``), and returns its final state read from
its sink. The sink and checkpoint folders live under the shared work folder and
follow from the source folder, so a stopped job resumes when it is started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.models import bayes
from recordlens.models import features as feats
from recordlens.operators.records import distinct_records
from recordlens.session import cut_lineage, job_folder
from recordlens.sources.layers import LayeredTable
from recordlens.sources.tables import split_people, table_path
from recordlens.streaming import record_stream as rs


def _folders(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    base = job_folder(spark, name, folder)
    return f"{base}/sink", f"{base}/checkpoint"


def ingest_record_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows loaded continuously: one per distinct well-formed line text."""
    sink, checkpoint = _folders(spark, "record_stream_ingest", folder)
    lines = rs.read_line_stream(spark, table_path(folder, "record_lines"))
    rs.run_to_end(rs.start_ingest(lines, sink, checkpoint))
    return rs.ingested_rows(spark, sink)


def stream_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running people per residence city, each person in the city of their latest line."""
    sink, checkpoint = _folders(spark, "record_stream_cities", folder)
    lines = rs.read_line_stream(spark, table_path(folder, "record_lines"))
    rs.run_to_end(rs.start_city_counts(lines, sink, checkpoint))
    return rs.city_counts(spark, sink)


def stream_lines_per_batch_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct delivered lines per batch day, well-formed and malformed, late ones included."""
    sink, checkpoint = _folders(spark, "record_stream_batch_days", folder)
    lines = rs.read_line_stream(spark, table_path(folder, "record_lines"))
    rs.run_to_end(rs.start_batch_day_counts(lines, sink, checkpoint))
    return rs.batch_day_counts(spark, sink)


def _district_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Most probable residence city per district, and without one, learned from the training rows."""
    people = split_people(spark, folder).where("split = 'train' and addr_city is not null")
    people = distinct_records(people, "addr_city", "addr_district")
    counts = cut_lineage(people.groupBy("addr_city", "addr_district").agg(F.count("*").alias("n")))
    districts = feats.one_hot(counts, "addr_district", weight="n", drop_last=False)
    model = bayes.fit(districts.transform(counts), "addr_city", districts.dimension)
    # Delivered lines write a missing district as empty text, which tells nothing.
    asked = counts.select("addr_district").where("addr_district <> ''").union(spark.range(1).select(F.lit(None).cast("string"))).distinct()
    asked = cut_lineage(districts.transform(asked))
    return bayes.join_lists(asked, bayes.score(model, asked), ["features"]).select("addr_district", "predicted", "probability")


def stream_addr_city_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line's residence city beside the one that its district speaks for.

    The model is fitted before the stream first starts and kept beside its
    progress, so a resumed stream goes on with the same model.
    """
    base = job_folder(spark, "record_stream_scores", folder)
    model = LayeredTable(spark, f"{base}/model")
    if model.read() is None:
        model.replace(_district_verdicts(spark, folder))
    lines = rs.read_line_stream(spark, table_path(folder, "record_lines"))
    rs.run_to_end(rs.start_city_scores(lines, model.read(), f"{base}/sink", f"{base}/checkpoint"))
    return rs.city_scores(spark, f"{base}/sink")
