"""Batch jobs over delivered record lines (``record_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.operators.records import dedupe_records, distinct_records
from recordlens.plans.outputs import materialize
from recordlens.session import cut_lineage, job_folder
from recordlens.sources import lines as rl
from recordlens.sources.layers import LayeredTable
from recordlens.sources.tables import PERSON_COLUMNS, person_records, record_lines, split_people


def parse_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines as typed registry rows; redelivered lines each give a row."""
    return rl.parse_lines(record_lines(spark, folder), keep=("line_id",))


def validate_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines with their reason, written to a quarantine table."""
    return materialize(spark, rl.malformed_lines(record_lines(spark, folder)), "record_line_quarantine")


def _first_texts(rows: DataFrame) -> DataFrame:
    """Each line text's delivery that is first in line order."""
    return rows.groupBy("line_sha").agg(F.min(F.struct("order", "row")).alias("_first")).select("line_sha", "_first.*")


def ingest_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> None:
    """Adds new deliveries to a typed table and a quarantine table.

    Lines with identical text are one delivery; the first in delivery order is
    kept, whichever run it comes with. A run adds a layer with the texts that are
    new or came earlier than the delivery held so far, so loading the same lines
    again adds nothing.
    """
    checked = rl.with_validation(lines).withColumn("line_sha", F.sha2("line", 256)).where(F.col("reason").isNull())
    found = _first_texts(checked.select("line_sha", rl.line_order().alias("order"),
                                        F.struct("line_id", "received_at", *rl.typed_fields()).alias("row")))
    rows, bad = LayeredTable(spark, table), LayeredTable(spark, quarantine)
    held = rows.read()
    if held is not None:
        known = held.groupBy("line_sha").agg(F.min("order").alias("held"))
        found = found.join(known, "line_sha", "left").where("held is null or order < held").drop("held")
    rows.add(found, _first_texts)

    malformed = rl.malformed_lines(lines)
    held = bad.read()
    if held is not None:
        malformed = malformed.join(held.select("line_id"), "line_id", "left_anti")
    bad.add(malformed)


def ingested_lines(spark: SparkSession, table: str) -> DataFrame:
    """The typed rows of an ingest table: one per line text."""
    return _first_texts(LayeredTable(spark, table).read()).select("row.*")


def ingest_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the delivered lines into a typed table (one copy per text) and quarantines bad ones.

    The table stays; another run over the same folder adds only what came since.
    """
    base = job_folder(spark, "record_line_ingest", folder)
    table, quarantine = f"{base}/rows", f"{base}/quarantine"
    ingest_lines(spark, record_lines(spark, folder), table, quarantine)
    return ingested_lines(spark, table)


def latest_lines(lines: DataFrame) -> DataFrame:
    """The last well-formed line of each record in delivery order: record_id, order and row.

    One aggregation keyed by record id takes the maximum of (delivery order,
    fields); partial aggregation keeps one candidate per record per map task.
    """
    parsed = rl.with_validation(lines).where(F.col("reason").isNull())
    return _latest(parsed.select(rl.typed_fields()[0].alias("record_id"), rl.line_order().alias("order"),
                                 F.struct(*rl.typed_fields()[1:]).alias("row")))


def _latest(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("record_id").agg(F.max(F.struct("order", "row")).alias("_last"))
    return latest.select("record_id", "_last.*")


def merge_updates(spark: SparkSession, base: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """Merges lines into the registry table in ``table``: the latest line per record wins, new records are inserted.

    The first run fills the table from ``base`` and the lines. Each later run adds a
    layer with the records that a later line changed; a run without such lines adds
    none. Rows from ``base`` have no order, which is less than any line's.
    """
    registry, latest = LayeredTable(spark, table), latest_lines(lines)
    held = registry.read()
    if held is None:
        # Both sides come dealt out by record id, so the join shuffles neither again.
        known = dedupe_records(base).select("record_id", F.struct(*PERSON_COLUMNS[1:]).alias("known"))
        registry.add(known.join(latest, "record_id", "full_outer").select("record_id", "order", F.coalesce("row", "known").alias("row")))
    else:
        held = held.groupBy("record_id").agg(F.max("order").alias("held"))
        registry.add(latest.join(held, "record_id", "left").where("held is null or order > held").drop("held"), _latest)
    rows = registry.read()
    if registry.n_layers > 1:  # a layer holds each record once
        rows = _latest(rows)
    return rows.select(
        "record_id", "row.*", F.when(F.col("order").isNull(), "base").otherwise("line").alias("source"))


def merge_record_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The registry with the delivered lines merged in; the table stays and later runs go on from it."""
    return merge_updates(spark, person_records(spark, folder), record_lines(spark, folder),
                         f"{job_folder(spark, 'registry', folder)}/records")


def late_lines_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch day: all lines, lines a day or more late, and the worst delay in hours."""
    lines = record_lines(spark, folder).select("file_name", "received_at")
    day = rl.batch_day("file_name")
    # Both instants as microseconds since the epoch, so the session time zone plays no part.
    midnight = F.unix_date(day).cast("bigint") * F.lit(86_400_000_000)
    delay = (F.unix_micros("received_at") - midnight) / F.lit(3_600_000_000.0)
    timed = lines.select(day.alias("batch_day"), delay.alias("delay")).where(F.col("batch_day").isNotNull())
    return timed.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("delay") >= 24).alias("n_late"),
        F.max("delay").alias("max_delay_hours"))


#: Columns whose values drift is watched for.
WATCHED = ("first_name", "last_name", "gender", "birth_city", "reg_city", "reg_district", "addr_city", "addr_district")


def value_drift(known: DataFrame, delivered: DataFrame, columns=WATCHED) -> DataFrame:
    """Distance between the values delivered each month and those known, per column.

    Both sides are reduced to counts of values first. The distance is half the
    summed difference of shares; for values that a month lacks it adds up from the
    known shares that the month doesn't cover, so no month is paired with all values.
    """
    def counts(rows: DataFrame, *keys: str) -> DataFrame:
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(c, F.lit("")).alias("value")) for c in columns]))
        return rows.select(*keys, values.alias("v")).groupBy(*keys, "v.column_name", "v.value").agg(F.count("*").alias("n"))

    before = counts(known)
    before = before.join(before.groupBy("column_name").agg(F.sum("n").alias("total")), "column_name").select(
        "column_name", "value", (F.col("n") / F.col("total")).alias("share"))
    now = cut_lineage(counts(delivered, "month"))
    now = now.join(now.groupBy("month", "column_name").agg(F.sum("n").alias("n_lines")), ["month", "column_name"])
    share = F.coalesce("share", F.lit(0.0))
    return now.join(before, ["column_name", "value"], "left").groupBy("month", "column_name").agg(
        F.max("n_lines").alias("n_lines"), F.sum(F.when(F.col("share").isNull(), F.col("n")).otherwise(0)).alias("n_unseen"),
        ((F.sum(F.abs(F.col("n") / F.col("n_lines") - share)) + F.lit(1.0) - F.sum(share)) / 2).alias("distance"))


def delivery_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far delivered people differ from the training data, per month and column, to see when models need refitting."""
    known = distinct_records(split_people(spark, folder).where("split = 'train'"), *WATCHED)
    day = rl.batch_day("file_name")
    lines = record_lines(spark, folder).where(day.isNotNull()).withColumn("month", F.trunc(day, "month").cast("date"))
    # Lines that repeat all fields within a file count once.
    people = rl.parse_lines(lines, keep=("file_name", "month", "_fields")).distinct()
    return value_drift(known, people)
