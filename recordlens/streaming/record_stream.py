"""Continuous loading of delivered record lines with Structured Streaming.

Lines are read as a file stream. Each job keeps its progress (source offsets and
operator state) in a checkpoint folder, and writes every micro-batch to its own
``batch=<id>`` folder of a Parquet sink with ``overwrite``: a batch replayed after
a failure or restart rewrites the same folder, so the sink holds every batch
exactly once. The final answer is read from the sink.

Deduplication and "latest line per record" are streaming aggregations keyed by
line text or record id. Their state lives in the state store (RocksDB is the
right provider at scale) and only changed keys are emitted, in update mode.
Because the keys' minima or maxima are merged again when the sink is read, the
result is exact even when lines arrive out of delivery order.
"""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordlens.sources import lines as rl
from recordlens.sources.tables import PERSON_COLUMNS, RECORD_LINE_SCHEMA

TYPED_COLUMNS = ("line_id", "received_at", *PERSON_COLUMNS)


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of record lines from Parquet files landing in ``path``.

    ``path`` is a folder, a glob, or a single Parquet file (read as a one-file glob).
    """
    source = path
    if not any(ch in path for ch in "*?[") and path.endswith(".parquet"):
        source = _glob.escape(path[:-len(".parquet")]) + "[.]parquet"
    reader = spark.readStream.schema(RECORD_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
    return write


def _start(updates: DataFrame, sink: str, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = (updates.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _with_order(lines: DataFrame) -> DataFrame:
    return rl.with_validation(lines).withColumns({
        "line_sha": F.sha2(F.col("line"), 256),
        "batch_day": rl.batch_day("file_name"),
    })


# ---------------------------------------------------------------- typed load

def start_ingest(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Starts the typed load: first delivery per line text to ``<sink>/rows``, bad lines to ``<sink>/quarantine``."""
    checked = _with_order(lines)
    good = checked.where(F.col("reason").isNull())
    candidate = F.struct(F.struct("batch_day", "received_at", "line_id").alias("order"),
                         F.struct("line_id", "received_at", *rl.typed_fields()).alias("row"))
    firsts = good.groupBy("line_sha").agg(F.min(candidate).alias("first"))
    rows_q = _start(firsts, f"{sink}/rows", f"{checkpoint}/rows", "update", available_now)
    bad = checked.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason", "line")
    bad_q = _start(bad, f"{sink}/quarantine", f"{checkpoint}/quarantine", "append", available_now)
    return [rows_q, bad_q]


def ingested_rows(spark: SparkSession, sink: str) -> DataFrame:
    """Final typed rows: one per distinct well-formed line text, its first delivery."""
    updates = spark.read.parquet(f"{sink}/rows")
    firsts = updates.groupBy("line_sha").agg(F.min("first").alias("first"))
    return firsts.select(*[F.col(f"first.row.{c}").alias(c) for c in TYPED_COLUMNS])


def quarantined_lines(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/quarantine").drop("batch")


# ---------------------------------------------------------------- running city counts

def start_city_counts(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps each record's latest well-formed line (delivery order) as streaming state."""
    good = _with_order(lines).where(F.col("reason").isNull())
    fields = rl.typed_fields()
    candidate = F.struct(F.struct("batch_day", "received_at", "line_id").alias("order"),
                         fields[PERSON_COLUMNS.index("addr_city")].alias("addr_city"))
    latest = good.groupBy(fields[0].alias("record_id")).agg(F.max(candidate).alias("latest"))
    return _start(latest, sink, checkpoint, "update", available_now)


def city_counts(spark: SparkSession, sink: str) -> DataFrame:
    """People per residence city, each counted in the city of their latest line."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy("record_id").agg(F.max("latest").alias("latest"))
    cities = latest.select(F.col("latest.addr_city").alias("addr_city")).where(F.col("addr_city") != "")
    return cities.groupBy("addr_city").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- lines per batch day

def start_batch_day_counts(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps, per distinct line text, its first delivery (arrival, then line id) and batch day."""
    checked = _with_order(lines).where(F.col("batch_day").isNotNull())
    candidate = F.struct("received_at", "line_id", "batch_day", F.col("reason").isNull().alias("well_formed"))
    firsts = checked.groupBy("line_sha").agg(F.min(candidate).alias("first"))
    return _start(firsts, sink, checkpoint, "update", available_now)


def batch_day_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Well-formed and malformed distinct lines per batch day of their first delivery."""
    updates = spark.read.parquet(sink)
    firsts = updates.groupBy("line_sha").agg(F.min("first").alias("first"))
    return firsts.groupBy(F.col("first.batch_day").alias("batch_day")).agg(
        F.count_if(F.col("first.well_formed")).alias("n_well_formed"),
        F.count_if(~F.col("first.well_formed")).alias("n_malformed"))


# ---------------------------------------------------------------- scored cities

def start_city_scores(lines: DataFrame, verdicts: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Gives every well-formed line the city that its district speaks for.

    ``verdicts`` is a fitted model's answer per district: addr_district,
    predicted and probability, with a NULL district for unknown ones. Lines are
    scored batch by batch without state.
    """
    good = rl.with_validation(lines).where(F.col("reason").isNull())
    fields = {c: f for c, f in zip(PERSON_COLUMNS, rl.typed_fields())}
    scored = good.select("line_id", fields["addr_city"], fields["addr_district"]).join(
        verdicts.where("addr_district is not null"), "addr_district", "left")
    # One row: what the model says without a known district.
    other = verdicts.where("addr_district is null").select(F.col("predicted").alias("_city"), F.col("probability").alias("_share"))
    scored = scored.crossJoin(F.broadcast(other)).select(
        "line_id", "addr_city", F.coalesce("predicted", "_city").alias("predicted"), F.coalesce("probability", "_share").alias("probability"))
    return _start(scored, sink, checkpoint, "append", available_now)


def city_scores(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch")


def run_to_end(queries) -> None:
    """Waits for ``availableNow`` queries to drain their source, raising any failure."""
    for q in queries if isinstance(queries, (list, tuple)) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
