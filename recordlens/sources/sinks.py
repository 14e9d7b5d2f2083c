"""Writers: ranked text reports, metrics logs, split folders and tables.

Every writer is a distributed Spark write; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from recordlens.functions.text import EMPTY_NAME, escaped
from recordlens.sources.layers import LayeredTable
from recordlens.sources.tables import PERSON_COLUMNS

#: Separator between an item and its count in a ranked report.
REPORT_GAP = "   "
#: Rule line printed before each group of a ranked report.
REPORT_RULE = "-" * 10

METRICS_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("param", T.DoubleType()),
    T.StructField("split", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
])


def ranked_report_lines(ranked: DataFrame, group: str, item: str, count: str,
                        group_rank: str, item_rank: str, title: str, groups: DataFrame | None = None) -> DataFrame:
    """Renders a two-level ranking as numbered text lines ``(line_no, text)``.

    Line 1 is the title; each group adds a rule, its name and one ``item   count``
    line per item. Line numbers are computed arithmetically from the ranks, so the
    report needs no global sort: a group's first line is ``2 + sum of the sizes of
    the groups ranked before it``. ``ranked`` is a small top-k result; ``groups``
    names all ranked groups, where some may have no items.
    """
    sizes = ranked.groupBy(group, group_rank).agg(F.count("*").alias("_items"))
    if groups is not None:
        sizes = (groups.select(group, group_rank).join(sizes.drop(group_rank), group, "left")
                 .withColumn("_items", F.coalesce("_items", F.lit(0))))
    w = Window.orderBy(group_rank).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.lit(2) + F.coalesce(F.sum(F.col("_items") + 2).over(w), F.lit(0)))
    header = starts.select(
        F.explode(F.array(
            F.struct(F.col("_start").alias("line_no"), F.lit(REPORT_RULE).alias("text")),
            F.struct((F.col("_start") + 1).alias("line_no"), F.col(group).alias("text")),
        )).alias("l"))
    items = ranked.join(starts.select(group, "_start"), group).select(
        F.struct((F.col("_start") + 1 + F.col(item_rank)).alias("line_no"),
                 F.concat(F.col(item), F.lit(REPORT_GAP), F.col(count).cast("string")).alias("text")).alias("l"))
    title_line = ranked.sparkSession.range(1).select(
        F.struct(F.lit(1).alias("line_no"), F.lit(title).alias("text")).alias("l"))
    lines = header.unionByName(items).unionByName(title_line)
    return lines.select(F.col("l.line_no").cast("int").alias("line_no"), F.col("l.text").alias("text"))


def write_text_lines(lines: DataFrame, path: str, order: str = "line_no", text: str = "text") -> None:
    """Writes numbered lines as a text folder whose part files read back in order.

    The lines are range-partitioned by number, so part file ``i`` holds a contiguous
    block and each partition is sorted locally; no single task sorts everything.
    """
    (lines.repartitionByRange(order).sortWithinPartitions(order)
     .select(text).write.mode("overwrite").text(path))


def write_ranked_report(ranked: DataFrame, path: str, group: str, item: str, count: str,
                        group_rank: str, item_rank: str, title: str) -> DataFrame:
    """Renders and writes a ranked report; returns the rendered lines."""
    lines = ranked_report_lines(ranked, group, item, count, group_rank, item_rank, title)
    write_text_lines(lines, path)
    return lines


def metrics_rows(results: DataFrame, run: str, param: float, accuracy: str = "accuracy",
                 split: str = "split", run_col: str | None = None, param_col: str | None = None) -> DataFrame:
    """Per-split accuracy rows in the metrics-log layout; ``n_rows`` is NULL where the results don't count rows."""
    run_expr = F.col(run_col).cast("string") if run_col else F.lit(run)
    param_expr = F.col(param_col).cast("double") if param_col else F.lit(float(param))
    n_rows = F.col("n_rows") if "n_rows" in results.columns else F.lit(None)
    return results.select(run_expr.alias("run"), param_expr.alias("param"), F.col(split).alias("split"),
                          n_rows.cast("long").alias("n_rows"), F.col(accuracy).cast("double").alias("accuracy"))


def write_metrics(metrics: DataFrame, path: str, mode: str = "append") -> None:
    """Adds rows to the metrics table, or starts it afresh with ``mode='overwrite'``."""
    table = LayeredTable(metrics.sparkSession, path)
    if mode == "overwrite":
        table.replace(metrics)
    else:
        table.add(metrics)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The metrics table: rows of all runs since it was last started afresh."""
    rows = LayeredTable(spark, path).read()
    return spark.createDataFrame([], METRICS_SCHEMA) if rows is None else rows


def write_split_folders(people: DataFrame, path: str, split: str = "split", sep: str = "\t") -> None:
    """Writes each split as a headerless delimited text folder ``<path>/split=<name>``.

    Columns follow the registry order; NULL becomes an empty field. Each row is
    written once, by a partitioned write with no driver involvement.
    """
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in PERSON_COLUMNS]
    line = F.concat_ws(sep, *cols).alias("value")
    people.select(line, F.col(split)).write.mode("overwrite").partitionBy(split).text(path)


def write_exact_split_folders(people: DataFrame, path: str) -> None:
    """Writes each split as a folder ``<path>/split=<name>`` of headerless tab-separated lines that lose nothing.

    NULL is written as ``\\N``; backslash, tab, line feed and carriage return as
    ``\\\\``, ``\\t``, ``\\n`` and ``\\r``. :func:`recordlens.sources.delimited.read_exact_splits` reads them back.
    """
    line = F.concat_ws("\t", *[escaped(F.col(c).cast("string")) for c in PERSON_COLUMNS])
    people.select(line.alias("value"), F.coalesce(F.nullif(escaped("split"), F.lit("")), F.lit(EMPTY_NAME)).alias("split")).write.partitionBy(
        "split").text(path)
