"""Where jobs keep the files they must leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordlens.session import shared_folder, work_folder
from recordlens.sources import sinks


def metrics_table(spark: SparkSession) -> str:
    """The shared metrics log: one row per (run, parameter, split) accuracy, appended by every run."""
    return f"{shared_folder(spark)}/recordlens/metrics"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes a result to a fresh folder and returns it read back.

    Jobs that both return a result and log it compute it once this way, and the
    returned table no longer depends on the lineage that produced it.
    """
    path = work_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def log_accuracy(spark: SparkSession, results: DataFrame, run: str, param: float | None = None,
                 run_col: str | None = None, param_col: str | None = None, mode: str = "append") -> None:
    """Adds (run, param, split, n_rows, accuracy) rows to the metrics table, or starts it afresh with them."""
    rows = sinks.metrics_rows(results, run, param if param is not None else 0.0,
                              run_col=run_col, param_col=param_col)
    sinks.write_metrics(rows, metrics_table(spark), mode)
