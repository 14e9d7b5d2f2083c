"""Tables that runs add to, kept as complete layers.

A layered table is a folder with one Parquet folder per layer and a log. Each
log row names a version and the layers it consists of; the highest version is
current. A layer is written first and logged afterwards, so an interrupted run
leaves the table as it was, and nothing that a reader may hold is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

#: Layers that a table may have before they are written anew as one.
MOST_LAYERS = 16

_LOG = "version long, layers array<string>"


class LayeredTable:
    """The table in ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _current(self) -> tuple[int, list[str]]:
        """Number and layers of the current version; 0 and none before the first complete run."""
        try:
            # The declared schema lets a log folder without complete files read as empty.
            row = self.spark.read.schema(_LOG).parquet(f"{self.path}/log").orderBy("version", ascending=False).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            row = None
        return (row["version"], list(row["layers"])) if row else (0, [])

    @property
    def n_layers(self) -> int:
        return len(self._current()[1])

    def read(self) -> DataFrame | None:
        """All rows of the current version's layers, or None if there is no version yet."""
        _, layers = self._current()
        parts = [self.spark.read.parquet(f"{self.path}/{layer}") for layer in layers]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None

    def add(self, rows: DataFrame, fold: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """A new version: the current layers and ``rows``. Without rows the version stays.

        More than ``MOST_LAYERS`` layers are written anew as one, after ``fold`` has reduced their rows.
        """
        self._publish(rows, keep=True)
        if self.n_layers > MOST_LAYERS:
            self.replace(fold(self.read()))

    def replace(self, rows: DataFrame) -> None:
        """A new version that holds only ``rows``."""
        self._publish(rows, keep=False)

    def _publish(self, rows: DataFrame, keep: bool) -> None:
        version, layers = self._current()
        layer = f"layer-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/{layer}")
        if keep and layers and self.spark.read.parquet(f"{self.path}/{layer}").isEmpty():
            return
        log = self.spark.createDataFrame([(version + 1, (layers if keep else []) + [layer])], _LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
