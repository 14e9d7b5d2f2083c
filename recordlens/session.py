"""Session settings and the shared work folder.

Jobs that must leave files behind (sinks, model folders, stream checkpoints) put
them under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``. Only when a session has none (a laptop or a unit test)
does :func:`work_folder` create a private temporary folder and register it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every session of this library should run with. AQE re-plans joins
#: and shuffle sizes at runtime and splits skewed join partitions; UTC keeps
#: timestamp arithmetic independent of the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of intermediates are removed once their plans are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (line texts seen, latest line per record) grows with the
    # data; RocksDB keeps it on local disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "recordlens", extra: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; ``extra`` overrides any key."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A local session without one gets a fresh temporary folder, which is also set as
    the checkpoint folder so that ``DataFrame.checkpoint`` works. On a cluster,
    whose machines don't share temporary folders, that is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        folder = tempfile.mkdtemp(prefix="recordlens-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`shared_folder` for one run of a job."""
    return f"{shared_folder(spark)}/recordlens/{name}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a job over one source folder: the same for every run, so that a run goes on where the last stopped."""
    return f"{shared_folder(spark)}/recordlens/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def cut_lineage(df):
    """Writes ``df`` to the shared checkpoint folder and returns it as a new plan leaf.

    Used for small intermediates (aggregated examples, vocabularies, count
    tables) that later steps read several times: they are computed once,
    survive the loss of an executor, and keep later query plans short.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
