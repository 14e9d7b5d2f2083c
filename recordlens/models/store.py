"""Saving and loading Naive Bayes models with their encoders as Parquet folders.

A saved model is a folder with ``classes`` and ``deltas`` (the count tables),
one ``vocab_<p>`` table per encoded column, and a one-row ``meta`` table that
records how to rebuild the encoder. Everything is written and read by Spark;
only the one metadata row is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.models import bayes
from recordlens.models.features import FittedEncoding, fitted


def save(model: bayes.NaiveBayesModel, encoding: FittedEncoding, path: str) -> None:
    """Writes the model tables, the vocabularies and the metadata row under ``path``."""
    model.classes.write.mode("overwrite").parquet(f"{path}/classes")
    model.deltas.write.mode("overwrite").parquet(f"{path}/deltas")
    for p, vocab in enumerate(encoding.vocabs):
        vocab.write.mode("overwrite").parquet(f"{path}/vocab_{p}")
    spark = model.classes.sparkSession
    meta = spark.range(1).select(
        F.lit(model.label).alias("label"),
        F.lit(",".join(encoding.columns)).alias("columns"),
        F.lit(encoding.mode).alias("mode"),
        F.lit(encoding.drop_last).alias("drop_last"),
        F.lit(encoding.buckets).alias("buckets"),
        F.lit(",".join(str(a) for a in model.smoothing)).alias("smoothing"),
        F.lit(model.dimension).alias("dimension"),
    )
    meta.write.mode("overwrite").parquet(f"{path}/meta")


def load(spark: SparkSession, path: str) -> tuple[bayes.NaiveBayesModel, FittedEncoding]:
    """Reads a folder written by :func:`save`."""
    meta = spark.read.parquet(f"{path}/meta").first()
    columns = tuple(meta["columns"].split(","))
    mode = meta["mode"]
    if mode in ("onehot", "ordinal", "single_code"):
        encoding = fitted(columns, [spark.read.parquet(f"{path}/vocab_{p}") for p in range(len(columns))], mode, bool(meta["drop_last"]))
    else:
        encoding = FittedEncoding(columns, (), (), mode, False, int(meta["buckets"]))
    classes = spark.read.parquet(f"{path}/classes")
    deltas = spark.read.parquet(f"{path}/deltas")
    label = meta["label"]
    smoothing = tuple(float(a) for a in meta["smoothing"].split(","))
    model = bayes.NaiveBayesModel(label, int(meta["dimension"]), classes, deltas, smoothing,
                                  classes.count() // len(smoothing))
    return model, encoding
