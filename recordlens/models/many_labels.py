"""Multinomial logistic regression for very many labels on a few dozen count features.

The objective (mean log-loss plus ``reg / 2`` times the squared weights, no
intercept) knows a label only by its rows' summed features, and its optimum is
unique. Labels with equal sums therefore have equal weights and are fitted as
one class with a multiplicity; most rare labels fall together that way. Equal
rows are merged too, so the cost follows the distinct feature vectors and
classes, not the rows. Each step's loss and gradient are summed over the data by
Spark; the driver holds a vector of weights per class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordlens.session import cut_lineage

#: The fit stops once the objective is proven to be this close to its least value.
CLOSE_ENOUGH = 1e-9
MOST_STEPS = 500
#: Earlier steps that the curvature is estimated from.
MEMORY = 10
#: Scores of vectors against classes that are held at once.
SCORES_AT_ONCE = 4_000_000
#: Scores are compared after rounding, so that equally probable labels tie and the first one wins.
SCORE_DECIMALS = 9


@dataclass
class LabelModel:
    """A class's first label in code-point order and the weights of each of its labels."""

    names: list[str]
    weights: np.ndarray
    objective: float | None

    def predict(self, x: np.ndarray) -> list[str | None]:
        """The most probable label of each feature vector, the first one of several."""
        if not self.names:
            return [None] * len(x)
        best = [np.round(part @ self.weights.T, SCORE_DECIMALS).argmax(1) for part in _slices(x, len(self.names))]
        return [self.names[i] for i in np.concatenate(best)] if best else []


def _slices(x: np.ndarray, classes: int) -> Iterator[np.ndarray]:
    size = max(SCORES_AT_ONCE // max(classes, 1), 1)
    return (x[i:i + size] for i in range(0, len(x), size))


def minimise(value: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, convexity: float) -> tuple[np.ndarray, float]:
    """Limited-memory BFGS for a function that curves by at least ``convexity``, which bounds the distance to the optimum."""
    at, (loss, slope) = start, value(start)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MOST_STEPS):
        if (slope ** 2).sum() <= 2 * convexity * CLOSE_ENOUGH:
            return at, loss
        step, used = -slope, []
        for moved, turned in reversed(past):
            share = (moved * step).sum() / (moved * turned).sum()
            step = step - share * turned
            used.append(share)
        if past:
            moved, turned = past[-1]
            step = step * ((moved * turned).sum() / (turned ** 2).sum())
        for (moved, turned), share in zip(past, reversed(used)):
            step = step + (share - (turned * step).sum() / (moved * turned).sum()) * moved
        length, down = 1.0, (slope * step).sum()
        while True:
            new_loss, new_slope = value(at + length * step)
            if new_loss <= loss + 1e-4 * length * down + 1e-14 or length < 1e-10:
                break
            length /= 2
        past = [*past, (length * step, new_slope - slope)][-MEMORY:]
        at, loss, slope = at + length * step, new_loss, new_slope
    raise ArithmeticError(f"no optimum after {MOST_STEPS} steps")


def fit(examples: DataFrame, reg: float, features: int) -> LabelModel:
    """Learns from examples with ``label``, ``x`` (array of ``features`` counts) and ``n`` equal rows each."""
    sums = F.array(*[F.sum(F.col("x")[i] * F.col("n")) for i in range(features)])
    classes = (examples.groupBy("label").agg(sums.alias("sums")).groupBy("sums")
               .agg(F.min("label").alias("name"), F.count("*").alias("labels")).collect())
    classes.sort(key=lambda r: r.name)
    if not classes:
        return LabelModel([], np.zeros((0, features)), None)
    totals, labels = np.array([r.sums for r in classes], float), np.array([r.labels for r in classes], float)
    root = np.sqrt(labels)[:, None]
    points = cut_lineage(examples.groupBy("x").agg(F.sum("n").alias("n")))
    rows = points.agg(F.sum("n")).first()[0]
    context = examples.sparkSession.sparkContext

    def arrays(part: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        found = [(r.x, r.n) for r in part]
        if found:
            yield np.array([x for x, _ in found], float), np.array([n for _, n in found], float)

    # One pair of arrays a partition; a lost one is read again from the checkpoint.
    blocks = points.rdd.mapPartitions(arrays).persist()

    def value(scaled: np.ndarray) -> tuple[float, np.ndarray]:
        """Objective and gradient in weights times the root of the class's labels, which keeps the penalty plain."""
        weights = scaled / root
        shared = context.broadcast(weights)

        def partial(block: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
            """Expected feature sums per class; the last row starts with the log of the summed odds."""
            result = np.zeros((len(labels) + 1, features))
            first = 0
            for x in _slices(block[0], len(labels)):
                n = block[1][first:first + len(x)]
                first += len(x)
                scores = x @ shared.value.T
                top = scores.max(1, keepdims=True)
                odds = np.exp(scores - top) * labels
                whole = odds.sum(1)
                result[:-1] += (odds * (n / whole)[:, None]).T @ x
                result[-1, 0] += (n * (np.log(whole) + top[:, 0])).sum()
            return result

        total = blocks.map(partial).treeReduce(np.add) / rows
        shared.destroy()
        seen = totals * labels[:, None] / rows
        loss = total[-1, 0] - (seen * weights).sum() + reg / 2 * (scaled ** 2).sum()
        return loss, (total[:-1] - seen) / root + reg * scaled

    try:
        scaled, objective = minimise(value, np.zeros_like(totals), reg)
    finally:
        blocks.unpersist()
    return LabelModel([r.name for r in classes], scaled / root, float(objective))


def with_prediction(examples: DataFrame, model: LabelModel) -> DataFrame:
    """The examples with the most probable label as ``prediction``."""
    shared = examples.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = np.array(batch.column("x").to_pylist(), float).reshape(batch.num_rows, -1)
            distinct, at = np.unique(x, axis=0, return_inverse=True)
            names = pa.array(shared.value.predict(distinct), pa.string())
            yield batch.append_column("prediction", names.take(pa.array(at.reshape(-1))))

    return examples.mapInArrow(run, T.StructType([*examples.schema.fields, T.StructField("prediction", T.StringType())]))
