"""Vectorised text work inside Arrow batches: bytes, words and their fingerprints.

All functions take the concatenated UTF-8 bytes of many texts and the texts'
offsets, so that one NumPy call serves thousands of documents. A word is a run
of bytes other than space and tab to carriage return, with A-Z lower-cased.
Fingerprints are polynomial hashes modulo 2**64, mixed at the end; equal input
gives equal fingerprints on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of text handled at once; bounds the memory of the temporary arrays.
CHUNK_BYTES = 2 << 20
#: Bytes of rows that Spark hands to Python at once.
BATCH_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[9:14] = 32
#: The same, with ASCII punctuation read as space.
FOLD_LETTERS = np.where((FOLD >= 97) & (FOLD <= 122) | (FOLD >= 48) & (FOLD <= 57) | (FOLD >= 128), FOLD, np.uint8(32))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        steps = np.full(1 << (size - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


class SpanHasher:
    """Fingerprints of any spans of an array of bytes or of 64-bit fingerprints, after one pass over it."""

    def __init__(self, data: np.ndarray):
        terms = _VALUES[data] if data.dtype == np.uint8 else data.copy()
        terms *= _power(_BASE, len(data) + 1)[: len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power(_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts]
                   + (ends - starts).astype(np.uint64))


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its offsets; a NULL reads as empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def bound_batches(spark: SparkSession) -> None:
    """Has the session cut Arrow batches at ``BATCH_BYTES``; ten thousand long texts would fill an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES,
           rows: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches that hold about ``limit`` bytes of text and ``rows`` rows at most, with bytes and offsets."""
    for batch in batches:
        data, offsets = texts(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), first + rows, batch.num_rows)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def words(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray = FOLD) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints, starts and ends of all words, and each text's first word (one more at the end)."""
    folded = fold[data]
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = folded != 32
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return SpanHasher(folded)(starts, ends), starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of ``size`` neighbouring words, by the run's first word."""
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + len(total)]
    return mix(total)


def frame(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of the columns in the schema's types."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)
