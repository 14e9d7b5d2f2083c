"""Finds stretches of words that repeat with a period, such as loops of generated text.

A run is a stretch that repeats itself at a distance of ``period`` words, twice
or more, and can't be longer. Short periods are found by comparing every word
with the one a period ahead. For periods from P to 2P, P doubling from scale to
scale, fingerprints of about P/2 neighbouring words are looked at through
windows of P/2 places: what is least in a window is least again a period further
on. So equal minima at such a distance are seeds, and fingerprints of whole spans
tell how far the repetition goes to either side.

Inside a run of short period the same minimum comes over and over. Of such a
chain only the first one seeds pairs, with everything equal in reach: a longer
run that holds both places has the head of one of the two chains in it, as it
would otherwise go on to the left. The seeds thus stay in proportion to the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recordlens.llm.text import SpanHasher, bound_batches, chunks, mix, words

#: Words that a run must have at least.
LEAST_WORDS = 12
#: The longest period that is looked for word by word; a power of two less one.
DIRECT_PERIODS = 15

#: Bytes as they are, with all white space as spaces.
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[9:14] = 32

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _direct(values: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all stretches with this period."""
    same = np.flatnonzero(values[period:] == values[:-period])
    cuts = np.flatnonzero(np.diff(same) > 1)
    starts, ends = same[np.concatenate([[0], cuts + 1])[:len(same)]], same[np.concatenate([cuts, [-1]])[:len(same)]] + 1 + period
    long = ends - starts >= max(LEAST_WORDS, 2 * period)
    return starts[long], ends[long]


def _reach(span: SpanHasher, a: np.ndarray, b: np.ndarray, limit: np.ndarray, most: int, way: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on, to the right (1) or left (-1), are equal."""
    reach = np.zeros(len(a), np.int64)
    for bit in range(most.bit_length() - 1, -1, -1):
        far = reach + (1 << bit)
        fits = np.flatnonzero(far <= limit)
        x, y, n = a[fits], b[fits], far[fits]
        equal = span(x, x + n) == span(y, y + n) if way > 0 else span(x - n, x) == span(y - n, y)
        reach[fits[equal]] = n[equal]
    return reach


def _seeds(span: SpanHasher, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal window minima at a distance of ``scale`` to twice that."""
    window, gram = scale // 2, scale // 2 + 1
    places = np.arange(size - gram + 1)
    grams = span(places, places + gram)
    low = np.uint64((1 << size.bit_length()) - 1)
    least = grams & ~low | places.astype(np.uint64)  # the first of equal ones
    step = 1
    while step < window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    minima = (least & low).astype(np.int64)
    minima = minima[np.insert(minima[1:] != minima[:-1], 0, True)]
    order = np.argsort(grams[minima], kind="stable")
    minima, grams = minima[order], grams[minima[order]]
    new = np.insert(grams[1:] != grams[:-1], 0, True)
    head = new | np.insert(np.diff(minima) > gram // 2, 0, True)
    # Places in one order, those of different grams out of each other's reach.
    line = np.cumsum(new) * (size + 4 * scale) + minima
    heads = line[head]
    pairs = []
    for begin, end in ((heads + scale, heads + 2 * scale), (heads - 2 * scale + 1, heads - scale + 1)):
        first, last = np.searchsorted(line, begin), np.searchsorted(line, end)
        count = last - first
        other = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        pairs.append((np.repeat(minima[head], count), minima[other]))
    a, b = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
    return np.minimum(a, b), np.maximum(a, b)


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, by start and period.

    ``hashes`` are the words of many texts, ``first`` each text's first word and one more.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    # Words of different texts never match.
    values = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    found = []
    for period in range(1, min(DIRECT_PERIODS, len(values) - 1) + 1):
        starts, ends = _direct(values, period)
        found.append((starts, ends, np.full(len(starts), period)))
    scale, place = DIRECT_PERIODS + 1, np.arange(len(values))
    while True:
        keep = counts[text[place]] >= 2 * scale
        values, place = values[keep], place[keep]
        if not len(values):
            break
        span = SpanHasher(values)
        a, b = _seeds(span, len(values), scale)
        most = int(counts.max())
        starts = a - _reach(span, a, b, a, most, -1)
        ends = b + _reach(span, a, b, len(values) - b, most, 1)
        long = ends - starts >= np.maximum(LEAST_WORDS, 2 * (b - a))
        found.append((place[starts[long]], place[ends[long] - 1] + 1, (b - a)[long]))
        scale *= 2
    starts, ends, periods = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in range(3))
    # A stretch found with several periods has the least one; the others are its multiples.
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])
    starts, ends, periods = starts[new], ends[new], periods[new]
    order = np.lexsort((periods, starts))
    return starts[order], ends[order], periods[order]


def _collapse(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with single spaces between them."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[kept]
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    change = np.zeros(len(data) + 2, np.int8)
    change[begins[kept]] += 1
    change[ends[kept] + ~last] -= 1  # a word's space comes with it
    use = np.cumsum(change[:len(data)], dtype=np.int8).view(bool)
    length = np.concatenate([[0], np.cumsum(use)])
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(length[offsets].astype(np.int64)), pa.py_buffer(_SPACED[data[use]])).cast(pa.string())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in chunks(batches):
        hashes, begins, ends, first = words(data, offsets, _SPACED)
        start, end, period = find_runs(hashes, first)
        drop = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(drop, start + period, 1)
        np.add.at(drop, end, -1)
        text = np.searchsorted(first, start, "right") - 1
        runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - first[text], end - start, period)], fields=list(_RUN))
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(first))), pa.int32()), runs)
        collapsed = _collapse(data, offsets, begins, ends, first, np.cumsum(drop[:-1]) == 0)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), runs, collapsed], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each text, and the text without the repetitions.

    A run has at least ``LEAST_WORDS`` words and two periods. One row per input
    row: doc_id, n_words, runs (start, length and period in words, by start and
    period) and collapsed: the words joined by single spaces, less those that any
    run repeats, so that its first period stays. Words are what lies between ASCII
    white space, compared exactly. NULL and empty texts have no words or runs.
    """
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", docs.text.cast("string").alias("text")).mapInArrow(
        _describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
                   "runs array<struct<start:long,length:long,period:long>>, collapsed string")
