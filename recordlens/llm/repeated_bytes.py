"""Removal of long byte strings that occur more than once in a corpus.

A suffix array over every byte of a large corpus would be many times its size.
Instead, each text contributes the suffixes that start at the least of
``length // 2`` neighbouring byte-group fingerprints: any two equal strings of
``length`` bytes sample the same suffix, so no repeat is missed.

1. Sampled suffixes are dealt out by the fingerprint of their first
   ``length - length // 2 + 1`` bytes. Each task holds one range of that order
   as a logarithmic family of sorted levels: a new batch is sorted, merge-scanned
   against every level for suffixes that begin alike, and levels of like size merge.
2. Where suffixes begin alike but their surroundings differ, the bytes around
   them are compared window by window, which gives the exact ends of each repeat.
3. The repeated runs go back to their texts.

Within one batch, suffixes that begin alike are settled on the spot and one of
them goes on, so a passage found in a third of all texts reaches its task as one
row per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.text import SpanHasher, chunks, frame, mix

#: What is known of a sampled suffix: its whole surroundings recur; another one
#: begins alike but has other surroundings; the same, seen within its own batch.
WHOLE, PARTLY, MIXED = 1, 2, 4
#: Windows compared at once; bounds the memory of a task.
MOST_WINDOWS = 500_000

_SAMPLE = pa.schema([("begin", pa.int64()), ("around", pa.int64()), ("row", pa.int64()), ("place", pa.int64()),
                     ("state", pa.int8()), ("settled", pa.bool_())])
_FOUND = pa.schema([("begin", pa.int64()), ("row", pa.int64()), ("place", pa.int64()), ("state", pa.int8())])
_WINDOW = pa.schema([("part", pa.int64()), ("row", pa.int64()), ("start", pa.int64()), ("context", pa.binary())])
_RUN = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def _sampled(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions of the sampled suffixes: the leftmost least fingerprint of each window of starts."""
    span = length // 2
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    if not sizes.sum():
        return np.zeros(0, np.int64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    groups = np.ndarray(len(data), np.dtype("<u8"), padded, strides=(1,))
    order = mix(groups * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000)
    order |= np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < span:  # the least of `width` neighbours, doubled until it spans the window
        step = min(width, span - width)
        order = np.minimum(order[:-step], order[step:])
        width += step
    starts = np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    found = (order[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def _groups(*keys: np.ndarray) -> np.ndarray:
    """True where a sorted row differs in some key from the one before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _judge(begin, around, state) -> np.ndarray:
    """States of suffixes sorted by (begin, around), from those that begin alike."""
    inner, outer = _groups(begin, around), _groups(begin)
    inner_no, outer_no = np.cumsum(inner) - 1, np.cumsum(outer) - 1
    recurs = (np.bincount(inner_no)[inner_no] > 1) | (state & WHOLE > 0)
    differs = (np.bincount(outer_no, inner)[outer_no] > 1) | (np.bincount(outer_no, state & MIXED)[outer_no] > 0)
    return (recurs * WHOLE + (differs & inner) * PARTLY + differs * MIXED).astype(np.int8)


def _sample(length: int):
    """Sampled suffixes of each batch; only one of those that begin alike is left unsettled."""
    span = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in chunks(batches):
            at = _sampled(data, offsets, length)
            if not len(at):
                continue
            hasher = SpanHasher(data)
            doc = np.searchsorted(offsets, at, "right") - 1
            low = np.maximum(offsets[doc], at - span + 1)
            high = np.minimum(offsets[doc + 1], at + length)
            begin = hasher(at, at + length - span + 1).view(np.int64)
            around = (hasher(low, high) + (at - low).astype(np.uint64)).view(np.int64)
            order = np.lexsort((around, begin))
            begin, around, at, low, high, doc = (x[order] for x in (begin, around, at, low, high, doc))
            place = (low - offsets[doc]) << 24 | (at - low) << 12 | (high - low)
            state = _judge(begin, around, np.zeros(len(at), np.int8))
            first = _groups(begin)
            keep = first | (state & (WHOLE | PARTLY) > 0)
            row = batch.column("row").to_numpy(zero_copy_only=False)[doc]
            yield frame(_SAMPLE, *(x[keep] for x in (begin, around, row, place, state, ~first)))
    return run


class SuffixLevels:
    """Sorted levels of suffixes, each at least twice the size of the next."""

    def __init__(self):
        self.levels: list[dict[str, np.ndarray]] = []

    def add(self, **batch: np.ndarray) -> None:
        """Sorts the batch, marks what begins alike in it and in any level, and merges like sizes."""
        order = np.argsort(batch["begin"], kind="stable")
        batch = {k: v[order] for k, v in batch.items()}
        new = _groups(batch["begin"])
        batch["alike"] = ~new | ~np.append(new[1:], True) | (batch["state"] > 0)
        for level in self.levels:
            at = np.searchsorted(level["begin"], batch["begin"])
            hit = level["begin"][np.minimum(at, len(level["begin"]) - 1)] == batch["begin"]
            batch["alike"] |= hit
            level["alike"][at[hit]] = True  # the first of its kind stands for the others, see matches()
        self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2]["begin"]) < 2 * len(self.levels[-1]["begin"]):
            small, large = self.levels.pop(), self.levels.pop()
            both = {k: np.concatenate([large[k], small[k]]) for k in large}
            order = np.argsort(both["begin"], kind="stable")
            self.levels.append({k: v[order] for k, v in both.items()})

    def matches(self) -> dict[str, np.ndarray]:
        """All suffixes that begin like another one, sorted by beginning and surroundings."""
        found = {k: np.concatenate([x[k][x["alike"]] for x in self.levels]) for k in self.levels[0]}
        order = np.lexsort((found["around"], found["begin"]))
        return {k: v[order] for k, v in found.items()}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes settled suffixes on and looks the others up in the levels of this range."""
    index = SuffixLevels()
    for batch in batches:
        settled = batch.column("settled").to_numpy(zero_copy_only=False)
        cols = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in ("begin", "around", "row", "place", "state")}
        yield frame(_FOUND, *(cols[n][settled] for n in _FOUND.names))
        if not settled.all():
            index.add(**{n: v[~settled] for n, v in cols.items()})
    if index.levels:
        found = index.matches()
        found["state"] = _judge(found["begin"], found["around"], found["state"])
        yield frame(_FOUND, *(found[n] for n in _FOUND.names))


def _contexts(length: int):
    """Bytes around suffixes whose surroundings differ, in two halves by where a window starts."""
    span = length // 2
    halves = ((0, span // 2), (span // 2, span))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in chunks(batches):
            lists = batch.column("suffixes")
            place = lists.flatten().field("place").to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            row = batch.column("row").to_numpy(zero_copy_only=False)[doc]
            at = offsets[doc] + (place >> 24) + (place >> 12 & 0xFFF)
            hasher, raw = SpanHasher(data), data.tobytes()
            for least, most in halves:  # windows that start `least` to `most - 1` bytes before the suffix
                inner, outer = at - least, at + length - most + 1  # what all of them share
                low, high = np.maximum(offsets[doc], at - most + 1), np.minimum(offsets[doc + 1], at - least + length)
                use = (inner >= offsets[doc]) & (outer <= offsets[doc + 1]) & (high - low >= length)
                part = hasher(inner[use], outer[use]).view(np.int64)
                yield frame(_WINDOW, part, row[use], (low - offsets[doc])[use],
                            [raw[a:b] for a, b in zip(low[use].tolist(), high[use].tolist())])
    return run


def _compare(length: int):
    """Runs covered by windows that occur in two or more of a range's contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), _WINDOW)
        table = table.sort_by("part")
        part = table.column("part").to_numpy()
        ends = np.append(np.flatnonzero(part[1:] != part[:-1]) + 1, len(part))
        windows = np.cumsum(pc.binary_length(table.column("context")).to_numpy().astype(np.int64) - length + 1)
        first = 0
        while first < len(part):  # equal windows share their part, so parts are compared some at a time
            reach = windows[first] + MOST_WINDOWS
            last = max(int(ends[max(np.searchsorted(windows[ends - 1], reach) - 1, 0)]), int(ends[np.searchsorted(ends, first, "right")]))
            yield _runs(table.slice(first, last - first), length)
            first = last
    return run


def _runs(table: pa.Table, length: int) -> pa.RecordBatch:
    context = table.column("context").to_pylist()
    row, base = (table.column(n).to_numpy() for n in ("row", "start"))
    sizes = np.fromiter(map(len, context), np.int64, len(context))
    data = np.frombuffer(b"".join(context), np.uint8)
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[owner] + shift
    prints = SpanHasher(data)(at, at + length)
    place = mix(row.astype(np.uint64))[owner] + (base[owner] + shift).astype(np.uint64)
    order = np.lexsort((place, prints))
    new = _groups(prints[order])
    group = np.cumsum(new) - 1
    # A window that two suffixes of one text sample is still one window.
    different = np.bincount(group, _groups(prints[order], place[order]))[group] > 1
    leader = np.empty(len(order), np.int64)
    leader[order] = order[np.flatnonzero(new)][group]
    hit = np.sort(order[different])
    # Fingerprints agree; the bytes decide.
    same = np.ones(len(hit), bool)
    eights = np.ndarray(len(data) - 7, np.dtype("<u8"), data, strides=(1,))
    for k in [*range(0, length - 8, 8), length - 8]:
        same &= eights[at[hit] + k] == eights[at[leader[hit]] + k]
    hit = hit[same]
    begin = base[owner[hit]] + shift[hit]
    first = np.ones(len(hit), bool)
    first[1:] = (owner[hit][1:] != owner[hit][:-1]) | (np.diff(begin) > length)
    last = np.append(first[1:], True)[: len(hit)]
    return frame(_RUN, row[owner[hit[first]]], begin[first], begin[last] + length)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and hashes what is left of each text after its runs are cut out."""
    for batch in batches:
        out = []
        for doc_id, text, runs in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "text", "runs"))):
            raw, kept, end, spans, spared = (text or "").encode(), [], 0, 0, 0
            for run in sorted((r["start"], r["end"]) for r in runs or ()):
                if run[0] > end or not spans:
                    kept.append(raw[end:run[0]])
                    spans += 1
                end = max(end, run[1])
            kept.append(raw[end:])
            spared = sum(map(len, kept))
            out.append((doc_id, len(raw), len(raw) - spared, spans, hashlib.sha256(b"".join(kept)).hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
            zip(*out) if out else [[]] * 5, (pa.int64(),) * 4 + (pa.string(),))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cuts every byte that lies in a ``length``-byte string which also starts anywhere else.

    One row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept_sha256 of the remaining bytes. A NULL text is empty; texts
    shorter than ``length`` lose nothing; repeated rows count as repeated text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    dealt = docs.repartition(parts, "row")  # read twice below with the same columns, shuffled once
    found = (docs.select("row", "text")
             .mapInArrow(_sample(length), "begin long, around long, row long, place long, state byte, settled boolean")
             .repartition(parts, F.when(F.col("settled"), F.col("row") + F.col("place")).otherwise(F.col("begin")))
             .mapInArrow(_scan, "begin long, row long, place long, state byte"))
    whole = (found.where(F.col("state").bitwiseAND(WHOLE) > 0)
             .select("row", F.shiftright("place", 24).alias("start"),
                     (F.shiftright("place", 24) + F.col("place").bitwiseAND(0xFFF)).alias("end"))
             .where(F.col("end") - F.col("start") >= length))
    partly = (found.where(F.col("state").bitwiseAND(PARTLY) > 0)
              .groupBy("row").agg(F.collect_list(F.struct("place")).alias("suffixes")))
    edges = (dealt.join(partly, "row").select("row", "doc_id", "text", "suffixes")
             .mapInArrow(_contexts(length), "part long, row long, start long, context binary")
             .repartition(parts, "part").mapInArrow(_compare(length), "row long, start long, end long"))
    runs = whole.unionByName(edges).distinct().groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    return (dealt.join(runs, "row", "left").select("row", "doc_id", "text", "runs")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that lie in a 200-byte string found elsewhere too."""
    return remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
