"""Search for benchmark items in documents, also where their wording was edited.

A random walk embeds sequences of words so that sequences at a small edit
distance mostly agree position by position: at each step the current word is
written out, and a random bit of step and word says whether to move on. Some
sampled positions of the output form a hash key; several walks with other bits
make up for those that an edit throws off. Documents are embedded in windows of
about an item's size at every ``STRIDE``-th word, items at every word, so one of
an item's windows always lines up. Walks can miss; so each item is also looked
for by runs of neighbouring words, at every word and short enough that one run is
left whole when up to ``MOST_EDITS`` of the item's words are changed. Such items
are all found, and the walks add others with more words changed by a letter or so.
Whatever shares a key is then compared by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.text import FOLD_LETTERS, bound_batches, chunks, mix, shingles, texts, words

#: Words in a window; an item uses the largest that leaves room to line up.
SIZES = (4, 8, 16, 32)
STRIDE = 4
WALKS, SAMPLED = 6, 4
#: An item counts as found if edits to reach it from the document are at most this share of its length.
MOST_EDITS = 0.2
#: Items with fewer words are too common to tell.
LEAST_WORDS = 5
#: Benchmark text that one pass over the documents looks for; larger benchmarks take several passes.
PASS_BYTES = 32 << 20
#: Leading bits of a key, at most, by which most words of a text are passed over without a search.
MOST_BITS = 22

LEAKS = "array<struct<item_id:long,start:int,end:int,edits:int>>"
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))


def walk_keys(hashes: np.ndarray, starts: np.ndarray, sizes: list[int], walk: int) -> dict[int, np.ndarray]:
    """Keys of the windows that begin at ``starts``, for each window size, under one random walk.

    ``hashes`` are word fingerprints, followed by at least twice the largest size of padding.
    """
    bits = mix(hashes ^ np.uint64(0xA0761D6478BD642F * (walk + 1) & (1 << 64) - 1))
    picks = {size: set(np.random.default_rng([walk, size]).choice(size * 3 // 2, SAMPLED, replace=False).tolist()) for size in sizes}
    keys = {size: np.full(len(starts), size, np.uint64) for size in sizes}
    at, move = starts.copy(), np.empty(len(starts), np.uint64)
    for step in range(max(max(p) for p in picks.values()) + 1 if sizes else 0):
        for size in sizes:
            if step in picks[size]:
                keys[size] = mix(keys[size] * np.uint64(0x9E3779B97F4A7C15) + hashes[at])
        np.take(bits, at, out=move, mode="clip")
        move >>= np.uint64(step % 64)
        move &= np.uint64(1)
        at += move.view(np.int64)
    return keys


def whole_run(length: int) -> int:
    """Neighbouring words that stay unchanged somewhere in an item of ``length`` words with ``MOST_EDITS`` of them changed."""
    changed = int(MOST_EDITS * length)
    return -(-(length - changed) // (changed + 1))


def run_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """Keys of the runs of ``size`` words, by first word."""
    return mix(shingles(hashes, size) + np.uint64(size))


def edit_distance(item: bytes, text: bytes) -> int:
    """Fewest edits that turn some stretch of ``text`` into ``item``."""
    at = [0] * 256
    for i, c in enumerate(item):
        at[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score, best = full, 0, len(item), len(item)
    for c in text:  # a column of the edit table at a time, as bits of its rises and falls
        same = at[c]
        diagonal = ((same & plus) + plus ^ plus) | same | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best:
                best = score
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
    return best


def grams(text: bytes) -> list[bytes]:
    return [text[i:i + 3] for i in range(len(text) - 2)]


class ItemIndex:
    """Keys and wordings of benchmark items."""

    def __init__(self, item_ids: list[int], column: pa.Array):
        data, offsets = texts(column)
        hashes, starts, ends, first = words(data, offsets, FOLD_LETTERS)
        raw = FOLD_LETTERS[data].tobytes()
        padded = np.concatenate([hashes, np.zeros(3 * SIZES[-1], np.uint64)])
        self.ids, self.texts, self.lengths = item_ids, [], np.diff(first)
        windows: dict[int, list] = {}
        runs: dict[int, list] = {}
        for item, (low, high) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            self.texts.append(b" ".join(raw[starts[i]:ends[i]] for i in range(low, high)))
            if high - low >= LEAST_WORDS:
                size = max(s for s in SIZES if s == SIZES[0] or s + STRIDE - 1 <= high - low)
                windows.setdefault(size, []).extend((item, o, low + o) for o in range(max(high - low - size + 1, 1)))
                run = whole_run(high - low)
                runs.setdefault(run, []).extend((item, o, low + o) for o in range(high - low - run + 1))
        self.grams = [grams(t) for t in self.texts]
        self.sizes, self.runs = sorted(windows), sorted(runs)
        self.keys, self.owners, self.maybe = [], [], []
        for walk in range(WALKS):
            self._add(windows, lambda size, at: walk_keys(padded, at, [size], walk)[size])
        self._add(runs, lambda size, at: run_keys(hashes, size)[at])

    def _add(self, places: dict[int, list], key_of: Callable[[int, np.ndarray], np.ndarray]) -> None:
        """One more table of keys, for places given by size as item, offset in it and word."""
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int64)]
        for size in sorted(places):
            rows = np.array(places[size], np.int64)
            keys.append(key_of(size, rows[:, 2]))
            owners.append(rows[:, :2])
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        bits = min(max((16 * len(keys)).bit_length(), 1), MOST_BITS)
        maybe = np.zeros(1 << bits, bool)
        maybe[keys >> np.uint64(64 - bits)] = True
        self.keys.append(keys[order])
        self.owners.append(owners[order])
        self.maybe.append(maybe)

    def _places(self, table: int, keys: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items that share a key of a table, the offset in the item and the word it was met at."""
        maybe = self.maybe[table]
        hit = np.flatnonzero(maybe[keys >> np.uint64(65 - len(maybe).bit_length())])
        low = np.searchsorted(self.keys[table], keys[hit], "left")
        count = np.searchsorted(self.keys[table], keys[hit], "right") - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, offset = self.owners[table][rows].T
        return item, offset, begins[np.repeat(hit, count)]

    def search(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[dict]]:
        """Items found in each text, by the text's number: best place and edits."""
        hashes, starts, ends, first = words(data, offsets, FOLD_LETTERS)
        if not len(hashes) or not self.sizes:
            return {}
        padded = np.concatenate([hashes, np.zeros(3 * SIZES[-1], np.uint64)])
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        begins = np.flatnonzero((np.arange(len(hashes)) - first[doc]) % STRIDE == 0)
        met = [self._places(walk, keys, begins) for walk in range(WALKS) for keys in walk_keys(padded, begins, self.sizes, walk).values()]
        met += [self._places(WALKS, run_keys(hashes, size), np.arange(len(hashes))) for size in self.runs]
        found = [np.stack([doc[at], item, np.maximum(at - offset, first[doc[at]])], 1) for item, offset, at in met]
        raw, out = FOLD_LETTERS[data].tobytes(), {}
        found = np.unique(np.concatenate(found), axis=0)
        slack = (self.lengths[found[:, 1]] * MOST_EDITS).astype(np.int64) + 2
        # Places of an item that lie close together make one stretch.
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, :2] != found[:-1, :2]).any(1) | (found[1:, 2] > found[:-1, 2] + slack[1:])
        opens = np.flatnonzero(new)
        last = found[np.append(opens[1:], len(found))[:len(opens)] - 1, 2]
        for (d, item, at), until, slack in zip(found[opens].tolist(), last.tolist(), slack[opens].tolist()):
            low, high = max(at - slack, first[d]), min(until + int(self.lengths[item]) + slack, first[d + 1])
            best = out.setdefault(d, {}).get(item)
            if best and best["start"] < ends[high - 1] - offsets[d] and best["end"] > starts[low] - offsets[d]:
                continue  # this stretch was compared already
            region = b" ".join(raw[starts[i]:ends[i]] for i in range(low, high))
            most = int(MOST_EDITS * len(self.texts[item]))
            there = set(grams(region))
            if sum(g in there for g in self.grams[item]) < len(self.grams[item]) - 3 * most:
                continue  # an edit changes three trigrams at most, so there are too many edits
            edits = edit_distance(self.texts[item], region)
            if edits <= most and (not best or edits < best["edits"]):
                out[d][item] = {"item_id": self.ids[item], "start": int(starts[low] - offsets[d]),
                                "end": int(ends[high - 1] - offsets[d]), "edits": edits}
        return {d: list(found.values()) for d, found in out.items() if found}


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` as column ``document`` and the benchmark items in each text as array ``leaks``.

    An entry has item_id, the byte range it lies in, and the edits between the
    two wordings, compared in lower case without ASCII punctuation. NULL texts
    have none; items under five words are not looked for.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    out = docs.select(F.struct("*").alias("document"), F.col("text").cast("string"), F.array().cast(LEAKS).alias("leaks"))
    schema = out.schema
    for n in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).orderBy("item_id", "text").collect()
        index = spark.sparkContext.broadcast(ItemIndex([r.item_id for r in rows], pa.array([r.text for r in rows], pa.string())))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch, data, offsets in chunks(batches):
                found = index.value.search(data, offsets)
                leaks = [old + found.get(i, []) for i, old in enumerate(batch.column("leaks").to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column("document"), batch.column("text"), pa.array(leaks, _LEAKS)],
                                                 ["document", "text", "leaks"])
        out = out.mapInArrow(run, schema)
    return out.select("document", "leaks")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item found in a document: doc_id, item_id, start, end, edits."""
    return with_leaks(docs.select("doc_id", "text"), benchmark).select("document.doc_id", F.inline("leaks"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark item."""
    return with_leaks(docs, benchmark).where(F.size("leaks") == 0).select("document.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
