"""Sets of word shingles, and the exact links between similar sets of one family.

Within a family links are found from a few sets' answers: what is known of one
set bounds the similarity of all those close to it, and most comparisons are
skipped. Only links that join groups are returned, so a large family of near
copies gives fewer links than it has sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.llm.text import mix, shingles, words
from recordlens.session import cut_lineage

#: A family with more bytes of shingles is first thinned out by all executors together.
FAMILY_BYTES = 64 << 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, text by text, with each text's first one and a fingerprint of its set."""
    hashes, _, _, first = words(data, offsets)
    counts = np.diff(first)
    grams = shingles(hashes, width)
    per = np.maximum(counts - width + 1, 0)
    doc = np.repeat(np.arange(len(counts)), per)
    grams = grams[np.repeat(first[:-1] - np.cumsum(per) + per, per) + np.arange(len(doc))]
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = [shingles(hashes[first[i]:first[i + 1]], int(counts[i]))[0] ^ np.uint64(counts[i]) for i in short]
    doc = np.concatenate([doc, short]).astype(np.uint16 if len(counts) < 1 << 16 else np.int64)
    grams = np.concatenate([grams, np.array(whole, np.uint64)])
    order = np.argsort(grams)
    order = order[np.argsort(doc[order], kind="stable")]
    doc, grams = doc[order], grams[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])
    doc, grams = doc[new], grams[new]
    begins = np.searchsorted(doc, np.arange(len(counts) + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64)])
    return grams, begins, mix(total[begins[1:]] - total[begins[:-1]] + np.diff(begins).astype(np.uint64))


def family_links(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets that similar pairs connect, fewer than there are sets.

    One set after the other is compared with all others through lists of the sets
    that hold each shingle. Jaccard distance keeps the triangle inequality: sets of
    its group that are nearer to it than the nearest set outside, by over the limit,
    can't link to anything outside and are done.
    """
    n, links = len(ids), []
    counts = np.fromiter((len(s) for s in sets), np.int64, n)
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(n), counts)[np.argsort(tokens, kind="stable")]
    lists = np.concatenate([[0], np.cumsum(np.bincount(tokens))])
    ends = np.cumsum(counts)
    group, left = np.arange(n), np.ones(n, bool)
    for pivot in range(n):
        if not left[pivot]:
            continue
        left[pivot] = False
        own = tokens[ends[pivot] - counts[pivot]:ends[pivot]]
        size = lists[own + 1] - lists[own]
        shared = np.bincount(holders[np.repeat(lists[own] - np.cumsum(size) + size, size) + np.arange(size.sum())], minlength=n)
        union = sizes[pivot] + sizes - shared
        linked = np.flatnonzero(left & (100 * shared >= percent * union) & (group != group[pivot]))
        joined, first = np.unique(group[linked], return_index=True)
        links += [(int(ids[pivot]), int(i)) for i in ids[linked[first]]]
        group[np.isin(group, joined)] = group[pivot]
        outside = left & (group != group[pivot])
        if not outside.any():
            break
        far = 1 - shared / union
        left &= outside | (far >= far[outside].min() - (1 - percent / 100) - 1e-9)
    return links


def _thin_out(families: DataFrame, percent: int) -> tuple[DataFrame, list[DataFrame]]:
    """Compares one set of each very large family with all its others until the rest is small.

    Returns the sets whose links are still open and the links found.
    """
    found = []
    while True:
        large = (families.groupBy("family").agg(F.sum(F.octet_length("tokens")).alias("bytes"), F.min("set_id").alias("pivot_id"))
                 .where(F.col("bytes") > FAMILY_BYTES))
        if large.isEmpty():
            return families, found
        pivots = families.join(large.select("family", "pivot_id"), "family").where("set_id = pivot_id").select(
            "family", "pivot_id", F.col("size").alias("pivot_size"), F.col("tokens").alias("pivot"))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shared = []
                for a, b in zip(batch.column("pivot").to_pylist(), batch.column("tokens").to_pylist()):
                    shared.append(len(np.intersect1d(np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8"), True)) if a else 0)
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("family", "pivot_id", "set_id", "size", "tokens")),
                                                  batch.column("pivot_size"), pa.array(shared, pa.int64())],
                                                 ["family", "pivot_id", "set_id", "size", "tokens", "pivot_size", "shared"])

        seen = cut_lineage(families.join(pivots, "family").mapInArrow(
            compare, "family long, pivot_id long, set_id long, size long, tokens binary, pivot_size long, shared long")
            .withColumn("all", F.expr("size + pivot_size - shared")).withColumn("far", F.expr("1 - shared / all"))
            .withColumn("linked", F.expr(f"100 * shared >= {percent} * all")))
        found.append(seen.where("linked and set_id <> pivot_id").select("set_id", "pivot_id"))
        nearest = seen.where("not linked").groupBy("family").agg(F.min("far").alias("nearest"))
        still = (seen.where("set_id <> pivot_id").join(nearest, "family")
                 .where(F.expr(f"not linked or far >= nearest - {1 - percent / 100} - 1e-9")).select(*families.columns))
        families = cut_lineage(families.join(large, "family", "left_anti").select(*still.columns).union(still))


def link_families(families: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each family of sets: family, set_id, size and tokens, the packed shingles that may be shared."""
    families, found = _thin_out(families, percent)

    def relate(table: pa.Table) -> pa.Table:
        ids, sizes = (table.column(n).to_numpy() for n in ("set_id", "size"))
        links = family_links(ids, sizes, [np.frombuffer(t, "<u8") for t in table.column("tokens").to_pylist()], percent)
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    links = families.groupBy("family").applyInArrow(relate, "a long, b long")
    for more in found:
        links = links.union(more)
    return links
