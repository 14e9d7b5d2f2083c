"""Exact similarity join of documents on their sets of word shingles.

Only shingles that two different sets share can link them, and the rarest of a
set decide with whom. So all shingles are counted first, as packed numbers that
go to one task each by hash; sets whose shared shingles can't reach the limit
drop out. The rest are listed under their rarest shingles, in blocks by size so
that sets of unlike sizes are never looked at together. Sets that meet in a
block form a family, within which the links are found. Equal sets count as one
throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.components import connected_components
from recordlens.llm.set_links import link_families, shingle_sets
from recordlens.llm.text import bound_batches, chunks, frame
from recordlens.session import cut_lineage, work_folder

_INFO = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64())])
_PACKED = pa.schema([("part", pa.int32()), ("hashes", pa.binary()), ("owners", pa.binary()), ("sets", pa.binary()), ("sizes", pa.binary())])
_SHARED = pa.schema([("bundle", pa.int32()), ("entries", pa.binary())])
_RANKED = pa.schema([("set_id", pa.int64()), ("size", pa.int64()), ("tokens", pa.binary()), ("rare", pa.list_(pa.int64()))])
_ENTRY = np.dtype([("set_id", "<i8"), ("size", "<u4"), ("count", "<u4"), ("token", "<u8")])


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in chunks(batches):
            _, begins, set_id = shingle_sets(data, offsets, width)
            yield frame(_INFO, batch.column("doc_id"), np.diff(begins), set_id.view(np.int64))
    return run


def _pack(width: int, parts: int):
    """Shingles of the distinct sets of each batch, dealt out by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in chunks(batches):
            grams, begins, set_id = shingle_sets(data, offsets, width)
            sizes = np.diff(begins)
            _, once = np.unique(set_id, return_index=True)
            use = np.zeros(len(sizes), bool)
            use[once] = True
            owner = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
            grams, owner = grams[use[owner]], owner[use[owner]]
            part = (grams % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for p in np.flatnonzero(np.diff(ends)):
                at = order[ends[p]:ends[p + 1]]
                sets, local = np.unique(owner[at], return_inverse=True)
                low = (grams[at] // np.uint64(parts)).view(np.uint8).reshape(-1, 8)[:, :6]
                rows.append((p, low.tobytes(), local.astype("<u4").tobytes(), set_id[sets].tobytes(), sizes[sets].tobytes()))
            if rows:
                yield frame(_PACKED, *zip(*rows))
    return run


def _count(parts: int):
    """Shingles found in two or more sets, by set, with their number of sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part: dict[int, list] = {}
        for batch in batches:
            for part, *row in zip(*(batch.column(n).to_pylist() for n in _PACKED.names)):
                by_part.setdefault(part, []).append(row)
        for part in list(by_part):
            rows = by_part.pop(part)
            low = np.frombuffer(b"".join(r[0] for r in rows), np.uint8).reshape(-1, 6)
            token = np.zeros((len(low), 8), np.uint8)
            token[:, :6] = low
            token = token.reshape(-1).view("<u8")
            begins = np.cumsum([0] + [len(r[2]) // 8 for r in rows], dtype=np.uint32)
            owner = np.concatenate([np.frombuffer(r[1], "<u4") + begin for r, begin in zip(rows, begins)])
            sets, size = (np.frombuffer(b"".join(r[k] for r in rows), "<i8") for k in (2, 3))
            del rows, low
            order = np.argsort(token)
            ordered = token[order]
            same = ordered[1:] == ordered[:-1]
            del ordered
            order = order[np.append(same, False) | np.insert(same, 0, False)]  # the others are in one set only
            token, owner = token[order], owner[order]
            sets, size = sets[owner], size[owner]
            order = np.lexsort((sets, token))
            token, sets, size = token[order], sets[order], size[order]
            new = np.ones(len(order), bool)
            new[1:] = (token[1:] != token[:-1]) | (sets[1:] != sets[:-1])  # equal sets of different batches
            token, sets, size = token[new], sets[new], size[new]
            _, group, count = np.unique(token, return_inverse=True, return_counts=True)
            use = count[group] > 1
            token, sets, size, count = token[use], sets[use], size[use], count[group][use]
            entries = np.zeros(len(token), _ENTRY)
            entries["set_id"], entries["size"], entries["count"] = sets, size, count
            entries["token"] = token * np.uint64(parts) + np.uint64(part)
            bundle = sets % parts
            entries = entries[np.argsort(bundle, kind="stable")]
            ends = np.concatenate([[0], np.cumsum(np.bincount(bundle, minlength=parts))])
            full = np.flatnonzero(np.diff(ends))
            yield frame(_SHARED, full, [entries[ends[b]:ends[b + 1]].tobytes() for b in full])
    return run


def _rank(percent: int):
    """Sets with enough shared shingles, these in order of rarity, and those that a similar set must share one of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles: dict[int, list[bytes]] = {}
        for batch in batches:
            for bundle, entries in zip(*(batch.column(n).to_pylist() for n in _SHARED.names)):
                bundles.setdefault(bundle, []).append(entries)
        for bundle in list(bundles):
            entries = np.frombuffer(b"".join(bundles.pop(bundle)), _ENTRY)
            entries = entries[np.lexsort((entries["token"], entries["count"], entries["set_id"]))]
            sets, first, count = np.unique(entries["set_id"], return_index=True, return_counts=True)
            size = entries["size"][first].astype(np.int64)
            least = -(-percent * size // 100)  # what a similar set shares
            enough = count >= least
            tokens = entries["token"]
            rows = list(zip(first[enough].tolist(), count[enough].tolist(), least[enough].tolist()))
            yield frame(_RANKED, sets[enough], size[enough], [tokens[a:a + n].tobytes() for a, n, _ in rows],
                        [tokens[a:a + n - k + 1].astype("<i8") for a, n, k in rows])
    return run


def link_similar(docs: DataFrame, percent: int = 85, width: int = 4) -> DataFrame:
    """Groups of documents connected by a shingle similarity of ``percent`` or more.

    One row per input row: doc_id, n_shingles (distinct ``width``-word shingles;
    a shorter text is one shingle, a text without words or NULL has none) and
    component_id, the least doc_id that links lead to. Texts without words are
    linked with nothing.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    info = cut_lineage(docs.mapInArrow(_describe(width), "doc_id long, n_shingles long, set_id long"))

    shared = (docs.select("text").mapInArrow(_pack(width, parts), "part int, hashes binary, owners binary, sets binary, sizes binary")
              .repartition(parts, "part").mapInArrow(_count(parts), "bundle int, entries binary")
              .repartition(parts, "bundle"))
    path = work_folder(spark, "shingle-sets")
    shared.mapInArrow(_rank(percent), "set_id long, size long, tokens binary, rare array<long>").write.parquet(path)
    sets = spark.read.parquet(path)

    # Similar sets are in the same block of sizes or in neighbouring ones.
    block = F.floor(F.log("size") / -math.log(percent / 100 - 1e-3))
    listed = (sets.select("set_id", block.alias("block"), F.explode("rare").alias("token"))
              .select("set_id", F.explode(F.array(F.xxhash64("token", "block"), F.xxhash64("token", F.col("block") + 1))).alias("list")))
    heads = listed.groupBy("list").agg(F.min("set_id").alias("head"), F.max("set_id").alias("last")).where("head < last")
    # A set hangs itself and all the heads of its lists on the least of them: few distinct links are left of a large family.
    hung = listed.join(heads, "list").groupBy("set_id").agg(F.collect_set("head").alias("heads")).select(
        F.explode(F.array_append("heads", F.col("set_id"))).alias("a"), F.array_min("heads").alias("b"))
    family = connected_components(hung)
    families = sets.join(family, F.col("set_id") == F.col("node")).select(F.col("component").alias("family"), "set_id", "size", "tokens")
    links = link_families(families, percent)
    group = connected_components(links)
    sets = info.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    sets = sets.join(group, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "least", F.coalesce("component", "set_id").alias("component"))
    least = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    named = sets.join(least, "component").select(F.col("set_id").alias("named"), "component_id")
    return (info.join(named, (F.col("set_id") == F.col("named")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return link_similar(spark.read.parquet(f"{folder}/documents.parquet"))
