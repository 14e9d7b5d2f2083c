"""Groups near copies of documents by SetSketch registers.

A document's set of word shingles is kept as ``REGISTERS`` small numbers. Each is
the least of exponentially distributed hashes of the shingles, cut to a power of
``BASE``: sketches of two sets merge by taking the greater registers, and equal
registers grow as common as the sets are similar. Documents with five equal
registers in a row, at any of 25 places, are candidates; of sets that share 85%
of their shingles, one pair in two million has none. How often one set's register
is greater, less or equal gives the most likely similarity of a candidate pair.

Every candidate is compared with the least set of its bucket. Those close to it
leave the bucket at once, since whatever else they resemble is likely enough to be
similar to that set too; so a bucket of a million near copies needs no more than a
million comparisons. Likely pairs form families, whose links are confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.components import connected_components
from recordlens.llm.set_links import link_families, shingle_sets
from recordlens.llm.text import bound_batches, chunks, frame, mix
from recordlens.session import cut_lineage, work_folder

REGISTERS, BAND = 125, 5
#: Ratio between neighbouring register values, rate of the hashes and greatest register value: a byte serves sets of up to a billion.
BASE, RATE, GREATEST = 1.1, 20.0, 255
#: Pairs at least this similar by their registers belong to one family.
LIKELY = 0.5
#: Sets at least this similar to the first of their bucket need no other comparison in it.
CLOSE = 0.85
#: Links that one task holds while groups are formed.
LINKS_PER_TASK = 200_000

_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_INFO = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("sketch", pa.binary())])
_SETS = pa.schema([("family", pa.int64()), ("set_id", pa.int64()), ("size", pa.int64()), ("tokens", pa.binary())])


def sketches(grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Registers of each set; ``grams`` holds the sets' shingles, ``begins`` each set's first one, none empty."""
    least = np.empty((REGISTERS, len(begins)), np.uint64)
    for i, seed in enumerate(_SEEDS):
        np.minimum.reduceat(grams * seed, begins, out=least[i])
    # The least of n uniform numbers, as the least of n exponential ones.
    arrival = -np.log1p(-(least.T + 0.5) / 2.0 ** 64) / RATE
    return np.clip(np.floor(1 - np.log(arrival) / np.log(BASE)), 0, GREATEST).astype(np.uint8)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which pairs of sketches are most likely, given the sets' sizes."""
    greater, less = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - greater - less
    share = size_a / (size_a + size_b)

    def chance(x: np.ndarray) -> np.ndarray:
        """That a register is greater by what one set holds alone."""
        return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = chance(share - (1 - share) * j), chance(1 - share - share * j)
        return greater * np.log(up) + less * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-12))

    low, high = np.zeros(len(a)), np.minimum(share / (1 - share), (1 - share) / share)
    for _ in range(30):  # the likelihood has one peak
        third = (high - low) / 3
        rises = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rises, low + third, low), np.where(rises, high, high - third)
    return (low + high) / 2


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in chunks(batches):
            grams, begins, set_id = shingle_sets(data, offsets, width)
            sizes = np.diff(begins)
            full = np.flatnonzero(sizes)
            sketch = np.full(len(sizes), None, object)
            if len(full):
                sketch[full] = [row.tobytes() for row in sketches(grams, begins[:-1][full])]
            yield frame(_INFO, batch.column("doc_id"), batch.column("row"), sizes, set_id.view(np.int64), pa.array(sketch, pa.binary()))
    return run


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            likely = likely_similarity(*(_registers(batch.column(c)) for c in ("sketch", "head_sketch")),
                                       *(batch.column(c).to_numpy() for c in ("size", "head_size")))
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), batch.column("head"), pa.array(likely)], ["set_id", "head", "likely"])


def _bucket_links(table: pa.Table) -> pa.Table:
    """Links that connect the likely pairs of what is left of a bucket, fewer than there are sets."""
    ids, sizes = (table.column(c).to_numpy() for c in ("set_id", "size"))
    registers = _registers(table.column("sketch").combine_chunks())
    group, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        others = others[(registers[others] == registers[i]).mean(1) >= LIKELY]
        joined, first = np.unique(group[others], return_index=True)
        links += [(ids[i], j) for j in ids[others[first]]]
        group[np.isin(group, joined)] = group[i]
    return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def likely_families(sets: DataFrame) -> DataFrame:
    """Sets connected by likely pairs, as (node, component); ``sets`` has set_id, size and sketch."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
                        lambda i: F.xxhash64(F.substring("sketch", BAND * i + 1, F.lit(BAND)), i))
    members = sets.select("set_id", F.explode(bands).alias("bucket"))

    def in_company(members: DataFrame) -> DataFrame:
        """Members of buckets with two sets or more, with the least of these."""
        heads = members.groupBy("bucket").agg(F.min("set_id").alias("head"), F.max("set_id").alias("last")).where("head < last").drop("last")
        return cut_lineage(members.join(heads, "bucket"))

    members = in_company(members)
    pairs = members.where("set_id <> head").select("set_id", "head").distinct()
    other = sets.select(F.col("set_id").alias("head"), F.col("size").alias("head_size"), F.col("sketch").alias("head_sketch"))
    seen = cut_lineage(pairs.join(sets, "set_id").join(other, "head").mapInArrow(_compare, "set_id long, head long, likely double"))
    # A set and all the heads like it hang on the least of these, which leaves few distinct links of a large group.
    hung = (seen.where(F.col("likely") >= LIKELY).groupBy("set_id").agg(F.collect_set("head").alias("heads"))
            .select(F.explode(F.array_append("heads", F.col("set_id"))).alias("a"), F.array_min("heads").alias("b")).where("a <> b").distinct())
    left = in_company(members.join(seen.where(F.col("likely") < CLOSE), ["set_id", "head"]).select("set_id", "bucket"))
    rest = left.select("bucket", "set_id").join(sets, "set_id").groupBy("bucket").applyInArrow(_bucket_links, "a long, b long")
    return connected_components(hung.union(rest), LINKS_PER_TASK)


def group_near_copies(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of documents connected by a shingle similarity of ``percent`` or more.

    One row per input row: doc_id, n_shingles (distinct ``width``-word shingles; a
    shorter text is one shingle, a text without words or NULL has none), component_id,
    the least doc_id that links lead to, and kept: whether that is the document
    itself. Texts without words are linked with nothing.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("row"))
    path = work_folder(spark, "sketches")
    docs.mapInArrow(_describe(width), "doc_id long, row long, n_shingles long, set_id long, sketch binary").write.parquet(path)
    info = spark.read.parquet(path)

    # Equal sets count as one.
    sets = cut_lineage(info.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("n_shingles").alias("size"), F.min("sketch").alias("sketch"), F.min("row").alias("row"), F.min("doc_id").alias("least")))
    family = likely_families(sets.select("set_id", "size", "sketch"))
    members = sets.join(family, F.col("set_id") == F.col("node")).select(F.col("row").alias("found"), F.col("component").alias("family"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in chunks(batches):
            grams, begins, set_id = shingle_sets(data, offsets, width)
            yield frame(_SETS, batch.column("family"), set_id.view(np.int64), np.diff(begins),
                        [grams[a:b].tobytes() for a, b in zip(begins, begins[1:])])

    texts = docs.join(members, F.col("row") == F.col("found")).select("text", "family")
    families = texts.mapInArrow(full_sets, "family long, set_id long, size long, tokens binary").dropDuplicates(["set_id"])
    group = connected_components(link_families(cut_lineage(families), percent), LINKS_PER_TASK)
    sets = sets.join(group, F.col("set_id") == F.col("node"), "left").select("set_id", "least", F.coalesce("component", "set_id").alias("component"))
    least = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    named = sets.join(least, "component").select(F.col("set_id").alias("named"), "component_id")
    return (info.join(named, (F.col("set_id") == F.col("named")) & (F.col("n_shingles") > 0), "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return group_near_copies(spark.read.parquet(f"{folder}/documents.parquet"), percent=85, width=3)
