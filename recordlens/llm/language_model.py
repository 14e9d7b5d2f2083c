"""Scores of texts under an interpolated word model of the corpus.

The probability of a word mixes three maximum-likelihood estimates: after the
word before it, on its own, and the same for all words. How much the first
counts depends on how frequent the word before is; these weights are learned by
expectation-maximisation on training texts that the estimates leave out.

All words and all pairs of neighbours count, however rare. No task holds the
whole model: texts are put into blocks, each block asks for the counts of its own
words and pairs, and gets them back in the order in which it asked.

Tokens are lower-cased words and, after the last, one end mark, which also
stands before the first word. They are known by 64-bit fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.text import chunks, frame, mix, words
from recordlens.session import work_folder

END = np.uint64(0x9D39247E33776D41)
#: Bytes of text in a block, and blocks whose words and pairs, by number, are counted in one task at a time.
BLOCK_BYTES, BLOCKS_PER_RANGE = 4 << 20, 2
ROUNDS = 50
#: Has Spark delete the shuffle files of a query once it ends; the counting moves all texts and kinds.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Frequencies and ratios are tallied in this many steps for each factor of e when weights are learned.
STEPS = 64

_ASKED = pa.schema([("range", pa.int64()), ("block", pa.int64()), ("tune", pa.bool_()), ("kinds", pa.binary()), ("n", pa.binary())])
_STEP = pa.struct([("step", pa.int64()), ("kinds", pa.int64()), ("fit", pa.int64()), ("tune", pa.int64())])
_COUNTED = pa.schema([("range", pa.int64()), ("block", pa.int64()), ("fit", pa.binary()), ("total", pa.binary()), ("words", pa.list_(_STEP))])
_EVENTS = pa.schema([("size", pa.int64()), ("step", pa.int64()), ("n", pa.int64())])
_SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the texts, each text's end included, and the text each belongs to."""
    hashes, _, _, first = words(data, offsets)
    ends = first[1:]
    doc = np.repeat(np.arange(len(ends)), np.diff(first))
    return np.insert(hashes, ends, END), np.insert(doc, ends, np.arange(len(ends)))


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers as bytes, all lowest bytes first, so that small numbers compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The numbers that :func:`pack` was given, as signed ones."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _kinds(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block's kinds of words (odd) and pairs (even) in order; for each token its text and the places of its word, the one before and both."""
    found, rows = [], 0
    for part, data, offsets in chunks(block.to_batches(), limit=1 << 20):
        word, doc = tokens(data, offsets)
        found.append((word, doc + rows))
        rows += part.num_rows
    word, doc = (np.concatenate(c) for c in zip(*found))
    first = np.insert(doc[1:] != doc[:-1], 0, True)
    pair = mix(mix(np.where(first, END, np.insert(word[:-1], 0, END))) + word) & ~np.uint64(1)
    kinds, at = np.unique(np.concatenate([word | np.uint64(1), pair, [END | np.uint64(1)]]), return_inverse=True)
    own, both, end = at[:len(word)], at[len(word):-1], at[-1]
    return kinds, doc, own, np.where(first, end, np.insert(own[:-1], 0, end)), both


def _steps(values: np.ndarray) -> np.ndarray:
    """Logarithmic step of each value; far below all others for 0."""
    return np.where(values > 0, np.round(np.log(np.where(values > 0, values, 1)) * STEPS), -1 << 20).astype(np.int64)


def _values(steps: np.ndarray) -> np.ndarray:
    return np.where(steps > -1 << 20, np.exp(np.maximum(steps, -1 << 15) / STEPS), 0.0)


def _count(asked: pa.Table) -> pa.Table:
    """Adds up one range of kinds over all blocks and answers each block in its own order."""
    kinds = [np.cumsum(unpack(v.as_py()).view(np.uint64), dtype=np.uint64) for v in asked.column("kinds")]
    sizes = [len(k) for k in kinds]
    kinds, at = np.unique(np.concatenate(kinds), return_inverse=True)
    n = np.concatenate([unpack(v.as_py()) for v in asked.column("n")])
    tune = np.repeat(asked.column("tune").to_numpy(), sizes)
    total, tune = (np.bincount(at, c, len(kinds)).astype(np.int64) for c in (n, n * tune))
    fit = total - tune
    word = (kinds & np.uint64(1) == 1) & (total > 0)
    steps, step = np.unique(_steps(fit[word]), return_inverse=True)
    sums = [np.bincount(step, c, len(steps)).astype(np.int64).tolist() for c in (np.ones(word.sum()), fit[word], tune[word])]
    found = [dict(zip(("step", "kinds", "fit", "tune"), row)) for row in zip(steps.tolist(), *sums)]
    answers = [[pack(part) for part in np.split(c[at], np.cumsum(sizes)[:-1])] for c in (fit, total)]
    return pa.Table.from_batches([frame(_COUNTED, asked.column("range").combine_chunks(), asked.column("block").combine_chunks(),
                                        *answers, [found] + [[]] * (asked.num_rows - 1))])


def _answer(counted: pa.Table, column: str) -> np.ndarray:
    """A block's counts, in the order of its kinds."""
    return np.concatenate([unpack(v) for v in counted.sort_by("range").column(column).to_pylist()])


def mixture_weight(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> float:
    """The weight of ``first`` against ``second`` that makes the counted events likeliest."""
    weight = 0.5
    for _ in range(ROUNDS if counts.sum() else 0):
        part = weight * first
        weight = float((counts * part / (part + (1 - weight) * second)).sum() / counts.sum())
        weight = min(max(weight, 1e-6), 1 - 1e-6)
    return weight


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text, learned from the texts that aren't held out.

    One row per input row: doc_id, held_out (crc32 of the id as text leaves 1
    when divided by 5), n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-half estimate of words alone) and score. A
    NULL text has only its end mark; rows with a NULL id are trained on.
    """
    spark = docs.sparkSession
    rest = F.crc32(F.col("doc_id").cast("string"))
    held_out = F.coalesce(rest % 5 == 1, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"),
                       (~held_out & F.coalesce(F.floor(rest / 5) % 4 == 0, F.lit(False))).alias("tune"))

    # Texts that the estimates see, those that set the weights and those held out have blocks of their own.
    uses = F.when(F.col("tune"), 0).when(F.col("held_out"), 1).otherwise(2)
    sizes = {r.use: r.size or 0 for r in docs.groupBy(uses.alias("use")).agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    tuning, held, fitting = (sizes.get(use, 0) // BLOCK_BYTES + 1 for use in range(3))
    number = F.xxhash64("doc_id", "text")
    docs = docs.withColumn("block", F.when(F.col("tune"), F.pmod(number, F.lit(tuning))).when(F.col("held_out"), tuning + F.pmod(number, F.lit(held)))
                           .otherwise(tuning + held + F.pmod(number, F.lit(fitting))))
    bits = max((tuning + held + fitting) // BLOCKS_PER_RANGE, 1).bit_length()

    def ask(block: pa.Table) -> pa.Table:
        """The block's kinds, by range, and how often its training texts have them."""
        kinds, _, own, _, both = _kinds(block)
        number = block.column("block")[0].as_py()
        n = np.bincount(own, minlength=len(kinds)) + np.bincount(both, minlength=len(kinds))
        if tuning <= number < tuning + held:
            n[:] = 0
        part = kinds >> np.uint64(64 - bits)
        first = np.flatnonzero(np.insert(part[1:] != part[:-1], 0, True))
        steps = np.diff(kinds, prepend=np.uint64(0))
        steps[first] = kinds[first]
        columns = [[pack(p) for p in np.split(c, first[1:])] for c in (steps, n)]
        return pa.Table.from_batches([frame(_ASKED, part[first].astype(np.int64), np.full(len(first), number), np.full(len(first), number < tuning), *columns)])

    path = work_folder(spark, "word-counts")
    asked = docs.select("block", "text").groupBy("block").applyInArrow(ask, "range long, block long, tune boolean, kinds binary, n binary")
    schema = "range long, block long, fit binary, total binary, words array<struct<step: long, kinds: long, fit: long, tune: long>>"
    clean_up = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        asked.groupBy("range").applyInArrow(_count, schema).write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, clean_up)
    counted = spark.read.schema(schema).parquet(path)

    # Words alone against all words alike, by how often the estimates saw them.
    seen = counted.select(F.inline("words")).groupBy("step").agg(*[F.sum(c).alias(c) for c in ("kinds", "fit", "tune")]).toPandas().sort_values("step")
    known, fitted, tuned = (int(seen[c].sum()) for c in ("kinds", "fit", "tune"))
    often = _values(seen["step"].to_numpy(np.int64))
    single = mixture_weight(often / max(fitted, 1), np.full(len(seen), 1 / (known + 1)), seen["tune"].to_numpy(float))
    alone = lambda count, total: single * count / max(total, 1) + (1 - single) / (known + 1)

    def compare(block: pa.Table, counted: pa.Table) -> pa.Table:
        """Tallies how much likelier the word before makes each token, by how often the estimates saw that word."""
        _, _, own, before, both = _kinds(block)
        fit = _answer(counted, "fit")
        own, before, both = (fit[at[fit[before] > 0]] for at in (own, before, both))
        events, n = np.unique(np.stack([np.log2(before).astype(np.int64), _steps(both / before / alone(own, fitted))]), axis=1, return_counts=True)
        return pa.Table.from_batches([frame(_EVENTS, *events, n)])

    # Pairs against words alone, for words before them of like frequency.
    ours = F.col("block") < tuning
    events = (docs.where("tune").select("block", "text").groupBy("block").cogroup(counted.where(ours).select("range", "block", "fit").groupBy("block"))
              .applyInArrow(compare, "size long, step long, n long").groupBy("size", "step").agg(F.sum("n").alias("n")).toPandas().sort_values("step"))
    weights = np.zeros(64)
    for size in range(64):
        of = events[events["size"] == size]
        ratio = _values(of["step"].to_numpy(np.int64))
        weights[size] = mixture_weight(ratio, np.ones(len(of)), of["n"].to_numpy(float)) if len(of) else weights[max(size - 1, 0)]
    total = fitted + tuned

    def score(block: pa.Table, counted: pa.Table) -> pa.Table:
        _, doc, own, before, both = _kinds(block)
        count = _answer(counted, "total")
        own, before, both = count[own], count[before], count[both]
        weight = np.where(before > 0, weights[np.log2(np.maximum(before, 1)).astype(np.int64)], 0.0)
        chance = weight * both / np.maximum(before, 1) + (1 - weight) * alone(own, total)
        add = lambda values: np.bincount(doc, values, block.num_rows)
        return pa.Table.from_batches([frame(
            _SCORES, block.column("doc_id").combine_chunks(), block.column("held_out").combine_chunks(), np.bincount(doc, minlength=block.num_rows),
            add(own > 0).astype(np.int64), np.full(block.num_rows, total), add(np.log10((own + 0.5) / (total + 0.5 * (known + 1)))), add(np.log10(chance)))])

    return (docs.drop("tune").groupBy("block").cogroup(counted.select("range", "block", "total").groupBy("block"))
            .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under a model of the corpus."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
