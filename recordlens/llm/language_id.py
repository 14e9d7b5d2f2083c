"""Language identification with error-correcting output codes.

Every language gets a codeword of ``BITS`` bits. One linear classifier per bit
reads the shares of hashed byte trigrams of a text; the language whose codeword
has the least loss against all the classifiers' outputs wins, bits that were
learned better weighing more. A few wrong bits therefore don't change the answer,
and a small lead over the second codeword marks the answer as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordlens.llm.text import bound_batches, chunks, frame, texts

BITS = 15
BUCKETS = 4096
#: Labelled texts that the classifiers are fitted on: so many for each language, of so many bytes at most.
#: A language with fewer such texts is also learned from the beginnings of longer ones.
SAMPLE_TEXTS, SAMPLE_BYTES = 400, 16_384
#: Texts whose trigrams are counted at once; bounds the memory of the counts.
TEXTS_AT_ONCE = 512
#: An answer with a smaller lead over the second language, as a share of all weight, is ambiguous.
CLEAR_LEAD = 0.1

_RESULT = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()), ("score", pa.float64()),
                     ("second_lang", pa.string()), ("ambiguous", pa.bool_())])


def trigram_shares(column: pa.Array) -> np.ndarray:
    """A row for each text: the share of each bucket among its trigrams around a letter, to unit length."""
    data, offsets = texts(pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), "")))
    letter = (data >= 97) & (data <= 122) | (data >= 128)
    symbols = np.where(letter, data, 32).astype(np.uint32)
    padded = np.concatenate([[np.uint32(32)], symbols, [np.uint32(32)]])
    code = padded[:-2] << np.uint32(16) | padded[1:-1] << np.uint32(8) | padded[2:]
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    counts = np.bincount(doc[letter] * BUCKETS + bucket[letter], minlength=(len(offsets) - 1) * BUCKETS)
    shares = np.sqrt(counts.reshape(-1, BUCKETS).astype(np.float32))
    return shares / np.maximum(np.linalg.norm(shares, axis=1, keepdims=True), 1e-9)


def codewords(count: int, bits: int = BITS) -> np.ndarray:
    """``count`` codewords of -1 and 1, the farthest apart of some deterministic draws."""
    rng = np.random.default_rng(7)
    best, apart = None, -1
    for _ in range(300):
        code = rng.integers(0, 2, (count, bits)) * 2 - 1
        code[:, np.abs(code.sum(0)) == count] *= np.where(np.arange(count) % 2, 1, -1)[:, None]  # each bit splits
        least = min([((bits - code[i] @ code[j]) // 2) for i in range(min(count, 64)) for j in range(i)] or [bits])
        if least > apart:
            best, apart = code, least
    return best


class CodewordModel:
    """Bit classifiers and codewords of the languages seen in training."""

    def __init__(self, labels: list[str], column: pa.Array):
        self.languages = sorted(set(labels))
        self.code = codewords(max(len(self.languages), 1)).astype(np.float32)
        x = trigram_shares(column)
        y = self.code[np.searchsorted(self.languages, labels)] if labels else np.zeros((0, BITS), np.float32)
        # Least squares with a small ridge, each language with the same total weight.
        sizes = np.array([labels.count(lang) for lang in self.languages] or [1])
        root = np.sqrt(1 / sizes[np.searchsorted(self.languages, labels)])[:, None] if labels else np.zeros((0, 1))
        gram = (x * root) @ (x * root).T + 1e-3 * np.eye(len(x)) / max(len(x), 1)
        self.weights = ((x * root).T @ np.linalg.solve(gram, y * root)).astype(np.float32)
        right = (np.sign(x @ self.weights) == y).mean(0) if len(x) else np.ones(BITS)
        self.trust = np.clip(np.log((right + 1e-3) / (1 - right + 1e-3)), 0.1, None)
        self.trust /= self.trust.sum()

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the best and second language of each text, and the share of weight that agrees."""
        margins = np.clip(trigram_shares(column) @ self.weights, -1, 1)
        agree = (margins * self.trust) @ self.code.T / 2 + 0.5  # one less the codeword's linear loss
        order = np.argsort(-agree, axis=1, kind="stable")
        second = order[:, min(1, agree.shape[1] - 1)]
        rows = np.arange(len(agree))
        return order[:, 0], second, np.stack([agree[rows, order[:, 0]], agree[rows, second]])


def fit(docs: DataFrame) -> CodewordModel:
    """Learns from a bounded, repeatable sample of texts with a language (see ``SAMPLE_TEXTS``)."""
    usable = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    order = Window.partitionBy("lang").orderBy("long", "pick", "doc_id")
    picked = (usable.select("lang", "doc_id", F.xxhash64("text").alias("pick"), (F.octet_length("text") > SAMPLE_BYTES).alias("long"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS).select("doc_id", "lang", "pick"))
    rows = (usable.withColumn("pick", F.xxhash64("text")).join(picked, ["doc_id", "lang", "pick"], "left_semi")
            .select("lang", F.substring("text", 1, SAMPLE_BYTES).alias("text")).orderBy("lang", "pick").collect())
    return CodewordModel([r.lang for r in rows], pa.array([r.text for r in rows], pa.string()))


def identify_languages(docs: DataFrame, train: DataFrame | None = None, whole: bool = False) -> DataFrame:
    """The language of every text, learned from ``train`` (by default the rows of ``docs`` that aren't held out).

    Columns: doc_id; held_out (crc32 of the id as text is divisible by 5);
    lang_pred, ``und`` where the text is NULL or has no letter, or where nothing
    was learned; score from 0 to 1; second_lang; ambiguous. One row per input
    row, which ``whole`` adds as struct ``document``.
    """
    bound_batches(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit((docs if train is None else train).where(~held_out))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS x BITS weights, whatever the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch, _, _ in chunks(batches, rows=TEXTS_AT_ONCE):
            first, second, agree = model.predict(batch.column("text"))
            known = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            known = known.to_numpy(zero_copy_only=False) & bool(model.languages)
            best = names[np.where(known, first, -1)]
            runner = names[np.where(known & (first != second), second, -1)]
            result = frame(_RESULT, batch.column("doc_id"), batch.column("held_out"), best,
                           np.where(known, np.clip(agree[0], 0, 1), 0.0), runner,
                           ~known | (first != second) & (agree[0] - agree[1] < CLEAR_LEAD))
            yield result.append_column("document", batch.column("document")) if whole else result

    read = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), F.col("text").cast("string"),
                       *[F.struct("*").alias("document")] * whole)
    schema = StructType.fromDDL("doc_id long, held_out boolean, lang_pred string, score double, second_lang string, ambiguous boolean")
    return read.mapInArrow(run, StructType(schema.fields + read.schema.fields[3:]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
