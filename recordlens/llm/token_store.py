"""Token ids of documents in binary shards, with constant-time access by key.

A shard is one row of a Parquet table: the ids of its documents, one after the
other, as little-endian numbers, and an index from document keys to their place.
The index is a minimal perfect hash: at each level, keys that hit a bit alone
keep it and the rest try the next level, so a key's number is the count of set
bits before its own. Beside each place lies a fingerprint of its key, which
tells documents that aren't there. Spark's own writer commits the shards, so
lost executors leave no half-written file, and any store that Spark reaches works.

A document's key is its id and, where an id repeats, which of its rows it is.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlens.llm.text import BATCH_BYTES, bound_batches, chunks, mix
from recordlens.session import work_folder

END_ID = 1
#: Ids in a shard before it is closed; a document is never split.
SHARD_IDS = 4 << 20

SHARD = ("part int, shard int, documents long, ids long, width int, payload binary, first_id long, last_id long, "
         "levels array<int>, bits binary, fingerprints binary, starts binary, doc_ids binary")


def document_keys(doc_ids: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """64-bit keys of documents: ids, told apart by which of an id's rows they are."""
    return mix(doc_ids.astype(np.int64).view(np.uint64) ^ mix(repeats.astype(np.uint64) + np.uint64(1)))


class PerfectHash:
    """A minimal perfect hash: ``n`` distinct keys get the numbers 0 to ``n - 1``."""

    def __init__(self, levels: np.ndarray, bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self.begins = np.cumsum(levels) - levels
        self.ranks = np.concatenate([[0], np.cumsum(bits)])

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels, bits = [], []
        while len(keys):
            size = 2 * len(keys) + 8
            at = cls._slot(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            keys = keys[~alone[at]]
        return cls(np.array(levels, np.int32), np.concatenate([np.zeros(0, bool), *bits]))

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 2 + 1)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; a key never seen gets any number, or -1."""
        number, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (begin, size) in enumerate(zip(self.begins.tolist(), self.levels.tolist())):
            at = begin + self._slot(keys[open_], level, size)
            hit = self.bits[at]
            number[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit]
        return number


class ShardReader:
    """Reads one shard: ids of a document by key, without looking at the others."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["payload"], f"<u{row['width']}")
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sum(row["levels"]))).astype(bool)
        self.index = PerfectHash(np.array(row["levels"], np.int32), bits)
        self.fingerprints, self.starts = np.frombuffer(row["fingerprints"], "<u2"), np.frombuffer(row["starts"], "<u8")
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")

    def places(self, doc_ids: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the documents' ids start and end in the payload; -1 for documents that aren't in the shard."""
        keys = document_keys(doc_ids, repeats)
        number = self.index(keys)
        there = (number >= 0) & (self.fingerprints[number] == (keys >> np.uint64(48)))
        start = self.starts[np.where(there, number, 0)].astype(np.int64)
        ends = np.append(np.sort(self.starts), len(self.ids)).astype(np.int64)
        end = ends[np.searchsorted(ends, start, "right")]
        return np.where(there, start, -1), np.where(there, end, -1)


def repeats_of(sorted_ids: np.ndarray) -> np.ndarray:
    """For each of the sorted ids, how many equal ones come before it."""
    first = np.searchsorted(sorted_ids, sorted_ids)
    return np.arange(len(sorted_ids)) - first


_LETTER, _SIGN = r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]", r"""[!"#$%&()*+,\-./:;=?@[\\\]^_`{}~]"""
#: Between a letter that stays one when normalised and ASCII punctuation, but for the signs of contractions and special tokens.
_PARTS = re.compile(f"(?<={_LETTER})(?={_SIGN})|(?<={_SIGN})(?={_LETTER})")


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that drop white space, part letters from punctuation and mark
    the last token of each part with ``</w>``: the parts' ids one after the other
    are then the text's ids. New parts are encoded many at a time. For those of
    letters alone the marked tokens tell where each ends; between others stands
    a word of a single id.
    """

    BETWEEN = b"0"
    #: Distinct words after which those not met since as many words ago are forgotten; bounds the memory.
    MOST_WORDS = 400_000
    #: New words encoded in one call; the tokenizer's answer takes far more memory than the ids kept from it.
    WORDS_AT_ONCE = 16_384

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.between, = self._encode(self.BETWEEN)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _encode(self, text: bytes) -> np.ndarray:
        found, = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found.ids, f"<u{self.width}")

    def _keep(self, parts: list[bytes], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        raw, start = ids.tobytes(), 0
        for part, end in zip(parts, (ends * self.width).tolist(), strict=True):
            self.known[part] = raw[start:end]
            start = end + gap * self.width

    def _unknown(self, words: set[bytes]) -> set[bytes]:
        """The words without ids so far; older words become known again."""
        words = words.difference(self.known)
        again = {w: self.older[w] for w in words if w in self.older}
        self.known.update(again)
        return words.difference(again)

    def _learn(self, words: list[bytes]) -> None:
        whole = {w for w, text in zip(words, b"\n".join(words).decode().split("\n")) if text.isalpha()}
        mixed = [w for w in words if w not in whole]
        split = _PARTS.sub(" ", b"\n".join(mixed).decode()).encode()
        new = self._unknown(set(split.split())).union(whole)
        letters = [p for p in new if p in whole or p.decode().isalpha()]
        ids = self._encode(b" ".join(letters))
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(letters):  # else some letter turns into more than letters when normalised
            self._keep(letters, ids, ends, 0)
            new.difference_update(letters)
        plain = [p for p in new if self.BETWEEN not in p]
        ids = self._encode((b" " + self.BETWEEN + b" ").join([*plain, b""]))
        self._keep(plain, ids, np.flatnonzero(ids == self.between), 1)
        for part in new.difference(plain):
            self.known[part] = self._encode(part).tobytes()
        part_ids = self.known.__getitem__
        for word, parts in zip(mixed, split.split(b"\n")):
            if word not in self.known:
                self.known[word] = b"".join(map(part_ids, parts.split()))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.view(pa.large_binary()).to_pylist()
        if len(self.known) > self.MOST_WORDS:
            self.known, self.older = {}, self.known
        new = list(self._unknown(set(distinct)))
        for first in range(0, len(new), self.WORDS_AT_ONCE):
            self._learn(new[first:first + self.WORDS_AT_ONCE])
        # Laid out word after word, the ids of a text's words are the text's ids.
        _, ends, ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(coded.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        return [ids[low:high].to_pybytes() for low, high in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def word_encoder(file: str) -> WordEncoder:
    """The encoder of a file, kept with the words it knows for the worker's next task."""
    return WordEncoder(file)


def _shard(part: int, number: int, doc_ids: list[int], repeats: list[int], texts: list[bytes], width: int) -> dict:
    ids, again = np.array(doc_ids, np.int64), np.array(repeats, np.int64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) // width
    keys = document_keys(ids, again)
    index = PerfectHash.build(keys)
    at = index(keys)
    starts, marks, names = np.zeros(len(ids), "<u8"), np.zeros(len(ids), "<u2"), np.zeros(len(ids), "<i8")
    starts[at], marks[at], names[at] = np.cumsum(sizes) - sizes, keys >> np.uint64(48), ids
    return {"part": part, "shard": number, "documents": len(ids), "ids": int(sizes.sum()), "width": width,
            "payload": b"".join(texts), "first_id": int(ids[0]), "last_id": int(ids[-1]), "levels": index.levels.tolist(),
            "bits": np.packbits(index.bits).tobytes(), "fingerprints": marks.tobytes(), "starts": starts.tobytes(),
            "doc_ids": names.tobytes()}


def write_token_shards(docs: DataFrame, tokenizer: str, folder: str, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encodes all texts in ascending doc_id order, each followed by id 1, and writes them as shards.

    ``tokenizer`` is the file of a word-wise tokenizer. A NULL text is empty; a
    NULL doc_id counts as the least long. Returns the written table.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.col("text").cast("string"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("part", F.spark_partition_id()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, last, again = word_encoder(tokenizer), 0, None, 0
        end = np.array([END_ID], f"<u{encode.width}").tobytes()
        ids, repeats, texts, size, part = [], [], [], 0, 0
        rows = lambda: pa.RecordBatch.from_pylist([_shard(part, shard, ids, repeats, texts, encode.width)], _schema)
        for batch, data, offsets in chunks(batches, limit=BATCH_BYTES):
            part, data = batch.column("part")[0].as_py(), data.tobytes()
            found = encode([data[low:high] for low, high in zip(offsets.tolist(), offsets[1:].tolist())])
            for doc_id, encoded in zip(batch.column("doc_id").to_pylist(), found):
                again = again + 1 if doc_id == last else 0
                last = doc_id
                ids.append(doc_id)
                repeats.append(again)
                texts.append(encoded + end)
                size += len(texts[-1])
                if size >= shard_ids * encode.width:
                    yield rows()
                    ids, repeats, texts, size, shard = [], [], [], 0, shard + 1
        if ids:
            yield rows()

    ordered.mapInArrow(run, SHARD).write.parquet(folder)
    return spark.read.schema(SHARD).parquet(folder)


_schema = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}[t])
                     for n, t in (c.split() for c in SHARD.split(", "))])
_RESULT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Looks every document up in its shard and reads its ids back.

    Columns: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, the checksum of the ids as little-endian 32-bit numbers.
    """
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.select("part", "shard", "ids").withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0)))
              .select("part", "shard", "before"))  # one short row for each shard

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                shard = ShardReader(row)
                ids = np.sort(shard.doc_ids)
                start, end = shard.places(ids, repeats_of(ids))
                sums = [zlib.crc32(shard.ids[a:b].astype("<u4").tobytes()) for a, b in zip(start.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, start + row["before"], end - start, sums)], schema=_RESULT)

    return (shards.join(starts, ["part", "shard"]).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
            .withColumn("doc_id", F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id"))))


def tokenize_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Writes the shards of ``docs`` to a new folder of the shared work folder and reads them back."""
    return read_token_shards(write_token_shards(docs, tokenizer, work_folder(docs.sparkSession, "token-shards")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document, through the files written for it; the tokenizer's folder is in ``TOKENIZER_DIR``."""
    import os

    return tokenize_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
