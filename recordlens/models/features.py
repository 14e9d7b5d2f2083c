"""Feature encoders producing sparse ``(j, x)`` feature lists.

Every encoding reduces to a list of ``struct<j: bigint, x: double>`` with dense
feature ids ``0 <= j < D``: one-hot is ``(offset of the column + index, 1)``,
ordinal is ``(column position, index)``, hashed is
``(bucket, 1)`` per token or character (repeated buckets add up) and a single
dictionary code is ``(0, code)``. The list is sorted, so equal inputs give equal
lists, which lets models score each distinct list once.

Encoders are fitted on a table that may already be aggregated: pass ``weight``
to count each row that many times.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordlens.functions.text import code_points, md5_bucket
from recordlens.operators.vocab import dense_dictionary, index_counts, measure
from recordlens.session import cut_lineage

FEATURE_TYPE = T.ArrayType(T.StructType([
    T.StructField("j", T.LongType()),
    T.StructField("x", T.DoubleType()),
]))



def _entry(j: Column, x: Column) -> Column:
    return F.struct(j.cast("bigint").alias("j"), x.cast("double").alias("x"))


def _feature_list(entries: list[Column]) -> Column:
    present = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return F.array_sort(present).cast(FEATURE_TYPE)


def weighted_frequency_index(df: DataFrame, col: str, weight: str | None = None) -> DataFrame:
    """``(value, n, idx)`` for non-NULL values, ``n`` = rows (or summed weights), most frequent first."""
    w = F.col(weight) if weight else F.lit(1)
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.sum(w).cast("bigint").alias("n"))
    return index_counts(counts, col, "n", "idx")


@dataclass
class FittedEncoding:
    """An encoding with its fitted vocabularies and their sizes; ``dimension`` is D."""

    columns: tuple[str, ...]
    vocabs: tuple[DataFrame, ...]
    sizes: tuple[int, ...]
    mode: str
    drop_last: bool
    buckets: int = 0
    #: Which vocabularies are small enough to broadcast.
    small: tuple[bool, ...] = ()

    def _width(self, p: int) -> int:
        return max(self.sizes[p] - 1, 0) if self.drop_last else self.sizes[p]

    def _offset(self, p: int) -> int:
        return sum(self._width(q) for q in range(p))

    @property
    def dimension(self) -> int:
        """D, the number of feature ids; ids run from 0 to D - 1."""
        if self.mode in ("hashed_tokens", "hashed_characters"):
            return self.buckets
        if self.mode in ("ordinal", "single_code"):
            return len(self.columns)
        return self._offset(len(self.columns))

    def indexed(self, df: DataFrame) -> DataFrame:
        """Adds ``_idx<p>`` (the vocabulary index of column ``p``, NULL when NULL or unseen)."""
        out = df
        for p, (col, vocab) in enumerate(zip(self.columns, self.vocabs)):
            code = "code" if self.mode == "single_code" else "idx"
            side = vocab.select(F.col(col), F.col(code).alias(f"_idx{p}"))
            # Measured at fit time: a hot value (one district name shared by
            # every city) then never concentrates rows in one task.
            if self.small[p]:
                side = F.broadcast(side)
            out = out.join(side, col, "left")
        return out

    def transform(self, df: DataFrame, name: str = "features") -> DataFrame:
        """Adds the sorted sparse feature list ``name``."""
        if self.mode == "hashed_tokens":
            entries = [_entry(md5_bucket(c, self.buckets), F.lit(1.0)) for c in self.columns]
            entries = [F.when(F.col(c).isNotNull(), e) for c, e in zip(self.columns, entries)]
            return df.withColumn(name, _feature_list(entries))
        if self.mode == "hashed_characters":
            chars = F.coalesce(code_points(self.columns[0]), F.array().cast("array<string>"))
            lst = F.transform(chars, lambda ch: _entry(md5_bucket(ch, self.buckets), F.lit(1.0)))
            return df.withColumn(name, F.array_sort(lst).cast(FEATURE_TYPE))
        out = self.indexed(df)
        entries = {}
        for p, size in enumerate(self.sizes):
            idx = F.col(f"_idx{p}")
            if self.mode == "onehot":
                keep = idx.isNotNull() & (idx < size - 1) if self.drop_last else idx.isNotNull()
                entries[f"_e{p}"] = F.when(keep, _entry(F.lit(self._offset(p)) + idx, F.lit(1.0)))
            elif self.mode == "ordinal":
                entries[f"_e{p}"] = F.when(idx.isNotNull(), _entry(F.lit(p), idx))
            else:  # single_code: unseen and NULL take code 0
                entries[f"_e{p}"] = _entry(F.lit(p), F.coalesce(idx, F.lit(0)))
        out = out.withColumns(entries)
        out = out.withColumn(name, _feature_list([F.col(c) for c in entries]))
        return out.drop(*entries, *[f"_idx{p}" for p in range(len(self.columns))])


def fitted(columns: tuple[str, ...], vocabs, mode: str, drop_last: bool = False) -> FittedEncoding:
    """An encoding over vocabularies that are written already; measures them."""
    sizes = [measure(vocab, column) for vocab, column in zip(vocabs, columns)]
    return FittedEncoding(columns, tuple(vocabs), tuple(n for n, _ in sizes), mode, drop_last, small=tuple(s for _, s in sizes))


def _fit_vocabs(df: DataFrame, columns, weight) -> list[DataFrame]:
    """Vocabularies written once to the checkpoint folder."""
    return [cut_lineage(weighted_frequency_index(df, c, weight)) for c in columns]


def one_hot(df: DataFrame, columns, weight: str | None = None, drop_last: bool = True) -> FittedEncoding:
    """One-hot over frequency indices fitted on ``df``.

    With ``drop_last`` the least frequent value (index V-1) gets no indicator, as
    does NULL, so D = V - 1 per column; without it, unseen and NULL get none and D = V.
    """
    columns = (columns,) if isinstance(columns, str) else tuple(columns)
    return fitted(columns, _fit_vocabs(df, columns, weight), "onehot", drop_last)


def ordinal(df: DataFrame, columns, weight: str | None = None) -> FittedEncoding:
    """One feature per column weighted by the value's frequency index (NULL adds nothing)."""
    columns = (columns,) if isinstance(columns, str) else tuple(columns)
    return fitted(columns, _fit_vocabs(df, columns, weight), "ordinal")


def as_mode(encoding: FittedEncoding, mode: str, drop_last: bool = True) -> FittedEncoding:
    """The same fitted vocabularies used with another encoding (``onehot`` or ``ordinal``)."""
    return replace(encoding, mode=mode, drop_last=drop_last and mode == "onehot")


def hashed_tokens(columns, buckets: int = 50) -> FittedEncoding:
    """Each whole non-NULL value adds 1 to its md5 bucket; collisions add up."""
    columns = (columns,) if isinstance(columns, str) else tuple(columns)
    return FittedEncoding(columns, (), (), "hashed_tokens", False, buckets)


def hashed_characters(column: str, buckets: int = 50) -> FittedEncoding:
    """Each code point of the value adds 1 to its md5 bucket, so anagrams are equal."""
    return FittedEncoding((column,), (), (), "hashed_characters", False, buckets)


def single_code(df: DataFrame, column: str) -> FittedEncoding:
    """One feature weighted by the value's dense dictionary code (1-based, 0 when unseen)."""
    return fitted((column,), [cut_lineage(dense_dictionary(df, column, "code"))], "single_code")


def _bucket_sum(bucket: int):
    return lambda acc, e: acc + F.when(e["j"] == bucket, e["x"]).otherwise(F.lit(0.0))


def hashed_counts(features: Column, buckets: int) -> list[Column]:
    """Dense per-bucket counts of a hashed feature list, one column expression per bucket."""
    return [F.aggregate(features, F.lit(0.0), _bucket_sum(b)) for b in range(buckets)]
