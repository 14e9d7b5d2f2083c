"""A direct, single-machine Naive Bayes used to check the Spark jobs.

It follows the formulas literally on pandas rows: dense K x D parameter
matrices, every label scored for every row, scores rounded to 9 decimals, the
first maximum in label order wins. Small test tables only.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pandas as pd


def read(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


def split_rows(folder: str) -> pd.DataFrame:
    """split_people with copies of a (record, split) row read once."""
    df = read(folder, "split_people")
    return df.drop_duplicates(subset=["record_id", "split"]).reset_index(drop=True)


def md5_bucket(text: str, buckets: int) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) % buckets


def resplit(record_ids, train_below: int) -> np.ndarray:
    buckets = [md5_bucket(f"42:{r}", 10000) for r in record_ids]
    return np.where(np.array(buckets) < train_below, "train", "test")


def frequency_index(values) -> dict:
    counts = Counter(v for v in values if v is not None)
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    return {v: i for i, (v, _) in enumerate(ordered)}


def one_hot(df: pd.DataFrame, cols, vocab_rows: pd.DataFrame | None = None, drop_last: bool = True):
    """Feature lists [(j, x)] and D; vocabularies from ``vocab_rows`` (default: df)."""
    vocab_rows = df if vocab_rows is None else vocab_rows
    vocabs = [frequency_index(vocab_rows[c]) for c in cols]
    widths = [max(len(v) - 1, 0) if drop_last else len(v) for v in vocabs]
    offsets = np.concatenate(([0], np.cumsum(widths)))
    lists = []
    for row in df[list(cols)].itertuples(index=False):
        entries = []
        for p, value in enumerate(row):
            idx = vocabs[p].get(value) if value is not None else None
            if idx is not None and idx < widths[p]:
                entries.append((int(offsets[p] + idx), 1.0))
        lists.append(entries)
    return lists, int(offsets[-1])


def ordinal(df: pd.DataFrame, cols):
    vocabs = [frequency_index(df[c]) for c in cols]
    lists = []
    for row in df[list(cols)].itertuples(index=False):
        lists.append([(p, float(vocabs[p][v])) for p, v in enumerate(row) if v is not None])
    return lists, len(cols)


def hashed_tokens(df: pd.DataFrame, cols, buckets: int = 50):
    lists = [[(md5_bucket(v, buckets), 1.0) for v in row if v is not None]
             for row in df[list(cols)].itertuples(index=False)]
    return lists, buckets


def hashed_characters(df: pd.DataFrame, col: str, buckets: int = 50):
    lists = [[(md5_bucket(ch, buckets), 1.0) for ch in (v or "")] for v in df[col]]
    return lists, buckets


class Model:
    def __init__(self, lists, labels, dimension: int, smoothing: float = 1.0):
        self.labels = sorted(set(labels))
        index = {c: i for i, c in enumerate(self.labels)}
        k, d, a = len(self.labels), dimension, smoothing
        counts = np.zeros(k)
        sums = np.zeros((k, d))
        for entries, label in zip(lists, labels):
            counts[index[label]] += 1
            for j, x in entries:
                sums[index[label], j] += x
        n = counts.sum()
        self.log_prior = np.log((counts + a) / (n + k * a))
        self.log_theta = np.log((sums + a) / (sums.sum(axis=1, keepdims=True) + d * a))
        self.index = index

    def scores(self, lists) -> np.ndarray:
        x = np.zeros((len(lists), self.log_theta.shape[1]))
        for r, entries in enumerate(lists):
            for j, v in entries:
                x[r, j] += v
        return np.round(self.log_prior[None, :] + x @ self.log_theta.T, 9)

    def judge(self, lists, labels):
        s = self.scores(lists)
        best = s.argmax(axis=1)
        predicted = [self.labels[b] for b in best]
        probability = 1.0 / np.exp(s - s[np.arange(len(s)), best][:, None]).sum(axis=1)
        higher = []
        for r, label in enumerate(labels):
            i = self.index.get(label)
            higher.append(None if i is None else int((s[r] > s[r, i]).sum()))
        return predicted, probability, higher


def accuracy(splits, labels, predicted, higher=None, top_k: int | None = None) -> dict:
    out = {}
    for sp in sorted(set(splits)):
        rows = [i for i, s in enumerate(splits) if s == sp]
        n_correct = sum(predicted[i] == labels[i] for i in rows)
        result = {"n_rows": len(rows), "n_correct": n_correct}
        if top_k:
            result["n_top"] = sum(higher[i] is not None and higher[i] < top_k for i in rows)
        out[sp] = result
    return out
