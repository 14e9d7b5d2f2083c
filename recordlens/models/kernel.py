"""NumPy scoring kernel for Naive Bayes, run inside Spark tasks.

The module is shipped to the Python workers by value, so executors need only
NumPy and pandas, not this package.
"""

import sys

from pyspark import cloudpickle

#: Scores are rounded to this many decimals before ranking, so that the argmax
#: and the "strictly higher" counts do not depend on summation order.
SCORE_DECIMALS = 9
#: Scores computed at once inside a scoring task; so few stay in the processor's cache.
BLOCK_CELLS = 100_000
#: The feature number under which the model gives priors and scores of unseen features.
BASE = -1


def score_block(lists, model):
    """NumPy scoring of one group of feature lists against the part of the model that they need.

    ``model`` holds a row for each feature ``j``: ``labels`` and their corrections
    ``a``; row ``BASE`` has all K priors ``a`` and theta0 ``b``. Scores are built block by
    block as ``prior + L theta0`` plus the corrections of each list's features, taken
    from a table of features by labels; the top label is the first maximum after
    rounding, as in label order.
    """
    import numpy as np
    import pandas as pd

    if lists.empty:
        return pd.DataFrame({"_pid": pd.Series([], dtype="int64"), "_best": pd.Series([], dtype="int64"),
                             "probability": pd.Series([], dtype="float64"),
                             "n_higher": pd.Series([], dtype="int64")})
    base = model[model["j"] == BASE]
    prior, theta0 = (np.concatenate([np.zeros(0), *base[c]]) for c in ("a", "b"))
    k = len(prior)
    counts = model[model["j"] != BASE].sort_values("j")
    uj = counts["j"].to_numpy(dtype="int64")
    n, lens = len(lists), lists["fj"].map(len).to_numpy(dtype="int64")
    if k == 0:
        return pd.DataFrame({"_pid": lists["_pid"].to_numpy(), "_best": -1, "probability": np.nan, "n_higher": -1})
    # One row of corrections for each feature, and one of zeros for features that no label saw.
    table = np.zeros((len(uj) + 1, k))
    table[np.repeat(np.arange(len(uj)), counts["labels"].map(len).to_numpy(dtype="int64")),
          np.concatenate([np.zeros(0, "int64"), *counts["labels"]])] = np.concatenate([np.zeros(0), *counts["a"]])
    fj = np.concatenate([np.zeros(0, "int64"), *lists["fj"]])
    fx = np.concatenate([np.zeros(0), *lists["fx"]])
    at = np.searchsorted(uj, fj)
    at[np.append(uj, BASE)[at] != fj] = len(uj)
    weight = np.bincount(np.repeat(np.arange(n), lens), weights=fx, minlength=n)
    first, true_labels = np.cumsum(lens) - lens, lists["_true"].to_numpy(dtype="int64")
    out = []
    block = max(BLOCK_CELLS // k, 1)
    for lo in range(0, n, block):
        part = slice(lo, min(lo + block, n))
        size = part.stop - lo
        added = np.zeros((size, k))
        for place in range(lens[part].max()):
            rows = np.flatnonzero(lens[part] > place)
            entry = first[part][rows] + place
            added[rows if len(rows) < size else slice(None)] += fx[entry, None] * table[at[entry]]
        scores = prior[None, :] + weight[part, None] * theta0[None, :] + added
        scores = np.round(scores, SCORE_DECIMALS)
        best = scores.argmax(axis=1)
        top = scores[np.arange(size), best]
        probability = 1.0 / np.exp(scores - top[:, None]).sum(axis=1)
        true = true_labels[part]
        known = true >= 0
        own = scores[np.arange(size), np.where(known, true, 0)]
        higher = np.where(known, (scores > own[:, None]).sum(axis=1), -1)
        out.append((best, probability, higher))
    best, probability, higher = map(np.concatenate, zip(*out))
    return pd.DataFrame({"_pid": lists["_pid"].to_numpy(), "_best": best.astype("int64"),
                         "probability": probability, "n_higher": higher.astype("int64")})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
