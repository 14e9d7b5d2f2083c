"""Rare values that look like misspellings of a common one.

Two texts within one edit share a written form of that edit: the text with one
code point left out (and, where a code point was replaced, its place). A common
and a rare value meet in a join on these forms, so no two values are ever
compared letter by letter. Of all the common values with a form only the most
frequent one can be a correction, which leaves one row per form on that side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.session import cut_lineage

#: A correction is at least so many times as frequent.
TIMES_AS_FREQUENT = 20


def _forms(whole: str, cut: str) -> Column:
    """Digests of the text itself and of the text with each code point left out (``cut``) or replaced.

    One side of the join marks its whole texts as the other marks its cut ones, so
    that two texts that only have a cut form in common don't meet.
    """
    text = F.col("spelling")
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    places = F.sequence(F.lit(1), F.length(text))
    return F.concat(
        F.array(F.md5(F.concat(F.lit("="), text)), F.md5(F.concat(F.lit(whole), text))),
        F.transform(places, lambda i: F.md5(F.concat(F.lit(cut), without(i)))),
        F.transform(places, lambda i: F.md5(F.concat(i.cast("string"), F.lit(":"), without(i)))))


def spelling_corrections(values: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """The most frequent value within one edit of each value and ``times`` as frequent at least.

    ``values`` has one row per ``value``, with its ``spelling`` (non-empty, in a
    normal form) and its frequency ``n``; ``times`` is over 1. Returns value, n, correction and
    n_correction for values that have a correction; ties go to the first in
    code-point order.
    """
    values = cut_lineage(values.select("value", "spelling", "n"))
    # A long value has many forms, so those of rare values carry a digest instead of it.
    rare = values.select(F.sha2("value", 256).alias("id"), "n", F.explode(_forms("+", "-")).alias("form"))
    common = (values.where(F.col("n") >= times).select("value", "n", F.explode(_forms("-", "+")).alias("form"))
              .groupBy("form").agg(F.min(F.struct((-F.col("n")).alias("less"), "value")).alias("best")))
    found = (rare.join(common, "form").where(-F.col("best.less") >= times * F.col("n"))
             .groupBy("id").agg(F.min("best").alias("best")))
    return (values.join(found, F.sha2("value", 256) == F.col("id"))
            .select("value", "n", F.col("best.value").alias("correction"), (-F.col("best.less")).alias("n_correction")))
