"""Text, hashing and label expressions, all built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters with the Unicode White_Space property, as the inside of a character class.
WHITE_SPACE = r"\u0009-\u000D\u0020\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_bucket(col, buckets: int) -> Column:
    """First 8 hex digits of MD5 of the UTF-8 text, as an unsigned int, modulo ``buckets``.

    The same bucket is computed by any engine with MD5, so hashed features are
    reproducible outside Spark. NULL text gives a NULL bucket.
    """
    word = F.conv(F.substring(F.md5(_col(col)), 1, 8), 16, 10).cast("bigint")
    return (word % F.lit(buckets)).cast("int")


def split_bucket(key, seed: int = 42, buckets: int = 10000) -> Column:
    """Deterministic bucket of a key for splitting: md5 of ``'<seed>:<key>'`` modulo ``buckets``."""
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return md5_bucket(text, buckets)


def code_points(col) -> Column:
    """The text cut into Unicode code points, spaces included; empty text gives an empty array."""
    text = _col(col)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ""))


def joined_code_points(*cols) -> Column:
    """Code points of the columns concatenated with no separator; NULL columns add nothing."""
    return code_points(F.concat_ws("", *[_col(c) for c in cols]))


def digit_suffix(col, digits: int) -> Column:
    """The last ``digits`` decimal digits as a number, non-negative even for negative input."""
    return F.pmod(_col(col), F.lit(10 ** digits)).cast("int")


def binary_label(col, positive: str) -> Column:
    """1.0 when the value equals ``positive`` exactly, else 0.0 (NULL included)."""
    return _col(col).eqNullSafe(F.lit(positive)).cast("double")


def edge_space(col) -> Column:
    """True when the text starts or ends with a space (U+0020)."""
    c = _col(col)
    return c.startswith(" ") | c.endswith(" ")


#: How delimited files write the characters that would end a field or a line.
ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))
#: How they write NULL; no escaped text equals it.
NULL_FIELD = "\\N"
#: How a folder name writes empty text.
EMPTY_NAME = "\\E"


def escaped(col) -> Column:
    """The text with :data:`ESCAPES` applied, NULL as :data:`NULL_FIELD`."""
    text = _col(col)
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return F.coalesce(text, F.lit(NULL_FIELD))


def unescaped(col) -> Column:
    """The text that :func:`escaped` was given."""
    text = _col(col)

    def plain_part(part: Column) -> Column:
        for plain, written in ESCAPES[1:]:
            part = F.replace(part, F.lit(written), F.lit(plain))
        return part

    # Split at escaped backslashes first, so that the rest of an escape is never read as part of another one.
    parts = F.transform(F.split(text, r"\\\\", -1), plain_part)
    return F.when(text != NULL_FIELD, F.array_join(parts, "\\"))
