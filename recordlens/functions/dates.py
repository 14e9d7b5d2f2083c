"""Partial birth dates as native column expressions.

Birth dates arrive as ``d/m/y`` text whose parts can each be missing or out of
range (``//1980``, ``5/3/``, month ``14``, year ``1400``). A date type would
reject rows that must still be counted, so the parts stay three nullable ints.
Every expression here is a built-in Spark function: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A date part counts as a number only when it is 1 to 9 ASCII digits.
NUMBER_PART = r"^[0-9]{1,9}\z"

#: Year that ages are measured against, and that fills a missing year.
AS_OF_YEAR = 2018

#: Age bands: label, lowest age, highest age (None = no upper end), inclusive.
#: Ages 39-48 and 56-59 fall outside every band and are reported as 'others'.
AGE_BANDS = (
    ("0-18", 0, 18),
    ("19-28", 19, 28),
    ("29-38", 29, 38),
    ("49-55", 49, 55),
    ("60-", 60, None),
)

#: Label of a missing age or month.
CENSORED = "censored"
#: Label of an age that is known but in no band.
OTHERS = "others"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_token(col, position: int) -> Column:
    """The raw text of part ``position`` (0 = day, 1 = month, 2 = year); NULL when absent."""
    return F.get(F.split(_col(col), "/"), position)


def date_part(col, position: int) -> Column:
    """Part ``position`` as an int, NULL unless it is 1 to 9 ASCII digits."""
    token = date_token(col, position)
    return F.when(token.rlike(NUMBER_PART), token.cast("int"))


def birth_day(col) -> Column:
    return date_part(col, 0)


def birth_month(col) -> Column:
    return date_part(col, 1)


def birth_year(col) -> Column:
    return date_part(col, 2)


def with_date_parts(df, col: str = "birth_date"):
    """Adds ``day``, ``month`` and ``year``; each is missing on its own, with no calendar check."""
    return df.withColumns({"day": birth_day(col), "month": birth_month(col), "year": birth_year(col)})


def date_key(col, as_of_year: int = AS_OF_YEAR) -> Column:
    """Orderable key ``(y - 1800) * 1000 + m * 50 + d`` with missing parts imputed late.

    A missing day is 31, a missing month 12 and a missing year ``as_of_year``, so a
    partly known date sorts after every complete date that could match it. The key
    orders dates; it is not a day count, and it is negative before 1800.
    """
    day = F.coalesce(birth_day(col), F.lit(31)).cast("bigint")
    month = F.coalesce(birth_month(col), F.lit(12)).cast("bigint")
    year = F.coalesce(birth_year(col), F.lit(as_of_year)).cast("bigint")
    return (year - 1800) * 1000 + month * 50 + day


def age(col, as_of_year: int = AS_OF_YEAR) -> Column:
    """``as_of_year - year``; day and month are ignored and there is no upper bound."""
    return (F.lit(as_of_year) - birth_year(col)).cast("int")


def age_band(age_col, bands=AGE_BANDS) -> Column:
    """Band label of an age: ``censored`` when unknown or negative, ``others`` outside every band."""
    a = _col(age_col)
    expr = F.when(a.isNull() | (a < 0), F.lit(CENSORED))
    for label, low, high in bands:
        cond = a >= low if high is None else a.between(low, high)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHERS))


def month_token(col) -> Column:
    """The month text exactly as stored (``01`` and ``1`` differ); ``censored`` when empty or absent."""
    return F.coalesce(F.nullif(date_token(col, 1), F.lit("")), F.lit(CENSORED))


def month_status(col) -> Column:
    """``missing``, ``valid`` (1-12), ``out_of_range`` (other digits) or ``malformed``."""
    token = date_token(col, 1)
    value = date_part(col, 1)
    return (
        F.when(token.isNull() | (token == ""), F.lit("missing"))
        .when(value.between(1, 12), F.lit("valid"))
        .when(value.isNotNull(), F.lit("out_of_range"))
        .otherwise(F.lit("malformed"))
    )
