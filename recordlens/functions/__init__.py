"""Column expressions used by the operators and jobs."""

from recordlens.functions.dates import (
    AGE_BANDS,
    AS_OF_YEAR,
    CENSORED,
    age,
    age_band,
    birth_day,
    birth_month,
    birth_year,
    date_key,
    date_part,
    month_status,
    month_token,
    with_date_parts,
)
from recordlens.functions.text import (
    binary_label,
    code_points,
    digit_suffix,
    edge_space,
    joined_code_points,
    md5_bucket,
    split_bucket,
)

__all__ = [
    "AGE_BANDS", "AS_OF_YEAR", "CENSORED", "age", "age_band", "birth_day", "birth_month",
    "birth_year", "date_key", "date_part", "month_status", "month_token", "with_date_parts",
    "binary_label", "code_points", "digit_suffix", "edge_space", "joined_code_points",
    "md5_bucket", "split_bucket",
]
