"""Column expressions shared by the load steps and the audits.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none runs Python per row.
"""

from varejo.functions.dates import batch_date, batch_id, month_start, next_period, next_period_col, period_of
from varejo.functions.measures import parse_decimal_comma
from varejo.functions.tax import clean_tax_id, tax_number
from varejo.functions.text import (
    blank_to_null,
    fallback_if_blank,
    is_blank,
    match_flag,
    norm,
    norm0,
    normalize_size,
)

__all__ = [
    "batch_date", "batch_id", "month_start", "next_period", "next_period_col", "period_of",
    "parse_decimal_comma", "clean_tax_id", "tax_number", "blank_to_null", "fallback_if_blank",
    "is_blank", "match_flag", "norm", "norm0", "normalize_size",
]
