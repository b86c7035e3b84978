"""Decimal-comma numbers of the feed ('10,50' is ten and a half)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varejo.functions.text import _col

# A plain decimal number: optional sign, digits with at most one point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal_comma(c) -> Column:
    """Every ',' becomes '.', outer white space is ignored, and the rest must be a
    plain decimal number; anything else (blank, '1.234,56', 'R$ 12,00') is NULL.

    '1.234' therefore reads as 1.234: a thousands point is indistinguishable from
    a decimal point once commas are points.
    """
    t = F.regexp_replace(F.translate(_col(c), ",", "."), r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
