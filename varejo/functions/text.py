"""Text keys used to match products, brands and stores.

Matching ignores letter case and outer spaces (U+0020 only).  Tabs, carriage
returns, no-break spaces, accents and inner spaces still count, so two
spellings that differ in those are different keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    """Upper-case, then strip outer spaces.  NULL stays NULL and never matches."""
    return F.trim(F.upper(_col(c)))


def norm0(c) -> Column:
    """``norm`` with NULL read as the empty string, so NULL matches ''."""
    return norm(F.coalesce(_col(c), F.lit("")))


def normalize_size(c, null_as_empty: bool = True) -> Column:
    """Pack size key: every ',' made '.', then ``norm0`` (or ``norm``): '1,5l' -> '1.5L'."""
    dotted = F.translate(_col(c), ",", ".")
    return norm0(dotted) if null_as_empty else norm(dotted)


def is_blank(c) -> Column:
    """True when the text is empty or only spaces; NULL for NULL."""
    return F.trim(_col(c)) == ""


def blank_to_null(c) -> Column:
    """NULL when blank, otherwise the value untouched (not trimmed)."""
    return F.when(~is_blank(c), _col(c))


def fallback_if_blank(a, b) -> Column:
    """``a`` unless it is NULL or blank, else ``b``."""
    return F.coalesce(blank_to_null(a), _col(b))


def match_flag(c) -> Column:
    """'unmatched' when a lookup left ``c`` NULL, else 'matched'."""
    return F.when(_col(c).isNull(), F.lit("unmatched")).otherwise(F.lit("matched"))
