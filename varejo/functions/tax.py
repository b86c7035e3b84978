"""Store tax ids (14-digit company ids) as delivered: punctuated, padded or not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varejo.functions.text import _col


def clean_tax_id(c) -> Column:
    """Remove every '-', '/' and '.', then outer spaces.  No validation; leading zeros kept."""
    return F.trim(F.translate(_col(c), "-/.", ""))


def tax_number(c, cleaned: bool = False) -> Column:
    """Tax id as a 64-bit number when it is 1 to 18 digits, else NULL.

    Comparing numbers makes punctuation and a missing leading zero irrelevant.
    """
    t = _col(c) if cleaned else clean_tax_id(c)
    return F.when(t.rlike(r"^[0-9]{1,18}\z"), t.try_cast("bigint"))
