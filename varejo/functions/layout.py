"""Columns that place rows in a table's folder layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varejo.functions.text import _col
from varejo.schemas import HISTORY_STORE_BUCKETS


def store_bucket(cnpj_pdv, buckets: int = HISTORY_STORE_BUCKETS) -> Column:
    """History bucket of a store: a hash of the tax id as history keys compare it
    (outer spaces trimmed, NULL read as ''), so every row of one key lands in one bucket."""
    key = F.trim(F.coalesce(_col(cnpj_pdv), F.lit("")))
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


# Partition columns computed from a table's own columns when it is written.
DERIVED_PARTITIONS = {
    "sellout_hist": {"store_bucket": lambda: store_bucket("cnpj_pdv")},
}
