"""Lookup joins of a large, possibly skewed table to a dimension.

A dimension is broadcast only after a bounded count proves it is small.  A larger
one is joined by a shuffle, whose skewed partitions - a flagship store, a
best-selling product - adaptive execution splits
(``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000

def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; a plain table is read no further than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    big: DataFrame,
    dim: DataFrame,
    keys: Sequence[tuple[str, str]],
    how: str = "left",
    extra: Callable[[DataFrame, DataFrame], Column] | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``dim`` where every (big column, dim column) pair is equal.

    NULL keys never match, as in SQL.  Each big row yields one row per
    matching dimension row (duplicates in the dimension multiply), and with
    ``how='left'`` an unmatched row appears once with NULL dimension columns.
    ``extra(big, dim)`` adds a further join condition (part of the ON clause).
    """
    cond = _equal(big, dim, keys)
    if extra is not None:
        cond = cond & extra(big, dim)
    return big.join(F.broadcast(dim) if has_at_most(dim, max_broadcast_rows) else dim, cond, how)


def _equal(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lk, rk in keys:
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return cond
