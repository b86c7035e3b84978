"""Joins of rows to values by a key that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_values(rows: DataFrame, values: DataFrame, key: str, times: str, most: int = 1000) -> DataFrame:
    """Inner join of rows to values, one row per key, of which times tells how many rows hold the key.

    At most `most` keys can hold more than 1/most of all rows each. Their values are
    broadcast, so that their rows stay where they are; all other keys are small and
    meet their rows in a shuffle. The column times is dropped.
    """
    total = values.agg(F.sum(times)).first()[0] or 0
    is_hot = F.col(times) * most > total
    hot = F.broadcast(values.filter(is_hot).drop(times))
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(values.filter(~is_hot).drop(times), key))
