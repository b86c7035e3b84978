"""Bounded samples of labelled documents for training on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned: a third, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_chars: int) -> pd.DataFrame:
    """Whole texts of at most per_class documents of either label.

    The documents are those with the lowest hash among all that may be learned and have
    at most most_chars characters, so the sample's size is bounded and no text is cut.
    Null labels are left out, and an id labelled both ways counts as 1. Ids are picked
    before any text moves.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).filter(F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(F.length("text") <= most_chars)
    known = known.groupBy("doc_id").agg(F.max("label").alias("label")).join(texts.select("doc_id"), "doc_id", "left_semi")
    zeros, ones = (known.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1))
    # At most 2 * per_class ids are broadcast; a repeated id gives one text.
    picked = texts.join(F.broadcast(zeros.union(ones)), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return picked.toPandas().sort_values("doc_id", ignore_index=True)
