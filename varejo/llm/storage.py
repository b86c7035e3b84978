"""Shared storage for intermediate results, and running totals over it."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not yet in use under spark.checkpoint.dir, which all executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:  # a session on one machine, such as a test's
        root = tempfile.gettempdir()
    return f"{root}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once and read back, so that no later step repeats their work."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, size: str, order: list[str], total: str) -> DataFrame:
    """Add the sum of size over all rows before each row; order must be unique.

    Rows are dealt by range of the order, so no key or group meets in one task.
    The driver sees one number per partition.
    """
    part = stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    sums = {r["_part"]: r["n"] for r in part.groupBy("_part").agg(F.sum(size).alias("n")).collect()}
    bases, before = {}, 0
    for k in sorted(sums):
        bases[k], before = before, before + sums[k]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, now = 0, None
        for rows in batches:
            for k, own in rows.groupby("_part", sort=False):
                at, now = (bases[k], k) if k != now else (at, now)
                ends = at + own[size].cumsum()
                yield own.assign(**{total: ends - own[size]}).drop(columns="_part")
                at = int(ends.iloc[-1])

    schema = df.withColumn(total, F.lit(0).cast("long")).schema
    return part.repartition(max(1, len(sums)), "_part").sortWithinPartitions("_part", *order).mapInPandas(add, schema)
