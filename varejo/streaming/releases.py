"""Release delivery files in month order as they arrive.

A file waits until every month before its own has arrived. What waits, and what was
released, is the stream's state, kept in its checkpoint across restarts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from varejo.operators.batches import delivery_file_pattern
from varejo.schemas import DELIVERY_FILES_SCHEMA

RELEASED_SCHEMA = "path string, file_name string, period string"


def released_files(listing: DataFrame, token: str, first_period: str) -> DataFrame:
    """Streamed accepted files, each once, from the moment no month before theirs is missing.

    Files of periods before the first, or that name no month, are left out. One task
    holds the state: a feed has few files a month.
    """

    def release(_: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        due, waiting, done = json.loads(state.get[0]) if state.exists else (first_period, {}, [])
        known = set(done)
        for files in arrived:
            waiting |= {path: [name, period] for path, name, period in zip(files.path, files.file_name, files.period) if path not in known}
        months = {period for _, period in waiting.values()}
        while due in months:
            due = str(int(due) + (89 if due.endswith("12") else 1)).zfill(6)
        free = sorted((period, path, name) for path, (name, period) in waiting.items() if period < due)
        for _, path, _ in free:
            del waiting[path]
        state.update((json.dumps([due, waiting, done + [path for _, path, _ in free]]),))
        yield pd.DataFrame([(path, name, period) for period, path, name in free], columns=["path", "file_name", "period"])

    period = F.substring("file_name", 1, 6)
    files = listing.where(F.col("file_name").rlike(delivery_file_pattern(token))).select(F.lit(token).alias("token"), "path", "file_name", period.alias("period"))
    files = files.where((F.col("period") >= first_period) & F.substring("period", 5, 2).between("01", "12"))
    return files.groupBy("token").applyInPandasWithState(release, RELEASED_SCHEMA, "kept string", "append", GroupStateTimeout.NoTimeout)


def release_available_files(
    spark: SparkSession, source: str, sink: str, checkpoint: str, token: str, first_period: str, glob: str | None = None
) -> DataFrame:
    """Take in all listings not yet seen, wait for it, and return every file released so far."""
    reader = spark.readStream.schema(DELIVERY_FILES_SCHEMA)
    listing = (reader.option("pathGlobFilter", glob) if glob else reader).parquet(source)
    released = released_files(listing, token, first_period)
    released.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(RELEASED_SCHEMA).parquet(sink)
