"""Load bookkeeping: delivery discovery, high-water marks, pending and committed logs.

The logs are small tables of four text columns (feed, file, period, batch
id).  ``pending_log`` holds batches in flight and ``load_log`` the committed
ones.  A period is ``yyyyMM`` text and a batch id ``yyyyMMdd-HHmmss`` text, so
text order is time order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from varejo.functions.dates import PERIOD_PATTERN, batch_id, next_period, next_period_col
from varejo.schemas import BATCH_COL, LOG_COLUMNS, LOG_SCHEMA


class DuplicateDeliveryError(RuntimeError):
    """Two accepted delivery files carry the period due next."""


def delivery_file_pattern(token: str) -> str:
    """Whole-name pattern of a delivery file: six digits, '_', the token, '.xlsx', any case."""
    return rf"(?i)^[0-9]{{6}}_\Q{token}\E\.xlsx$"


def discover_delivery_files(listing: DataFrame, token: str) -> DataFrame:
    """Accepted delivery files with the period in their name; ``dup`` flags a shared period."""
    accepted = listing.where(F.col("file_name").rlike(delivery_file_pattern(token)))
    with_period = accepted.select("path", "file_name", F.substring("file_name", 1, 6).alias("period"))
    # The listing of one landing folder is small; the window only spans files of one period.
    per_period = Window.partitionBy("period")
    return with_period.withColumn("dup", F.count(F.lit(1)).over(per_period) > 1)


def valid_committed_periods(load_log: DataFrame, feed: str) -> DataFrame:
    """Committed rows of exactly this feed carrying a six-digit period."""
    return load_log.where((F.col("sourcefile") == feed) & F.col("semana_fim").rlike(PERIOD_PATTERN))


def last_loaded_period(load_log: DataFrame) -> DataFrame:
    """Per feed (exact text), the greatest six-digit period committed and the month after it."""
    valid = load_log.where(F.col("semana_fim").rlike(PERIOD_PATTERN))
    last = valid.groupBy("sourcefile").agg(F.max("semana_fim").alias("last_period"))
    return last.withColumn("next_period", next_period_col("last_period"))


def due_period(
    listing: DataFrame, load_log: DataFrame, feed: str, token: str, start_period: str | None = None
) -> str | None:
    """The period a feed expects next: the month after its last committed one.

    With nothing committed yet it is ``start_period``, or else the earliest
    accepted file.  Months are calendar months, so December rolls to January;
    a committed period that names no month is passed over.
    """
    months = valid_committed_periods(load_log, feed).where(next_period_col("semana_fim").isNotNull())
    last = months.agg(F.max("semana_fim")).first()[0]
    if last is not None:
        return next_period(last)
    if start_period is not None:
        return start_period
    return discover_delivery_files(listing, token).agg(F.min("period")).first()[0]


def files_for_period(listing: DataFrame, token: str, period: str | None) -> DataFrame:
    """The accepted file of one period (path, file_name, period); an error if there are two."""
    files = discover_delivery_files(listing, token).where(F.col("period") == F.lit(period))
    chosen = files.select("path", "file_name", "period")
    if period is not None and not has_one_at_most(chosen):
        names = [r.file_name for r in chosen.limit(10).collect()]
        raise DuplicateDeliveryError(f"several delivery files for period {period}: {names}")
    return chosen


def has_one_at_most(df: DataFrame) -> bool:
    return df.limit(2).count() <= 1


def select_next_delivery(
    listing: DataFrame, load_log: DataFrame, feed: str, token: str, start_period: str | None = None
) -> DataFrame:
    """The one file due next, or no row.  A missing month is never skipped, even
    when later months have files; a load waits for the gap to be filled."""
    period = due_period(listing, load_log, feed, token, start_period)
    if period is None:
        return listing.sparkSession.createDataFrame([], "path string, file_name string, period string")
    return files_for_period(listing, token, period)


def current_batch(pending: DataFrame) -> DataFrame:
    """One row: the newest batch id in the pending log (NULL when there is none)."""
    return pending.agg(F.max(BATCH_COL).alias("batch_id"))


def current_batch_id(pending: DataFrame) -> str | None:
    """The newest pending batch id as a value, to filter the raw table by literal.

    A literal lets the scan prune the raw table's batch partitions; a join to
    the aggregate would read every partition.
    """
    return current_batch(pending).first()[0]


def batch_rows(raw: DataFrame, batch: str | None) -> DataFrame:
    """Raw rows of one batch (none when ``batch`` is NULL)."""
    if batch is None:
        return raw.where(F.lit(False))
    return raw.where(F.col(BATCH_COL) == F.lit(batch))


def latest_batch_rows(raw: DataFrame, pending: DataFrame) -> DataFrame:
    """Raw rows of the batch in flight, unchanged and with repeats."""
    return batch_rows(raw, current_batch_id(pending))


def pending_row(spark: SparkSession, feed: str, file_name: str, period: str, run_time: datetime) -> DataFrame:
    """The pending-log row registering one delivery under the run's batch id."""
    return spark.createDataFrame([(feed, file_name, period, batch_id(run_time))], LOG_SCHEMA)


def open_batch(pending: DataFrame, feed: str, period: str) -> str | None:
    """Newest batch id already pending for this feed and period, if any."""
    rows = pending.where((F.col("sourcefile") == feed) & (F.col("semana_fim") == period))
    return rows.agg(F.max(BATCH_COL)).first()[0]


def _log_match(left: DataFrame, right: DataFrame):
    cond = None
    for c in LOG_COLUMNS:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def rows_to_commit(pending: DataFrame, load_log: DataFrame) -> DataFrame:
    """Pending rows not already committed with the same four values."""
    return pending.join(load_log, _log_match(pending, load_log), "left_anti").select(*LOG_COLUMNS)
