"""Jobs that write: each runs in a new warehouse started from the input tables.

The warehouse lives under the session's checkpoint folder (a shared folder on
a cluster).  Tables the job only reads stay in the input folder; tables it
writes are first copied into the warehouse layout, partitioned by batch or
month.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.config import MERCADO_AURORA, FeedConfig
from varejo.functions.dates import batch_id as format_batch_id
from varejo.operators import batches
from varejo.plans import corrections
from varejo.plans import load as plan
from varejo.plans.rebuild import rebuild_history
from varejo.plans.totals import update_totals
from varejo.schemas import BATCH_COL, PUBLISH_COLUMNS
from varejo.session import work_root
from varejo.sources.tables import Warehouse, new_warehouse


def warehouse_for(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse for one job run, starting from the tables in ``tables_dir``."""
    return new_warehouse(spark, tables_dir, f"{work_root(spark)}/varejo")


def load_next_delivery(
    spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA, run_time: datetime | None = None
) -> DataFrame:
    """Load the next due delivery end to end; one summary row, or none when nothing is due."""
    summary = plan.load_next_delivery(warehouse_for(spark, tables_dir), feed, run_time)
    return plan.summaries_frame(spark, [summary] if summary else [])


def catch_up_deliveries(
    spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA, run_time: datetime | None = None
) -> DataFrame:
    """Load every due delivery in month order, stopping at the first month without a file."""
    summaries = plan.catch_up_deliveries(warehouse_for(spark, tables_dir), feed, run_time)
    return plan.summaries_frame(spark, summaries).drop("batch_id")


def reload_period(
    spark: SparkSession,
    tables_dir: str,
    period: str | None = None,
    feed: FeedConfig = MERCADO_AURORA,
    run_time: datetime | None = None,
) -> DataFrame:
    """Reload one month as a restatement under a new batch id.

    Without ``period``, the latest month with an accepted delivery file is reloaded.
    """
    wh = warehouse_for(spark, tables_dir)
    if period is None:
        files = batches.discover_delivery_files(wh.read("delivery_files"), feed.file_token)
        period = files.agg(F.max("period")).first()[0]
    summary = plan.reload_period(wh, feed, period, run_time) if period else None
    return plan.summaries_frame(spark, [summary] if summary else [])


def restart_failed_load(
    spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA, run_time: datetime | None = None
) -> DataFrame:
    """Finish the load left pending in the tables, whatever step it stopped after."""
    summary = plan.restart_failed_load(warehouse_for(spark, tables_dir), feed, run_time)
    return plan.summaries_frame(spark, [summary] if summary else [])


def register_pending_batch(
    spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA, run_time: datetime | None = None
) -> DataFrame:
    """Log the next due delivery as pending (reusing an open batch) and return the pending log."""
    wh = warehouse_for(spark, tables_dir)
    plan.run_batch_registration(wh, feed, run_time)
    return wh.read("pending_log")


def land_delivery_text(
    spark: SparkSession,
    tables_dir: str,
    file_name: str | None = None,
    batch_id: str | None = None,
    feed: FeedConfig = MERCADO_AURORA,
) -> DataFrame:
    """Land one delivery's text lines as a raw batch partition and return the landed rows.

    Without ``file_name`` the oldest delivery in the line table is landed; without
    ``batch_id`` the batch id is the current time.
    """
    wh = warehouse_for(spark, tables_dir)
    if file_name is None:
        file_name = wh.read("feed_lines").agg(F.min("file_name")).first()[0]
    batch = batch_id or format_batch_id(plan.now())
    return plan.land_delivery(wh, feed, file_name, batch)


def _current(wh: Warehouse) -> str:
    batch = batches.current_batch_id(wh.read("pending_log"))
    if batch is None:
        raise NoPendingBatchError("the pending log is empty: no batch is in flight")
    return batch


class NoPendingBatchError(RuntimeError):
    """A step of the current batch was asked for while no batch is pending."""


def register_new_products(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Register the current batch's unseen products in the dimension; return the new rows."""
    wh = warehouse_for(spark, tables_dir)
    return plan.register_products(wh, feed, _current(wh))


def build_sellout_fact(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Register the current batch's products, then build and stage its fact."""
    wh = warehouse_for(spark, tables_dir)
    batch = _current(wh)
    plan.register_products(wh, feed, batch)
    return plan.build_fact(wh, feed, batch)


def upsert_sellout_history(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Replace the history rows the current batch restates; return the whole history afterwards."""
    wh = warehouse_for(spark, tables_dir)
    batch = _current(wh)
    plan.register_products(wh, feed, batch)
    plan.upsert_history(wh, plan.build_fact(wh, feed, batch), batch)
    return wh.read("sellout_hist")


def update_monthly_totals(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Store the totals of history, put the current batch in it, and return the totals brought up to date."""
    wh = warehouse_for(spark, tables_dir)
    update_totals(wh)
    batch = _current(wh)
    plan.register_products(wh, feed, batch)
    plan.upsert_history(wh, plan.build_fact(wh, feed, batch), batch)
    return update_totals(wh)


def publish_batch(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Publish the current batch's fact; return the rows the publish table gained (30 columns)."""
    wh = warehouse_for(spark, tables_dir)
    batch = _current(wh)
    plan.register_products(wh, feed, batch)
    plan.publish(wh, plan.build_fact(wh, feed, batch))
    return wh.read("publish").where(F.col(BATCH_COL) == F.lit(batch)).select(*PUBLISH_COLUMNS)


def commit_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move pending rows to the committed log; return the committed log afterwards."""
    wh = warehouse_for(spark, tables_dir)
    plan.commit(wh)
    return wh.read("load_log")


def rebuild_history_from_raw(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Rebuild history from every raw batch in batch-id order; return the rebuilt history."""
    wh = warehouse_for(spark, tables_dir)
    rebuild_history(wh, feed)
    return wh.read("sellout_hist")


def withdraw_batch(spark: SparkSession, tables_dir: str, period: str = "201703", feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Withdraw a period's latest batch and return history as it then stands."""
    wh = warehouse_for(spark, tables_dir)
    corrections.withdraw_batch(wh, feed, period)
    return wh.read("sellout_hist")


def merge_duplicate_products(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Merge products registered under several keys; return the retired keys."""
    return corrections.merge_duplicate_products(warehouse_for(spark, tables_dir), feed)


def refresh_history_dimensions(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Bring history up to date with the store, product and brand tables and return it."""
    wh = warehouse_for(spark, tables_dir)
    corrections.refresh_history_dimensions(wh, feed)
    return wh.read("sellout_hist")
