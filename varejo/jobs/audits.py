"""Read-only audit and report jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varejo.config import MERCADO_AURORA, FeedConfig
from varejo.jobs.steps import batch_fact
from varejo.operators import anomalies, audits, batches, deliveries, reports, suggestions
from varejo.sources.delimited import parse_lines
from varejo.sources.tables import TableFolder
from varejo.sources.workbooks import decode_workbooks

SALES_SHEET = "Vendas"


def batch_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw batch, counts of rows that would lose values or multiply when conformed."""
    t = TableFolder(spark, tables_dir)
    return audits.batch_quality_summary(t.read("sellout_raw"), t.read("store_dim"), t.read("brand_map"))


def unmatched_store_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tax ids without a store, with rows and batches."""
    t = TableFolder(spark, tables_dir)
    return audits.unmatched_store_tax_ids(t.read("sellout_raw"), t.read("store_dim"))


def fact_rows_without_product(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """The current batch's fact rows left without a product key, by attributes."""
    return audits.fact_rows_without_product(batch_fact(spark, tables_dir, feed))


def duplicate_store_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store tax numbers on several store rows."""
    return audits.duplicate_store_tax_ids(TableFolder(spark, tables_dir).read("store_dim"))


def duplicate_product_registrations(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Products registered under several keys for the feed."""
    return audits.duplicate_product_registrations(TableFolder(spark, tables_dir).read("product_dim"), feed.product_source)


def product_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings collapsing to one product key."""
    return audits.product_spelling_variants(TableFolder(spark, tables_dir).read("sellout_raw"))


def load_log_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and repeated months per feed in the committed log."""
    return audits.load_log_gaps(TableFolder(spark, tables_dir).read("load_log"))


def raw_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw batch partitions with row counts and log state."""
    t = TableFolder(spark, tables_dir)
    return audits.raw_partition_inventory(t.read("sellout_raw"), t.read("pending_log"), t.read("load_log"))


def late_rows_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per delivery for months other than its own."""
    t = TableFolder(spark, tables_dir)
    return audits.late_rows_by_batch(t.read("sellout_raw"), t.read("pending_log"), t.read("load_log"))


def ragged_line_report(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Delivery text lines without exactly eighteen fields."""
    return audits.ragged_line_report(TableFolder(spark, tables_dir).read("feed_lines"), feed)


def exact_duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows repeated verbatim within a batch."""
    return audits.exact_duplicate_raw_rows(TableFolder(spark, tables_dir).read("sellout_raw"))


def new_products_per_batch(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Products registered per load for the feed."""
    return audits.new_products_per_batch(TableFolder(spark, tables_dir).read("product_dim"), feed.product_source)


def brand_map_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of raw rows per batch with a known description."""
    t = TableFolder(spark, tables_dir)
    return audits.brand_map_coverage(t.read("sellout_raw"), t.read("brand_map"))


def stores_without_sales(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Stores no raw row of the feed's last committed month refers to."""
    t = TableFolder(spark, tables_dir)
    return audits.stores_without_sales(t.read("store_dim"), t.read("sellout_raw"), t.read("load_log"), feed.feed)


def state_fallback_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current batch rows whose state falls back to the feed's."""
    t = TableFolder(spark, tables_dir)
    raw = batches.latest_batch_rows(t.read("sellout_raw"), t.read("pending_log"))
    return audits.state_fallback_rows(raw, t.read("store_dim"), t.read("brand_map"))


def monthly_sellout_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and hectolitres per store and month from history."""
    return reports.monthly_sellout_by_store(TableFolder(spark, tables_dir).read("sellout_hist"))


def monthly_sellout_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and hectolitres per manufacturer, brand and month from history."""
    return reports.monthly_sellout_by_brand(TableFolder(spark, tables_dir).read("sellout_hist"))


def history_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History keys held by several rows or batches."""
    return reports.history_key_conflicts(TableFolder(spark, tables_dir).read("sellout_hist"))


def approx_distinct_skus_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct SKUs per month and state in history."""
    return reports.approx_distinct_skus_by_month(TableFolder(spark, tables_dir).read("sellout_hist"))


def store_state_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores whose recorded state disagrees with the state the feed sends."""
    t = TableFolder(spark, tables_dir)
    return audits.store_state_mismatches(t.read("sellout_raw"), t.read("store_dim"))


def sellout_by_product_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and hectolitres per product key and month from history."""
    return reports.sellout_by_product_month(TableFolder(spark, tables_dir).read("sellout_hist"))


def same_store_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like-for-like growth of each manufacturer over stores that sold it a year earlier too."""
    return reports.same_store_growth(TableFolder(spark, tables_dir).read("sellout_hist"))


def history_slice_sizes(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """History and the current batch's incoming rows by month and store bucket."""
    history = TableFolder(spark, tables_dir).read("sellout_hist")
    return reports.history_slice_sizes(history, batch_fact(spark, tables_dir, feed))


def suggest_brand_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known description most like each one that the brand map lacks."""
    t = TableFolder(spark, tables_dir)
    return suggestions.suggest_brand_matches(t.read("sellout_raw"), t.read("brand_map"))


def ingest_workbooks(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Raw rows of the workbooks whose file names the landing listing holds as the feed's deliveries."""
    t = TableFolder(spark, tables_dir)
    accepted = batches.discover_delivery_files(t.read("delivery_files"), feed.file_token).select("file_name")
    files = t.read("delivery_workbooks").join(accepted, "file_name", "left_semi")
    return decode_workbooks(files, feed, header_rows=1, sheet_name=SALES_SHEET)


def reconcile_delivery_text(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """What the text form of the deliveries lost or changed against their workbooks."""
    lines = parse_lines(TableFolder(spark, tables_dir).read("feed_lines"), feed, keep=("file_name",))
    return deliveries.reconcile_delivery_text(ingest_workbooks(spark, tables_dir, feed), lines)


def restatement_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each delivery changed in months that earlier ones had reported."""
    return anomalies.restatement_effects(TableFolder(spark, tables_dir).read("sellout_raw"))
