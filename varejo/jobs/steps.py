"""Read-only jobs for the single steps of a load, on the current batch of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.config import MERCADO_AURORA, FeedConfig
from varejo.functions.dates import month_start
from varejo.functions.measures import parse_decimal_comma
from varejo.functions.tax import clean_tax_id, tax_number
from varejo.functions.text import norm, norm0, normalize_size
from varejo.operators import batches, facts, history, products
from varejo.sources.tables import TableFolder


def _tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


def current_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest batch id in the pending log."""
    return batches.current_batch(_tables(spark, tables_dir).read("pending_log"))


def latest_batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the batch in flight."""
    t = _tables(spark, tables_dir)
    return batches.latest_batch_rows(t.read("sellout_raw"), t.read("pending_log"))


def last_loaded_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the last committed month and the month due after it."""
    return batches.last_loaded_period(_tables(spark, tables_dir).read("load_log"))


def valid_committed_periods(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Committed rows of the feed with a well-formed period."""
    return batches.valid_committed_periods(_tables(spark, tables_dir).read("load_log"), feed.feed)


def discover_delivery_files(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """The feed's delivery files in the landing listing with their months."""
    return batches.discover_delivery_files(_tables(spark, tables_dir).read("delivery_files"), feed.file_token)


def select_next_delivery(
    spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA, start_period: str | None = None
) -> DataFrame:
    """The file due next after the last committed month, or no row."""
    t = _tables(spark, tables_dir)
    return batches.select_next_delivery(t.read("delivery_files"), t.read("load_log"), feed.feed, feed.file_token, start_period)


def distinct_batch_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product attributes of the current batch, size normalised."""
    t = _tables(spark, tables_dir)
    return products.distinct_batch_products(batches.latest_batch_rows(t.read("sellout_raw"), t.read("pending_log")))


def dedupe_product_dim(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """The feed's product dimension collapsed to one row per identical row, highest key kept."""
    return products.dedupe_product_dim(_tables(spark, tables_dir).read("product_dim"), feed.product_source)


def match_batch_products(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """The current batch's distinct products with existing keys (NULL when unknown)."""
    t = _tables(spark, tables_dir)
    candidates = products.distinct_batch_products(batches.latest_batch_rows(t.read("sellout_raw"), t.read("pending_log")))
    deduped = products.dedupe_product_dim(t.read("product_dim"), feed.product_source)
    return products.match_batch_products(candidates, deduped, feed.product_source)


def distinct_new_products(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """The current batch's products without a key, one row per spelling."""
    return products.distinct_new_products(match_batch_products(spark, tables_dir, feed), feed.product_source)


def max_product_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest product key over every source."""
    return products.max_product_key(_tables(spark, tables_dir).read("product_dim"))


def assign_surrogate_keys(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Keys for the current batch's unknown products, gapless above the dimension's maximum."""
    t = _tables(spark, tables_dir)
    dim = t.read("product_dim")
    raw = batches.latest_batch_rows(t.read("sellout_raw"), t.read("pending_log"))
    new = products.unknown_products(raw, dim, feed.product_source)
    base = products.max_product_key(dim).first()[0]
    return products.assign_surrogate_keys(new, products.KEY_ORDER, base).select(*products.KEY_ORDER, "chave_produto")


def enrich_with_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its tax id and the matching stores' code and state."""
    t = _tables(spark, tables_dir)
    enriched = facts.enrich_with_stores(t.read("sellout_raw").select("cnpj", "localtimestamp"), t.read("store_dim"))
    return enriched.select("cnpj", "localtimestamp", F.col("_tax_id").alias("tax_id"), "cod_pdv", "estado")


def flag_known_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's description flagged matched or unmatched against the brand map."""
    t = _tables(spark, tables_dir)
    flagged = facts.flag_known_descriptions(t.read("sellout_raw").select("produto", "localtimestamp"), t.read("brand_map"))
    return flagged.select("produto", "localtimestamp", "match_unmatch")


def conform_batch(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """The current batch cleaned, typed and enriched into 29 columns."""
    t = _tables(spark, tables_dir)
    raw = batches.latest_batch_rows(t.read("sellout_raw"), t.read("pending_log"))
    return facts.conform_batch(raw, t.read("store_dim"), t.read("brand_map"), feed)


def batch_fact(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """The current batch's fact computed without writing: the dimension gains the
    batch's new products in memory only.  Used by the read-only audits."""
    t = _tables(spark, tables_dir)
    pending = t.read("pending_log")
    batch = batches.current_batch_id(pending)
    raw = batches.batch_rows(t.read("sellout_raw"), batch)
    dim = t.read("product_dim")
    if batch is not None:
        dim = dim.unionByName(products.register_new_products(raw, dim, batch, feed.product_source))
    conformed = facts.conform_batch(raw, t.read("store_dim"), t.read("brand_map"), feed)
    return facts.build_sellout_fact(conformed, dim, feed)


def restated_history_keys(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Distinct (tax id, month, SKU) the current batch restates."""
    return history.restated_history_keys(batch_fact(spark, tables_dir, feed))


def history_survivors(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """History rows the current batch leaves in place."""
    t = _tables(spark, tables_dir)
    batch = batches.current_batch_id(t.read("pending_log"))
    return history.history_survivors(t.read("sellout_hist"), batch_fact(spark, tables_dir, feed), batch)


def restated_history_rows(spark: SparkSession, tables_dir: str, feed: FeedConfig = MERCADO_AURORA) -> DataFrame:
    """Per month and writing batch, the history rows the current batch would replace."""
    t = _tables(spark, tables_dir)
    return history.restated_history_rows(t.read("sellout_hist"), batch_fact(spark, tables_dir, feed))


def clean_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw tax id as digits text and as a number."""
    raw = _tables(spark, tables_dir).read("sellout_raw").select("cnpj").distinct()
    return raw.select("cnpj", clean_tax_id("cnpj").alias("tax_id"), tax_number("cnpj").alias("tax_number"))


def parse_raw_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and hectolitres of every raw row read as numbers."""
    raw = _tables(spark, tables_dir).read("sellout_raw")
    return raw.select(
        "venda_valor", "venda_hectolitros",
        parse_decimal_comma("venda_valor").alias("revenue"),
        parse_decimal_comma("venda_hectolitros").alias("volume"),
    )


def raw_month_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw (year, month) as the first day of the month."""
    raw = _tables(spark, tables_dir).read("sellout_raw").select("ano", "mes").distinct()
    return raw.select("ano", "mes", month_start("ano", "mes").alias("month_start"))


def normalize_product_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw product spelling with its case- and space-insensitive keys."""
    raw = _tables(spark, tables_dir).read("sellout_raw").select("produto", "marca", "fabricante", "tamanho").distinct()
    return raw.select(
        "produto", "marca", "fabricante", "tamanho",
        norm("produto").alias("prod_key"),
        norm0("marca").alias("brand_key"),
        norm0("fabricante").alias("maker_key"),
        normalize_size("tamanho").alias("size_key"),
    )
