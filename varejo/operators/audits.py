"""Data-quality audits of deliveries, dimensions and logs.

Each audit is a grouped count over whole tables.  Grouping runs as a partial
aggregation before the shuffle, so a batch, store or product that holds a
large share of the rows costs one partial row per task, not one huge group.
Distinct counts are computed by first grouping on the counted value together
with the group key, which keeps that property.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.config import FeedConfig
from varejo.functions.dates import PERIOD_PATTERN, month_start, period_of
from varejo.functions.measures import parse_decimal_comma
from varejo.functions.tax import clean_tax_id, tax_number
from varejo.functions.text import is_blank, norm, norm0, normalize_size
from varejo.operators.facts import brand_keys, enrich_batch
from varejo.operators.joins import lookup_join
from varejo.schemas import BATCH_COL, RAW_COLUMNS
from varejo.sources.delimited import field_count


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def store_tax_counts(stores: DataFrame) -> DataFrame:
    """Number of store rows per non-NULL tax number."""
    return stores.select(tax_number("cnpj").alias("_s_tax")).where(F.col("_s_tax").isNotNull()).groupBy("_s_tax").agg(
        F.count(F.lit(1)).alias("_stores")
    )


def known_descriptions(brands: DataFrame) -> DataFrame:
    """Distinct brand map description keys: a raw row matches at most once."""
    return brand_keys(brands).distinct()


def batch_quality_summary(raw: DataFrame, stores: DataFrame, brands: DataFrame) -> DataFrame:
    """Per raw batch, rows that would lose values or multiply when conformed."""
    rows = raw.select(
        BATCH_COL, "sku", "venda_valor", "ano", "mes",
        tax_number("cnpj").alias("_tax"), norm("produto").alias("_desc"),
    )
    with_stores = lookup_join(rows, store_tax_counts(stores), [("_tax", "_s_tax")])
    flagged = lookup_join(with_stores, known_descriptions(brands).withColumn("_known", F.lit(True)), [("_desc", "_b_desc")])
    stores_n = F.coalesce(F.col("_stores"), F.lit(0))
    return flagged.groupBy(BATCH_COL).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("sku").isNull() | is_blank("sku")).alias("blank_sku"),
        _count_if(~F.coalesce(is_blank("venda_valor"), F.lit(True)) & parse_decimal_comma("venda_valor").isNull()).alias("bad_revenue"),
        _count_if(month_start("ano", "mes").isNull()).alias("bad_month"),
        _count_if(stores_n == 0).alias("no_store"),
        _count_if(stores_n >= 2).alias("multi_store"),
        _count_if(F.col("_known").isNotNull()).alias("known_description"),
    )


def unmatched_store_tax_ids(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Raw tax ids that find no store, with their rows and number of batches."""
    rows = raw.select(BATCH_COL, clean_tax_id("cnpj").alias("tax_id"))
    rows = rows.withColumn("_tax", tax_number("tax_id", cleaned=True))
    unmatched = lookup_join(rows, store_tax_counts(stores).select("_s_tax"), [("_tax", "_s_tax")], how="left_anti")
    per_batch = unmatched.groupBy("tax_id", BATCH_COL).agg(F.count(F.lit(1)).alias("_n"))
    return per_batch.groupBy("tax_id").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("batches")
    )


def fact_rows_without_product(fact: DataFrame) -> DataFrame:
    """Fact rows with no product key, by the attributes that failed to match."""
    return (
        fact.where(F.col("product_id").isNull())
        .groupBy("produto", "marca", "fabricante", "tamanho_embalagem")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_store_tax_ids(stores: DataFrame) -> DataFrame:
    """Tax numbers held by two or more store rows, with their distinct store codes."""
    keyed = stores.select(tax_number("cnpj").alias("tax_number"), "cod_pdv").where(F.col("tax_number").isNotNull())
    return (
        keyed.groupBy("tax_number")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("cod_pdv").alias("pdv_codes"))
        .where(F.col("rows") >= 2)
    )


def duplicate_product_registrations(dim: DataFrame, source: str) -> DataFrame:
    """Products (case and outer spaces ignored) registered under several keys for the source."""
    keyed = dim.where(norm("fonte") == F.lit(source)).select(
        norm0("prod").alias("prod"), norm0("marca").alias("marca"), norm0("fabr").alias("fabr"),
        normalize_size("tamanho", null_as_empty=False).alias("tamanho"), "chave_produto",
    )
    return (
        keyed.groupBy("prod", "marca", "fabr", "tamanho")
        .agg(
            F.countDistinct("chave_produto").alias("keys"),
            F.min("chave_produto").alias("min_key"),
            F.max("chave_produto").alias("max_key"),
        )
        .where(F.col("keys") >= 2)
    )


def product_keys(raw: DataFrame) -> DataFrame:
    """Raw spellings with their match keys (see ``normalize_product_text``)."""
    return raw.select(
        "produto", "marca", "fabricante", "tamanho",
        norm("produto").alias("prod_key"),
        norm0("marca").alias("brand_key"),
        norm0("fabricante").alias("maker_key"),
        normalize_size("tamanho").alias("size_key"),
    )


def product_spelling_variants(raw: DataFrame) -> DataFrame:
    """Product keys reached by two or more raw spellings."""
    keys = ["prod_key", "brand_key", "maker_key", "size_key"]
    spelled = product_keys(raw).where(F.col("prod_key").isNotNull())
    # One row per (key, spelling) first: NULL parts of a spelling still count as a value.
    per_spelling = spelled.groupBy(*keys, "produto", "marca", "fabricante", "tamanho").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_spelling.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("spellings"), F.sum("_n").cast("bigint").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def _valid_months(log: DataFrame) -> DataFrame:
    valid = log.where(F.col("semana_fim").rlike(PERIOD_PATTERN))
    return valid.where(F.substring("semana_fim", 5, 2).cast("int").between(1, 12))


def load_log_gaps(load_log: DataFrame) -> DataFrame:
    """Per feed, every month from its first to its last committed month with commit counts (0 = gap)."""
    valid = _valid_months(load_log)
    as_date = F.to_date(F.concat(F.col("semana_fim"), F.lit("01")), "yyyyMMdd")
    spans = valid.groupBy("sourcefile").agg(F.min(as_date).alias("_first"), F.max(as_date).alias("_last"))
    months = spans.select(
        "sourcefile", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_month")
    ).select("sourcefile", period_of("_month").alias("period"))
    counts = valid.groupBy("sourcefile", F.col("semana_fim").alias("period")).agg(
        F.count(F.lit(1)).alias("commits"), F.countDistinct(BATCH_COL).alias("batches")
    )
    joined = months.join(counts, ["sourcefile", "period"], "left")
    return joined.select(
        "sourcefile", "period",
        F.coalesce("commits", F.lit(0)).cast("bigint").alias("commits"),
        F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
    )


def raw_partition_inventory(raw: DataFrame, pending: DataFrame, load_log: DataFrame) -> DataFrame:
    """Every batch id seen in the raw table or either log, with its rows and log state."""
    raw_counts = raw.groupBy(BATCH_COL).agg(F.count(F.lit(1)).alias("raw_rows"))
    logs = pending.select(BATCH_COL, "semana_fim", F.lit(True).alias("_p"), F.lit(False).alias("_c")).unionByName(
        load_log.select(BATCH_COL, "semana_fim", F.lit(False).alias("_p"), F.lit(True).alias("_c"))
    )
    log_state = logs.where(F.col(BATCH_COL).isNotNull()).groupBy(BATCH_COL).agg(
        F.max("_p").alias("pending"), F.max("_c").alias("committed"), F.max("semana_fim").alias("period")
    )
    joined = raw_counts.join(log_state, BATCH_COL, "full_outer").where(F.col(BATCH_COL).isNotNull())
    return joined.select(
        BATCH_COL,
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("pending", F.lit(False)).alias("pending"),
        F.coalesce("committed", F.lit(False)).alias("committed"),
        "period",
    )


def late_rows_by_batch(raw: DataFrame, pending: DataFrame, load_log: DataFrame) -> DataFrame:
    """Rows each delivery carries for months other than its own (late corrections)."""
    logs = pending.select(BATCH_COL, "semana_fim").unionByName(load_log.select(BATCH_COL, "semana_fim"))
    own = logs.where(F.col("semana_fim").isNotNull()).groupBy(F.col(BATCH_COL).alias("_batch")).agg(
        F.max("semana_fim").alias("period")
    )
    months = raw.select(BATCH_COL, period_of(month_start("ano", "mes")).alias("row_month")).where(
        F.col("row_month").isNotNull()
    )
    per_month = months.groupBy(BATCH_COL, "row_month").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_month.join(own, per_month[BATCH_COL] == own["_batch"])
    return joined.where(F.col("period") != F.col("row_month")).select(BATCH_COL, "period", "row_month", "rows")


def ragged_line_report(lines: DataFrame, feed: FeedConfig, expected: int = 18) -> DataFrame:
    """Delivery text lines whose field count is not the expected eighteen."""
    counted = lines.select("file_name", "line_no", field_count("line", feed).alias("fields"))
    return counted.where(F.col("fields") != expected)


def exact_duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows repeated verbatim (all 19 columns, NULLs equal) and how often.

    Rows are first counted by a hash, which takes little memory. Only rows whose hash
    repeats are then grouped whole.
    """
    # NULLs do not enter a hash, so their places do.
    row_hash = F.xxhash64(*RAW_COLUMNS, *[F.col(c).isNull() for c in RAW_COLUMNS])
    hashed = raw.select(*RAW_COLUMNS, row_hash.alias("_row"))
    repeated = hashed.groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select(F.col("_row").alias("_repeated"))
    groups = lookup_join(hashed, repeated, [("_row", "_repeated")], how="left_semi").groupBy("_row", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select(BATCH_COL, "cnpj", "sku", "produto", "copies")


def new_products_per_batch(dim: DataFrame, source: str) -> DataFrame:
    """Products the source registered per batch id, with their key range."""
    rows = dim.where(norm("fonte") == F.lit(source))
    return rows.groupBy("last_upd_date").agg(
        F.countDistinct("chave_produto").alias("products"),
        F.min("chave_produto").alias("min_key"),
        F.max("chave_produto").alias("max_key"),
    )


def brand_map_coverage(raw: DataFrame, brands: DataFrame) -> DataFrame:
    """Per batch, the share of raw rows whose description the brand map knows."""
    rows = raw.select(BATCH_COL, norm("produto").alias("_desc"))
    flagged = lookup_join(rows, known_descriptions(brands).withColumn("_known", F.lit(True)), [("_desc", "_b_desc")])
    counts = flagged.groupBy(BATCH_COL).agg(
        F.count(F.lit(1)).alias("rows"), _count_if(F.col("_known").isNotNull()).alias("matched")
    )
    return counts.withColumn("share", F.col("matched") / F.col("rows"))


def stores_without_sales(stores: DataFrame, raw: DataFrame, load_log: DataFrame, feed: str) -> DataFrame:
    """Store rows that no raw row of the feed's last committed month refers to."""
    committed = load_log.where((F.col("sourcefile") == feed) & F.col("semana_fim").rlike(PERIOD_PATTERN))
    last = committed.agg(F.max("semana_fim")).first()[0]
    # The batches of one month in the load log: a handful of ids, used as literals so the raw scan prunes.
    month_batches = [r[0] for r in committed.where(F.col("semana_fim") == F.lit(last)).select(BATCH_COL).distinct().collect()]
    sold = raw.where(F.col(BATCH_COL).isin(month_batches))
    tax_seen = sold.select(tax_number("cnpj").alias("_seen")).where(F.col("_seen").isNotNull()).distinct()
    keyed = stores.select("cnpj", "cod_pdv", "nom_fantasia", tax_number("cnpj").alias("_tax"))
    return lookup_join(keyed, tax_seen, [("_tax", "_seen")], how="left_anti").select("cnpj", "cod_pdv", "nom_fantasia")


def state_fallback_rows(batch: DataFrame, stores: DataFrame, brands: DataFrame) -> DataFrame:
    """Conformed rows of a known store whose state came from the feed because the store has none."""
    enriched = enrich_batch(batch, stores, brands)
    fallback = enriched.where(F.col("cod_pdv").isNotNull() & (F.col("estado").isNull() | is_blank("estado")))
    return fallback.groupBy(F.col("cod_pdv").alias("codigo_pdv"), "uf").agg(F.count(F.lit(1)).alias("rows"))


def store_state_mismatches(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Raw rows whose feed state disagrees with their store's recorded state.

    Conforming takes the store's state whenever it has one, so these rows show
    where the store dimension and the retailer disagree.  States compare
    ignoring case and outer spaces; a missing or blank state on either side is
    not a disagreement.
    """
    rows = raw.select(BATCH_COL, "uf", tax_number("cnpj").alias("_tax"))
    matched = lookup_join(rows, store_tax_counts_detail(stores), [("_tax", "_s_tax")], how="inner")
    differ = matched.where(
        ~F.coalesce(is_blank("uf"), F.lit(True))
        & ~F.coalesce(is_blank("estado"), F.lit(True))
        & (norm("estado") != norm("uf"))
    )
    per_batch = differ.groupBy("cod_pdv", "estado", "uf", BATCH_COL).agg(F.count(F.lit(1)).alias("_n"))
    return per_batch.groupBy(F.col("cod_pdv").alias("codigo_pdv"), "estado", "uf").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("batches")
    )


def store_tax_counts_detail(stores: DataFrame) -> DataFrame:
    """Store rows with a numeric tax id, with code and state."""
    return stores.select(tax_number("cnpj").alias("_s_tax"), "cod_pdv", "estado").where(F.col("_s_tax").isNotNull())
