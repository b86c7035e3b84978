"""Correcting history after the fact: withdrawn batches, merged products, current dimensions.

Each correction may be repeated after a stop and then ends as if it had run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.config import FeedConfig
from varejo.functions.dates import month_start
from varejo.functions.tax import clean_tax_id, tax_number
from varejo.functions.text import blank_to_null, fallback_if_blank, match_flag, norm, norm0
from varejo.operators.facts import brand_keys, build_sellout_fact, conform_batch, product_match_keys
from varejo.operators.history import KEY_COLUMNS, restated_keys
from varejo.operators.joins import lookup_join
from varejo.operators.products import dedupe_product_dim, merged_product_keys
from varejo.plans.load import finish_overwrite, history_slices, replace_slices, slices_of, slices_with
from varejo.schemas import BATCH_COL, FACT_COLUMNS, STORE_COLUMNS
from varejo.sources.tables import Warehouse


def replaced_raw_rows(raw: DataFrame, keys: DataFrame) -> DataFrame:
    """For each history key, the raw rows of the latest batch that holds it."""
    keyed = raw.withColumns({
        "_k_month": month_start("ano", "mes"),
        "_k_sku": F.trim(blank_to_null("sku")),
        "_k_store": F.coalesce(clean_tax_id("cnpj"), F.lit("")),
    })
    held = lookup_join(keyed, keys, [(c, "_r" + c) for c in KEY_COLUMNS], how="left_semi")
    latest = held.groupBy(*[F.col(c).alias("_l" + c) for c in KEY_COLUMNS]).agg(F.max(BATCH_COL).alias("_latest")).checkpoint()
    return lookup_join(held, latest, [(c, "_l" + c) for c in KEY_COLUMNS] + [(BATCH_COL, "_latest")], how="left_semi").select(*raw.columns)


def withdraw_batch(wh: Warehouse, feed: FeedConfig, period: str) -> str | None:
    """Take the latest committed batch of a period out of history, publish and log; return its id.

    Keys that only this batch holds go back to the latest other committed batch that
    delivered them, as its rows read with today's dimensions; keys without one disappear.
    """
    finish_overwrite(wh)
    log = wh.read("load_log")
    ours = F.col("sourcefile") == feed.feed
    batch = log.where(ours & (F.col("semana_fim") == period)).agg(F.max(BATCH_COL)).first()[0]
    if batch is None:
        return None
    own = F.col(BATCH_COL) == F.lit(batch)
    slices = slices_of(slices_with(wh, own))
    if slices:
        history = history_slices(wh.read_with_layout("sellout_hist"), slices)
        others = history.where(~own)
        lost = restated_keys(history.where(own)).join(restated_keys(others), ["_r" + c for c in KEY_COLUMNS], "left_anti").checkpoint()
        # The log has one row per load.
        committed = [r[0] for r in log.where(ours & ~own).select(BATCH_COL).distinct().collect()]
        raw = replaced_raw_rows(wh.read("sellout_raw").where(F.col(BATCH_COL).isin(committed)), lost)
        restored = build_sellout_fact(conform_batch(raw, wh.read("store_dim"), wh.read("brand_map"), feed), wh.read("product_dim"), feed)
        replace_slices(wh, others.select(*FACT_COLUMNS).unionByName(restored), slices, f"withdrawn/{batch}")
    wh.clear_partitions("publish", [(batch,)])
    wh.replace(log.where(~F.coalesce(ours & own, F.lit(False))), "load_log")
    return batch


def merge_duplicate_products(wh: Warehouse, feed: FeedConfig) -> DataFrame:
    """Give products registered under several keys one key, in the dimension and in history.

    Returns each retired key with the surviving one and its number of history rows.
    History goes first and the dimension, from which the keys are found, last, so that
    a stopped merge finds them again.
    """
    finish_overwrite(wh)
    dim = wh.read("product_dim")
    merged = wh.stage(merged_product_keys(dim, feed.product_source), "merged_products")
    history = wh.read("sellout_hist")
    held = lookup_join(history.select("product_id").groupBy("product_id").agg(F.count("*").alias("n")), merged, [("product_id", "old_key")], how="inner")
    found = merged.join(held.select("old_key", "n"), "old_key", "left")
    result = found.select("old_key", "kept_key", F.coalesce("n", F.lit(0)).alias("history_rows")).checkpoint()

    laid_out = wh.read_with_layout("sellout_hist")
    slices = slices_of(lookup_join(laid_out, merged, [("product_id", "old_key")], how="left_semi").select("semana2_data", "store_bucket"))
    if slices:
        rows = lookup_join(history_slices(laid_out, slices), merged, [("product_id", "old_key")])
        replace_slices(wh, rows.withColumn("product_id", F.coalesce("kept_key", "product_id")).select(*FACT_COLUMNS), slices, "merged_products")
    if not merged.isEmpty():
        rows = lookup_join(dim, merged, [("chave_produto", "old_key")])
        wh.replace(rows.withColumn("chave_produto", F.coalesce("kept_key", "chave_produto")), "product_dim")
    return result


def with_current_dimensions(history: DataFrame, stores: DataFrame, products: DataFrame, brands: DataFrame, feed: FeedConfig) -> DataFrame:
    """History rows, one for one, with the attributes that today's dimensions give them."""
    order = ["cod_pdv", *[c for c in STORE_COLUMNS if c != "cod_pdv"]]
    store = stores.where(tax_number("cnpj").isNotNull()).groupBy(tax_number("cnpj").alias("_s_tax")).agg(F.max(F.struct(*order)).alias("_store"))
    product = product_match_keys(dedupe_product_dim(products, feed.product_source), feed.product_source)
    product = product.groupBy("_p_prod", "_p_fabr", "_p_marca", "_p_size").agg(F.max("product_id").alias("_key"))
    keyed = history.withColumns({
        "_tax": tax_number("cnpj_pdv"), "_f_prod": norm0("produto"), "_f_fabr": norm0("fabricante"), "_f_marca": norm0("marca"),
        "_f_size": norm("tamanho_embalagem"), "_desc": norm("produto"),
    })
    rows = lookup_join(keyed, store, [("_tax", "_s_tax")])
    rows = lookup_join(rows, product, [(f"_f_{c}", f"_p_{c}") for c in ("prod", "fabr", "marca", "size")])
    rows = lookup_join(rows, brand_keys(brands).distinct(), [("_desc", "_b_desc")])
    known = F.col("_s_tax").isNotNull()
    taken = {"geo": "nom_geo", "nom_comercial": "nom_comercial", "codigo_cdd": "cod_operacao", "cdd": "nom_operacao", "codigo_pdv": "cod_pdv", "pdv": "nom_fantasia"}
    new = {c: F.when(known, F.col(f"_store.{s}")).otherwise(F.col(c)) for c, s in taken.items()}
    new |= {"uf": fallback_if_blank(F.col("_store.estado"), F.col("uf")), "product_id": F.coalesce("_key", "product_id"), "match_unmatch": match_flag("_b_desc")}
    return rows.withColumns(new).select(*FACT_COLUMNS)


def refresh_history_dimensions(wh: Warehouse, feed: FeedConfig) -> None:
    """Rewrite all of history with today's store, product and brand tables."""
    finish_overwrite(wh)
    wh.replace(with_current_dimensions(wh.read("sellout_hist"), wh.read("store_dim"), wh.read("product_dim"), wh.read("brand_map"), feed), "sellout_hist")
