"""Conforming a raw batch into the sell-out fact.

``conform_batch`` cleans and types the raw text, attaches store attributes by
tax id (compared as a number) and flags descriptions the brand map knows.
``build_sellout_fact`` then attaches product keys from the dimension as it
stands after the batch's new products were registered.  Every lookup is a
left join in which each match yields a row, so duplicate dimension rows
multiply fact rows exactly as they would in a plain SQL join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.config import FeedConfig
from varejo.functions.dates import batch_date, month_start
from varejo.functions.measures import parse_decimal_comma
from varejo.functions.tax import clean_tax_id, tax_number
from varejo.functions.text import blank_to_null, fallback_if_blank, match_flag, norm, norm0, normalize_size
from varejo.operators.joins import lookup_join
from varejo.operators.products import dedupe_product_dim
from varejo.schemas import CONFORMED_COLUMNS, FACT_COLUMNS

_NULL_TEXT = ["sala", "mesa", "n_checkouts", "categoria", "tipoembalagem", "familia", "versao", "pack"]


def store_keys(stores: DataFrame) -> DataFrame:
    """Store dimension rows with a numeric tax id; rows without one can never match."""
    return stores.select(
        tax_number("cnpj").alias("_s_tax"), "nom_geo", "nom_comercial", "cod_operacao", "nom_operacao",
        "estado", "cod_pdv", "nom_fantasia",
    ).where(F.col("_s_tax").isNotNull())


def brand_keys(brands: DataFrame) -> DataFrame:
    """Known descriptions as match keys, one row per brand map row (repeats multiply)."""
    return brands.select(norm("description").alias("_b_desc")).where(F.col("_b_desc").isNotNull())


def enrich_with_stores(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Raw rows with ``_tax_id`` (cleaned text) and every matching store's attributes."""
    keyed = raw.withColumn("_tax_id", clean_tax_id("cnpj")).withColumn("_tax", tax_number("_tax_id", cleaned=True))
    return lookup_join(keyed, store_keys(stores), [("_tax", "_s_tax")])


def flag_known_descriptions(raw: DataFrame, brands: DataFrame) -> DataFrame:
    """Raw rows with ``match_unmatch``; each matching brand map row yields a row."""
    keyed = raw.withColumn("_desc", norm("produto"))
    joined = lookup_join(keyed, brand_keys(brands), [("_desc", "_b_desc")])
    return joined.withColumn("match_unmatch", match_flag("_b_desc"))


def enrich_batch(batch: DataFrame, stores: DataFrame, brands: DataFrame) -> DataFrame:
    """Raw rows with every matching store's attributes and every matching brand map row."""
    return flag_known_descriptions(enrich_with_stores(batch, stores), brands)


def conform_batch(batch: DataFrame, stores: DataFrame, brands: DataFrame, feed: FeedConfig) -> DataFrame:
    """The batch's raw rows cleaned, typed and enriched into the 29 conformed columns."""
    return conformed_columns(enrich_batch(batch, stores, brands), feed)


def conformed_columns(enriched: DataFrame, feed: FeedConfig) -> DataFrame:
    """Project enriched raw rows onto the 29 conformed columns."""
    cols = {
        "geo": F.col("nom_geo"),
        "nom_comercial": F.col("nom_comercial"),
        "codigo_cdd": F.col("cod_operacao"),
        "cdd": F.col("nom_operacao"),
        "uf": fallback_if_blank("estado", "uf"),
        "codigo_pdv": F.col("cod_pdv"),
        "cnpj_pdv": F.col("_tax_id"),
        "pdv": F.col("nom_fantasia"),
        "tamanho_embalagem": normalize_size("tamanho", null_as_empty=False),
        "fabricante": F.trim("fabricante"),
        "marca": F.trim("marca"),
        "segmento": blank_to_null("segmento"),
        "sku_id": blank_to_null("sku"),
        "produto": blank_to_null("produto"),
        "volume_sem2": parse_decimal_comma("venda_hectolitros"),
        "faturamento_sem2": parse_decimal_comma("venda_valor"),
        "semana2_data": month_start("ano", "mes"),
        "fonte": F.lit(feed.fact_source),
        "last_upd": batch_date("localtimestamp"),
        "localtimestamp": F.trim("localtimestamp"),
    }
    for c in _NULL_TEXT:
        cols[c] = F.lit(None).cast("string")
    return enriched.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in CONFORMED_COLUMNS])


def product_match_keys(deduped: DataFrame, source: str) -> DataFrame:
    """Dimension groups as fact match keys.  The dimension size has commas made
    points and is trimmed but keeps its case, so a lower-case size never matches."""
    return deduped.where(F.upper("fonte") == F.lit(source)).select(
        norm0("prod").alias("_p_prod"),
        norm0("fabr").alias("_p_fabr"),
        norm0("marca").alias("_p_marca"),
        F.trim(F.translate("tamanho", ",", ".")).alias("_p_size"),
        F.col("chave_produto").alias("product_id"),
    )


def build_sellout_fact(conformed: DataFrame, dim: DataFrame, feed: FeedConfig) -> DataFrame:
    """Conformed rows with ``product_id`` and ``subfonte``: the 31 fact columns.

    ``dim`` must already hold the batch's new products.  Each matching
    dimension group yields a row; an unmatched row appears once with NULL.
    """
    keyed = conformed.select(
        "*",
        norm0("produto").alias("_f_prod"),
        norm0("fabricante").alias("_f_fabr"),
        norm0("marca").alias("_f_marca"),
        norm("tamanho_embalagem").alias("_f_size"),
    )
    products = product_match_keys(dedupe_product_dim(dim, feed.product_source), feed.product_source)
    joined = lookup_join(
        keyed,
        products,
        [("_f_prod", "_p_prod"), ("_f_fabr", "_p_fabr"), ("_f_marca", "_p_marca"), ("_f_size", "_p_size")],
    )
    return joined.withColumn("subfonte", F.lit(feed.subsource)).select(*FACT_COLUMNS)
