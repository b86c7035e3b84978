"""Product dimension upkeep: find the batch's unseen products and key them.

The dimension is shared by several sources and only ever appended to.  A
batch product is *known* when the feed's deduplicated dimension has a row
with the same description, brand, manufacturer and size once case and outer
spaces are ignored.  Unknown products get surrogate keys above the highest
key of the whole dimension, numbered gaplessly in a fixed order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from varejo.functions.text import norm, norm0, normalize_size
from varejo.operators.joins import lookup_join
from varejo.schemas import PRODUCT_COLUMNS

# Columns that identify a dimension row apart from its key.
DIM_GROUP_COLUMNS = ["categoria", "fabr", "marca", "tamanho", "prod", "last_upd_date", "fonte"]
# Order in which new products are numbered.
KEY_ORDER = ["prod", "marca", "fabr", "tamanho"]


def distinct_batch_products(batch: DataFrame) -> DataFrame:
    """Distinct (produto, marca, fabricante, segmento, size) of a batch; only the size is normalised."""
    return batch.select(
        "produto", "marca", "fabricante", "segmento", normalize_size("tamanho").alias("tamanho")
    ).distinct()


def dedupe_product_dim(dim: DataFrame, source: str) -> DataFrame:
    """The source's dimension rows collapsed to one per identical row but for the key (highest key kept)."""
    rows = dim.where(norm("fonte") == F.lit(source))
    return rows.groupBy(*DIM_GROUP_COLUMNS).agg(F.max("chave_produto").alias("chave_produto")).select(*PRODUCT_COLUMNS)


def known_product_keys(deduped: DataFrame, source: str) -> DataFrame:
    """Match keys of deduplicated dimension rows whose upper-cased source is exactly ``source``."""
    return deduped.where(F.upper("fonte") == F.lit(source)).select(
        norm("prod").alias("_d_prod"),
        norm0("fabr").alias("_d_fabr"),
        norm0("marca").alias("_d_marca"),
        norm0("tamanho").alias("_d_size"),
        "chave_produto",
    )


def match_batch_products(candidates: DataFrame, deduped: DataFrame, source: str) -> DataFrame:
    """Each distinct batch product with the key of every matching dimension row, or NULL."""
    keyed = candidates.select(
        "*",
        norm("produto").alias("_c_prod"),
        norm0("fabricante").alias("_c_fabr"),
        norm0("marca").alias("_c_marca"),
        norm0("tamanho").alias("_c_size"),
    )
    joined = lookup_join(
        keyed,
        known_product_keys(deduped, source),
        [("_c_prod", "_d_prod"), ("_c_fabr", "_d_fabr"), ("_c_marca", "_d_marca"), ("_c_size", "_d_size")],
    )
    return joined.select("produto", "marca", "fabricante", "segmento", "tamanho", "chave_produto")


def distinct_new_products(matched: DataFrame, source: str) -> DataFrame:
    """Batch products with no key, one row per spelling, in dimension shape (no key yet)."""
    return (
        matched.where(F.col("chave_produto").isNull())
        .select(
            F.lit(None).cast("string").alias("categoria"),
            F.col("fabricante").alias("fabr"),
            "marca",
            "tamanho",
            F.col("produto").alias("prod"),
            F.lit(source).alias("fonte"),
        )
        .distinct()
    )


def max_product_key(dim: DataFrame) -> DataFrame:
    """One row: the highest key over every source, 0 for an empty dimension."""
    return dim.agg(F.coalesce(F.max("chave_produto"), F.lit(0)).cast("bigint").alias("max_key"))


def assign_surrogate_keys(
    rows: DataFrame, order: Sequence[str], base: int, key: str = "chave_produto", partitions: int | None = None
) -> DataFrame:
    """Number ``rows`` base+1, base+2, ... by ``order`` ascending (NULLs first).

    The order columns must identify a row.  Rows are range-partitioned on the
    order and sorted within partitions, then checkpointed so partition contents
    and order are fixed.  Each row's position is its index within its partition
    plus the number of rows in earlier partitions; only the per-partition counts
    (one row per partition) are combined, so no task ever sees all rows.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    ordered = rows.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols).checkpoint()
    # monotonically_increasing_id = partition index << 33 | position within the partition.
    placed = ordered.withColumn("_pos", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_pos", 33).alias("_part"),
        F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1)).alias("_idx"),
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # offsets has one row per partition: a bounded broadcast.
    numbered = placed.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(key, (F.lit(base) + F.col("_offset") + F.col("_idx") + 1).cast("bigint")).drop(
        "_pos", "_part", "_idx", "_offset"
    )


def unknown_products(batch: DataFrame, dim: DataFrame, source: str) -> DataFrame:
    """Distinct normalised (prod, marca, fabr, tamanho) of batch rows that match no known product."""
    tuples = batch.select(
        norm("produto").alias("prod"),
        norm0("marca").alias("marca"),
        norm0("fabricante").alias("fabr"),
        normalize_size("tamanho").alias("tamanho"),
    ).distinct()
    known = known_product_keys(dedupe_product_dim(dim, source), source)
    # NULL descriptions never match, so they are always new.
    return lookup_join(
        tuples,
        known,
        [("prod", "_d_prod"), ("fabr", "_d_fabr"), ("marca", "_d_marca"), ("tamanho", "_d_size")],
        how="left_anti",
    )


def register_new_products(batch: DataFrame, dim: DataFrame, batch_id: str, source: str) -> DataFrame:
    """New dimension rows for the batch's unknown products, keyed above the dimension's maximum.

    Spelling variants that differ only in case or outer spaces become one
    product.  Rows the dimension already holds for this batch id (a retried
    load) keep their keys, whatever other sources added since; only products
    missing from them are numbered.
    """
    own = F.col("last_upd_date").eqNullSafe(F.lit(batch_id)) & (norm("fonte") == F.lit(source))
    base_dim = dim.where(~own)
    held = dim.where(own)
    new = unknown_products(batch, base_dim, source)
    same = [new[c].eqNullSafe(held[c]) for c in KEY_ORDER]
    missing = new.join(held, reduce(and_, same), "left_anti")
    keyed = assign_surrogate_keys(missing, KEY_ORDER, max_product_key(dim).first()[0])
    numbered = keyed.select(
        F.lit(None).cast("string").alias("categoria"),
        "fabr",
        "marca",
        "tamanho",
        "prod",
        "chave_produto",
        F.lit(batch_id).alias("last_upd_date"),
        F.lit(source).alias("fonte"),
    )
    return held.select(numbered.columns).unionByName(numbered)


def merged_product_keys(dim: DataFrame, source: str) -> DataFrame:
    """old_key and kept_key of products that the source registered under several keys; the greatest is kept.

    Products without a description may differ, and a key that stands on any row outside
    its product may mean something else: both are left alone.
    """
    of_source = F.coalesce(norm("fonte") == F.lit(source), F.lit(False))
    product = F.struct(norm0("prod").alias("prod"), norm0("marca"), norm0("fabr"), normalize_size("tamanho", null_as_empty=False))
    keys = (
        dim.where(F.col("chave_produto").isNotNull())
        .select("chave_produto", of_source.alias("own"), product.alias("product"))
        .groupBy("chave_produto")
        .agg(F.min("own").alias("own"), F.min("product").alias("product"), F.max("product").alias("last"))
        .where(F.col("own") & F.col("product").eqNullSafe(F.col("last")) & (F.col("product.prod") != ""))
    )
    kept = F.max("chave_produto").over(Window.partitionBy("product"))
    return keys.select(F.col("chave_produto").alias("old_key"), kept.alias("kept_key")).where("old_key < kept_key")
