"""Reports over the conformed sell-out history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.functions.layout import store_bucket
from varejo.functions.tax import tax_number
from varejo.functions.text import norm0
from varejo.operators.history import history_key
from varejo.schemas import BATCH_COL, HISTORY_STORE_BUCKETS

# Relative standard deviation of the distinct-count sketch (HyperLogLog++ with 2^14 registers):
# two standard deviations stay well within 5%, and small groups rarely see a register collision.
SKU_SKETCH_RSD = 0.01


# Registers (as a power of two) of the stored sketches: a standard deviation of about 1 %.
STORED_SKETCH_SIZE = 13


def slice_totals(history: DataFrame) -> DataFrame:
    """Rows, sums and sketches of the distinct stores and SKUs of each history slice."""
    # Sketches pass over empty text; a leading sign makes it a value like others.
    sketch = lambda name: F.hll_sketch_agg(F.concat(F.lit("="), name), STORED_SKETCH_SIZE)
    return history.groupBy("semana2_data", store_bucket("cnpj_pdv").alias("store_bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("faturamento_sem2").alias("revenue"),
        F.sum("volume_sem2").alias("volume"),
        sketch("cnpj_pdv").alias("stores"),
        sketch("sku_id").alias("skus"),
    )


def totals_by_month_and_year(slices: DataFrame) -> DataFrame:
    """Slice totals merged by month, by year (month NULL), and over rows without a month (both NULL)."""
    year, month = F.year("semana2_data").alias("year"), F.month("semana2_data").alias("month")
    none = F.lit(None).cast("int").alias("month")
    spans = F.when(F.col("semana2_data").isNull(), F.array(F.struct(year, none))).otherwise(F.array(F.struct(year, month), F.struct(year, none)))
    merged = lambda name: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).alias(name)
    return slices.withColumn("span", F.explode(spans)).groupBy("span.year", "span.month").agg(
        F.sum("rows").alias("rows"), F.sum("revenue").alias("revenue"), F.sum("volume").alias("volume"), merged("stores"), merged("skus")
    )


def monthly_sellout_by_store(history: DataFrame) -> DataFrame:
    """Revenue, hectolitres, rows and distinct SKUs per month and store tax id."""
    return history.groupBy("semana2_data", "cnpj_pdv").agg(
        F.sum("faturamento_sem2").alias("revenue"),
        F.sum("volume_sem2").alias("volume"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("sku_id").alias("skus"),
    )


def monthly_sellout_by_brand(history: DataFrame) -> DataFrame:
    """Revenue, hectolitres and distinct stores per month, manufacturer and brand (case and outer spaces ignored)."""
    return history.groupBy("semana2_data", norm0("fabricante").alias("maker"), norm0("marca").alias("brand")).agg(
        F.sum("faturamento_sem2").alias("revenue"),
        F.sum("volume_sem2").alias("volume"),
        F.countDistinct("cnpj_pdv").alias("stores"),
    )


def history_key_conflicts(history: DataFrame) -> DataFrame:
    """History keys held by several rows (or rows of several batches)."""
    keyed = history.select(*history_key(), BATCH_COL).where(
        F.col("_k_month").isNotNull() & F.col("_k_sku").isNotNull()
    )
    return (
        keyed.groupBy(
            F.col("_k_month").alias("semana2_data"), F.col("_k_sku").alias("sku_id"), F.col("_k_store").alias("cnpj_pdv")
        )
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(BATCH_COL).alias("batches"))
        .where(F.col("rows") >= 2)
    )


def approx_distinct_skus_by_month(history: DataFrame) -> DataFrame:
    """Estimated distinct SKUs per month and state with a mergeable sketch (HyperLogLog++)."""
    return history.groupBy("semana2_data", "uf").agg(
        F.approx_count_distinct("sku_id", rsd=SKU_SKETCH_RSD).alias("skus")
    )


def sellout_by_product_month(history: DataFrame) -> DataFrame:
    """Revenue, hectolitres, rows and distinct stores per month and product key (NULL key = unmatched)."""
    return history.groupBy("semana2_data", "product_id").agg(
        F.sum("faturamento_sem2").alias("revenue"),
        F.sum("volume_sem2").alias("volume"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("cnpj_pdv").alias("stores"),
    )


def same_store_growth(history: DataFrame) -> DataFrame:
    """Each manufacturer's month against the same month a year earlier, over stores that sold it in both.

    New and closed stores would otherwise pass for growth or decline.
    """
    sales = history.select("semana2_data", norm0("fabricante").alias("maker"), tax_number("cnpj_pdv").alias("store"), "faturamento_sem2")
    sales = sales.dropna().groupBy("semana2_data", "maker", "store").agg(F.sum("faturamento_sem2").alias("revenue"))
    # Each month's sales count once as this year's and once as next year's comparison.
    nothing = F.lit(None).cast("double")
    roles = F.array(
        F.struct("semana2_data", "revenue", nothing.alias("revenue_before")),
        F.struct(F.add_months("semana2_data", 12).alias("semana2_data"), nothing.alias("revenue"), F.col("revenue").alias("revenue_before")),
    )
    both = sales.select("maker", "store", F.explode(roles).alias("r")).select("maker", "store", "r.*")
    both = both.groupBy("semana2_data", "maker", "store").agg(F.sum("revenue").alias("revenue"), F.sum("revenue_before").alias("revenue_before")).dropna()
    growth = both.groupBy("semana2_data", "maker").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("revenue").alias("revenue"), F.sum("revenue_before").alias("revenue_before")
    )
    return growth.withColumn("ratio", F.when(F.col("revenue_before") > 0, F.col("revenue") / F.col("revenue_before")))


def history_slice_sizes(history: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows and batches of history, and incoming fact rows, by month and store bucket.

    A restated key keeps its month and store, so only slices with incoming rows are rewritten.
    """
    bucket = (tax_number("cnpj_pdv") % HISTORY_STORE_BUCKETS).cast("int").alias("bucket")
    held = history.select("semana2_data", bucket, F.lit(1).alias("held"), BATCH_COL)
    new = fact.select("semana2_data", bucket, F.lit(0).alias("held"), F.lit(None).cast("string").alias(BATCH_COL))
    return held.unionByName(new).groupBy("semana2_data", "bucket").agg(
        F.sum("held").alias("rows"), F.countDistinct(BATCH_COL).alias("batches"), F.sum(1 - F.col("held")).alias("incoming")
    )
