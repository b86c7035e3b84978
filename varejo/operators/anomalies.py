"""Values of the raw feed that were probably misread or mistyped, and what restatements changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from varejo.functions.dates import month_start
from varejo.functions.measures import parse_decimal_comma
from varejo.functions.tax import clean_tax_id, tax_number
from varejo.functions.text import blank_to_null
from varejo.schemas import BATCH_COL

TAX_ID_DIGITS = 14
#: A price this many times above or below the usual one was probably misread.
PRICE_FACTOR = 30


def full_tax_id(c) -> Column:
    """A tax id with all its digits, zeros in front; NULL without a number or with a longer one."""
    number = tax_number(c)
    return F.when(number < 10**TAX_ID_DIGITS, F.lpad(number.cast("string"), TAX_ID_DIGITS, "0"))


def near_miss_tax_ids(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Unknown tax ids with each store's that differs from it in exactly one digit.

    Two ids differ in one digit if they are equal without it. So each id meets others
    under its 14 shortened forms, and no pair is compared that has none in common.
    """
    known = stores.select(full_tax_id("cnpj").alias("store_tax_id")).where("store_tax_id is not null").distinct()
    ids = raw.groupBy(full_tax_id("cnpj").alias("tax_id")).agg(F.count("*").alias("rows")).where("tax_id is not null")
    unknown = ids.join(known, F.col("tax_id") == F.col("store_tax_id"), "left_anti")

    def shortened(df: DataFrame, c: str) -> DataFrame:
        at = df.withColumn("at", F.explode(F.sequence(F.lit(1), F.lit(TAX_ID_DIGITS))))
        return at.withColumn("rest", F.concat(F.substring(c, F.lit(1), F.col("at") - 1), F.substring(c, F.col("at") + 1, F.lit(TAX_ID_DIGITS))))

    return shortened(unknown, "tax_id").join(shortened(known, "store_tax_id"), ["at", "rest"]).select("tax_id", "store_tax_id", "rows")


def unit_price_outliers(raw: DataFrame) -> DataFrame:
    """Rows whose revenue per unit is over PRICE_FACTOR times above or below their SKU's median.

    Medians are taken over counted prices, so a best-seller costs one entry per price, not per row.
    """
    units = F.trim("venda_unid")
    rows = raw.select(
        BATCH_COL, "cnpj", "sku", "venda_valor", parse_decimal_comma("venda_valor").alias("revenue"),
        F.when(units.rlike(r"^[0-9]{1,18}\z"), units.try_cast("bigint")).alias("units"), F.trim(blank_to_null("sku")).alias("_sku"),
    ).where("revenue > 0 and units > 0 and _sku is not null")
    rows = rows.withColumn("unit_price", F.col("revenue") / F.col("units"))
    prices = rows.groupBy("_sku", "unit_price").agg(F.count("*").alias("n"))
    usual = prices.groupBy("_sku").agg(F.percentile("unit_price", 0.5, F.col("n")).alias("usual_price"))
    far = (F.col("unit_price") < F.col("usual_price") / PRICE_FACTOR) | (F.col("unit_price") > F.col("usual_price") * PRICE_FACTOR)
    return rows.join(usual, "_sku").where(far).select(BATCH_COL, "cnpj", "sku", "venda_valor", "revenue", "unit_price", "usual_price")


def restatement_effects(raw: DataFrame) -> DataFrame:
    """Per batch and month, rows and revenue before and after for keys that an earlier batch had delivered.

    Rows are added up per key and batch first; only a key's batches meet in the window.
    """
    keyed = raw.select(
        BATCH_COL, month_start("ano", "mes").alias("month_start"), F.coalesce(clean_tax_id("cnpj"), F.lit("")).alias("tax"),
        F.trim(blank_to_null("sku")).alias("sku"), F.coalesce(parse_decimal_comma("venda_valor"), F.lit(0.0)).alias("revenue"),
    ).where("month_start is not null and sku is not null")
    key = ["month_start", "tax", "sku"]
    sums = keyed.groupBy(BATCH_COL, *key).agg(F.count("*").alias("n"), F.sum("revenue").alias("revenue"))
    earlier = Window.partitionBy(*key).orderBy(BATCH_COL)
    both = sums.withColumns({"n_before": F.lag("n").over(earlier), "before": F.lag("revenue").over(earlier)}).where("n_before is not null")
    return both.groupBy(BATCH_COL, "month_start").agg(
        F.count("*").alias("keys"), F.sum("n_before").alias("rows_before"), F.sum("before").alias("revenue_before"),
        F.sum("n").alias("rows_after"), F.sum("revenue").alias("revenue_after"),
    )
