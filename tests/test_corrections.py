"""Corrections of history, landed text files and searches for misread values, against plain code."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from statistics import median

from pyspark.sql import functions as F

from tests.fixtures import LINES, RUN_TIME, edge_tables
from tests.test_load_plan import fresh
from varejo.config import MERCADO_AURORA
from varejo.operators import anomalies
from varejo.plans import corrections
from varejo.plans import load as plan
from varejo.schemas import RAW_FIELDS, SCHEMAS


def rows(wh, table):
    return Counter(map(tuple, wh.read(table).collect()))


def test_withdrawing_a_reload_gives_back_the_first_load(spark):
    wh = fresh(spark, edge_tables(spark))
    plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME)
    # Rows without a SKU or month have no key: both loads' rows stand beside each other until one goes.
    before = {t: rows(wh, t) for t in ("sellout_hist", "publish", "load_log")}
    second = plan.reload_period(wh, MERCADO_AURORA, "201806", RUN_TIME + dt.timedelta(days=1))
    assert corrections.withdraw_batch(wh, MERCADO_AURORA, "201806") == second.batch_id
    assert {t: rows(wh, t) for t in before} == before
    assert corrections.withdraw_batch(wh, MERCADO_AURORA, "209901") is None


def test_merged_products_and_current_dimensions_are_stable(spark):
    extra = [
        (None, "ACME", "SOL", "1L", None, 60, "20170101-000000", "POSFEED"), (None, "ACME", "SOL", "1L", " ", 61, "20170101-000000", "POSFEED"),
        (None, "A", "B", "1L", "SHARED", 62, "20170101-000000", "POSFEED"), (None, "A", "B", "1L", "shared ", 63, "20170101-000000", "POSFEED"),
        (None, "A", "B", "1L", "ELSEWHERE", 63, "20170101-000000", "OTHER"),
    ]
    tables = edge_tables(spark, extra_products=extra)
    used = spark.read.parquet(f"{tables}/sellout_hist.parquet").limit(1).withColumn("product_id", F.lit(5).cast("long")).collect()
    spark.createDataFrame(used, SCHEMAS["sellout_hist"]).write.mode("append").parquet(f"{tables}/sellout_hist.parquet")
    wh = fresh(spark, tables)
    assert [tuple(r) for r in corrections.merge_duplicate_products(wh, MERCADO_AURORA).collect()] == [(5, 7, 1)]
    assert corrections.merge_duplicate_products(wh, MERCADO_AURORA).count() == 0
    assert wh.read("sellout_hist").where("product_id = 7").count() == 1 and wh.read("product_dim").where("chave_produto = 7").count() == 2

    corrections.refresh_history_dimensions(wh, MERCADO_AURORA)
    once = rows(wh, "sellout_hist")
    assert sum(once.values()) == 5
    assert {(r.cnpj_pdv, r.codigo_pdv, r.uf) for r in wh.read("sellout_hist").collect()} == {("01234567000189", "P1", "SP"), ("22222222000122", "P2", None)}
    corrections.refresh_history_dimensions(wh, MERCADO_AURORA)
    assert rows(wh, "sellout_hist") == once


def test_text_files_land_alike_however_they_are_split(spark):
    folder = tempfile.mkdtemp(prefix="varejo-text-")
    # Made-up lines: a carriage return, an empty line, a quoted field, one without a line end.
    files = {"a.txt": "\n".join([*LINES, "", 'x;"y;z"\r', "last"]) + "\n", "b.txt": "é;1\n\n\nend"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    wanted = Counter()
    for name, text in files.items():
        for line in text.removesuffix("\n").split("\n"):
            parts = [None if p == "\\N" else p for p in line.split(";")][:18]
            wanted[name, *parts, *[None] * (18 - len(parts))] += 1
    wh = fresh(spark, edge_tables(spark, raw_batches={"20180105-000000": LINES}))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("7b", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            found = plan.land_text_files(wh, MERCADO_AURORA, folder, RUN_TIME)
            assert Counter(map(tuple, found.collect())) == wanted
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert wh.read("sellout_raw").groupBy("localtimestamp").count().count() == 5


def raw_rows(spark, values):
    """Raw rows with the given fields; the rest is NULL."""
    names = [*RAW_FIELDS, "localtimestamp"]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], SCHEMAS["sellout_raw"])


def test_near_misses_equal_all_pairs(spark):
    known = ["12.345.678/0001-90", "12345678000191", "2345678000190", None, "12345678000190 ", "123456789012345"]
    seen = ["12345678000190", "12345678000199", "12345678000199", "02345678000199", "1", None, "n/a", "92345678000190"]
    digits = lambda ids: [t.zfill(14) for t in ("".join(c for c in i or "" if c not in "./-").strip() for i in ids) if t.isdigit() and len(t) <= 14]
    stores = spark.createDataFrame([(i, *[None] * 7) for i in known], SCHEMAS["store_dim"])
    found = anomalies.near_miss_tax_ids(raw_rows(spark, [{"cnpj": i} for i in seen]), stores)
    counts = Counter(digits(seen))
    wanted = {(a, b, n) for a, n in counts.items() if a not in digits(known) for b in digits(known) if sum(x != y for x, y in zip(a, b)) == 1}
    assert len(wanted) >= 4 and sorted(map(tuple, found.collect())) == sorted(wanted)


def test_misread_prices_are_found(spark):
    # Made-up prices: one a thousandth of the others, one without units.
    values = ["10", "11,5", "0,012", "12", "9", "7000", "x", "-4"]
    rows = [{"sku": " 1", "venda_valor": v, "venda_unid": u, "localtimestamp": "b"} for v, u in zip(values, ["1", " 1 ", "1", "1", "1", "0", "1", "1"])]
    found = anomalies.unit_price_outliers(raw_rows(spark, rows + [{"sku": None, "venda_valor": "5", "venda_unid": "1", "localtimestamp": "b"}])).collect()
    assert [(r.venda_valor, r.unit_price, r.usual_price) for r in found] == [("0,012", 0.012, median([10, 11.5, 0.012, 12, 9]))]


def test_restatements_compare_with_the_latest_earlier_batch(spark):
    row = lambda batch, value, sku="1", month="3": {"localtimestamp": batch, "venda_valor": value, "sku": sku, "ano": "2018", "mes": month}
    # Made-up batches: the second repeats a row, the third restates it and brings one of its own.
    raw = raw_rows(spark, [row("a", "1"), row("b", "2"), row("b", "2"), row("c", "5"), row("c", "x", " 1 "), row("c", "7", "2"), row("c", "7", " ")])
    found = sorted(map(tuple, anomalies.restatement_effects(raw).collect()))
    month = dt.date(2018, 3, 1)
    assert found == [("b", month, 1, 1, 1.0, 2, 4.0), ("c", month, 1, 2, 4.0, 2, 5.0)]
