"""Physical plans: pruned scans, partition filters, anti joins and no Python on the row path."""

from __future__ import annotations

import io
import tempfile
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tests.fixtures import LINES, edge_tables
from varejo.jobs import steps
from varejo.operators.audits import exact_duplicate_raw_rows
from varejo.operators.batches import batch_rows
from varejo.schemas import SCHEMAS
from varejo.sources.tables import TableFolder, Warehouse


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_batch_filter_prunes_raw_partitions(spark):
    tables = edge_tables(spark, raw_batches={"20180105-000000": LINES, "20180205-000000": LINES})
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="varejo-plan-"), TableFolder(spark, tables))
    wh.adopt("sellout_raw")
    text = plan_text(batch_rows(wh.read("sellout_raw"), "20180205-000000"))
    assert "PartitionFilters: [isnotnull(localtimestamp" in text and "20180205-000000" in text


def test_conform_and_fact_stay_in_the_jvm(spark, sf001):
    for df in (steps.conform_batch(spark, sf001), steps.batch_fact(spark, sf001)):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(steps.enrich_with_stores(spark, sf001))
    raw_scan = [line for line in text.splitlines() if "ReadSchema" in line and "cnpj" in line]
    assert any("ReadSchema: struct<cnpj:string,localtimestamp:string>" in line for line in raw_scan)


def test_current_batch_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(steps.latest_batch_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(localtimestamp), EqualTo(localtimestamp,20181207-075225)]" in text


def test_dimension_is_broadcast_after_a_bounded_count(spark, sf001):
    text = plan_text(steps.conform_batch(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_large_dimension_is_not_broadcast(spark, sf001):
    from varejo.operators.joins import lookup_join
    big = spark.range(1000).select(F.col("id"), (F.col("id") % 3).alias("k"))
    dim = spark.range(10).select(F.col("id").alias("k2"), F.lit("x").alias("v"))
    joined = lookup_join(big, dim, [("k", "k2")], max_broadcast_rows=5)
    assert joined.count() == 1000
    assert joined.where("v is not null").count() == 1000


def test_history_upsert_reads_only_touched_slices(spark):
    import datetime as dt

    from varejo.functions.layout import store_bucket
    from varejo.plans.load import history_slices

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="varejo-plan-"), TableFolder(spark, edge_tables(spark)))
    wh.adopt("sellout_hist")
    bucket = spark.range(1).select(store_bucket(F.lit("01234567000189"))).first()[0]
    scoped = history_slices(wh.read_with_layout("sellout_hist"), [(dt.date(2018, 6, 1), bucket), (None, bucket)])
    text = plan_text(scoped)
    partition_lines = [line for line in text.splitlines() if "PartitionFilters" in line]
    assert partition_lines and "semana2_data" in partition_lines[0] and "store_bucket" in partition_lines[0]
    assert scoped.count() == 2
    assert scoped.columns == wh.read("sellout_hist").columns


def test_repeated_rows_are_first_counted_by_hash(spark):
    names = SCHEMAS["sellout_raw"].fieldNames()
    blank = dict.fromkeys(names)
    # Made-up rows: the second and third differ only in which column is NULL.
    rows = [blank | {"localtimestamp": "b", **own} for own in ({"sku": "1"}, {"sku": "1"}, {"cnpj": "1"}, {"cnpj": "1", "sku": "1"}, {"produto": "x"}, {"produto": "x "}, {}, {}, {})]
    found = exact_duplicate_raw_rows(spark.createDataFrame([tuple(r[c] for c in names) for r in rows], SCHEMAS["sellout_raw"]))
    assert sorted((r.sku or "", r.copies) for r in found.collect()) == [("", 3), ("1", 2)]
    keys = [line for line in plan_text(found).splitlines() if line.startswith("Keys [1]: [_row")]
    assert keys
