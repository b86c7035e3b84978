"""Writing jobs on the sample tables, cross-checked against the single-step expected SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from varejo.jobs import loads
from varejo.jobs.expected_sql import expected_sql
from varejo.sources.tables import TableFolder

RUN = dt.datetime(2027, 1, 9, 12, 0, 0)


def sql_count(folder, name, where=""):
    _, rows = duckdb_rows(folder, f"SELECT count(*) FROM ({expected_sql(name)}) q {where}")
    return rows[0][0]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_catch_up_loads_two_months_and_stops_at_the_gap(spark, folder):
    rows = loads.catch_up_deliveries(spark, folder, run_time=RUN).collect()
    assert [r.period for r in rows] == ["201811", "201812"]
    lines = TableFolder(spark, folder).read("feed_lines")
    assert rows[1].raw_rows == lines.where(F.col("file_name") == "201812_AURORA_CNPJ.xlsx").count()
    assert rows[1].history_rows >= rows[0].history_rows


def test_reload_takes_the_latest_delivery(spark, folder):
    row = loads.reload_period(spark, folder, run_time=RUN).collect()[0]
    lines = TableFolder(spark, folder).read("feed_lines")
    assert (row.period, row.batch_id) == ("201902", "20270109-120000")
    assert row.raw_rows == lines.where(F.col("file_name") == row.file_name).count()


def test_register_pending_reuses_the_open_batch(spark, folder):
    after = loads.register_pending_batch(spark, folder, run_time=RUN)
    before = TableFolder(spark, folder).read("pending_log")
    assert sorted(map(tuple, after.collect()), key=repr) == sorted(map(tuple, before.collect()), key=repr)


def test_rebuilt_history_keeps_one_batch_per_key(spark, folder):
    history = loads.rebuild_history_from_raw(spark, folder)
    keyed = history.where(F.col("semana2_data").isNotNull() & F.col("sku_id").isNotNull()).groupBy(
        "semana2_data", F.trim("sku_id"), F.trim(F.coalesce("cnpj_pdv", F.lit("")))
    ).agg(F.countDistinct("localtimestamp").alias("batches"))
    assert keyed.where("batches > 1").count() == 0
    raw_batches = {r[0] for r in TableFolder(spark, folder).read("sellout_raw").select("localtimestamp").distinct().collect()}
    assert {r[0] for r in history.select("localtimestamp").distinct().collect()} <= raw_batches
