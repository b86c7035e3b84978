"""Whole loads over a warehouse: golden rows, restatement, retries, catch-up and reload."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.fixtures import BATCH, FILE, RUN_TIME, edge_tables
from varejo.config import MERCADO_AURORA
from varejo.plans import load as plan
from varejo.schemas import PARTITIONS
from varejo.sources.tables import TableFolder, Warehouse

TABLES = ["sellout_raw", "product_dim", "sellout_hist", "publish", "load_log", "pending_log"]


def fresh(spark, tables_dir):
    return Warehouse(spark, tempfile.mkdtemp(prefix="varejo-wh-"), TableFolder(spark, tables_dir))


def snapshot(wh):
    return {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in TABLES}


@pytest.fixture(scope="module")
def edge(spark):
    return edge_tables(spark)


def test_golden_delivery(spark, edge):
    wh = fresh(spark, edge)
    summary = plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME)
    assert (summary.period, summary.batch_id, summary.raw_rows, summary.fact_rows) == ("201806", BATCH, 4, 4)
    assert (summary.new_products, summary.rows_without_product, summary.history_rows) == (2, 1, 7)
    fact = {r.sku_id: r for r in plan.published_rows(wh).collect()}
    assert len(plan.published_rows(wh).columns) == 30
    r1, r2, r4 = fact["100"], fact["101"], fact["102"]
    r3 = fact[None]
    assert (r1.uf, r1.codigo_pdv, r1.cnpj_pdv, r1.segmento, r1.tamanho_embalagem) == ("SP", "P1", "01234567000189", "Beer", "1.5L")
    assert (r1.volume_sem2, r1.faturamento_sem2, r1.semana2_data, r1.product_id, r1.match_unmatch) == (
        0.25, 10.5, dt.date(2018, 6, 1), 7, "matched")
    assert (r2.segmento, r2.tamanho_embalagem, r2.volume_sem2, r2.faturamento_sem2, r2.product_id, r2.match_unmatch) == (
        None, "350ML", 0.5, None, 41, "unmatched")
    assert (r3.uf, r3.codigo_pdv, r3.cnpj_pdv, r3.volume_sem2, r3.faturamento_sem2, r3.product_id) == (
        "MG", "P2", "22222222000122", 1.0, None, 7)
    assert (r4.uf, r4.codigo_pdv, r4.cnpj_pdv, r4.tamanho_embalagem, r4.volume_sem2, r4.faturamento_sem2) == (
        "BA", None, "na", None, None, 2.0)
    assert (r4.semana2_data, r4.product_id, r4.match_unmatch) == (None, None, "unmatched")
    assert {r.last_upd for r in fact.values()} == {dt.date(2018, 7, 5)}
    new = {r.prod: (r.chave_produto, r.tamanho, r.last_upd_date) for r in
           wh.read("product_dim").where(F.col("last_upd_date") == BATCH).collect()}
    assert new == {"STOUT": (41, "350ML", BATCH), "WATER": (42, "", BATCH)}
    history = wh.read("sellout_hist")
    assert history.where(F.col("sku_id") == "100").where(F.col("semana2_data") == dt.date(2018, 6, 1)).select(
        "localtimestamp").collect()[0][0] == BATCH
    assert wh.read("pending_log").count() == 0
    assert wh.read("load_log").where(F.col("semana_fim") == "201806").count() == 1


def test_restatement_under_new_batch(spark, edge):
    wh = fresh(spark, edge)
    plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME)
    again = plan.reload_period(wh, MERCADO_AURORA, "201806", RUN_TIME + dt.timedelta(days=1))
    assert again.new_products == 0
    assert again.history_rows == 9
    assert plan.published_rows(wh).count() == 8
    assert wh.read("load_log").where(F.col("semana_fim") == "201806").count() == 2


@pytest.mark.parametrize("step", plan.STEPS[:-1])
def test_retry_after_each_step_equals_one_clean_run(spark, edge, step):
    clean = fresh(spark, edge)
    plan.load_next_delivery(clean, MERCADO_AURORA, RUN_TIME)
    failed = fresh(spark, edge)
    assert plan.load_next_delivery(failed, MERCADO_AURORA, RUN_TIME, stop_after=step) is None
    assert failed.read("load_log").count() == 1
    plan.restart_failed_load(failed, MERCADO_AURORA, RUN_TIME + dt.timedelta(hours=1))
    assert snapshot(failed) == snapshot(clean)


def test_rerunning_steps_is_idempotent(spark, edge):
    wh = fresh(spark, edge)
    plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME, stop_after="publish")
    first = snapshot(wh)
    plan.register_products(wh, MERCADO_AURORA, BATCH)
    fact = plan.build_fact(wh, MERCADO_AURORA, BATCH)
    plan.upsert_history(wh, fact, BATCH)
    plan.publish(wh, fact)
    assert snapshot(wh) == first
    plan.commit(wh)
    committed = wh.read("load_log").count()
    plan.commit(wh)
    assert wh.read("load_log").count() == committed


def test_history_only_touched_months_rewritten_and_null_months_survive(spark, edge):
    wh = fresh(spark, edge)
    plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME)
    may = wh.read("sellout_hist").where(F.col("semana2_data") == dt.date(2018, 5, 1))
    # May is not in the batch: its partition files are the adopted ones, untouched.
    assert may.select(F.input_file_name()).distinct().count() == 1
    assert wh.read("sellout_hist").where(F.col("semana2_data").isNull()).count() == 1


def test_catch_up_stops_at_gap_and_rolls_over_december(spark):
    lines = {
        "201807_aurora_cnpj.XLSX": ["1;One;B;RJ;01.234.567/0001-89;2018;7;100;Lager;Sol;Acme;Beer;1,5l;N;1;1;1;1"],
        "201809_AURORA_CNPJ.xlsx": ["1;One;B;RJ;01.234.567/0001-89;2018;9;100;Lager;Sol;Acme;Beer;1,5l;N;1;1;1;1"],
    }
    wh = fresh(spark, edge_tables(spark, lines))
    loaded = plan.catch_up_deliveries(wh, MERCADO_AURORA, RUN_TIME)
    assert [s.period for s in loaded] == ["201806", "201807"]
    assert [s.batch_id for s in loaded] == ["20180705-101500", "20180705-101501"]
    assert plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME) is None

    december = {"201901_AURORA_CNPJ.xlsx": ["1;One;B;RJ;1;2019;1;1;A;B;C;D;1l;N;1;1;1;1"]}
    wh2 = fresh(spark, edge_tables(spark, december, committed_through="201812"))
    assert plan.load_next_delivery(wh2, MERCADO_AURORA, RUN_TIME).period == "201901"


def test_no_file_due_writes_nothing(spark):
    wh = fresh(spark, edge_tables(spark, committed_through="201806"))
    assert plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME) is None
    assert wh.read("pending_log").count() == 0
    assert not wh.owns("sellout_raw")


def test_land_overwrites_only_its_partition(spark, edge):
    wh = fresh(spark, edge)
    plan.land_delivery(wh, MERCADO_AURORA, FILE, "20180101-000000")
    plan.land_delivery(wh, MERCADO_AURORA, FILE, BATCH)
    plan.land_delivery(wh, MERCADO_AURORA, FILE, BATCH)
    counts = {r[0]: r[1] for r in wh.read("sellout_raw").groupBy("localtimestamp").count().collect()}
    assert counts == {"20180101-000000": 4, BATCH: 4}


def test_delivery_without_rows_commits_nothing(spark):
    listed_only = {"201807_AURORA_CNPJ.xlsx": []}
    wh = fresh(spark, edge_tables(spark, listed_only, committed_through="201806"))
    with pytest.raises(plan.EmptyDeliveryError):
        plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME)
    assert wh.read("load_log").count() == 1
    assert [r.semana_fim for r in wh.read("pending_log").collect()] == ["201807"]


def test_rows_of_the_batch_anywhere_in_history_are_replaced(spark):
    from tests.fixtures import _hist
    from varejo.schemas import SCHEMAS

    tables = edge_tables(spark)
    extra = [_hist(dt.date(2017, 1, 1), "555", "99999999000199", batch=BATCH)]
    spark.createDataFrame(extra, SCHEMAS["sellout_hist"]).write.mode("append").parquet(f"{tables}/sellout_hist.parquet")
    wh = fresh(spark, tables)
    summary = plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME)
    assert summary.history_rows == 7
    assert wh.read("sellout_hist").where(F.col("semana2_data") == dt.date(2017, 1, 1)).count() == 0


def test_emptied_null_month_slice_is_cleared(spark):
    from tests.fixtures import _hist
    from varejo.schemas import SCHEMAS

    tables = edge_tables(spark)
    extra = [_hist(None, "777", "88888888000188", batch=BATCH)]
    spark.createDataFrame(extra, SCHEMAS["sellout_hist"]).write.mode("append").parquet(f"{tables}/sellout_hist.parquet")
    wh = fresh(spark, tables)
    plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME)
    history = wh.read("sellout_hist")
    assert history.where(F.col("sku_id") == "777").count() == 0
    assert history.count() == 7
    # The NULL-month rows of other batches are still there.
    assert history.where(F.col("semana2_data").isNull()).count() == 1


def test_staged_copies_are_emptied_after_commit(spark, edge):
    wh = fresh(spark, edge)
    plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME)
    staged_fact = spark.read.parquet(f"{wh.root}/_staging/{BATCH}/fact")
    assert staged_fact.count() == 0
    assert plan.published_rows(wh).count() == 4 and wh.read("sellout_hist").count() == 7


def test_history_damaged_during_its_overwrite_is_restored(spark, edge):
    clean = fresh(spark, edge)
    plan.load_next_delivery(clean, MERCADO_AURORA, RUN_TIME)
    failed = fresh(spark, edge)
    overwrite = failed.overwrite_partitions

    def stop_midway(df, name):
        if name != "sellout_hist":
            return overwrite(df, name)
        failed.adopt(name)
        slices = [tuple(r) for r in failed.staged("history/slices", plan.SLICE_SCHEMA).collect()]
        failed.clear_partitions(name, slices)
        raise ConnectionError("executor lost")

    failed.overwrite_partitions = stop_midway
    with pytest.raises(ConnectionError):
        plan.load_next_delivery(failed, MERCADO_AURORA, RUN_TIME)
    failed.overwrite_partitions = overwrite
    plan.restart_failed_load(failed, MERCADO_AURORA, RUN_TIME)
    assert snapshot(failed) == snapshot(clean)


def test_open_batches_are_resumed_and_only_loaded_ones_committed(spark, edge):
    wh = fresh(spark, edge)
    plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME)
    wh.append(spark.createDataFrame([("OTHER", "x.xlsx", "201806", "20180101-000000")], wh.read("pending_log").schema), "pending_log")
    later = RUN_TIME + dt.timedelta(days=1)
    delivery = plan.delivery_for(wh, MERCADO_AURORA, "201806")
    assert plan.run_batch(wh, MERCADO_AURORA, delivery, later, resume=False, stop_after="land") is None
    summary = plan.load_next_delivery(wh, MERCADO_AURORA, later + dt.timedelta(days=1))
    assert (summary.period, summary.batch_id) == ("201806", later.strftime("%Y%m%d-%H%M%S"))
    assert wh.read("publish").where(F.col("localtimestamp") == summary.batch_id).count() == 4
    assert [r.sourcefile for r in wh.read("pending_log").collect()] == ["OTHER"]
    assert plan.load_next_delivery(wh, MERCADO_AURORA, later) is None


def test_reloads_of_the_same_second_get_ids_of_their_own(spark):
    lines = {"201807_aurora_cnpj.XLSX": ["1;One;B;RJ;01.234.567/0001-89;2018;7;100;Lager;Sol;Acme;Beer;1,5l;N;1;1;1;1"]}
    wh = fresh(spark, edge_tables(spark, lines))
    first = plan.reload_period(wh, MERCADO_AURORA, "201806", RUN_TIME)
    second = plan.reload_period(wh, MERCADO_AURORA, "201807", RUN_TIME)
    assert first.batch_id != second.batch_id
    assert (first.raw_rows, second.raw_rows) == (4, 1)


def test_a_retry_keeps_product_keys_when_another_source_added_some(spark, edge):
    wh = fresh(spark, edge)
    plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME, stop_after="products")
    before = {tuple(r) for r in wh.read("product_dim").where(F.col("last_upd_date") == BATCH).collect()}
    other = wh.read("product_dim").limit(1).withColumns({"chave_produto": F.lit(43).cast("long"), "fonte": F.lit("OTHER"), "last_upd_date": F.lit("20180705-111111")})
    wh.append(wh.stage(other, "other"), "product_dim")
    plan.restart_failed_load(wh, MERCADO_AURORA, RUN_TIME)
    assert {tuple(r) for r in wh.read("product_dim").where(F.col("last_upd_date") == BATCH).collect()} == before


def test_an_impossible_month_in_the_log_does_not_block_the_feed(spark, edge):
    wh = fresh(spark, edge)
    rows = [(MERCADO_AURORA.feed, "x", "201899", "20180101-000001"), (MERCADO_AURORA.feed, "x", "201806\n", "20180101-000002")]
    wh.append(spark.createDataFrame(rows, wh.read("load_log").schema), "load_log")
    assert plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME).period == "201806"


class Stopped(ConnectionError):
    """A made-up loss of the process that loads."""


class Fragile(Warehouse):
    """Stops while it writes one table, after half of the rows."""

    def __init__(self, spark, tables_dir, root, stop_at=None):
        super().__init__(spark, root, TableFolder(spark, tables_dir))
        self.stop_at = stop_at

    def _writer(self, df, name):
        if name != self.stop_at:
            return super()._writer(df, name)
        writer = super()._writer(df.checkpoint().where(F.xxhash64(*df.columns) % 2 == 0).checkpoint(), name)
        whole = name not in PARTITIONS and name not in ("product_dim", "load_log")
        mode = "overwrite" if whole or name in PARTITIONS else "append"
        writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(self.path(name))
        raise Stopped(name)


NEXT = {"201807_AURORA_CNPJ.xlsx": [
    "1;One;B;RJ;01.234.567/0001-89;2018;6;100;Lager;Sol;Acme;Beer;1,5l;N;99;3;9;2",
    "1;One;B;RJ;01.234.567/0001-89;2018;7;104;Cider;Sol;Acme;Beer;1l;N;3;3;9;2",
]}


def test_overlapping_loads_stopped_halfway_end_as_clean_runs(spark):
    tables, later = edge_tables(spark, NEXT), RUN_TIME + dt.timedelta(days=1)
    loads = [lambda wh: plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME), lambda wh: plan.reload_period(wh, MERCADO_AURORA, "201807", later)]
    wanted = None
    for stops in ((None, None), ("sellout_raw", "sellout_hist"), ("sellout_hist", "load_log")):
        root = tempfile.mkdtemp(prefix="varejo-wh-")
        for load, stop_at in zip(loads, stops):
            try:
                load(Fragile(spark, tables, root, stop_at))
            except Stopped:
                pass
        plan.recover_open_loads(Fragile(spark, tables, root))
        found = snapshot(Fragile(spark, tables, root))
        wanted = wanted or found
        assert found == wanted, stops
    assert not found["pending_log"]


def fresh_at(spark, tables, root):
    return Warehouse(spark, root, TableFolder(spark, tables))


def test_landing_writes_only_the_batchs_folder(spark):
    import os

    wh = fresh(spark, edge_tables(spark, raw_batches={"20180105-000000": ["1;One"], "20180205-000000": ["2;Two"]}))
    plan.land_delivery(wh, MERCADO_AURORA, FILE, BATCH)
    assert [f for f in os.listdir(wh.path("sellout_raw")) if "=" in f] == [f"localtimestamp={BATCH}"]
    assert wh.read("sellout_raw").count() == 6
    plan.land_delivery(wh, MERCADO_AURORA, FILE, "20180105-000000")
    assert wh.read("sellout_raw").count() == 9
    wh.adopt("sellout_raw")
    assert wh.owns("sellout_raw") and fresh_at(spark, wh.inputs.root, wh.root).read("sellout_raw").count() == 9
