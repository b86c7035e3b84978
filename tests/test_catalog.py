"""Warehouse tables for SQL users, folder listings and loads landed from workbooks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tests.fixtures import FILE, LINES, RUN_TIME, edge_tables, write_workbook
from varejo.config import MERCADO_AURORA
from varejo.plans import load as plan
from varejo.schemas import SCHEMAS
from varejo.sources.catalog import create_tables, register_catalog, register_views
from varejo.sources.listing import list_landing_folder
from varejo.sources.tables import TableFolder, Warehouse


def test_tables_created_registered_and_truncated(spark):
    tables = edge_tables(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="varejo-cat-"), TableFolder(spark, tables))
    create_tables(wh)
    assert all(wh.owns(name) for name in SCHEMAS)
    assert wh.read("publish").count() == 0 and wh.read("sellout_hist").count() == 4
    names = register_catalog(wh, "sellout_core")
    assert "sellout_core.sellout_hist" in names
    assert spark.sql("SELECT count(*) FROM sellout_core.sellout_hist").first()[0] == 4
    register_views(wh, ["product_dim"])
    assert spark.sql("SELECT max(chave_produto) FROM product_dim").first()[0] == 40
    wh.truncate("product_dim")
    assert wh.read("product_dim").count() == 0


def test_listing_a_landing_folder(spark):
    folder = tempfile.mkdtemp(prefix="varejo-landing-")
    write_workbook(os.path.join(folder, "201806_aurora_cnpj.XLSX"), LINES)
    open(os.path.join(folder, "notes.txt"), "w").write("x")
    listed = {r.file_name: r for r in list_landing_folder(spark, folder).collect()}
    assert set(listed) == {"201806_aurora_cnpj.XLSX", "notes.txt"}
    assert listed["notes.txt"].size_bytes == 1 and isinstance(listed["notes.txt"].modified_at, dt.datetime)


def test_load_landed_from_a_workbook_equals_text_landing(spark):
    folder = tempfile.mkdtemp(prefix="varejo-landing-")
    write_workbook(os.path.join(folder, FILE), LINES)
    tables = edge_tables(spark)
    by_text = Warehouse(spark, tempfile.mkdtemp(prefix="varejo-wh-"), TableFolder(spark, tables))
    plan.load_next_delivery(by_text, MERCADO_AURORA, RUN_TIME)

    by_workbook = Warehouse(spark, tempfile.mkdtemp(prefix="varejo-wh-"), TableFolder(spark, tables))
    listing = list_landing_folder(spark, folder)
    by_workbook.replace(listing, "delivery_files")
    summary = plan.load_next_delivery(by_workbook, MERCADO_AURORA, RUN_TIME, lander=plan.land_from_workbook)
    assert summary.raw_rows == 4 and summary.fact_rows == 4
    for table in ("sellout_raw", "sellout_hist", "product_dim", "publish"):
        a = sorted(map(tuple, by_text.read(table).collect()), key=repr)
        b = sorted(map(tuple, by_workbook.read(table).collect()), key=repr)
        assert a == b, table
