"""Stored totals against full recounts, and files released in order whatever their arrival."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from tests.fixtures import RUN_TIME, edge_tables
from tests.test_load_plan import fresh
from varejo.config import MERCADO_AURORA
from varejo.plans import corrections
from varejo.plans import load as plan
from varejo.plans.totals import update_totals
from varejo.schemas import DELIVERY_FILES_SCHEMA
from varejo.streaming.releases import release_available_files


def recounted(wh):
    """Totals by plain code: exact, as are sketches of so few values."""
    out = {}
    for r in wh.read("sellout_hist").collect():
        day = r.semana2_data
        for span in {(day.year, day.month), (day.year, None)} if day else {(None, None)}:
            out.setdefault(span, []).append(r)
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    count = lambda values: len(set(values) - {None})
    return {
        span: (len(rs), total([r.faturamento_sem2 for r in rs]), total([r.volume_sem2 for r in rs]), count([r.cnpj_pdv for r in rs]), count([r.sku_id for r in rs]))
        for span, rs in out.items()
    }


def test_totals_follow_history(spark, monkeypatch):
    wh = fresh(spark, edge_tables(spark))
    read = []
    slices = plan.history_slices
    monkeypatch.setattr("varejo.plans.totals.history_slices", lambda history, chosen: read.append(chosen) or slices(history, chosen))

    def check():
        found = {(r.year, r.month): pytest.approx(tuple(r)[2:]) for r in update_totals(wh).collect()}
        assert found == recounted(wh)

    check()
    plan.load_next_delivery(wh, MERCADO_AURORA, RUN_TIME)
    assert not read
    check()
    # The load restates June and has a row without a month; May is not read again.
    assert {month for month, _ in read.pop()} == {dt.date(2018, 6, 1), None}
    check()
    assert not read
    plan.reload_period(wh, MERCADO_AURORA, "201806", RUN_TIME + dt.timedelta(days=1))
    corrections.withdraw_batch(wh, MERCADO_AURORA, "201806")
    check()


def test_files_are_released_once_and_in_order(spark):
    # Made-up listing: December to March without February, a second file for January, and others to pass over.
    periods = ["201812", "201901", "201901", "201903", "201904", "201811", "201913"]
    files = [(f"in/{k}/{p}_AURORA_CNPJ.xlsx", f"{p}_AURORA_CNPJ.xlsx", 1, RUN_TIME) for k, p in enumerate(periods)] + [("in/notes.txt", "notes.txt", 1, RUN_TIME)]
    late = ("in/late/201902_aurora_cnpj.XLSX", "201902_aurora_cnpj.XLSX", 1, RUN_TIME)
    for seed in (1, 2):
        random.Random(seed).shuffle(files)
        source, work = tempfile.mkdtemp(prefix="varejo-files-"), tempfile.mkdtemp(prefix="varejo-released-")

        def arrive(rows):
            spark.createDataFrame(rows, DELIVERY_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            found = release_available_files(spark, source, f"{work}/sink", f"{work}/checkpoint", "AURORA_CNPJ", "201812").collect()
            assert len({r.path for r in found}) == len(found)
            return sorted(r.period for r in found)

        arrive(files[:4])
        assert arrive(files[4:]) == ["201812", "201901", "201901"]
        assert arrive([late, files[0]]) == ["201812", "201901", "201901", "201902", "201903", "201904"]
