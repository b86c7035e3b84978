"""Like-for-like growth, slice sizes, brand suggestions and delivery reconciliation on rows made up for the tests."""

from __future__ import annotations

import re
from datetime import date

from varejo.operators.deliveries import reconcile_delivery_text
from varejo.operators.reports import history_slice_sizes, same_store_growth
from varejo.operators.suggestions import suggest_brand_matches
from varejo.schemas import RAW_FIELDS
from varejo.sources.tables import TableFolder

JUNE_17, JUNE_18 = date(2017, 6, 1), date(2018, 6, 1)


def test_growth_counts_only_stores_that_sold_in_both_years(spark):
    rows = [
        (JUNE_17, " Acme", "012", 10.0), (JUNE_18, "ACME ", "12", 15.0), (JUNE_18, "acme", "1-2", 5.0),
        (JUNE_18, "acme", "99", 1000.0), (JUNE_17, "acme", "77", 1000.0),  # opened and closed in between
        (JUNE_17, None, "5", 0.0), (JUNE_18, "", "5", 3.0),
        (JUNE_18, "acme", "12", None), (None, "acme", "12", 9.0), (JUNE_18, "acme", "n/a", 9.0),
    ]
    history = spark.createDataFrame(rows, "semana2_data date, fabricante string, cnpj_pdv string, faturamento_sem2 double")
    got = sorted(map(tuple, same_store_growth(history).collect()))
    assert got == [(JUNE_18, "", 1, 3.0, 0.0, None), (JUNE_18, "ACME", 1, 20.0, 10.0, 2.0)]


def test_slices_count_history_and_incoming_rows(spark):
    columns = "semana2_data date, cnpj_pdv string, localtimestamp string"
    history = spark.createDataFrame([(JUNE_17, "017", "a"), (JUNE_17, "1", "b"), (JUNE_17, "1", "b"), (None, "na", "a")], columns)
    fact = spark.createDataFrame([(JUNE_17, "33", "c"), (JUNE_18, "2", "c")], columns)
    got = {tuple(r) for r in history_slice_sizes(history, fact).collect()}
    assert got == {(JUNE_17, 1, 3, 2, 1), (None, None, 1, 1, 0), (JUNE_18, 2, 0, 0, 1)}


def words(text):
    return set(filter(None, re.split("[ \t\n\r ]+", text)))


def test_suggestions_equal_a_comparison_of_all_pairs(spark, odd):
    t = TableFolder(spark, odd)
    extra = spark.createDataFrame([("b a",), ("a b c d",), ("a a x",), (" ",), (None,), ("zz",)], "produto string")
    raw = t.read("sellout_raw").select("produto").unionByName(extra)
    brands = t.read("brand_map").select("description").unionByName(spark.createDataFrame([("a b c",), ("a d",), ("a c",), (None,)], "description string"))
    norm = lambda x: x.upper().strip(" ")
    known = {norm(r[0]) for r in brands.collect() if r[0] is not None}
    expected, rows = {}, [norm(r[0]) for r in raw.collect() if r[0] is not None]
    for text in set(rows) - known:
        scores = [(-len(words(text) & words(k)) / len(words(text) | words(k)), k) for k in known if words(text) | words(k)]
        if scores and min(scores)[0] <= -0.5:
            expected[text] = (min(scores)[1], -min(scores)[0], rows.count(text))
    got = {r[0]: tuple(r)[1:] for r in suggest_brand_matches(raw, brands).collect()}
    assert got == expected and {"B A", "A B C D"} <= set(got)


def test_reconciliation_lists_rows_that_differ_in_number(spark):
    def rows(*firsts):
        columns = "file_name string, " + ", ".join(f"{c} string" for c in RAW_FIELDS)
        return spark.createDataFrame([("f", x, *[None] * (len(RAW_FIELDS) - 1)) for x in firsts], columns)

    got = reconcile_delivery_text(rows("1", "1", "2", None), rows("1", "2", "", "3")).collect()
    assert {(r.cod_loja, r.in_workbooks, r.in_text) for r in got} == {("1", 2, 1), ("3", 0, 1)}
