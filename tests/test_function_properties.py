"""Column functions agree with plain-Python statements of their rules on random text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from varejo.functions import clean_tax_id, month_start, norm, norm0, normalize_size, parse_decimal_comma, tax_number

ALPHABET = "0123456789,.-+eE /\t\r\xa0aRN$"
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12))
batches = st.lists(texts, min_size=1, max_size=300)

_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_JAVA_SPACE = " \t\n\x0b\f\r"


def py_decimal(v):
    if v is None:
        return None
    t = v.replace(",", ".").strip(_JAVA_SPACE)
    return float(t) if _DECIMAL.fullmatch(t) else None


def py_tax_id(v):
    return None if v is None else v.replace("-", "").replace("/", "").replace(".", "").strip(" ")


def py_tax_number(v):
    t = py_tax_id(v)
    return int(t) if t is not None and re.fullmatch(r"[0-9]{1,18}", t) else None


def py_month(y, m):
    if y is None or m is None:
        return None
    y, m = y.strip(" "), m.strip(" ")
    if re.fullmatch(r"[0-9]{4}", y) and re.fullmatch(r"[0-9]{1,2}", m) and 1 <= int(m) <= 12:
        return dt.date(int(y), int(m), 1)
    return None


def collect(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return df.select(*exprs).collect()


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches)
def test_decimal_comma_and_tax_ids(spark, values):
    rows = collect(spark, values, parse_decimal_comma("x"), clean_tax_id("x"), tax_number("x"))
    for v, r in zip(values, rows):
        expected = py_decimal(v)
        assert (r[0] is None) == (expected is None), v
        if expected is not None:
            assert r[0] == expected or abs(r[0] - expected) <= 1e-12 * abs(expected), v
        assert r[1] == py_tax_id(v), v
        assert r[2] == py_tax_number(v), v


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches)
def test_text_keys(spark, values):
    rows = collect(spark, values, norm("x"), norm0("x"), normalize_size("x"))
    for v, r in zip(values, rows):
        assert r[0] == (None if v is None else v.upper().strip(" "))
        assert r[1] == (v or "").upper().strip(" ")
        assert r[2] == (v or "").replace(",", ".").upper().strip(" ")


years = st.one_of(st.none(), st.sampled_from(["2018", " 2018", "18", "", "20a8", "1999 ", "0001"]))
months = st.one_of(st.none(), st.text(alphabet="0123456789 ", max_size=4))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(years, months), min_size=1, max_size=200))
def test_month_start(spark, pairs):
    df = spark.createDataFrame(pairs, "y string, m string")
    got = [r[0] for r in df.select(month_start("y", "m")).collect()]
    assert got == [py_month(y, m) for y, m in pairs]
