"""Column functions on small made-up values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from varejo.functions import (
    batch_date, blank_to_null, clean_tax_id, fallback_if_blank, month_start, next_period, next_period_col,
    norm, norm0, normalize_size, parse_decimal_comma, tax_number,
)
from varejo.functions.dates import batch_id


def values(spark, expr, inputs, schema="x string"):
    df = spark.createDataFrame([(v,) for v in inputs], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_norm_ignores_case_and_outer_spaces_only(spark):
    got = values(spark, norm, [" lager ", "Lager\t", " lager", None, "ação", "a  b"])
    assert got == ["LAGER", "LAGER\t", " LAGER", None, "AÇÃO", "A  B"]
    assert values(spark, norm0, [None, "  "]) == ["", ""]


def test_size_key(spark):
    assert values(spark, normalize_size, ["1,5l", " 1.5L ", "350ml", None]) == ["1.5L", "1.5L", "350ML", ""]
    assert values(spark, lambda c: normalize_size(c, null_as_empty=False), [None, "2,5l"]) == [None, "2.5L"]


def test_blank_handling(spark):
    assert values(spark, blank_to_null, ["", "   ", " a ", None, "\t"]) == [None, None, " a ", None, "\t"]
    df = spark.createDataFrame([(None, "x"), (" ", "y"), ("SP", "z"), ("", "w")], "a string, b string")
    assert [r[0] for r in df.select(fallback_if_blank("a", "b")).collect()] == ["x", "y", "SP", "w"]


def test_tax_ids(spark):
    raw = ["01.234.567/0001-89", " 1234567000189 ", "n/a", None, "12-34", "1234567890123456789", "１２"]
    assert values(spark, clean_tax_id, raw) == ["01234567000189", "1234567000189", "na", None, "1234", "1234567890123456789", "１２"]
    assert values(spark, tax_number, raw) == [1234567000189, 1234567000189, None, None, 1234, None, None]


def test_decimal_comma(spark):
    raw = ["10,50", " 36,33", "-12,30", "1.234,56", "1.234", "R$ 12,00", "", "   ", None, "x", "1e3", "+5", "5,", ",5", "1,2,3", "\t7,5\r"]
    assert values(spark, parse_decimal_comma, raw) == [
        10.5, 36.33, -12.3, None, 1.234, None, None, None, None, None, 1000.0, 5.0, 5.0, 0.5, None, 7.5]


def test_month_start(spark):
    df = spark.createDataFrame(
        [("2018", "6"), (" 2018", " 06 "), ("2018", "13"), ("2018", "00"), ("2018", ""), (None, "3"), ("18", "6"), ("2018", "1 2")],
        "y string, m string",
    )
    got = [r[0] for r in df.select(month_start("y", "m")).collect()]
    assert got == [dt.date(2018, 6, 1), dt.date(2018, 6, 1), None, None, None, None, None, None]


def test_batch_ids_and_periods(spark):
    assert batch_id(dt.datetime(2018, 7, 5, 10, 15, 0)) == "20180705-101500"
    assert values(spark, batch_date, ["20180705-101500", "garbage", None]) == [dt.date(2018, 7, 5), None, None]
    assert next_period("201812") == "201901" and next_period("201811") == "201812"
    assert values(spark, next_period_col, ["201812", "201801", "ABCDEF", None]) == ["201901", "201802", None, None]


def test_a_trailing_line_break_is_no_digit(spark):
    from varejo.functions.dates import month_start
    from varejo.functions.tax import tax_number

    rows = spark.createDataFrame([("123\n", "2018\r", "6"), ("123\r", "2018", "6\n")], "tax string, year string, month string")
    assert [tuple(r) for r in rows.select(tax_number("tax"), month_start("year", "month")).collect()] == [(None, None)] * 2
