"""Column functions: number reading, trimming, money text, codes, month spine and line classes."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.functions import parse_number, strip_ws
from ledgerline.params import ReportWindow
from ledgerline.sources.requests import company_scope, month_spine


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_number(spark):
    values = ["12,5", "12.5", "-3,10", "1e3", " 7 ", "1.234", "+2", "1.234,56", "R$ 5,00", "NaN", "", None,
              " 12,00\t", "inf", "1,2,3"]
    got = _one(spark, parse_number("v"), values)
    assert got == [Decimal(x) for x in ("12.5", "12.5", "-3.1", "1000", "7", "1.234", "2", "0", "0", "0", "0",
                                        "0", "12", "0", "0")]


def test_strip_ws_matches_python(spark):
    values = [" a ", "\t\nb\r", "　c ", " d ", "e", "", None]
    assert _one(spark, strip_ws("v"), values) == [None if v is None else v.strip() for v in values]


def test_company_scope(spark):
    # Made-up request list with every kind of unusable code.
    codes = [(1, " 042\t"), (2, "42"), (3, "abc"), (4, "000"), (5, "-5"), (6, "１２３"), (7, None),
             (8, ""), (9, "42"), (10, "7")]
    got = company_scope(spark.createDataFrame(codes, "seq bigint, code string")).orderBy("position").collect()
    assert [(r.company_id, r.seq, r.position) for r in got] == [("042", 1, 1), ("42", 2, 2), ("7", 10, 3)]


def test_month_spine_leap_year(spark):
    companies = spark.createDataFrame([("1",)], "company_id string")
    got = month_spine(companies, ReportWindow(dt.date(2024, 3, 31), 2)).orderBy("billing_month").collect()
    assert [(r.billing_month, r.month_end) for r in got] == [
        (dt.date(2024, 2, 1), dt.date(2024, 2, 29)), (dt.date(2024, 3, 1), dt.date(2024, 3, 31))]


def test_window_bounds():
    w = ReportWindow(dt.date(2025, 9, 15), 6)
    assert (w.first_month, w.last_month, w.period) == (dt.date(2025, 4, 1), dt.date(2025, 9, 1), "04/2025 a 09/2025")
    assert ReportWindow(dt.date(2025, 1, 31), 13).first_month == dt.date(2024, 1, 1)
    with pytest.raises(ValueError):
        ReportWindow(dt.date(2025, 1, 1), 37)


def test_union_batches_fills_missing_columns(spark):
    from ledgerline.sources.tables import union_batches

    a = spark.createDataFrame([("1", "x")], "company_id string, a string")
    b = spark.createDataFrame([("2", "y"), ("2", "y")], "company_id string, b string")
    got = sorted(tuple(r) for r in union_batches(a, b).select("company_id", "a", "b").collect())
    assert got == [("1", "x", None), ("2", None, "y"), ("2", None, "y")]
