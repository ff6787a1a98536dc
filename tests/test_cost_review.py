"""Contract minimums, lives and unit costs on a few rows worked out by hand (made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators import billing as bl
from ledgerline.operators import cost_review as cr
from ledgerline.params import ReportWindow

WINDOW = ReportWindow(as_of=dt.date(2024, 3, 15), months=3)
JAN, MAR = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
FETCHED = dt.datetime(2024, 4, 2, 8)
LINES = [
    ("7", JAN, 1, "A", "Mensalidade", "100,00", "10"),
    ("7", JAN, 2, "A", "Outro nome", "20,00", "0"),
    ("7", MAR, 1, "A", "Mensalidade", "90,00", "6"),
    ("7", MAR, 2, None, "Mensalidade", "1,00", "1"),
    ("8", MAR, 1, "A", "Consulta", "50,00", "10"),
    ("8", MAR, 2, "A", "Desconto", "-40,00", "1"),
]
RULES = [("7", 1, "A", "110,00", "0", "0", "0"), ("7", 2, "A", "900,00", "0", "0", "0")]


@pytest.fixture(scope="module")
def tables(spark):
    lines = spark.createDataFrame(
        [(c, m, s, FETCHED, "u", "Nome", p, n, a, v, None) for c, m, s, p, n, a, v in LINES],
        "company_id string, billing_month date, seq bigint, fetched_at timestamp, unit_code string, company_name string, "
        "product_code string, product_name string, amount string, lives string, charge_date string")
    rules = spark.createDataFrame(RULES, "company_id string, seq bigint, product_code string, min_amount string, "
                                         "min_lives string, price_per_life string, monthly_fee string")
    roster = spark.createDataFrame([("7", 1, "A"), ("7", 1, "S"), ("7", 2, "N")],
                                   "company_id string, employee_id bigint, status string")
    return lines, bl.billed_lines(lines, WINDOW), rules, roster


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_only_months_below_the_first_rules_minimum(tables):
    _, billed, rules, _ = tables
    assert _rows(cr.minimum_shortfall(billed, rules)) == [("7", "A", MAR, Decimal(90), Decimal(110), Decimal(20))]


def test_lives_charged_beyond_present_employees(tables):
    _, billed, rules, roster = tables
    assert _rows(cr.lives_headcount_gap(billed, rules, roster)) == [("7", "A", MAR, Decimal(6), 1, Decimal(5))]


def test_cost_per_life_against_the_median(tables):
    assert _rows(cr.unit_cost_benchmark(tables[1])) == [("7", "A", 15.0, 2, 10.0, 1.5), ("8", "A", 5.0, 2, 10.0, 0.5)]


def test_cost_change_skips_months_without_a_cost(tables):
    assert _rows(cr.unit_cost_changes(tables[1])) == [("7", "A", MAR, 15.0, JAN, 10.0, 1.5)]


def test_full_history_keeps_every_landed_column(tables):
    lines, _, _, _ = tables
    history = bl.full_history(bl.billed_lines(lines, WINDOW, tuple(lines.columns)))
    assert {*lines.columns} < {*history.columns}
    assert [r[:4] for r in _rows(history.select("company_id", "position", "billing_month", "seq", "unit_code"))] == [
        ("7", 1, JAN, 1), ("7", 2, JAN, 2), ("7", 3, MAR, 1), ("7", 4, MAR, 2), ("8", 1, MAR, 1)]
