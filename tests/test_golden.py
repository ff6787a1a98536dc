"""A small hand-worked contract case: every figure below was worked out by hand from the rules.

All companies, names and amounts are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from ledgerline.operators import products as pd_
from ledgerline.params import ReportWindow
from ledgerline.plans.report import analyze

WINDOW = ReportWindow(as_of=dt.date(2024, 3, 15), months=3)
FETCHED = dt.datetime(2024, 4, 2, 8, 0, 0)
BILLING_SCHEMA = ("company_id string, billing_month date, seq bigint, fetched_at timestamp, unit_code string, "
                  "company_name string, product_code string, product_name string, amount string, lives string, "
                  "charge_date string")
PRICE_SCHEMA = ("company_id string, seq bigint, product_code string, unit_code string, min_amount string, "
                "min_lives string, price_per_life string, monthly_fee string, signed_on string, exported_at timestamp")
ROSTER_SCHEMA = "company_id string, employee_id bigint, status string, unit_code string, admitted_on date"

D = dt.date
BILLING = [
    ("101", D(2023, 12, 1), 1, "Alfa Antiga", "1", "Mensalidade base", "999,00", "9", "05/12/2023"),
    ("101", D(2024, 1, 1), 1, "Alfa Ltda", "1", "Mensalidade base", "1000,00", "100", "05/01/2024"),
    ("101", D(2024, 1, 1), 2, "Alfa Ltda", "2", "Mensageria", "50,00", "0", "05/01/2024"),
    ("101", D(2024, 1, 1), 3, "Alfa Ltda", "6", "Treinamento", "300,00", "", "31/01/2024"),
    ("101", D(2024, 2, 1), 1, "Alfa Ltda", "1", "Mensalidade base", "1100,00", "100", "05/02/2024"),
    ("101", D(2024, 2, 1), 2, "Alfa Ltda", "9", "Mensalidade com desconto", "-100,00", "0", "05/02/2024"),
    ("101", D(2024, 2, 1), 3, "Alfa Ltda", "4", "Exame clínico", "240,50", "0", "12/02/2024"),
    ("101", D(2024, 2, 1), 4, "Alfa Ltda", "5", "Gestão de risco", "200,00", "80", "05/02/2024"),
    ("101", D(2024, 3, 1), 1, "Alfa S/A", "1", "Mensalidade base", "900,00", "90", "05/03/2024"),
    ("101", D(2024, 3, 1), 2, "Alfa S/A", "1", "Mensalidade base", "360,00", "30", "05/03/2024"),
    ("101", D(2024, 3, 1), 3, "Alfa S/A", "5", "Gestão de riscos", "210,00", "80", "05/03/2024"),
    ("101", D(2024, 3, 1), 4, "Alfa S/A", "7", "Laudo", "1.234,56", "1", "02/03/2024"),
    ("101", D(2024, 3, 1), 5, "Alfa S/A", "8", None, "10,00", "0", "20/03/2024"),
    ("202", D(2024, 3, 1), 1, "Beta ME", "3", "Envio direto", "100,00", "3", "05/03/2024"),
    ("202", D(2024, 3, 1), 2, "Beta ME", "5", "Gestão de risco", "40,00", "4", "06/03/2024"),
    ("303", D(2024, 3, 1), 1, "Gama SA", "9", "DESCONTO comercial", "-5,00", "0", "05/03/2024"),
]
PRICES = [
    ("101", 1, "1", None, "500,00", "50", "10,00", "0", "", FETCHED),
    ("101", 2, "6", None, "0", "0", "0", "0", None, FETCHED),
    ("101", 3, "6", None, "70,00", "7", "0", "99,00", "15/06/2020", FETCHED),
    ("101", 4, "5", None, "150,00", "10", "0", "200,00", "01/01/2019", FETCHED),
]
ROSTER = [("101", 1, "S", None, None), ("101", 2, "A", None, None), ("101", 2, "A", None, None),
          ("101", 3, "N", None, None), ("303", 4, "S", None, None)]
REQUESTS = [(1, "101"), (2, "303"), (3, "abc"), (4, "0"), (5, "  202 "), (6, "404"), (7, "101")]


@pytest.fixture(scope="module")
def report(spark):
    billing = spark.createDataFrame(
        [(c, m, s, FETCHED, None, n, pc, pn, a, lv, cd) for c, m, s, n, pc, pn, a, lv, cd in BILLING], BILLING_SCHEMA)
    prices = spark.createDataFrame(PRICES, PRICE_SCHEMA)
    roster = spark.createDataFrame(ROSTER, ROSTER_SCHEMA)
    requests = spark.createDataFrame(REQUESTS, "seq bigint, code string")
    return analyze(billing, prices, roster, requests, WINDOW), prices


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_overview(report):
    r, _ = report
    got = {row.company_id: row for row in r.overview.collect()}
    assert set(got) == {"101", "202"}
    a, b = got["101"], got["202"]
    assert (a.company_name, a.signed_on, a.headcount) == ("Alfa Ltda", "15/06/2020", 2)
    assert (a.recurring_cost_per_employee, a.total_billed) == (Decimal("17.12"), Decimal("4370.50"))
    assert (b.company_name, b.signed_on, b.headcount) == ("Beta ME", "Não encontrada", 0)
    assert (b.recurring_cost_per_employee, b.total_billed) == (Decimal("33.33"), Decimal("140.00"))
    assert {(x.query_date, x.period, x.months) for x in got.values()} == {("15/03/2024", "01/2024 a 03/2024", 3)}


def test_products(report):
    r, _ = report
    got = _rows(r.products, "company_id", "product_code", "product_name", "period_total", "latest_lives",
                "latest_cost_per_life", "min_amount", "min_lives", "is_recurring")
    expected = [
        ("101", "1", "Mensalidade base", 3360, 30, 12.0, 500, 50, True),
        ("101", "2", "Mensageria", 50, 0, 0.0, None, None, True),
        ("101", "4", "Exame clínico", Decimal("240.5"), 0, 0.0, None, None, False),
        ("101", "5", "Gestão de risco", 200, 80, 2.5, 150, 10, True),
        ("101", "5", "Gestão de riscos", 210, 80, 2.625, 150, 10, True),
        ("101", "6", "Treinamento", 300, 0, 0.0, 0, 0, False),
        ("101", "7", "Laudo", 0, 1, 0.0, None, None, False),
        ("202", "3", "Envio direto", 100, 3, 100 / 3, 0, 0, True),
        ("202", "5", "Gestão de risco", 40, 4, 10.0, 0, 0, False),
    ]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:3] == e[:3]
        assert g[3] == e[3] and g[4] == e[4] and g[6] == e[6] and g[7] == e[7] and g[8] == e[8], (g, e)
        assert g[5] == pytest.approx(e[5])


def test_recurring_totals_and_total_row(report):
    r, _ = report
    totals = {t.company_id: t for t in pd_.recurring_totals(pd_.recurring_products(r.products)).collect()}
    assert totals["101"].period_total == 3820 and totals["101"].min_amount == 800
    assert totals["101"].latest_cost_per_life == pytest.approx(17.125)
    assert totals["202"].period_total == 100 and totals["202"].min_amount == 0
    rows = r.recurring_with_total.filter("is_total").collect()
    assert {(x.company_id, x.product_code, x.product_name, x.latest_lives) for x in rows} == {
        ("101", "", "➡️ TOTAL", None), ("202", "", "➡️ TOTAL", None)}


def test_companies_without_billing_and_manifest(report):
    r, _ = report
    assert _rows(r.companies_without_billing, "company_id", "has_discounts_only") == [
        ("303", True), ("404", False)]
    assert _rows(r.run_manifest, "position", "company_id", "n_companies", "status") == [
        (1, "101", 4, "done"), (2, "303", 4, "no_data"), (3, "202", 4, "done"), (4, "404", 4, "no_data")]
