"""Report writers: written tables read back equal the lazily computed ones."""

import datetime as dt
import os
from decimal import Decimal

from data_dirs import SMALL

from ledgerline.plans import jobs, report
from ledgerline.plans.report import read_portfolio, write_portfolio
from ledgerline.sources.tables import Tables


def test_contract_report_writes_all_tables(spark, workdir):
    out = report.contract_report(spark, SMALL, output=workdir)
    assert sorted(os.listdir(workdir)) == sorted(
        ["overview", "recurring_products", "other_products", "one_off_ledger", "billing_history",
         "companies_without_billing"])
    overview = jobs.contract_overview(spark, SMALL).join(
        jobs.company_scope(spark, SMALL).select("company_id"), "company_id", "left_semi")
    assert sorted(out.collect()) == sorted(
        overview.select("company_id", "company_name", "total_billed", "headcount").collect())
    written = spark.read.parquet(f"{workdir}/billing_history")
    t = Tables(spark, SMALL)
    scoped = report.analyze(t.billing(), t.prices(), t.roster(), t.requests())
    assert written.count() == scoped.billing_history.count()


def test_csv_export_round_trip(spark, workdir):
    t = Tables(spark, SMALL)
    r = report.analyze(t.billing(), t.prices(), t.roster(), t.requests())
    paths = report.write_contract_tables(r, workdir, fmt="csv")
    back = spark.read.option("sep", ";").option("header", "true").csv(paths["overview"])
    assert back.count() == r.overview.count()


def test_portfolio_keeps_leading_zeros(spark, workdir):
    # Made-up company codes with leading zeros.
    overview = spark.createDataFrame([("007", "Sete"), ("7", "Outra")], "company_id string, company_name string")
    one, zero = Decimal(1), Decimal(0)
    products = spark.createDataFrame(
        [("007", "1", "Mensalidade", Decimal(10), one, zero, zero, True),
         ("7", "1", "Laudo", Decimal(5), one, None, None, False)],
        "company_id string, product_code string, product_name string, period_total decimal(28,4), "
        "latest_lives decimal(18,4), min_amount decimal(18,4), min_lives decimal(18,4), is_recurring boolean")
    ledger = spark.createDataFrame([("007", 1, dt.date(2025, 4, 1), 1)],
                                   "company_id string, position long, billing_month date, seq long")
    history = ledger
    paths = write_portfolio(overview, products, ledger, history, workdir)
    folders = sorted(f for f in os.listdir(paths["products"]) if f.startswith("company_id="))
    assert folders == ["company_id=007", "company_id=7"]
    schema = ("product_code string, product_name string, period_total decimal(28,4), latest_lives decimal(18,4), "
              "min_amount decimal(18,4), min_lives decimal(18,4), is_recurring boolean, company_id string")
    back = read_portfolio(spark, paths["products"], schema)
    assert sorted(r.company_id for r in back.collect()) == ["007", "7"]


def test_statement_has_four_sections(spark):
    st = report.contract_statement(spark, SMALL)
    companies = jobs.contract_overview(spark, SMALL).count()
    sections = st.groupBy("company_id").agg({"section_no": "max"}).collect()
    assert len(sections) == companies and all(r[1] == 4 for r in sections)
    titles = st.filter("kind = 'title'").count()
    assert titles == 4 * companies
    assert st.count() == st.select("company_id", "section_no", "line_no").distinct().count()
