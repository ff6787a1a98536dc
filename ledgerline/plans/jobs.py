"""Jobs: each reads a tables folder and returns one result DataFrame, lazily.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding the landed Parquet
tables, and optionally the reporting window (default: the standard six-month run).  Nothing here
triggers an action but counting the billing lines, by which they are dealt out to tasks; Catalyst
plans each job as a whole when the caller collects or writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import billing as bl
from ledgerline.operators import cost_review as cr
from ledgerline.operators import employees as emp
from ledgerline.operators import exports as ex
from ledgerline.operators import lines as ln
from ledgerline.operators import overview as ov
from ledgerline.operators import pricing as pr
from ledgerline.operators import products as pd_
from ledgerline.operators import refresh as rf
from ledgerline.params import DEFAULT_WINDOW, ReportWindow
from ledgerline.plans import present
from ledgerline.sources import payloads as pl
from ledgerline.sources import requests as rq
from ledgerline.sources.tables import Tables

# Line columns each family of jobs reads (the row key is always kept).
WINDOW_COLUMNS = ("product_code", "product_name", "amount", "lives", "charge_date")
PRODUCT_COLUMNS = ("product_code", "product_name", "amount", "lives")
CLASS_COLUMNS = ("product_code", "product_name", "amount", "charge_date")

# ---------------------------------------------------------------- scope and landed billing


def company_scope(spark: SparkSession, tables: str) -> DataFrame:
    return rq.company_scope(Tables(spark, tables).requests())


def month_spine(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return rq.month_spine(rq.company_scope(Tables(spark, tables).requests()), window)


def current_billing_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return bl.current_billing(Tables(spark, tables).billing())


def window_billing(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return bl.window_billing(Tables(spark, tables).billing(), window, WINDOW_COLUMNS).select(
        "company_id", "billing_month", "seq", "product_code", "product_name", "amount", "lives", "charge_date")


def drop_discounts(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return bl.drop_discounts(bl.window_billing(Tables(spark, tables).billing(), window, ("product_name", "amount"))).select(
        "company_id", "billing_month", "seq", "product_name", "amount")


def parsed_billing_numbers(spark: SparkSession, tables: str) -> DataFrame:
    return bl.parsed_billing_numbers(Tables(spark, tables).billing())


def line_cost_per_life(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return bl.line_cost_per_life(bl.billed_lines(Tables(spark, tables).billing(), window, ("amount", "lives")))


def monthly_billing_totals(spark: SparkSession, tables: str) -> DataFrame:
    return bl.monthly_billing_totals(Tables(spark, tables).billing())


def late_restatements(spark: SparkSession, tables: str) -> DataFrame:
    return bl.late_restatements(Tables(spark, tables).billing())


def billing_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return bl.billing_quality_report(Tables(spark, tables).billing())


def quarantine_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    return bl.quarantine_bad_lines(Tables(spark, tables).billing())


def billing_history(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return bl.billing_history(bl.billed_lines(Tables(spark, tables).billing(), window))


# ---------------------------------------------------------------- price rules and employees


def flag_recurring_rules(spark: SparkSession, tables: str) -> DataFrame:
    return pr.flag_recurring_rules(Tables(spark, tables).prices())


def first_price_rules(spark: SparkSession, tables: str) -> DataFrame:
    return pr.first_price_rules(Tables(spark, tables).prices())


def duplicate_price_rules(spark: SparkSession, tables: str) -> DataFrame:
    return pr.duplicate_price_rules(Tables(spark, tables).prices())


def contract_signing_date(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return ov.signing_dates(rq.company_scope(t.requests()), t.prices())


def active_employees(spark: SparkSession, tables: str) -> DataFrame:
    return emp.active_employees(Tables(spark, tables).roster())


def active_headcount(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return emp.active_headcount(rq.company_scope(t.requests()), t.roster())


# ---------------------------------------------------------------- products


def _billed(t: Tables, window: ReportWindow, columns: tuple[str, ...] = bl.LINE_COLUMNS) -> DataFrame:
    return bl.billed_lines(t.billing(), window, columns)


def _products(t: Tables, window: ReportWindow) -> DataFrame:
    return pd_.classified_products(_billed(t, window, PRODUCT_COLUMNS), t.prices())


def product_totals(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return pd_.product_totals(_billed(Tables(spark, tables), window, PRODUCT_COLUMNS))


def latest_product_state(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return pd_.latest_product_state(_billed(Tables(spark, tables), window, PRODUCT_COLUMNS))


def product_contract_terms(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    return pd_.product_contract_terms(_billed(t, window, PRODUCT_COLUMNS), t.prices())


def recurring_products(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return pd_.recurring_products(_products(Tables(spark, tables), window)).select(
        *pd_.PRODUCT, "period_total", "latest_cost_per_life", "min_amount")


def other_products(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return pd_.other_products(_products(Tables(spark, tables), window)).select(
        *pd_.PRODUCT, "period_total", "latest_lives")


def summary_view(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return pd_.summary_view(_products(Tables(spark, tables), window))


def recurring_totals(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return pd_.recurring_totals(pd_.recurring_products(_products(Tables(spark, tables), window)))


def recurring_with_total(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return (pd_.recurring_with_total(pd_.recurring_products(_products(Tables(spark, tables), window)))
            .drop("min_amount", "min_lives"))


def recurring_cost_per_employee(spark: SparkSession, tables: str,
                                window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    return ov.recurring_cost_per_employee(_billed(t, window, ("company_name", *PRODUCT_COLUMNS)), t.prices())


def unmatched_products(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    return pd_.unmatched_products(_billed(t, window, PRODUCT_COLUMNS), t.prices())


def renamed_products(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return pd_.renamed_products(_billed(Tables(spark, tables), window, ("product_code", "product_name")))


# ---------------------------------------------------------------- line classes


def classify_lines(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    return ln.classify_lines(_billed(t, window, CLASS_COLUMNS), t.prices())


def rule_recurring_lines(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    return ln.rule_recurring_lines(_billed(t, window, ("product_code", "product_name")), t.prices())


def _one_offs(t: Tables, window: ReportWindow) -> DataFrame:
    return ln.one_off_charges(ln.with_charge_class(_billed(t, window, CLASS_COLUMNS), t.prices()))


def one_off_charges(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return _one_offs(Tables(spark, tables), window)


def one_off_ledger(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return ln.one_off_ledger(_one_offs(Tables(spark, tables), window)).select(
        "company_id", "position", "charge_date", "product_name", "amount")


def one_off_ledger_dated(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return ln.one_off_ledger_dated(_one_offs(Tables(spark, tables), window)).select(
        "company_id", "position", "charge_date", "charge_day", "product_name", "amount")


def class_totals(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    return ln.class_totals(ln.with_charge_class(_billed(t, window, CLASS_COLUMNS), t.prices()))


# ---------------------------------------------------------------- per-company figures


def company_names(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return ov.company_names(_billed(Tables(spark, tables), window, ("company_name",)))


def total_billed(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return ov.total_billed(_billed(Tables(spark, tables), window, ("amount",)))


def contract_overview(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    billed = _billed(t, window, ("company_name", *PRODUCT_COLUMNS))
    return ov.contract_overview(billed, t.prices(), t.roster(), window)


def companies_without_billing(spark: SparkSession, tables: str,
                              window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    return ov.companies_without_billing(rq.company_scope(t.requests()), t.billing(), window)


def run_manifest(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    return ov.run_manifest(rq.company_scope(t.requests()), _billed(t, window, ()))


def billed_total_percentiles(spark: SparkSession, tables: str,
                             window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return ov.billed_total_percentiles(_billed(Tables(spark, tables), window, ("amount",)))


def export_labels(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return present.export_labels(ov.company_names(_billed(Tables(spark, tables), window, ("company_name",))))


# ---------------------------------------------------------------- cost review


def contract_minimum_shortfall(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    return cr.minimum_shortfall(_billed(t, window, ("product_code", "amount")), t.prices())


def lives_headcount_gap(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    return cr.lives_headcount_gap(_billed(t, window, ("product_code", "lives")), t.prices(), t.roster())


def unit_cost_benchmark(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return cr.unit_cost_benchmark(_billed(Tables(spark, tables), window, ("product_code", "amount", "lives")))


def unit_cost_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Over the whole landed history, not only the reporting window."""
    current = bl.current_billing(Tables(spark, tables).billing(), PRODUCT_COLUMNS)
    return cr.unit_cost_changes(bl.with_numbers(bl.drop_discounts(current)))


# ---------------------------------------------------------------- export responses


def _parsed(t: Tables) -> DataFrame:
    return pl.parsed_responses(t.payloads())


def unwrap_payloads(spark: SparkSession, tables: str) -> DataFrame:
    return pl.unwrap_payloads(Tables(spark, tables).payloads()).select(
        "payload_id", "company_id", "dataset", "body", "kind")


def parse_json_payloads(spark: SparkSession, tables: str) -> DataFrame:
    return pl.parse_json_payloads(Tables(spark, tables).payloads())


def parse_csv_payloads(spark: SparkSession, tables: str) -> DataFrame:
    return pl.parse_csv_payloads(Tables(spark, tables).payloads())


def ingest_audit(spark: SparkSession, tables: str) -> DataFrame:
    return pl.ingest_audit(Tables(spark, tables).payloads())


def ingest_audit_totals(spark: SparkSession, tables: str) -> DataFrame:
    return pl.ingest_audit_totals(pl.ingest_audit(Tables(spark, tables).payloads()))


def export_retry_list(spark: SparkSession, tables: str) -> DataFrame:
    return ex.export_retry_list(_parsed(Tables(spark, tables)))


def missing_billing_exports(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    spine = rq.month_spine(rq.company_scope(t.requests()), window)
    return ex.missing_billing_exports(spine, t.billing(), _parsed(t))


def conform_price_records(spark: SparkSession, tables: str) -> DataFrame:
    return ex.conform_price_records(ex.dataset_records(_parsed(Tables(spark, tables)), "prices"))


def stacked_billing_batches(spark: SparkSession, tables: str) -> DataFrame:
    return ex.stacked_billing_batches(ex.dataset_records(_parsed(Tables(spark, tables)), "billing"))


def export_ingest(spark: SparkSession, tables: str) -> DataFrame:
    return ex.typed_billing_records(ex.dataset_records(_parsed(Tables(spark, tables)), "billing"))


def billing_upsert(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return rf.billing_upsert(t.billing(), _parsed(t))


def price_rules_refresh(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return rf.price_rules_refresh(t.prices(), _parsed(t))


def roster_refresh(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return rf.roster_refresh(t.roster(), _parsed(t))
