"""One overview row per billed company, and the per-company figures it is made of.

All inputs are per-company tables (a few rows per company at most), so the joins here are between
small tables keyed on ``company_id``; the heavy work happened in the aggregations over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import is_discount_name, recurring_by_name
from ledgerline.operators.billing import line_order, window_billing
from ledgerline.operators.employees import headcount_by_company
from ledgerline.operators.pricing import contract_signing_date, first_price_rules, recurring_rule_codes
from ledgerline.params import ReportWindow

# Shown when the legal name of a company is unknown.
UNKNOWN_NAME = "Não Identificada"
# Shown when no price rule states a contract signing date.
UNKNOWN_SIGNING_DATE = "Não encontrada"


def period_labels(window: ReportWindow) -> list:
    """Query date ``dd/MM/yyyy``, period ``MM/yyyy a MM/yyyy`` and month count, as literal columns."""
    return [F.lit(window.query_date).alias("query_date"), F.lit(window.period).alias("period"),
            F.lit(window.months).cast("int").alias("months")]


def company_names(billed: DataFrame) -> DataFrame:
    """Legal name on each company's earliest billed line (by billing month, seq), as stored.

    One hash aggregation per (company, legal name) finds the earliest line of each name (packed
    month/seq key); the pick among a company's few names runs on that small table.
    """
    per_name = (billed.withColumn("_order", line_order())
                .groupBy("company_id", "company_name").agg(F.min("_order").alias("_first")))
    return (per_name.groupBy("company_id").agg(F.min_by("company_name", "_first").alias("company_name"))
            .select("company_id", F.coalesce("company_name", F.lit(UNKNOWN_NAME)).alias("company_name")))


def total_billed(billed: DataFrame) -> DataFrame:
    """Gross billing per company (discounts already removed), rounded half-even to cents."""
    return (billed.groupBy("company_id")
            .agg(F.bround(F.sum("amount"), 2).cast("decimal(28,2)").alias("total_billed"),
                 F.count(F.lit(1)).alias("n_lines")))


def signing_dates(companies: DataFrame, prices: DataFrame) -> DataFrame:
    """Each given company's first stated signing date, or the not-found text."""
    dates = contract_signing_date(prices)
    return (companies.select("company_id").join(dates, "company_id", "left")
            .select("company_id", F.coalesce("signed_on", F.lit(UNKNOWN_SIGNING_DATE)).alias("signed_on")))


def company_figures(billed: DataFrame, prices: DataFrame) -> DataFrame:
    """Per billed company: legal name of its first line, unrounded total and recurring cost sum.

    The billed lines are read in a single pass: one hash aggregation at the grain (company,
    product code, product name, legal name) keeps, per group, the total, the first and the latest
    line (by a packed month/seq key) and that line's lives and amount.  Everything else is
    computed from that small table in one chain -- products (with the first price rule's
    recurring flag), then companies -- so the plan has no second scan of the lines.
    ``_rce`` sums, over recurring products whose latest lives are positive, the latest
    amount / lives rounded half-up to 8 places; it is null when there is none.
    """
    order = line_order()
    groups = (billed.withColumn("_order", order)
              .groupBy("company_id", "product_code", "product_name", "company_name")
              .agg(F.sum("amount").alias("_total"),
                   F.min("_order").alias("_first"),
                   F.max("_order").alias("_last"),
                   F.max_by("lives", "_order").alias("_lives"),
                   F.max_by("amount", "_order").alias("_amount")))
    rule_codes = recurring_rule_codes(first_price_rules(prices)).withColumn("_rule", F.lit(True))
    products = (groups.groupBy("company_id", "product_code", "product_name")
                .agg(F.sum("_total").alias("_total"),
                     F.min("_first").alias("_first"),
                     F.min_by("company_name", "_first").alias("_name"),
                     F.max_by("_lives", "_last").alias("_lives"),
                     F.max_by("_amount", "_last").alias("_amount"))
                .join(rule_codes, ["company_id", "product_code"], "left"))
    is_product = F.col("product_code").isNotNull() & F.col("product_name").isNotNull()
    recurring = is_product & (recurring_by_name("product_name") | F.coalesce(F.col("_rule"), F.lit(False)))
    ratio = F.when(recurring & (F.col("_lives") > 0), F.round(F.col("_amount") / F.col("_lives"), 8))
    return (products.groupBy("company_id")
            .agg(F.sum("_total").alias("_total"),
                 F.sum(ratio).alias("_rce"),
                 F.min_by("_name", "_first").alias("company_name")))


def recurring_cost_per_employee(billed: DataFrame, prices: DataFrame) -> DataFrame:
    """Per billed company, the sum of its recurring products' latest cost per life, rounded
    half-even to cents; 0 when none.  A renamed product counts once per name."""
    return company_figures(billed, prices).select(
        "company_id", F.bround(F.coalesce(F.col("_rce"), F.lit(0)), 2).cast("decimal(28,2)")
        .alias("recurring_cost_per_employee"))


def contract_overview(billed: DataFrame, prices: DataFrame, roster: DataFrame, window: ReportWindow) -> DataFrame:
    """One row per billed company: name, period, signing date, headcount and the two headline sums.

    Built on :func:`company_figures` (one pass over the lines) joined with the signing date and
    the headcount, both small per-company tables.
    """
    companies = company_figures(billed, prices)
    signed = contract_signing_date(prices)
    heads = headcount_by_company(roster)
    return (companies.join(signed, "company_id", "left")
            .join(heads, "company_id", "left")
            .select("company_id",
                    F.coalesce("company_name", F.lit(UNKNOWN_NAME)).alias("company_name"),
                    *period_labels(window),
                    F.coalesce("signed_on", F.lit(UNKNOWN_SIGNING_DATE)).alias("signed_on"),
                    F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"),
                    F.bround(F.coalesce(F.col("_rce"), F.lit(0)), 2).cast("decimal(28,2)")
                    .alias("recurring_cost_per_employee"),
                    F.bround("_total", 2).cast("decimal(28,2)").alias("total_billed")))


def companies_without_billing(scope: DataFrame, billing: DataFrame, window: ReportWindow) -> DataFrame:
    """Requested companies with nothing to analyse: no billed line in the window.

    ``has_discounts_only`` marks those whose current window lines are all discounts.  One grouped
    pass over the window's current lines counts all lines and non-discount lines per company.
    """
    counts = (window_billing(billing, window, ("product_name",))
              .groupBy("company_id")
              .agg(F.count(F.lit(1)).alias("_lines"), F.count_if(~is_discount_name("product_name")).alias("_billed")))
    return (scope.join(counts, "company_id", "left")
            .filter(F.coalesce(F.col("_billed"), F.lit(0)) == 0)
            .select("company_id", "seq", F.coalesce(F.col("_lines") > 0, F.lit(False)).alias("has_discounts_only")))


def run_manifest(scope: DataFrame, billed: DataFrame) -> DataFrame:
    """Requested companies in request order with their outcome, ``done`` or ``no_data``.

    The company count is a scalar subquery, evaluated once and shipped as a value.
    """
    n = scope.agg(F.count(F.lit(1)).cast("int")).scalar()
    done = billed.select("company_id").distinct().withColumn("_done", F.lit(True))
    return (scope.join(done, "company_id", "left")
            .select("company_id", "position", n.alias("n_companies"),
                    F.when(F.col("_done"), F.lit("done")).otherwise(F.lit("no_data")).alias("status")))


PERCENTILES = (0.5, 0.9, 0.99)


def billed_total_percentiles(billed: DataFrame, percentiles: tuple[float, ...] = PERCENTILES,
                             accuracy: int = 10000) -> DataFrame:
    """Portfolio percentiles of per-company billed totals.

    ``percentile_approx`` merges per-partition sketches, so no task sees all companies; with
    ``accuracy`` 10000 the rank error is at most n/10000.  Each value is an actual company total.
    """
    totals = billed.groupBy("company_id").agg(F.sum("amount").cast("decimal(28,4)").alias("total"))
    qs = F.array(*[F.lit(float(q)) for q in percentiles])
    agg = totals.agg(F.percentile_approx("total", qs, accuracy).alias("_v"),
                     F.count(F.lit(1)).alias("n_companies"))
    return (agg.select(F.posexplode("_v").alias("_i", "value"), "n_companies")
            .select(F.element_at(qs, F.col("_i") + 1).alias("q"), F.col("value").cast("decimal(28,4)").alias("value"),
                    "n_companies"))
