"""The contract report: every table of one analysis run, and the writers that export them.

``analyze`` composes the operators for all requested companies at once and returns lazy
DataFrames that share one cleaned-billing plan; nothing loops over companies.  Writers are plain
``DataFrame.write`` calls run by the executors; each writes one dataset to its own folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import billing as bl
from ledgerline.operators import lines as ln
from ledgerline.operators import overview as ov
from ledgerline.operators import products as pd_
from ledgerline.params import DEFAULT_WINDOW, ReportWindow
from ledgerline.plans import present
from ledgerline.session import new_run_folder, stage
from ledgerline.sources import requests as rq
from ledgerline.sources.tables import BILLING_COLUMNS, Tables


@dataclass(frozen=True)
class ContractReport:
    """All result tables of one run, keyed by ``company_id``."""

    window: ReportWindow
    scope: DataFrame
    billed: DataFrame
    products: DataFrame
    overview: DataFrame
    recurring_with_total: DataFrame
    other_products: DataFrame
    one_off_ledger: DataFrame
    billing_history: DataFrame
    companies_without_billing: DataFrame
    run_manifest: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The exported datasets by name."""
        return {
            "overview": self.overview,
            "recurring_products": self.recurring_with_total,
            "other_products": self.other_products,
            "one_off_ledger": self.one_off_ledger,
            "billing_history": self.billing_history,
            "companies_without_billing": self.companies_without_billing,
        }


def analyze(billing: DataFrame, prices: DataFrame, roster: DataFrame, requests: DataFrame,
            window: ReportWindow = DEFAULT_WINDOW, stage_lines: bool = False) -> ContractReport:
    """Build every table of the report for the requested companies.

    Billing is narrowed to the requested companies with a left-semi join before any aggregation,
    so only their lines are cleaned and summarized.  With ``stage_lines`` the cleaned lines are
    written once as a table in the shared checkpoint folder and every output reads them from
    there, instead of each output repeating the scan and clean-up.
    """
    scope = rq.company_scope(requests)
    billing_in_scope = rq.in_scope(billing, scope)
    prices = rq.in_scope(prices, scope)
    roster = rq.in_scope(roster, scope)
    billed = bl.billed_lines(billing_in_scope, window)
    if stage_lines:
        billed = stage(billed, "billed_lines")
    products = pd_.classified_products(billed, prices)
    recurring = pd_.recurring_products(products)
    one_offs = ln.one_off_charges(ln.with_charge_class(billed, prices))
    return ContractReport(
        window=window,
        scope=scope,
        billed=billed,
        products=products,
        overview=ov.contract_overview(billed, prices, roster, window),
        recurring_with_total=pd_.recurring_with_total(recurring),
        other_products=pd_.other_products(products).select(
            *pd_.PRODUCT, "period_total", "latest_lives", "latest_cost_per_life", "min_amount", "min_lives"),
        one_off_ledger=ln.one_off_ledger(one_offs),
        billing_history=bl.billing_history(billed),
        companies_without_billing=ov.companies_without_billing(scope, billing_in_scope, window),
        run_manifest=ov.run_manifest(scope, billed),
    )


def write_contract_tables(report: ContractReport, path: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the report's datasets under ``path`` (one folder each) and return their paths.

    ``fmt`` is ``parquet``, ``json`` or ``csv`` (``;``-separated with a header).
    """
    written = {}
    for name, df in report.tables().items():
        out = f"{path.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("sep", ";").option("header", "true")
        writer.save(out)
        written[name] = out
    return written


# Lines per file of the line-level portfolio datasets.
ROWS_PER_FILE = 1 << 20


def write_portfolio(overview: DataFrame, products: DataFrame, one_off_ledger: DataFrame,
                    billing_history: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> dict[str, str]:
    """Multi-company export: overview, all products, one-off ledger and history, one folder per
    company (``company_id=<code>``, leading zeros kept).

    Per-company tables (overview, products: bounded by the contract catalogue) are hashed on the
    company, so each company is written by one task as one file.  Line-level tables are hashed on
    the company and a chunk of ``rows_per_file`` positions: a very large company is written by
    several tasks, each holding at most one chunk of it, and every folder still gets few files.
    """
    chunk = F.floor((F.col("position") - 1) / F.lit(rows_per_file))
    datasets = {
        "overview": (overview.repartition("company_id"), ["company_id"]),
        "products": (products.select(
            *pd_.PRODUCT, "period_total", "latest_lives", "min_amount", "min_lives", "is_recurring")
            .repartition("company_id"), ["product_code", "product_name"]),
        "one_off_ledger": (one_off_ledger.repartition("company_id", chunk), ["position"]),
        "billing_history": (billing_history.repartition("company_id", chunk), ["position"]),
    }
    written = {}
    for name, (df, order) in datasets.items():
        out = f"{path.rstrip('/')}/{name}"
        df.sortWithinPartitions("company_id", *order).write.mode("overwrite").partitionBy("company_id").parquet(out)
        written[name] = out
    return written


def read_portfolio(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read one portfolio dataset back with an explicit schema, so company codes stay text."""
    return spark.read.schema(schema).option("basePath", folder).parquet(folder)


# ------------------------------------------------------------------ jobs


def contract_report(spark: SparkSession, tables: str, output: str | None = None,
                    window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Analyse the requested companies and write all report tables.

    Tables go to ``output`` or, when it is not given, to a fresh folder under the session's
    shared checkpoint folder.  Returns the written overview, read back, narrowed to name, total
    billed and headcount per analysed company.
    """
    t = Tables(spark, tables)
    report = analyze(t.billing(), t.prices(), t.roster(), t.requests(), window, stage_lines=True)
    out = output or new_run_folder(spark, "contract_report")
    paths = write_contract_tables(report, out)
    overview = spark.read.parquet(paths["overview"])
    return overview.select("company_id", "company_name", "total_billed", "headcount")


def portfolio_export(spark: SparkSession, tables: str, output: str | None = None,
                     window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Write the multi-company export and return its products dataset, read back."""
    t = Tables(spark, tables)
    billed = stage(bl.billed_lines(t.billing(), window), "billed_lines")
    products = pd_.classified_products(billed, t.prices())
    one_offs = ln.one_off_charges(ln.with_charge_class(billed, t.prices()))
    out = output or new_run_folder(spark, "portfolio_export")
    paths = write_portfolio(ov.contract_overview(billed, t.prices(), t.roster(), window), products,
                            ln.one_off_ledger(one_offs), bl.billing_history(billed), out)
    schema = ("product_code string, product_name string, period_total decimal(28,4), "
              "latest_lives decimal(18,4), min_amount decimal(18,4), min_lives decimal(18,4), "
              "is_recurring boolean, company_id string")
    return read_portfolio(spark, paths["products"], schema).select(
        "company_id", "product_code", "product_name", "period_total", "latest_lives", "min_amount",
        "min_lives", "is_recurring")


def billing_history_export(spark: SparkSession, tables: str, output: str | None = None,
                           window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Write every billed line with all landed columns as one table and return it, read back."""
    out = output or new_run_folder(spark, "billing_history")
    bl.full_history(bl.billed_lines(Tables(spark, tables).billing(), window, BILLING_COLUMNS)).write.parquet(out)
    return spark.read.parquet(out)


def format_overview(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The printed overview block of every billed company."""
    t = Tables(spark, tables)
    return present.format_overview(
        ov.contract_overview(bl.billed_lines(t.billing(), window), t.prices(), t.roster(), window))


def format_products(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    billed = bl.billed_lines(t.billing(), window)
    return present.format_products(pd_.classified_products(billed, t.prices()))


def format_one_offs(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, tables)
    billed = bl.billed_lines(t.billing(), window)
    return present.format_one_offs(ln.one_off_charges(ln.with_charge_class(billed, t.prices())))


def contract_statement(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The printable statement of every billed company."""
    t = Tables(spark, tables)
    billed = stage(bl.billed_lines(t.billing(), window), "billed_lines")
    products = pd_.classified_products(billed, t.prices())
    overview = ov.contract_overview(billed, t.prices(), t.roster(), window)
    rows = present.format_products(products)
    ledger = ln.one_off_ledger(ln.one_off_charges(ln.with_charge_class(billed, t.prices())))
    return present.contract_statement(overview, rows, ledger)


def summary_print_sheet(spark: SparkSession, tables: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The print summary of every billed company: overview, recurring products, other products, one-off charges."""
    t = Tables(spark, tables)
    billed = stage(bl.billed_lines(t.billing(), window), "billed_lines")
    products = stage(pd_.classified_products(billed, t.prices()), "products")
    ledger = ln.one_off_ledger(ln.one_off_charges(ln.with_charge_class(billed, t.prices())))
    return present.print_sheet(ov.contract_overview(billed, t.prices(), t.roster(), window),
                               pd_.recurring_with_total(pd_.recurring_products(products)), pd_.other_products(products), ledger)
