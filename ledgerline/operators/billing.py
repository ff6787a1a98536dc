"""Landed billing lines: current state, reporting window, discounts, numbers and data checks.

Billing exports are fetched per company and month; a month may be fetched again later with
restated lines, and a few rows land twice.  The *current* lines of a company-month are the rows
of its newest fetch, each once.  A row is identified by (company_id, billing_month, fetched_at,
seq): rows equal on those columns are copies, so ``distinct()`` over the key plus any other
columns is the same as deduplicating rows, and it plans as a hash aggregation (no sort).  Jobs
pass the columns they use, so the scan reads only those (``distinct`` would otherwise keep every
column alive below it).

Plan shape: the newest fetch per company-month is a grouped ``max`` (partially aggregated on the
map side, so it stays small even when one company dominates), joined back with a left-semi join.
AQE broadcasts that small side when it is small enough, and the copy removal then hashes whole rows.
Landed lines compress so well that a few tasks of the advised size would hold tens of millions of
them.  So a large table is dealt out by its number of lines: one shuffle by fetch serves the
newest-fetch test and the copy removal, and the memory of a task doesn't grow with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import (
    cost_per_life,
    is_missing_text,
    is_readable_number,
    parse_number,
)
from ledgerline.functions.text import is_discount_name
from ledgerline.operators.positions import with_positions
from ledgerline.params import ReportWindow

MONTH_KEY = ["company_id", "billing_month"]
ROW_KEY = ["company_id", "billing_month", "fetched_at", "seq"]
TASK_LINES = 1_250_000  # lines that one task compares with each other, about
# Columns the contract metrics read from a billed line, besides the row key.
LINE_COLUMNS = ("company_name", "product_code", "product_name", "amount", "lives", "charge_date")


def line_order() -> Column:
    """A number that sorts billed lines of a company by (billing_month, seq), whatever the ``seq``.

    One decimal instead of a struct keeps "first"/"latest" picks (``min_by``/``max_by``) in hash
    aggregation: months lie 2^64 apart, which is the whole range of ``seq``.
    """
    month_index = F.year("billing_month") * 12 + F.month("billing_month") - 1
    return (month_index.cast("decimal(8,0)") * F.lit(str(1 << 64)).cast("decimal(20,0)") + F.col("seq").cast("decimal(20,0)")).cast("decimal(32,0)")


def in_window(billing: DataFrame, window: ReportWindow) -> DataFrame:
    """Rows whose billing month lies in the window (literal bounds, pushed to the scan)."""
    return billing.filter(F.col("billing_month").between(F.lit(window.first_month), F.lit(window.last_month)))


def current_billing(billing: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Rows of the newest fetch of each company-month, copies removed; all months kept.

    ``columns`` narrows the result to the row key plus those columns (default: all).
    """
    keep = [c for c in billing.columns if c in ROW_KEY or columns is None or c in columns]
    latest = billing.groupBy(*MONTH_KEY).agg(F.max("fetched_at").alias("fetched_at"))
    lines, fetch = billing.select(*keep), MONTH_KEY + ["fetched_at"]
    tasks = billing.count() // TASK_LINES  # answered from the file footers where no filter is set
    if tasks > 1:
        tasks = max(tasks, int(billing.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        latest = latest.repartition(tasks, *fetch).hint("shuffle_hash")  # the lines are dealt out in the same way
    return lines.join(latest, fetch, "left_semi").select(*keep).distinct()


def window_billing(billing: DataFrame, window: ReportWindow, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Current lines whose billing month lies in the window of whole months.

    The month filter runs before the newest-fetch test; both are per company-month, so the result
    is the same and the scan reads only the window's months.
    """
    return current_billing(in_window(billing, window), columns)


def drop_discounts(lines: DataFrame) -> DataFrame:
    """Remove discount lines (name contains DESCONTO, any case); null names stay."""
    return lines.filter(~is_discount_name("product_name"))


def with_numbers(lines: DataFrame) -> DataFrame:
    """Replace amount and lives text by their parsed decimal(18,4) values (unreadable is 0)."""
    for c in ("amount", "lives"):
        if c in lines.columns:
            lines = lines.withColumn(c, parse_number(c))
    return lines


def billed_lines(billing: DataFrame, window: ReportWindow, columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """The lines every contract metric starts from.

    Current lines in the window, discounts removed, amount and lives parsed.  ``columns`` lists
    the line columns the caller uses (the product name is always read, for the discount test).
    """
    needed = tuple(dict.fromkeys((*columns, "product_name")))
    return with_numbers(drop_discounts(window_billing(billing, window, needed)))


def parsed_billing_numbers(billing: DataFrame) -> DataFrame:
    """Current lines of all months with amount and lives read as numbers."""
    cur = current_billing(billing, ("amount", "lives"))
    return cur.select("company_id", "billing_month", "seq",
                      parse_number("amount").alias("amount_value"),
                      parse_number("lives").alias("lives_value"))


def line_cost_per_life(billed: DataFrame) -> DataFrame:
    """Each billed line's amount, lives and cost per life (amount / lives when lives > 0)."""
    return billed.select("company_id", "billing_month", "seq", "amount", "lives",
                         cost_per_life("amount", "lives").alias("cost_per_life"))


def monthly_billing_totals(billing: DataFrame) -> DataFrame:
    """Billed amount, line count and distinct product codes per company and month, all months."""
    lines = with_numbers(drop_discounts(current_billing(billing, ("product_code", "product_name", "amount"))))
    return (lines.groupBy(*MONTH_KEY)
            .agg(F.sum("amount").cast("decimal(28,4)").alias("total"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("product_code").alias("n_products")))


def late_restatements(billing: DataFrame) -> DataFrame:
    """Company-months fetched more than once, with how the newest fetch changed the first.

    Totals are per fetch over its distinct rows, discounts included.  Two grouped aggregations,
    both partially aggregated: per fetch, then per company-month.
    """
    per_fetch = (billing.select(*ROW_KEY, "amount").distinct()
                 .groupBy(*MONTH_KEY, "fetched_at")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum(parse_number("amount")).cast("decimal(28,4)").alias("total")))
    fetch = F.struct("fetched_at", "lines", "total")
    per_month = (per_fetch.groupBy(*MONTH_KEY)
                 .agg(F.count(F.lit(1)).alias("n_fetches"),
                      F.min_by(fetch, F.col("fetched_at")).alias("first"),
                      F.max_by(fetch, F.col("fetched_at")).alias("last"))
                 .filter(F.col("n_fetches") >= 2))
    lag_seconds = F.unix_seconds(F.col("last.fetched_at")) - F.unix_seconds(F.col("first.fetched_at"))
    return per_month.select(
        *MONTH_KEY, "n_fetches",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("first.lines").alias("first_lines"),
        F.col("last.lines").alias("last_lines"),
        F.col("first.total").alias("first_total"),
        F.col("last.total").alias("last_total"),
        F.floor(lag_seconds / F.lit(86400)).cast("int").alias("lag_days"))


def billing_quality_report(billing: DataFrame) -> DataFrame:
    """Per company, the defects that silently change results.

    Counted over the current lines of all months, except ``n_repeated`` (copies beyond the first
    among all landed rows) and ``n_stale`` (distinct rows of fetches that are not the newest).
    """
    rows = (billing.select(*ROW_KEY, "amount", "lives", "product_name", "product_code")
            .groupBy(*ROW_KEY, "amount", "lives", "product_name", "product_code")
            .agg(F.count(F.lit(1)).alias("_copies")))
    latest = (rows.groupBy(*MONTH_KEY).agg(F.max("fetched_at").alias("fetched_at"))
              .withColumn("_current", F.lit(True)))
    flagged = rows.join(latest, MONTH_KEY + ["fetched_at"], "left")
    cur = F.coalesce(F.col("_current"), F.lit(False))
    lives_value = parse_number("lives")

    def current_count(cond):
        return F.count_if(cur & cond)

    return (flagged.groupBy("company_id")
            .agg(current_count(F.lit(True)).alias("n_lines"),
                 current_count(~is_missing_text("amount") & ~is_readable_number("amount")).alias("n_amount_unreadable"),
                 current_count(is_missing_text("amount")).alias("n_amount_missing"),
                 current_count(lives_value <= 0).alias("n_lives_not_positive"),
                 current_count(F.col("product_name").isNull()).alias("n_null_name"),
                 current_count(F.col("product_code").isNull()).alias("n_null_code"),
                 current_count(is_discount_name("product_name")).alias("n_discount"),
                 F.sum(F.col("_copies") - 1).cast("long").alias("n_repeated"),
                 F.count_if(~cur).alias("n_stale")))


QUARANTINE_REASONS = ("amount_unreadable", "amount_missing", "lives_unreadable", "no_product")


def quarantine_bad_lines(billing: DataFrame) -> DataFrame:
    """Current lines whose amount, lives or product identity cannot be trusted, one row per reason."""
    cur = current_billing(billing, ("product_code", "product_name", "amount", "lives"))
    reasons = F.array_compact(F.array(
        F.when(~is_missing_text("amount") & ~is_readable_number("amount"), F.lit("amount_unreadable")),
        F.when(is_missing_text("amount"), F.lit("amount_missing")),
        F.when(~is_missing_text("lives") & ~is_readable_number("lives"), F.lit("lives_unreadable")),
        F.when(F.col("product_code").isNull() | F.col("product_name").isNull(), F.lit("no_product")),
    ))
    return (cur.select("company_id", "billing_month", "seq", F.explode(reasons).alias("reason"),
                       "amount", "lives"))


def full_history(billed: DataFrame) -> DataFrame:
    """Every billed line with all columns of ``billed`` and its cost per life, oldest month first."""
    lines = billed.withColumns({"amount": F.col("amount").cast("decimal(28,4)"), "lives": F.col("lives").cast("decimal(28,4)"),
                                "cost_per_life": cost_per_life("amount", "lives")})
    ranked = with_positions(lines, by=["company_id"], order=[("billing_month", "asc")], tiebreak="seq")
    return ranked.select("company_id", "position", *[c for c in lines.columns if c != "company_id"])


def billing_history(billed: DataFrame) -> DataFrame:
    """Every billed line with its cost per life, numbered per company from the oldest month."""
    lines = billed.select("company_id", "billing_month", "seq", "product_code", "product_name",
                          "charge_date", "amount", "lives",
                          cost_per_life("amount", "lives").alias("cost_per_life"))
    ranked = with_positions(lines, by=["company_id"], order=[("billing_month", "asc")], tiebreak="seq")
    return ranked.select("company_id", "position", "billing_month", "seq", "product_code", "product_name",
                         "charge_date", "amount", "lives", "cost_per_life")
