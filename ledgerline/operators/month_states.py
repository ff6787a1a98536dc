"""What each product was billed in each month, kept small enough to answer for any window of months.

One state per company, month, product code and name: the sum of amounts, the number of lines and the last line.
States of several months merge into the summary of the whole window, so reports over any window read states and
never the lines again.  Discount lines have states too (their name is part of the key) and are left out on reading;
lines without a code or name only count towards totals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import cost_per_life
from ledgerline.operators.billing import drop_discounts, in_window, with_numbers
from ledgerline.operators.products import PRODUCT, product_lines, product_terms
from ledgerline.params import ReportWindow

LONGEST_LOOKBACK = 36


def month_states(lines: DataFrame) -> DataFrame:
    """States of current billing lines whose amounts and lives are still text."""
    return (with_numbers(lines).groupBy("company_id", "product_code", "product_name", "billing_month")
            .agg(F.sum("amount").cast("decimal(28,4)").alias("amount"), F.count(F.lit(1)).alias("n_lines"),
                 F.max_by("amount", "seq").alias("last_amount"), F.max_by("lives", "seq").alias("last_lives")))


def merged_summary(states: DataFrame, window: ReportWindow) -> DataFrame:
    """The product summary of a window (see :func:`ledgerline.operators.products.product_summary`) from states."""
    merged = (product_lines(drop_discounts(in_window(states, window))).groupBy(*PRODUCT)
              .agg(F.sum("amount").cast("decimal(28,4)").alias("period_total"),
                   F.sum("n_lines").alias("n_lines"),
                   F.max("billing_month").alias("latest_month"),
                   F.max_by("last_lives", "billing_month").alias("latest_lives"),
                   F.max_by("last_amount", "billing_month").alias("latest_amount")))
    return merged.withColumn("latest_cost_per_life", cost_per_life("latest_amount", "latest_lives"))


def lookback_overviews(states: DataFrame, prices: DataFrame, as_of: date, longest: int = LONGEST_LOOKBACK) -> DataFrame:
    """Total billed, number of products and recurring cost per employee for look-backs of 1 to ``longest`` months.

    All look-backs end with the same month, so a product has the same latest line in each that reaches it.  What
    a month adds to the figures is therefore computed once and summed up backwards over at most ``longest`` rows
    per company.  Months without lines repeat the figures of the look-back before.
    """
    window = ReportWindow(as_of, longest)
    last = window.last_month.year * 12 + window.last_month.month

    def age(month: str):
        return F.lit(last) - F.year(month) * 12 - F.month(month)

    totals = (drop_discounts(in_window(states, window)).groupBy("company_id", age("billing_month").alias("age"))
              .agg(F.sum("amount").alias("amount")))
    products = (product_terms(merged_summary(states, window), prices).groupBy("company_id", age("latest_month").alias("age"))
                .agg(F.count(F.lit(1)).alias("products"), F.sum(F.when(F.col("is_recurring"), F.col("latest_cost_per_life"))).alias("cost")))
    backwards = Window.partitionBy("company_id").orderBy("age")
    return (totals.join(products, ["company_id", "age"], "left")
            .select("company_id",
                    F.sequence(F.col("age") + 1, F.lead("age", 1, longest).over(backwards)).alias("reach"),
                    F.bround(F.sum("amount").over(backwards), 2).cast("decimal(28,2)").alias("total_billed"),
                    F.coalesce(F.sum("products").over(backwards), F.lit(0)).alias("n_products"),
                    F.coalesce(F.sum("cost").over(backwards), F.lit(0.0)).alias("recurring_cost_per_employee"))
            .select("company_id", F.explode("reach").alias("months"), "total_billed", "n_products", "recurring_cost_per_employee"))
