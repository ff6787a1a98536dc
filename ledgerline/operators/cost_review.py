"""What companies pay per product, held against their contracts, their staff and each other.

Products are compared by exact code here, whatever name a line carries.  Every result starts from one
grouped aggregation over the billed lines; joins and windows then run on the much smaller table of
products, whose size follows contracts and months, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import cost_per_life
from ledgerline.functions.text import recurring_by_name
from ledgerline.operators.billing import line_order
from ledgerline.operators.employees import headcount_by_company
from ledgerline.operators.pricing import PRODUCT_KEY, first_price_rules


def minimum_shortfall(billed: DataFrame, prices: DataFrame) -> DataFrame:
    """Products billed below the monthly minimum of their first price rule, and the missing amount."""
    monthly = (billed.filter(F.col("product_code").isNotNull()).groupBy(*PRODUCT_KEY, "billing_month")
               .agg(F.sum("amount").cast("decimal(28,4)").alias("billed")))
    minimums = (first_price_rules(prices).filter(F.col("min_amount") > 0)
                .select(*PRODUCT_KEY, F.col("min_amount").cast("decimal(28,4)").alias("min_amount")))
    return (monthly.join(minimums, PRODUCT_KEY).filter(F.col("billed") < F.col("min_amount"))
            .select(*PRODUCT_KEY, "billing_month", "billed", "min_amount",
                    (F.col("min_amount") - F.col("billed")).cast("decimal(28,4)").alias("shortfall")))


def lives_headcount_gap(billed: DataFrame, prices: DataFrame, roster: DataFrame) -> DataFrame:
    """Lives on each recurring product's latest line against the company's present employees."""
    latest = (billed.filter(F.col("product_code").isNotNull()).withColumn("_order", line_order())
              .groupBy(*PRODUCT_KEY)
              .agg(F.max("billing_month").alias("latest_month"),
                   F.max_by(F.struct("product_name", "lives"), "_order").alias("_line"))
              .select(*PRODUCT_KEY, "latest_month", "_line.product_name", "_line.lives")
              .filter(F.col("lives") > 0))
    rules = first_price_rules(prices).select(*PRODUCT_KEY, "price_recurring")
    recurring = F.coalesce(recurring_by_name("product_name"), F.lit(False)) | F.coalesce("price_recurring", F.lit(False))
    headcount = F.coalesce("headcount", F.lit(0)).cast("long")
    return (latest.join(rules, PRODUCT_KEY, "left").filter(recurring)
            .join(headcount_by_company(roster), "company_id", "left")
            .select(*PRODUCT_KEY, "latest_month", F.col("lives").cast("decimal(28,4)").alias("latest_lives"),
                    headcount.alias("headcount"), (F.col("lives") - headcount).cast("decimal(28,4)").alias("gap")))


def _priced_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("product_code").isNotNull() & (F.col("amount") > 0) & (F.col("lives") > 0))


def unit_cost_benchmark(billed: DataFrame) -> DataFrame:
    """Each company's latest cost per life of a product, and its ratio to the median over companies.

    The median sees one value per company, so its state is bounded by the number of contracts.
    """
    costs = (_priced_lines(billed).withColumn("_order", line_order()).groupBy(*PRODUCT_KEY)
             .agg(F.max_by("amount", "_order").alias("amount"), F.max_by("lives", "_order").alias("lives"))
             .select(*PRODUCT_KEY, cost_per_life("amount", "lives").alias("cost_per_life")))
    medians = costs.groupBy("product_code").agg(F.count(F.lit(1)).alias("n_companies"),
                                                F.median("cost_per_life").alias("median_cost_per_life"))
    return (costs.join(medians, "product_code")
            .select(*PRODUCT_KEY, "cost_per_life", "n_companies", "median_cost_per_life",
                    (F.col("cost_per_life") / F.col("median_cost_per_life")).alias("ratio")))


def unit_cost_changes(lines: DataFrame) -> DataFrame:
    """Each month's cost per life of a product beside that of the closest earlier month with a cost."""
    costs = (_priced_lines(lines).groupBy(*PRODUCT_KEY, "billing_month")
             .agg(F.max_by("amount", "seq").alias("amount"), F.max_by("lives", "seq").alias("lives"))
             .select(*PRODUCT_KEY, "billing_month", cost_per_life("amount", "lives").alias("cost_per_life")))
    months = Window.partitionBy(*PRODUCT_KEY).orderBy("billing_month")
    return (costs.withColumns({"previous_month": F.lag("billing_month").over(months),
                               "previous_cost_per_life": F.lag("cost_per_life").over(months)})
            .filter(F.col("previous_month").isNotNull())
            .withColumn("change_ratio", F.col("cost_per_life") / F.col("previous_cost_per_life")))
