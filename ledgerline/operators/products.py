"""Per-product summaries of the billed lines and their contract terms.

A product is (company_id, product_code, product_name) compared exactly, so a renamed product
forms two products; lines with a null code or name belong to none.  Its *latest* line is the one
with the greatest (billing_month, seq): one line, never a sum of the last month.

Every summary is one grouped aggregation over the billed lines (sum, count and ``max_by``, all
partially aggregated on the map side), then joins of that much smaller product table with the
first price rule per product and with the set of companies that have rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import cost_per_life
from ledgerline.functions.text import recurring_by_name
from ledgerline.operators.billing import line_order
from ledgerline.operators.pricing import PRODUCT_KEY, first_price_rules, priced_companies

PRODUCT = ["company_id", "product_code", "product_name"]
# Name and code of the total row appended after a company's recurring products.
TOTAL_ROW_NAME = "➡️ TOTAL"
TOTAL_ROW_CODE = ""


def product_lines(billed: DataFrame) -> DataFrame:
    return billed.filter(F.col("product_code").isNotNull() & F.col("product_name").isNotNull())


def product_totals(billed: DataFrame) -> DataFrame:
    """Period total and line count per product."""
    return (product_lines(billed).groupBy(*PRODUCT)
            .agg(F.sum("amount").cast("decimal(28,4)").alias("period_total"),
                 F.count(F.lit(1)).alias("n_lines")))


def product_summary(billed: DataFrame) -> DataFrame:
    """Period total, line count and the latest line's month, lives, amount and cost per life.

    The latest line is picked with ``max_by`` on a packed (month, seq) long and fixed-width
    values, so the whole summary is one hash aggregation with map-side partial aggregation.
    """
    agg = (product_lines(billed).withColumn("_order", line_order()).groupBy(*PRODUCT)
           .agg(F.sum("amount").cast("decimal(28,4)").alias("period_total"),
                F.count(F.lit(1)).alias("n_lines"),
                F.max("billing_month").alias("latest_month"),
                F.max_by("lives", "_order").alias("latest_lives"),
                F.max_by("amount", "_order").alias("latest_amount")))
    return agg.select(*PRODUCT, "period_total", "n_lines", "latest_month", "latest_lives", "latest_amount",
                      cost_per_life("latest_amount", "latest_lives").alias("latest_cost_per_life"))


def latest_product_state(billed: DataFrame) -> DataFrame:
    """Each product's latest month, lives and cost per life."""
    return product_summary(billed).select(*PRODUCT, "latest_month", "latest_lives", "latest_cost_per_life")


def product_terms(summary: DataFrame, prices: DataFrame) -> DataFrame:
    """Product summaries with the first rule's terms and the recurring decision.

    Terms are null for a product without a rule, but 0 when its company has no rules at all.
    A product is recurring by name or by its first rule; ``is_recurring`` is never null.
    """
    rules = first_price_rules(prices).select(*PRODUCT_KEY, "min_amount", "min_lives", "price_per_life",
                                             "monthly_fee", "price_recurring")
    priced = priced_companies(prices).withColumn("_priced", F.lit(True))
    joined = summary.join(rules, PRODUCT_KEY, "left").join(priced, "company_id", "left")
    has_rules = F.coalesce(F.col("_priced"), F.lit(False))

    def term(name: str) -> Column:
        return F.when(has_rules, F.col(name)).otherwise(F.lit(0).cast("decimal(18,4)")).alias(name)

    recurring = recurring_by_name("product_name") | F.coalesce(F.col("price_recurring"), F.lit(False))
    return joined.select(*summary.columns, term("min_amount"), term("min_lives"),
                         term("price_per_life"), term("monthly_fee"),
                         recurring.alias("is_recurring"))


def product_contract_terms(billed: DataFrame, prices: DataFrame) -> DataFrame:
    return product_terms(product_totals(billed), prices).select(
        *PRODUCT, "period_total", "min_amount", "min_lives", "price_per_life", "monthly_fee", "is_recurring")


def classified_products(billed: DataFrame, prices: DataFrame) -> DataFrame:
    """Full product table: summary, terms and recurring flag."""
    return product_terms(product_summary(billed), prices)


def recurring_products(products: DataFrame) -> DataFrame:
    return products.filter(F.col("is_recurring"))


def other_products(products: DataFrame) -> DataFrame:
    """The exact complement of the recurring products; exams included."""
    return products.filter(~F.col("is_recurring"))


def summary_view(products: DataFrame) -> DataFrame:
    """Products for display: no code or flags, money rounded half-even to cents after summing."""
    ratio = F.when(F.col("latest_lives") > 0,
                   F.bround(F.col("latest_amount") / F.col("latest_lives"), 2)).otherwise(F.lit(0))
    return products.select(
        "company_id", "product_name",
        F.bround("period_total", 2).cast("decimal(28,2)").alias("period_total"),
        ratio.cast("decimal(28,2)").alias("latest_cost_per_life"),
        F.bround("min_amount", 2).cast("decimal(18,2)").alias("min_amount"),
        "min_lives")


def recurring_totals(recurring: DataFrame) -> DataFrame:
    """Per company with recurring products: period total, summed latest cost per life (where the
    latest lives are positive) and summed contract minimums (missing rules add 0)."""
    return (recurring.groupBy("company_id")
            .agg(F.sum("period_total").cast("decimal(28,4)").alias("period_total"),
                 F.coalesce(F.sum(F.when(F.col("latest_lives") > 0, F.col("latest_cost_per_life"))),
                            F.lit(0.0)).alias("latest_cost_per_life"),
                 F.coalesce(F.sum("min_amount"), F.lit(0)).cast("decimal(28,4)").alias("min_amount")))


def recurring_with_total(recurring: DataFrame) -> DataFrame:
    """The recurring products followed, per company, by a total row (``is_total`` true).

    Product rows and total rows come from one GROUPING SETS aggregation over the product table:
    the (company, code, name) set reproduces each product, the (company) set adds its total.  The total sums
    the contract minimums too, products without a rule adding 0, and leaves both lives columns null.
    """
    cpl = F.col("latest_cost_per_life")
    grouped = (recurring.groupingSets([PRODUCT, ["company_id"]], *PRODUCT)
               .agg(F.grouping_id().alias("_g"),
                    F.sum("period_total").cast("decimal(28,4)").alias("period_total"),
                    F.max("latest_lives").alias("latest_lives"),
                    F.sum(cpl).alias("_cpl"),
                    F.coalesce(F.sum(F.when(F.col("latest_lives") > 0, cpl)), F.lit(0.0)).alias("_cpl_total"),
                    F.sum("min_amount").cast("decimal(28,4)").alias("_minimum"),
                    F.max("min_lives").alias("min_lives")))
    is_total = F.col("_g") > 0
    return grouped.select(
        "company_id",
        F.when(is_total, F.lit(TOTAL_ROW_CODE)).otherwise(F.col("product_code")).alias("product_code"),
        F.when(is_total, F.lit(TOTAL_ROW_NAME)).otherwise(F.col("product_name")).alias("product_name"),
        is_total.alias("is_total"), "period_total",
        F.when(is_total, F.lit(None)).otherwise(F.col("latest_lives")).cast("decimal(18,4)").alias("latest_lives"),
        F.when(is_total, F.col("_cpl_total")).otherwise(F.col("_cpl")).alias("latest_cost_per_life"),
        F.when(is_total, F.coalesce("_minimum", F.lit(0))).otherwise(F.col("_minimum")).cast("decimal(28,4)").alias("min_amount"),
        F.when(~is_total, F.col("min_lives")).alias("min_lives"))


def unmatched_products(billed: DataFrame, prices: DataFrame) -> DataFrame:
    """Products of companies with rules that have no rule with the product's exact code."""
    codes = prices.filter(F.col("product_code").isNotNull()).select(*PRODUCT_KEY).distinct()
    return (product_totals(billed)
            .join(priced_companies(prices), "company_id", "left_semi")
            .join(codes, PRODUCT_KEY, "left_anti")
            .select(*PRODUCT, "period_total"))


def renamed_products(billed: DataFrame) -> DataFrame:
    """Product codes billed under two or more distinct names in the window.

    Names are first reduced to distinct (code, name) pairs, so the list gathered per code holds
    distinct names only, never lines.
    """
    pairs = (product_lines(billed).groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("_n")))
    return (pairs.groupBy(*PRODUCT_KEY)
            .agg(F.count(F.lit(1)).alias("n_names"),
                 F.sort_array(F.collect_list("product_name")).alias("names"),
                 F.sum("_n").cast("long").alias("n_lines"))
            .filter(F.col("n_names") >= 2))
