"""Contract price rules: parsing, the recurring flag and the first rule per product.

A company's rules come from one export.  A product may have several rules; only the one with the
lowest ``seq`` decides its terms, even when a later rule differs.  Codes are compared exactly as
stored, so a code with a leading space is a different product.  Rows equal on (company_id, seq)
are copies, so ``distinct()`` removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import parse_number
from ledgerline.functions.text import is_blank

RULE_KEY = ["company_id", "seq"]
PRODUCT_KEY = ["company_id", "product_code"]


def recurring_rule(price_per_life: str = "price_per_life", monthly_fee: str = "monthly_fee"):
    """A rule is a recurring charge when it has a price per life or a monthly fee; never null."""
    return F.coalesce((F.col(price_per_life) > 0) | (F.col(monthly_fee) > 0), F.lit(False))


def parsed_rules(prices: DataFrame) -> DataFrame:
    """Distinct rules with their four numbers parsed (unreadable, empty or null is 0)."""
    return (prices.distinct()
            .select("company_id", "seq", "product_code", "unit_code",
                    parse_number("min_amount").alias("min_amount"),
                    parse_number("min_lives").alias("min_lives"),
                    parse_number("price_per_life").alias("price_per_life"),
                    parse_number("monthly_fee").alias("monthly_fee"),
                    "signed_on", "exported_at"))


def flag_recurring_rules(prices: DataFrame) -> DataFrame:
    """Every distinct rule with its recurring flag."""
    return (parsed_rules(prices)
            .select("company_id", "seq", "product_code", "price_per_life", "monthly_fee",
                    recurring_rule().alias("price_recurring")))


def first_price_rules(prices: DataFrame) -> DataFrame:
    """The lowest-seq rule per (company_id, product_code), with the number of distinct rules.

    One grouped aggregation with ``min_by``; partial aggregation keeps it map-side.
    """
    rules = prices.filter(F.col("product_code").isNotNull())
    first = F.struct(
        F.col("seq"),
        parse_number("min_amount").alias("min_amount"),
        parse_number("min_lives").alias("min_lives"),
        parse_number("price_per_life").alias("price_per_life"),
        parse_number("monthly_fee").alias("monthly_fee"),
    )
    agg = (rules.groupBy(*PRODUCT_KEY)
           .agg(F.min_by(first, F.col("seq")).alias("r"),
                F.count_distinct("seq").alias("n_rules")))
    return agg.select(
        *PRODUCT_KEY,
        F.col("r.seq").alias("rule_seq"),
        F.col("r.min_amount").alias("min_amount"),
        F.col("r.min_lives").alias("min_lives"),
        F.col("r.price_per_life").alias("price_per_life"),
        F.col("r.monthly_fee").alias("monthly_fee"),
        recurring_rule("r.price_per_life", "r.monthly_fee").alias("price_recurring"),
        "n_rules")


def recurring_rule_codes(first_rules: DataFrame) -> DataFrame:
    """(company_id, product_code) pairs whose first rule is recurring."""
    return first_rules.filter(F.col("price_recurring")).select(*PRODUCT_KEY)


def priced_companies(prices: DataFrame) -> DataFrame:
    """Companies with at least one price rule."""
    return prices.select("company_id").distinct()


def duplicate_price_rules(prices: DataFrame) -> DataFrame:
    """Products with several rules, and whether later rules disagree with the first on recurring."""
    rules = (prices.filter(F.col("product_code").isNotNull())
             .select("company_id", "product_code", "seq",
                     recurring_rule_text("price_per_life", "monthly_fee").alias("rec")))
    agg = (rules.groupBy(*PRODUCT_KEY)
           .agg(F.count_distinct("seq").alias("n_rules"),
                F.min("seq").alias("first_seq"),
                F.min_by("rec", F.col("seq")).alias("first_recurring"),
                F.max(F.col("rec").cast("int")).alias("_any"),
                F.min(F.col("rec").cast("int")).alias("_all")))
    return (agg.filter(F.col("n_rules") >= 2)
            .select(*PRODUCT_KEY, "n_rules", "first_seq", "first_recurring",
                    (F.col("_any") != F.col("_all")).alias("flag_conflict")))


def recurring_rule_text(price_per_life: str, monthly_fee: str):
    """The recurring flag computed straight from the rule's text columns."""
    return F.coalesce((parse_number(price_per_life) > 0) | (parse_number(monthly_fee) > 0), F.lit(False))


def contract_signing_date(prices: DataFrame) -> DataFrame:
    """Per company, the first signing date stated by its rules in seq order, untrimmed.

    Blank values (null or only white space) are skipped; all rules count, not one per product.
    A hash aggregation first reduces the rules to each company's distinct stated texts; the pick
    runs on that small table.
    """
    stated = prices.filter(~is_blank("signed_on"))
    per_text = stated.groupBy("company_id", "signed_on").agg(F.min("seq").alias("_seq"))
    return per_text.groupBy("company_id").agg(F.min_by("signed_on", F.col("_seq")).alias("signed_on"))
