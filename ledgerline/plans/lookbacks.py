"""Monthly product states stored beside the billing table, and the figures of every look-back read from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import month_states as ms
from ledgerline.operators.billing import current_billing
from ledgerline.params import DEFAULT_WINDOW
from ledgerline.session import new_run_folder
from ledgerline.sources.tables import Tables

STATE_SCHEMA = ("company_id string, product_code string, product_name string, amount decimal(28,4), n_lines bigint, "
                "last_amount decimal(18,4), last_lives decimal(18,4), billing_month date")


def write_states(lines: DataFrame, table: str, months: list[date] | None = None) -> None:
    """Store the states of current billing lines by month; with ``months``, replace only these.

    :func:`ledgerline.plans.maintenance.merge_exports` returns the months to name here.
    """
    if months is not None:
        lines = lines.filter(F.col("billing_month").isin(months))
    (ms.month_states(lines).hint("rebalance", "billing_month").write.partitionBy("billing_month")
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table))


def read_states(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(table)


def lookback_overviews(spark: SparkSession, tables: str, output: str | None = None,
                       as_of: date = DEFAULT_WINDOW.as_of) -> DataFrame:
    """Store the landed billing's states under ``output`` and return every company's figures for each look-back."""
    t = Tables(spark, tables)
    table = output or new_run_folder(spark, "month_states")
    write_states(current_billing(t.billing(), ("product_code", "product_name", "amount", "lives")), table)
    return ms.lookback_overviews(read_states(spark, table), t.prices(), as_of)
