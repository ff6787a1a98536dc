"""The companies a run analyses and the months it covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws
from ledgerline.operators.positions import with_positions
from ledgerline.params import ReportWindow

# A usable company code: ASCII digits only, at least one of them not zero.
COMPANY_CODE_PATTERN = r"^[0-9]*[1-9][0-9]*$"


def company_scope(requests: DataFrame) -> DataFrame:
    """Requested codes cleaned into companies, in request order.

    Codes are trimmed of white space and kept when made only of ASCII digits with a non-zero
    digit, so null, empty, negative, lettered, full-width and all-zero codes drop out.  Leading
    zeros stay.  One row per company: ``seq`` is its first request position and ``position`` its
    1-based rank by that seq.
    """
    code = strip_ws("code")
    kept = (requests.select(code.alias("company_id"), "seq")
            .filter(F.col("company_id").rlike(COMPANY_CODE_PATTERN))
            .groupBy("company_id").agg(F.min("seq").alias("seq")))
    ranked = with_positions(kept, by=[], order=[], tiebreak="seq")
    return ranked.select("company_id", "seq", F.col("position").cast("int").alias("position"))


def month_spine(companies: DataFrame, window: ReportWindow) -> DataFrame:
    """One row per company and window month with the month's first and last day.

    The months come from the window's literal bounds, so no join is needed: each company row is
    expanded in place.
    """
    months = F.sequence(F.lit(window.first_month), F.lit(window.last_month), F.expr("interval 1 month"))
    return (companies.select("company_id", F.explode(months).alias("billing_month"))
            .withColumn("month_end", F.last_day("billing_month")))


def in_scope(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Rows of ``df`` whose company is in ``scope``: a left-semi join on ``company_id``.

    The scope has one row per requested company; AQE broadcasts it when it is small, so ``df`` is
    filtered where it is read, before any aggregation, and keeps a shuffle join otherwise.
    """
    return df.join(scope.select("company_id"), "company_id", "left_semi")
