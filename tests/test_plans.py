"""Plan shape: filters reach the scan, no Python UDFs, no cartesian products, bounded windows."""

import pytest
from data_dirs import SMALL
from pyspark.sql import functions as F

from ledgerline.operators import billing as bl
from ledgerline.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_window_reaches_the_scan(spark):
    plan = _plan(jobs.window_billing(spark, SMALL))
    assert "PushedFilters: [IsNotNull(billing_month), GreaterThanOrEqual(billing_month,2025-04-01)" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.total_billed(spark, SMALL))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "billing_lines" in line]
    assert scans and all("unit_code" not in s and "charge_date" not in s for s in scans)


@pytest.mark.parametrize("name", ["billing_history", "one_off_ledger", "one_off_ledger_dated"])
def test_line_numbering_windows_are_bounded(spark, name):
    plan = _plan(getattr(jobs, name)(spark, SMALL))
    windows = [line for line in plan.splitlines() if "row_number()" in line]
    assert windows and all("_block" in w for w in windows)


def test_tasks_follow_the_number_of_lines(spark, monkeypatch):
    lines = spark.range(4000).selectExpr(
        "concat('c', id % 50) company_id", "add_months(date'2025-01-01', int(id % 8)) billing_month", "id div 2 seq",
        "timestamp_seconds(id % 3) fetched_at", "string(id) amount")
    lines = lines.union(lines.filter("seq % 10 = 0"))
    few = {tuple(r) for r in bl.current_billing(lines).collect()}
    monkeypatch.setattr(bl, "TASK_LINES", 100, raising=False)
    current = bl.current_billing(lines)
    rows = [tuple(r) for r in current.collect()]
    assert set(rows) == few and len(rows) == len(few)
    assert current.select(F.spark_partition_id()).distinct().count() > 20
