"""Any window of months from stored states equals the summary of its lines."""

import datetime as dt
import os

import pytest
from data_dirs import ODD

from ledgerline.operators import month_states as ms
from ledgerline.operators.billing import billed_lines, current_billing
from ledgerline.operators.products import product_summary
from ledgerline.params import ReportWindow
from ledgerline.plans import lookbacks


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    billing = spark.read.parquet(f"{ODD}/billing_lines.parquet")
    table = str(tmp_path_factory.mktemp("states"))
    lookbacks.write_states(current_billing(billing), table)
    return billing, table


@pytest.mark.parametrize("as_of, months", [((2025, 12, 1), 1), ((2025, 9, 15), 7), ((2024, 2, 29), 3), ((2025, 12, 31), 36)])
def test_windows_from_states(spark, stored, as_of, months):
    billing, table = stored
    window = ReportWindow(dt.date(*as_of), months)
    want = product_summary(billed_lines(billing, window))
    got = ms.merged_summary(lookbacks.read_states(spark, table), window).select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_only_named_months_are_replaced(spark, stored):
    billing, table = stored
    before = {m: os.listdir(f"{table}/{m}") for m in os.listdir(table) if m.startswith("billing_month")}
    month = dt.date(2025, 3, 1)
    lookbacks.write_states(current_billing(billing), table, [month])
    changed = {m for m, files in before.items() if os.listdir(f"{table}/{m}") != files}
    assert changed == {"billing_month=2025-03-01"}
