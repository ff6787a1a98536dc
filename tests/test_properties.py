"""Properties that hold on any input: order independence, partitions of products, discounts."""

import datetime as dt

from data_dirs import ODD
from pyspark.sql import functions as F

from ledgerline.operators import billing as bl
from ledgerline.operators import overview as ov
from ledgerline.operators import products as pd_
from ledgerline.params import DEFAULT_WINDOW


def _overview(spark, billing):
    prices = spark.read.parquet(f"{ODD}/price_rules.parquet")
    roster = spark.read.parquet(f"{ODD}/employees_roster.parquet")
    billed = bl.billed_lines(billing, DEFAULT_WINDOW)
    return sorted(ov.contract_overview(billed, prices, roster, DEFAULT_WINDOW).collect())


def test_overview_ignores_row_order_and_partitioning(spark):
    billing = spark.read.parquet(f"{ODD}/billing_lines.parquet")
    shuffled = billing.repartition(7, F.rand(5)).orderBy(F.rand(9))
    assert _overview(spark, billing) == _overview(spark, shuffled)


def test_discount_lines_change_nothing(spark):
    billing = spark.read.parquet(f"{ODD}/billing_lines.parquet")
    current = bl.window_billing(billing, DEFAULT_WINDOW)
    # A made-up discount line added to the newest fetch of one company-month.
    one = current.orderBy("company_id", "billing_month", "seq").limit(1).collect()[0]
    extra = spark.createDataFrame(
        [(one.company_id, one.billing_month, 999999, one.fetched_at, None, "Nome Novo", "1",
          "Desconto especial", "-999,00", "1", "01/01/2025")], billing.schema)
    assert _overview(spark, billing) == _overview(spark, billing.unionByName(extra))


def test_recurring_and_other_partition_products(spark):
    billing = spark.read.parquet(f"{ODD}/billing_lines.parquet")
    prices = spark.read.parquet(f"{ODD}/price_rules.parquet")
    products = pd_.classified_products(bl.billed_lines(billing, DEFAULT_WINDOW), prices)
    n = products.count()
    assert pd_.recurring_products(products).count() + pd_.other_products(products).count() == n


def test_window_is_whole_months(spark):
    billing = spark.read.parquet(f"{ODD}/billing_lines.parquet")
    months = {r[0] for r in bl.window_billing(billing, DEFAULT_WINDOW).select("billing_month").distinct().collect()}
    assert months and all(dt.date(2025, 4, 1) <= m <= dt.date(2025, 9, 1) for m in months)


def test_one_company_never_affects_another(spark):
    billing = spark.read.parquet(f"{ODD}/billing_lines.parquet")
    companies = [r[0] for r in billing.select("company_id").distinct().orderBy("company_id").collect()]
    half = companies[::2]
    full = {r.company_id: r for r in _overview(spark, billing)}
    part = {r.company_id: r for r in _overview(spark, billing.filter(F.col("company_id").isin(half)))}
    assert part and all(full[c] == row for c, row in part.items())


def test_percentiles_within_rank_error(spark):
    import duckdb
    from ledgerline.plans import jobs
    from ledgerline.operators.reference_sql import BILLED_CTE

    con = duckdb.connect()
    con.execute(f"CREATE VIEW billing_lines AS SELECT * FROM read_parquet('{ODD}/billing_lines.parquet')")
    totals = sorted(v for (v,) in con.sql(
        f"WITH {BILLED_CTE} SELECT CAST(sum(amount) AS DECIMAL(28,4)) FROM billed GROUP BY company_id").fetchall())
    n = len(totals)
    for row in jobs.billed_total_percentiles(spark, ODD).collect():
        assert row.n_companies == n
        ranks = [i + 1 for i, v in enumerate(totals) if v == row.value]
        # Allowed rank error: 1% of n, plus half a rank because q*n may fall between two ranks.
        assert ranks and min(abs(r - row.q * n) for r in ranks) <= 0.01 * n + 0.5
