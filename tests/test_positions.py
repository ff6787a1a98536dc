"""Block-wise positions equal a plain row_number over the whole group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.positions import with_positions


def test_positions_equal_row_number(spark):
    rnd = random.Random(7)
    rows = []
    for company in ("a", "b", "c"):
        for seq in rnd.sample(range(1, 200), 60):
            key = rnd.choice(["01/02/2024", "31/01/2024", None, "15/03/2024"])
            rows.append((company, key, rnd.choice([1, 2]), seq))
    df = spark.createDataFrame(rows, "company_id string, k string, m int, seq bigint")
    got = with_positions(df, ["company_id"], [("k", "desc"), ("m", "asc")], "seq", block_rows=7)
    w = Window.partitionBy("company_id").orderBy(F.col("k").desc_nulls_last(), "m", "seq")
    want = df.withColumn("position", F.row_number().over(w).cast("long"))
    def keyed(d):
        return {(r.company_id, r.seq): tuple(r) for r in d.select(*got.columns).collect()}

    assert keyed(got) == keyed(want)


def test_global_positions(spark):
    df = spark.createDataFrame([(s,) for s in (5, 3, 99, 1, 42, 7)], "seq bigint")
    got = with_positions(df, [], [], "seq", block_rows=2).orderBy("seq").collect()
    assert [(r.seq, r.position) for r in got] == [(1, 1), (3, 2), (5, 3), (7, 4), (42, 5), (99, 6)]
