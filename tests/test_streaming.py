"""Streaming jobs: results after stops and restarts equal the batch results."""

import os
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from data_dirs import ODD

from ledgerline.operators import billing as bl
from ledgerline.streaming import monthly_totals as mt
from ledgerline.streaming import payload_stream as ps


def _split_table(src: str, dst: str, n: int, seed: int) -> list[str]:
    """Write the rows of ``src`` as ``n`` Parquet files in shuffled order."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    os.makedirs(dst, exist_ok=True)
    paths = []
    for i in range(n):
        part = table.take(pa.array(order[i::n]))
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_payload_stream_survives_restart(spark, workdir):
    staging, source = f"{workdir}/staging", f"{workdir}/source"
    files = _split_table(f"{ODD}/export_payloads.parquet", staging, 4, seed=3)
    os.makedirs(source)
    sink, ckpt = f"{workdir}/landed", f"{workdir}/ckpt"
    for batch in (files[:1], files[1:3], files[3:], []):
        for f in batch:
            os.rename(f, os.path.join(source, os.path.basename(f)))
        q = ps.start_payload_landing(ps.read_payload_stream(spark, source, max_files_per_trigger=1), sink, ckpt)
        q.awaitTermination()
    landed = spark.read.parquet(sink)
    expected = ps.billing_records_text(spark.read.parquet(f"{ODD}/export_payloads.parquet"))
    cols = list(ps.LANDED_COLUMNS)
    assert _rows(landed, cols) == _rows(expected, cols)
    assert landed.count() == landed.select("payload_id", "seq").distinct().count()


def test_monthly_totals_stream_survives_restart(spark, workdir):
    staging, source = f"{workdir}/staging", f"{workdir}/source"
    files = _split_table(f"{ODD}/billing_lines.parquet", staging, 5, seed=11)
    os.makedirs(source)
    folder, ckpt = f"{workdir}/totals", f"{workdir}/ckpt"
    # the last file has a single company, so the totals of all others must stay as they are
    few = spark.read.parquet(f"{ODD}/billing_lines.parquet").filter("company_id = '4000'").limit(3).toPandas()
    few.to_parquet(f"{staging}/few.parquet", coerce_timestamps="us")
    for batch in (files[:2], files[2:4], files[4:], [f"{staging}/few.parquet"]):
        for f in batch:
            os.rename(f, os.path.join(source, os.path.basename(f)))
        q = mt.start_monthly_totals(mt.read_billing_stream(spark, source, max_files_per_trigger=1), folder, ckpt)
        q.awaitTermination()
    got = mt.current_monthly_totals(spark, folder)
    batch = bl.monthly_billing_totals(spark.read.parquet(f"{ODD}/billing_lines.parquet"))
    assert _rows(got, ["company_id", "billing_month", "total", "n_lines"]) == \
        _rows(batch, ["company_id", "billing_month", "total", "n_lines"])


def test_monthly_totals_with_generous_watermark(spark, workdir):
    """A watermark longer than any restatement delay bounds state without changing results."""
    staging, source = f"{workdir}/staging", f"{workdir}/source"
    files = _split_table(f"{ODD}/billing_lines.parquet", staging, 3, seed=5)
    os.makedirs(source)
    folder, ckpt = f"{workdir}/totals", f"{workdir}/ckpt"
    for f in files:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    q = mt.start_monthly_totals(mt.read_billing_stream(spark, source, max_files_per_trigger=1), folder, ckpt,
                                watermark="3650 days")
    q.awaitTermination()
    got = mt.current_monthly_totals(spark, folder)
    batch = bl.monthly_billing_totals(spark.read.parquet(f"{ODD}/billing_lines.parquet"))
    assert _rows(got, ["company_id", "billing_month", "total", "n_lines"]) == \
        _rows(batch, ["company_id", "billing_month", "total", "n_lines"])


def test_streams_read_a_table_stored_as_a_folder_of_files(spark, workdir):
    for name in ("export_payloads", "billing_lines"):
        spark.read.parquet(f"{ODD}/{name}.parquet").repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    for job in (ps.payload_stream_ingest, mt.streaming_monthly_totals):
        one, many = (sorted(map(str, job(spark, tables, f"{workdir}/{kind}_{job.__name__}").collect()))
                     for kind, tables in (("one", ODD), ("many", workdir)))
        assert one and one == many


def test_lines_that_arrive_again_count_once():
    """Made-up batches of one company-month; a line without a number is a line too."""
    class State:
        exists, hasTimedOut = False, False

        def update(self, value):
            self.exists, self.get = True, value

    def batch(*lines):
        return pd.DataFrame(lines, columns=["fetch", "seq", "billed", "units"])

    state = State()
    for rows, want in [(batch((5, 1, True, 10), (5, 1, True, 10), (4, 7, True, 99)), ("10", 1)),
                       (batch((5, 1, True, 10), (5, None, True, 3), (5, 2, False, 50)), ("13", 2)),
                       (batch((5, None, True, 3), (5, 3, True, 4)), ("17", 3)),
                       (batch((6, 1, True, 1)), ("1", 1)), (batch((5, 9, True, 8)), ("1", 1))]:
        got, = mt._newest_fetch(("4000", None), iter([rows]), state, expires=False)
        assert (got["units"][0], got["n_lines"][0]) == want
