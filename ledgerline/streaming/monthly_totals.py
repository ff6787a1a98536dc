"""Per company-month billing totals kept current as billing lines stream in.

Lines may arrive in any order and any batches, copies included, and a month may be restated by a
later fetch.  For each company-month the stream keeps the newest fetch seen, the positions of its lines and
their total; a newer fetch replaces all of it, so state holds one export of each company-month and never the
history.  Discount lines take part in finding a month's newest fetch but add nothing to its total.

Each micro-batch writes the totals that it changed into the totals table, which is stored by month: only the
folders of changed months are overwritten, and totals are written as they are, not as differences.  A batch
that is run again after a stop therefore writes the same table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.functions.numbers import parse_number
from ledgerline.functions.text import is_discount_name
from ledgerline.session import new_run_folder, stage
from ledgerline.sources.tables import stream_source

BILLING_SCHEMA = ("company_id string, billing_month date, seq bigint, fetched_at timestamp, unit_code string, "
                  "company_name string, product_code string, product_name string, amount string, lives string, "
                  "charge_date string")
MONTH_KEY = ["company_id", "billing_month"]
TOTALS_SCHEMA = "company_id string, fetched_at timestamp, total decimal(28,4), n_lines bigint, billing_month date"
_CHANGE = "company_id string, billing_month date, fetch long, units string, n_lines long"
_STATE = "fetch long, places binary, units string, n_lines long"  # amounts in units of 1/10000, of any size


def _newest_fetch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, expires: bool) -> Iterator[pd.DataFrame]:
    """Take new lines of one company-month into its state and give its total."""
    if state.hasTimedOut:
        state.remove()
        return
    fetch, places, units, n_lines = state.get if state.exists else (None, b"", "0", 0)
    seen, total = np.frombuffer(places, dtype=np.int64), int(units)
    for rows in batches:  # as arrays: most company-months have few lines, and each step on a data frame costs more than they do
        fetches = rows["fetch"].to_numpy()
        newest = int(np.nanmax(fetches))
        if fetch is None or newest > fetch:
            fetch, seen, total, n_lines = newest, seen[:0], 0, 0
        at = np.flatnonzero(fetches == fetch)
        lines, first = np.unique(rows["seq"].to_numpy(dtype=np.int64)[at], return_index=True)
        new = ~np.isin(lines, seen)
        seen = np.concatenate([seen, lines[new]])
        at = at[first[new]]
        billed = at[rows["billed"].to_numpy()[at]]
        total, n_lines = total + sum(rows["units"].to_numpy()[billed].tolist()), n_lines + len(billed)
    state.update((fetch, seen.tobytes(), str(total), n_lines))
    if expires:
        state.setTimeoutTimestamp(max(fetch // 1000, state.getCurrentWatermarkMs()) + 1)
    yield pd.DataFrame({"company_id": [key[0]], "billing_month": [key[1]], "fetch": [fetch], "units": [str(total)],
                        "n_lines": [n_lines]})


def newest_totals(lines: DataFrame, watermark: str | None = None) -> DataFrame:
    """Changes of company-month totals of a streaming line source, each with the newest fetch so far.

    Without ``watermark`` every company-month keeps its state.  With it (e.g. ``"400 days"``) lines fetched longer
    before the newest fetch seen are ignored, and months not fetched again within that time give up their state; it must
    be longer than the longest delay of a restatement.
    """
    rows = lines.select(*MONTH_KEY, "seq", "fetched_at", F.unix_micros("fetched_at").alias("fetch"),
                        (~is_discount_name("product_name")).alias("billed"),
                        (parse_number("amount") * 10_000).cast("long").alias("units"))
    if watermark:
        rows = rows.withWatermark("fetched_at", watermark)

    def keep_newest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        return _newest_fetch(key, batches, state, expires=watermark is not None)

    return rows.groupBy(*MONTH_KEY).applyInPandasWithState(
        keep_newest, _CHANGE, _STATE, "update",
        GroupStateTimeout.EventTimeTimeout if watermark else GroupStateTimeout.NoTimeout)


def _has_table(spark: SparkSession, folder: str) -> bool:
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def _merge_into(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = stage(batch.select(
            "company_id", F.timestamp_micros("fetch").alias("fetched_at"),
            (F.col("units").cast("decimal(38,0)") / 10_000).cast("decimal(28,4)").alias("total"), "n_lines", "billing_month"), "changed_totals")
        months = [r.billing_month for r in changed.select("billing_month").distinct().collect()]
        if not months:
            return
        merged, replaced = changed, "static"  # the first write marks the table as complete
        if _has_table(spark, folder):
            replaced = "dynamic"
            stored = current_monthly_totals(spark, folder, with_empty=True).filter(F.col("billing_month").isin(months))
            merged = stage(stored.join(changed, MONTH_KEY, "left_anti").unionByName(changed), "merged_totals")
        (merged.repartition("billing_month").write.mode("overwrite").option("partitionOverwriteMode", replaced)
         .partitionBy("billing_month").parquet(folder))
    return write


def start_monthly_totals(lines: DataFrame, folder: str, checkpoint: str,
                         available_now: bool = True, watermark: str | None = None) -> StreamingQuery:
    """Start keeping the totals table in ``folder`` current with a billing line stream."""
    writer = (newest_totals(lines, watermark).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_merge_into(folder)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_monthly_totals(spark: SparkSession, folder: str, with_empty: bool = False) -> DataFrame:
    """The totals table: per company-month, its newest fetch's total and line count.

    Months whose newest fetch has only discounts are kept in the table, and read only ``with_empty``.
    """
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(folder)
    return (totals if with_empty else totals.filter("n_lines > 0")).select(
        *MONTH_KEY, "fetched_at", "total", "n_lines")


def read_billing_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BILLING_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def streaming_monthly_totals(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Stream the tables folder's billing lines into the totals table and return it."""
    base = work or new_run_folder(spark, "streaming_monthly_totals")
    query = start_monthly_totals(read_billing_stream(spark, *stream_source(spark, tables, "billing_lines")),
                                 f"{base}/totals", f"{base}/checkpoint")
    query.awaitTermination()
    return current_monthly_totals(spark, f"{base}/totals")
