"""Continuous landing of billing records as export responses arrive.

The same per-row parsing as the batch landing runs on a Structured Streaming source of response
files.  The Parquet file sink and the checkpoint make each micro-batch land exactly once: a
restart resumes from the last committed offset, and readers of the sink folder see only committed
files (through the sink's metadata log), so no response is lost or landed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import exports as ex
from ledgerline.session import new_run_folder
from ledgerline.sources import payloads as pl
from ledgerline.sources.tables import stream_source

PAYLOAD_SCHEMA = ("payload_id bigint, company_id string, dataset string, year int, month int, "
                  "requested_at timestamp, inline_text string, file_base64 string, error string")
LANDED_COLUMNS = ("payload_id", "company_id", "billing_month", "seq", "company_name", "product_code",
                  "product_name", "amount", "lives", "charge_date")


def billing_records_text(payloads: DataFrame) -> DataFrame:
    """Billing records of usable responses, values as text (empty or missing is null)."""
    recs = ex.dataset_records(pl.parsed_responses(payloads), "billing")
    return ex.text_billing_records(recs).select(*LANDED_COLUMNS)


def read_payload_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of response rows from the Parquet files of ``folder`` matching ``file_pattern``."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_payload_landing(payload_stream: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start landing billing records from a response stream into the Parquet folder ``sink``."""
    writer = (billing_records_text(payload_stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def payload_stream_ingest(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Land the tables folder's export responses through the stream and return the landed table.

    ``work`` holds the sink and checkpoint; by default a fresh folder under the shared checkpoint
    folder.  Running again with the same ``work`` resumes and lands nothing twice.
    """
    base = work or new_run_folder(spark, "payload_stream_ingest")
    stream = read_payload_stream(spark, *stream_source(spark, tables, "export_payloads"))
    query = start_payload_landing(stream, f"{base}/landed", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in (
        ("payload_id", "bigint"), ("company_id", "string"), ("billing_month", "date"), ("seq", "bigint"),
        ("company_name", "string"), ("product_code", "string"), ("product_name", "string"),
        ("amount", "string"), ("lives", "string"), ("charge_date", "string")))).parquet(f"{base}/landed")
