"""Reading the landed tables of the billing service.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.  Each reader selects
only the columns the jobs use, so the scan's ReadSchema stays narrow, and month filters applied
later reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BILLING_COLUMNS = ("company_id", "billing_month", "seq", "fetched_at", "unit_code", "company_name",
                   "product_code", "product_name", "amount", "lives", "charge_date")
PRICE_COLUMNS = ("company_id", "seq", "product_code", "unit_code", "min_amount", "min_lives",
                 "price_per_life", "monthly_fee", "signed_on", "exported_at")
ROSTER_COLUMNS = ("company_id", "employee_id", "status", "unit_code", "admitted_on")
PAYLOAD_COLUMNS = ("payload_id", "company_id", "dataset", "year", "month", "requested_at",
                   "inline_text", "file_base64", "error")
REQUEST_COLUMNS = ("seq", "code")

TABLE_COLUMNS = {
    "billing_lines": BILLING_COLUMNS,
    "price_rules": PRICE_COLUMNS,
    "employees_roster": ROSTER_COLUMNS,
    "export_payloads": PAYLOAD_COLUMNS,
    "requested_codes": REQUEST_COLUMNS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Folder and file pattern where a stream finds a table, be it stored as one file or as many."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(folder, name), "*.parquet"
    return folder, f"{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table with its known columns."""
    df = spark.read.parquet(table_path(folder, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """The five landed tables of one tables folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def billing(self) -> DataFrame:
        return read_table(self.spark, self.folder, "billing_lines")

    def prices(self) -> DataFrame:
        return read_table(self.spark, self.folder, "price_rules")

    def roster(self) -> DataFrame:
        return read_table(self.spark, self.folder, "employees_roster")

    def payloads(self) -> DataFrame:
        return read_table(self.spark, self.folder, "export_payloads")

    def requests(self) -> DataFrame:
        return read_table(self.spark, self.folder, "requested_codes")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack export batches by column name; columns missing from a batch become null and
    duplicate rows stay."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
