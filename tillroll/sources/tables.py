"""Typed access to the stored tables.

Tables live as Parquet under one folder, ``<folder>/<name>.parquet``.  The
readers declare the column types they rely on; when the stored types already
match, the casts are removed by the optimizer and Parquet column pruning and
filter pushdown still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INVOICE_LINE_TYPES = [
    ("invoice_no", "string"),
    ("stock_code", "string"),
    ("description", "string"),
    ("quantity", "int"),
    ("invoice_ts", "timestamp_ntz"),
    ("unit_price", "decimal(18,4)"),
    ("customer_id", "bigint"),
    ("country", "string"),
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def typed_lines(df: DataFrame) -> DataFrame:
    """The eight invoice-line columns with their declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in INVOICE_LINE_TYPES])


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return typed_lines(read_table(spark, folder, "invoice_lines"))


def read_csv_lines(spark: SparkSession, folder: str, table: str = "csv_lines") -> DataFrame:
    return read_table(spark, folder, table).select(
        F.col("file_path").cast("string"),
        F.col("landed_at").cast("timestamp"),
        F.col("line_no").cast("int"),
        F.col("line").cast("string"),
    )


def read_workbook_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_archives")


def read_landing_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_log")
