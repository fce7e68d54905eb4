"""Invoice-line CSV files and report sinks.

Reading: a headed CSV with minimal quoting (quotes doubled inside quoted
fields).  Columns are read as text and selected by header name, then typed
with the strict conversions of ``functions.parsing``; malformed values become
null rather than failing the job.

Writing: a report is a headed CSV folder that replaces the previous run.
Small reports are written as one part file; large ones keep Spark's
parallel part files (their order follows the part numbers).  A text may hold line
breaks, so a file is read by one task; large reports therefore start a new file
every ``LINES_PER_FILE`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import decimal_price, invoice_timestamp, truncated_integer
from tillroll.sources.extracts import EXTRACT_HEADER

LINES_PER_FILE = 1_000_000


def read_csv(spark: SparkSession, path: str, *, infer: bool = False, multiline: bool = False) -> DataFrame:
    """Raw CSV rows with a header; all text unless ``infer`` asks for inferred types."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", infer)
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def lines_from_csv(raw: DataFrame) -> DataFrame:
    """Typed invoice lines from raw CSV rows named by the extract header."""
    text = {name: F.col(f"`{header}`").cast("string") for header, name in EXTRACT_HEADER}
    return raw.select(
        text["invoice_no"].alias("invoice_no"),
        text["stock_code"].alias("stock_code"),
        text["description"].alias("description"),
        truncated_integer(text["quantity"], "int").alias("quantity"),
        invoice_timestamp(text["invoice_date"]).alias("invoice_ts"),
        decimal_price(text["unit_price"]).alias("unit_price"),
        truncated_integer(text["customer_id"], "bigint").alias("customer_id"),
        text["country"].alias("country"),
    )


def write_report(df: DataFrame, path: str, *, single_file: bool = True) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV; spaces and quotes kept as they are."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("maxRecordsPerFile", 0 if single_file else LINES_PER_FILE)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A report folder written by :func:`write_report`, read back as text columns."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
