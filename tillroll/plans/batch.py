"""The whole report job: typed lines in, thirteen headed CSV reports out.

Run it with ``python -m tillroll.plans.batch --input PATH --output DIR``.
The input is either a folder of stored tables holding ``csv_lines`` (landed
extract lines, typed by the ingest rules) or a CSV file or folder with the
extract header.  The typed lines are persisted once and shared by every
report; each report's rows are counted while they are written.
"""

from __future__ import annotations

import argparse
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.functions.lines import HOME_COUNTRY, RETURN_PREFIX
from tillroll.plans import reports
from tillroll.sources.csv_files import write_report
from tillroll.sources.extracts import ingest_csv_lines, read_landed_lines
from tillroll.sources.tables import read_csv_lines, table_path

# (report name, single part file, builder)
ReportSpec = tuple[str, bool, Callable[[DataFrame], DataFrame]]


def report_specs(home: str = HOME_COUNTRY, prefix: str = RETURN_PREFIX, k: int = 5) -> list[ReportSpec]:
    return [
        ("invoice_list", False, reports.invoice_list),
        ("invoice_count", True, reports.invoice_count),
        ("customer_count", True, reports.customer_count),
        ("total_revenue", True, reports.total_revenue),
        ("product_quantity", False, reports.product_quantity),
        ("customer_spend", False, reports.customer_spend),
        ("top_foreign_countries", True, lambda df: reports.top_foreign_countries(df, home, k)),
        ("ticket_stats", True, reports.ticket_stats),
        ("basket_stats", True, reports.basket_stats),
        ("monthly_revenue", True, reports.monthly_revenue),
        ("return_rate", True, lambda df: reports.return_rate(df, prefix)),
        ("enriched_sales", False, reports.enriched_sales),
        ("customer_ranking", False, reports.customer_ranking),
    ]


def format_headline(row) -> str:
    """Headline figures of :func:`reports.kpi_summary` as text, money as plain decimals."""
    def money(v):
        return "-" if v is None else f"{v:,.2f}"

    return "\n".join(
        [
            f"invoices           {row.total_invoices:,}",
            f"customers          {row.unique_customers:,}",
            f"revenue            {money(row.total_revenue)}",
            f"best product       {row.top_product_description} ({row.top_product_quantity} units)",
            f"best customer      {row.top_customer_id} ({money(row.top_customer_spend)})",
            f"average ticket     {money(row.avg_ticket)}",
            f"lines per invoice  min {row.min_lines} max {row.max_lines} mean {row.avg_lines}",
            f"best month         {row.top_month} ({money(row.top_month_revenue)})",
            f"return share       {row.return_pct}%",
        ]
    )


def run_reports(
    lines: DataFrame,
    out_dir: str,
    *,
    home: str = HOME_COUNTRY,
    prefix: str = RETURN_PREFIX,
    k: int = 5,
    show_headline: bool = True,
    parallel: int = 4,
) -> DataFrame:
    """Write the thirteen reports under ``out_dir``; return (report, rows).

    ``lines`` is persisted for the duration of the run and released after.
    The reports are independent Spark jobs, submitted ``parallel`` at a time
    so that small reports fill the cluster while large ones finish.
    """
    spark = lines.sparkSession
    typed = lines.select(*reports.LINE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)

    def write_one(spec: ReportSpec) -> tuple[str, int]:
        name, single, build = spec
        written = Observation(name)
        report = build(typed).observe(written, F.count(F.lit(1)).alias("rows"))
        write_report(report, f"{out_dir.rstrip('/')}/{name}", single_file=single)
        return name, written.get["rows"]

    try:
        typed.count()
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            counts = list(pool.map(write_one, report_specs(home, prefix, k)))
        if show_headline:
            print(format_headline(reports.kpi_summary(typed, prefix).first()))
    finally:
        typed.unpersist()
    return spark.createDataFrame(counts, "report string, rows bigint")


def load_lines(spark: SparkSession, source: str, source_format: str = "auto") -> DataFrame:
    """Typed lines from a folder of stored tables (``csv_lines``) or from CSV files.

    ``source_format`` is ``tables``, ``csv`` or ``auto`` (tables when the
    folder holds ``csv_lines.parquet``).  CSV files follow the ingest rules too:
    each is read by its own header, and malformed lines are left out.
    """
    if source_format == "auto":
        found = runtime.read_parquet_if_exists(spark, table_path(source, "csv_lines"))
        source_format = "tables" if found is not None else "csv"
    found = read_csv_lines(spark, source) if source_format == "tables" else read_landed_lines(spark, source, single_files=True)
    return ingest_csv_lines(found).select(*reports.LINE_COLUMNS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Write the invoice-line reports as CSV folders.")
    parser.add_argument("--input", required=True, help="table folder with csv_lines, or CSV file/folder")
    parser.add_argument("--output", required=True, help="folder that receives one CSV folder per report")
    parser.add_argument("--home", default=HOME_COUNTRY, help="home country left out of the foreign top-k")
    parser.add_argument("--prefix", default=RETURN_PREFIX, help="invoice prefix of return invoices")
    parser.add_argument("--k", type=int, default=5, help="number of foreign countries to keep")
    parser.add_argument("--format", default="auto", choices=["auto", "tables", "csv"], help="kind of input")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tillroll-reports").getOrCreate()
    lines = load_lines(spark, args.input, args.format)
    result = run_reports(lines, args.output, home=args.home, prefix=args.prefix, k=args.k)
    for row in result.collect():
        print(f"{row.report:24s}{row.rows:>12,}")


if __name__ == "__main__":
    main()
