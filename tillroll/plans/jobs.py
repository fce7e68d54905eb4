"""Jobs over a folder of stored tables: ``job(spark, folder) -> DataFrame``.

Each job reads the tables it needs from ``folder`` (``<name>.parquet``) and
returns the lazy result of the report of the same name.  These are the entry
points a scheduler calls; the report functions they wrap take DataFrames.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll import runtime
from tillroll.operators import baskets, fifo, similarity
from tillroll.operators.ranking import materialize
from tillroll.plans import analytics, batch, changes, customer_models, forecasting, invoices, privacy, products, refunds, reports, star_schema
from tillroll.sources import extracts, landing, repair, workbooks
from tillroll.sources.csv_files import write_report
from tillroll.sources.ingest_table import ingest_to_table
from tillroll.sources.sales_table import load_archives, monthly_sales
from tillroll.sources.tables import read_csv_lines, read_invoice_lines, read_landing_log, read_table, read_workbook_archives
from tillroll.streaming import ingest as stream_ingest
from tillroll.streaming import lines as stream_lines

Job = Callable[[SparkSession, str], DataFrame]


def _over_lines(report: Callable[[DataFrame], DataFrame]) -> Job:
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return report(read_invoice_lines(spark, folder))

    job.__name__ = report.__name__
    job.__qualname__ = report.__name__
    job.__doc__ = report.__doc__
    return job


derive_line_columns = _over_lines(reports.derive_line_columns)
valid_sales = _over_lines(reports.valid_sales)
return_lines = _over_lines(reports.return_lines)
known_customer_sales = _over_lines(reports.known_customer_sales)
foreign_sales = _over_lines(reports.foreign_sales)
ingest_counts = _over_lines(reports.ingest_counts)


def invoice_list(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the distinct invoice numbers in ascending order as a CSV folder, and return them."""
    found = materialize(reports.invoice_list(read_invoice_lines(spark, folder)))
    write_report(found, out_dir or runtime.new_work_dir(spark, "invoice_list"), single_file=False)
    return found


def enriched_sales(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every known customer's sale lines with the customer's summary as a CSV folder, and return them.

    The result is as large as the lines, so no further copy of it is stored.
    """
    found = reports.enriched_sales(read_invoice_lines(spark, folder))
    write_report(found, out_dir or runtime.new_work_dir(spark, "enriched_sales"), single_file=False)
    return found


invoice_count = _over_lines(reports.invoice_count)
customer_count = _over_lines(reports.customer_count)
total_revenue = _over_lines(reports.total_revenue)
product_quantity = _over_lines(reports.product_quantity)
customer_spend = _over_lines(reports.customer_spend)
top_foreign_countries = _over_lines(reports.top_foreign_countries)
invoice_totals = _over_lines(reports.invoice_totals)
ticket_stats = _over_lines(reports.ticket_stats)
invoice_line_counts = _over_lines(reports.invoice_line_counts)
basket_stats = _over_lines(reports.basket_stats)
monthly_revenue = _over_lines(reports.monthly_revenue)
return_rate = _over_lines(reports.return_rate)
customer_summary = _over_lines(reports.customer_summary)
customer_ranking = _over_lines(reports.customer_ranking)
customer_line_rank = _over_lines(reports.customer_line_rank)
kpi_summary = _over_lines(reports.kpi_summary)


# ------------------------------------------------------------ landed extracts


def _over_csv_lines(step: Callable[[DataFrame], DataFrame]) -> Job:
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return step(read_csv_lines(spark, folder))

    job.__name__ = step.__name__
    job.__qualname__ = step.__name__
    job.__doc__ = step.__doc__
    return job


parse_csv_lines = _over_csv_lines(extracts.parse_csv_lines)
normalize_lines = _over_csv_lines(extracts.normalize_lines)
quarantine_csv_rows = _over_csv_lines(extracts.quarantine_csv_rows)


def ingest_csv_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Bring the typed line table in ``out_dir`` up to date with the landed extracts, and return its lines."""
    work = out_dir or runtime.new_work_dir(spark, "ingest")
    table = ingest_to_table(spark, read_csv_lines(spark, folder), f"{work}/table", f"{work}/quarantine")
    return table.select("file_path", "line_no", *reports.LINE_COLUMNS)


late_csv_lines = _over_csv_lines(extracts.late_csv_lines)
delivery_summary = _over_csv_lines(extracts.delivery_summary)


# ------------------------------------------------------------- workbook landing


def extract_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The first ``.xlsx`` member of each archive, or why there is none."""
    return workbooks.extract_workbooks(read_workbook_archives(spark, folder))


def read_workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the active sheet of each archive's workbook."""
    return workbooks.read_workbook_rows(read_workbook_archives(spark, folder))


def workbook_to_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV extract per archive and return its data-row count."""
    target = out_dir or runtime.new_work_dir(spark, "extracts")
    return workbooks.workbook_to_csv(read_workbook_archives(spark, folder), target)


def landed_extract_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the stored archives as CSV extracts and read them back as extract lines."""
    target = out_dir or runtime.new_work_dir(spark, "landed-lines")
    workbooks.workbook_to_csv(read_workbook_archives(spark, folder), target).count()
    return extracts.read_landed_lines(spark, target)


def pending_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives that still need landing."""
    return landing.pending_archives(read_workbook_archives(spark, folder), read_landing_log(spark, folder))


def land_archives(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Whole landing run over the stored archives and the earlier run log."""
    base = work_dir or runtime.new_work_dir(spark, "landing")
    return landing.land_archives(
        spark,
        read_workbook_archives(spark, folder),
        read_landing_log(spark, folder),
        f"{base}/extracts",
        f"{base}/log",
    )


def _daily_landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The daily archives, the log of their landing runs, and the lines of the extracts those wrote."""
    archives, log = (read_table(spark, folder, name) for name in ("daily_archives", "daily_landing_log"))
    return archives, log, read_csv_lines(spark, folder, "daily_csv_lines")


def extract_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are missing, added or different between each daily archive and its landed extract."""
    return repair.extract_reconciliation(*_daily_landing(spark, folder))


def repair_landing(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Check each daily archive's extract, and land again whatever is missing, outdated or damaged."""
    base = work_dir or runtime.new_work_dir(spark, "repair")
    return repair.repair_landing(spark, *_daily_landing(spark, folder), f"{base}/extracts", f"{base}/log")


def nightly_sales_update(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Load new and replaced daily archives into the sales table in ``work_dir``; return the monthly figures."""
    base = work_dir or runtime.new_work_dir(spark, "sales")
    load_archives(read_table(spark, folder, "daily_archives"), base)
    return monthly_sales(spark, base)


# ----------------------------------------------------------- further reports


country_month_revenue = _over_lines(analytics.country_month_revenue)
product_revenue_ranking = _over_lines(analytics.product_revenue_ranking)
top_products_per_country = _over_lines(analytics.top_products_per_country)
customer_monthly_spend = _over_lines(analytics.customer_monthly_spend)
returned_quantity_by_product = _over_lines(analytics.returned_quantity_by_product)
return_rate_by_country = _over_lines(analytics.return_rate_by_country)
return_rate_by_month = _over_lines(analytics.return_rate_by_month)
daily_revenue = _over_lines(analytics.daily_revenue)
hourly_sales_profile = _over_lines(analytics.hourly_sales_profile)
weekday_revenue = _over_lines(analytics.weekday_revenue)
month_over_month_growth = _over_lines(analytics.month_over_month_growth)
running_revenue_by_month = _over_lines(analytics.running_revenue_by_month)
basket_size_histogram = _over_lines(analytics.basket_size_histogram)
ticket_stats_by_country = _over_lines(analytics.ticket_stats_by_country)
anonymous_sales_share = _over_lines(analytics.anonymous_sales_share)
product_price_history = _over_lines(analytics.product_price_history)
price_anomalies = _over_lines(analytics.price_anomalies)
net_revenue_by_customer = _over_lines(analytics.net_revenue_by_customer)
net_revenue_by_month = _over_lines(analytics.net_revenue_by_month)
ticket_percentiles = _over_lines(analytics.ticket_percentiles)
customer_rfm = _over_lines(analytics.customer_rfm)
rfm_segments = _over_lines(analytics.rfm_segments)
first_purchase_cohorts = _over_lines(analytics.first_purchase_cohorts)
new_vs_returning_by_month = _over_lines(analytics.new_vs_returning_by_month)
inter_purchase_gaps = _over_lines(analytics.inter_purchase_gaps)
customer_churn_flags = _over_lines(analytics.customer_churn_flags)
pareto_customers = _over_lines(analytics.pareto_customers)
line_quality_report = _over_lines(analytics.line_quality_report)
line_class_counts = _over_lines(analytics.line_class_counts)
duplicate_lines = _over_lines(analytics.duplicate_lines)


def _written_table(found: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """``found`` written as a table, and read from there."""
    target = out_dir or runtime.new_work_dir(found.sparkSession, name)
    found.write.mode("overwrite").parquet(target)
    return found.sparkSession.read.schema(found.schema).parquet(target)


def dedupe_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines without exact duplicate rows as a table, and return that table."""
    return _written_table(analytics.dedupe_lines(read_invoice_lines(spark, folder)), "deduplicated-lines", out_dir)


def standardize_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines with one spelling per country and one name per stock code as a table, and return that table."""
    return _written_table(products.standardize_lines(read_invoice_lines(spark, folder)), "standardized-lines", out_dir)


def fill_missing_values(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines with gaps filled in from the other lines of their invoice as a table, and return that table."""
    return _written_table(invoices.fill_missing_values(read_invoice_lines(spark, folder)), "filled-lines", out_dir)


def invoice_documents(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write each invoice with its lines as one JSON document, and return the documents written.

    The files are compressed, since each document repeats the names of all its fields.
    """
    found = invoices.invoice_documents(read_invoice_lines(spark, folder))
    target = out_dir or runtime.new_work_dir(spark, "invoice-documents")
    found.write.mode("overwrite").option("ignoreNullFields", False).option("compression", "gzip").json(target)
    return spark.read.schema(found.schema).json(target)


def erase_inactive_customers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines and the landed extracts without the ids of inactive customers; return the extract lines."""
    base = out_dir or runtime.new_work_dir(spark, "erased")
    lines, csv_lines = read_invoice_lines(spark, folder), read_csv_lines(spark, folder)
    active = materialize(privacy.active_customers(lines, csv_lines))
    _written_table(privacy.erase_from_lines(lines, active), "erased-lines", f"{base}/invoice_lines")
    return _written_table(privacy.erase_from_extracts(csv_lines, active), "erased-extracts", f"{base}/csv_lines")


def missing_invoice_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in the invoice numbering of the landed daily extracts."""
    return invoices.missing_invoice_numbers(read_csv_lines(spark, folder, "daily_csv_lines"))


def build_star_schema(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines as a fact table with customer, product, country and calendar tables; one row per table."""
    return star_schema.build_star_schema(read_invoice_lines(spark, folder), out_dir or runtime.new_work_dir(spark, "star-schema"))


product_groups = _over_lines(products.product_groups)
product_categories = _over_lines(products.product_categories)
refund_price_check = _over_lines(refunds.refund_price_check)
returns_by_reason_code = _over_lines(refunds.returns_by_reason_code)
revenue_change_drivers = _over_lines(changes.revenue_change_drivers)
restated_revenue = _over_csv_lines(changes.restated_revenue)
description_variants = _over_lines(analytics.description_variants)
invoice_consistency_check = _over_lines(analytics.invoice_consistency_check)
customer_country_conflicts = _over_lines(analytics.customer_country_conflicts)
customer_country_history = _over_lines(analytics.customer_country_history)
approx_distinct_customers_by_month = _over_lines(analytics.approx_distinct_customers_by_month)
approx_invoice_count = _over_lines(analytics.approx_invoice_count)
approx_ticket_quantiles = _over_lines(analytics.approx_ticket_quantiles)
approx_top_products = _over_lines(analytics.approx_top_products)


# ------------------------------------------------------------------ batch job


def report_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Type the landed extracts and write the thirteen reports; one row per report."""
    target = out_dir or runtime.new_work_dir(spark, "reports")
    return batch.run_reports(_landed_lines(spark, folder), target, show_headline=True)


def _landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed invoice lines of the newest delivery of every landed extract."""
    return extracts.ingest_csv_lines(read_csv_lines(spark, folder))


# ------------------------------------------------------------------ streaming


def _stream_aggregate(spark: SparkSession, folder: str, build, keys: list[str], name: str) -> DataFrame:
    work = runtime.new_work_dir(spark, name)
    stream = stream_lines.read_line_stream(spark, folder, table="invoice_lines")
    return stream_lines.run_aggregate(spark, stream, build, keys, f"{work}/table", f"{work}/checkpoint")


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sale revenue kept up to date from the line stream."""
    return _stream_aggregate(
        spark, folder, stream_lines.monthly_revenue_stream, ["invoice_year", "invoice_month"], "stream-monthly"
    )


def stream_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sale revenue and lines per country kept up to date from the line stream."""
    return _stream_aggregate(spark, folder, stream_lines.country_revenue_stream, ["country"], "stream-country")


def stream_hourly_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sale revenue per event-time hour from the line stream, late lines included."""
    return _stream_aggregate(spark, folder, stream_lines.hourly_windows_stream, ["window_start"], "stream-hourly")


def stream_late_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly windows with a one-day watermark; lines arriving later are dropped."""
    work = runtime.new_work_dir(spark, "stream-late")
    stream = stream_lines.late_windows_stream(stream_lines.read_line_stream(spark, folder, table="invoice_lines"))
    return stream_lines.run_append(spark, stream, f"{work}/table", f"{work}/checkpoint")


def stream_dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The line stream with exact duplicates dropped, appended to a table."""
    work = runtime.new_work_dir(spark, "stream-dedup")
    stream = stream_lines.dedup_lines_stream(stream_lines.read_line_stream(spark, folder, table="invoice_lines"))
    return stream_lines.run_append(spark, stream, f"{work}/table", f"{work}/checkpoint")


def stream_ingest_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed extract lines streamed into the typed table, newest delivery per file."""
    work = runtime.new_work_dir(spark, "stream-ingest")
    stream = stream_lines.read_csv_line_stream(spark, folder, table="csv_lines")
    table = stream_ingest.run_ingest(
        spark, stream, f"{work}/table", f"{work}/quarantine", f"{work}/staging", f"{work}/checkpoint"
    )
    return table.select("file_path", "line_no", *reports.LINE_COLUMNS)


# ------------------------------------------------------------ basket analysis


product_pairs = _over_lines(baskets.top_pairs)
product_pairs.__name__ = "product_pairs"
frequent_itemsets = _over_lines(baskets.frequent_itemsets)
association_rules = _over_lines(baskets.association_rules)
similar_products = _over_lines(similarity.similar_products)
match_returns_to_sales = _over_lines(fifo.match_returns_to_sales)
product_recommendations = _over_lines(baskets.product_recommendations)
recommendation_backtest = _over_lines(baskets.recommendation_backtest)


# ---------------------------------------------------------------- forecasting


demand_forecast = _over_lines(forecasting.demand_forecast)
demand_forecast_backtest = _over_lines(forecasting.demand_forecast_backtest)
customer_segments = _over_lines(forecasting.customer_segments)


return_propensity = _over_lines(customer_models.return_propensity)
customer_lifetime_value = _over_lines(customer_models.customer_lifetime_value)
