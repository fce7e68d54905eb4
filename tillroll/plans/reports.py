"""The core invoice-line reports.

Each function takes the typed invoice lines (see ``sources.tables``) and
returns a lazy DataFrame.  Populations differ on purpose:

* invoice counts and the return rate use *all* lines, returns included;
* every money report and the customer count use *sale* lines
  (quantity > 0 and unit_price > 0), anonymous lines included unless the
  report is about customers;
* money is summed exactly as DECIMAL and rounded half up to pence once.

Ties are broken by the group keys ascending (nulls last) so that "best" rows
are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import (
    HOME_COUNTRY,
    LINE_COLUMNS,
    RETURN_PREFIX,
    is_return,
    is_sale,
    line_revenue,
    year_month_label,
)
from tillroll.functions.money import mean_half_up, pct_half_up, round_money
from tillroll.operators.ranking import with_global_rank
from tillroll.storage import stored

#: About 300 MB of summaries in memory.
BROADCAST_CUSTOMERS = 3_000_000

# ---------------------------------------------------------------- line views


def derive_line_columns(lines: DataFrame) -> DataFrame:
    """All lines plus exact signed revenue and calendar month and year."""
    return lines.select(
        *LINE_COLUMNS,
        line_revenue().alias("revenue"),
        F.month("invoice_ts").alias("invoice_month"),
        F.year("invoice_ts").alias("invoice_year"),
    )


def valid_sales(lines: DataFrame) -> DataFrame:
    """Sale lines: quantity and unit price both strictly positive."""
    return lines.filter(is_sale())


def return_lines(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Lines whose invoice number starts with the (case-sensitive) return prefix."""
    return lines.filter(is_return(prefix=prefix))


def known_customer_sales(lines: DataFrame) -> DataFrame:
    """Sale lines that name a customer."""
    return valid_sales(lines).filter(F.col("customer_id").isNotNull())


def foreign_sales(lines: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Sale lines outside ``home``; exact text, so case and spaces matter."""
    return valid_sales(lines).filter(F.col("country").isNotNull() & (F.col("country") != F.lit(home)))


# ------------------------------------------------------------------ counters


def ingest_counts(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """All, sale and return line counts in one pass."""
    return lines.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_sale()).alias("sale_rows"),
        F.count_if(is_return(prefix=prefix)).alias("return_rows"),
    )


def invoice_list(lines: DataFrame) -> DataFrame:
    """Distinct invoice numbers (null included once), ascending as text, null first."""
    return lines.select("invoice_no").distinct().orderBy(F.col("invoice_no").asc_nulls_first())


def invoice_count(lines: DataFrame) -> DataFrame:
    """Distinct invoice numbers over all lines; a null number is one invoice."""
    return lines.select("invoice_no").distinct().agg(F.count(F.lit(1)).alias("total_invoices"))


def customer_count(lines: DataFrame) -> DataFrame:
    """Distinct known customers with at least one sale line."""
    return known_customer_sales(lines).agg(F.count_distinct("customer_id").alias("unique_customers"))


def total_revenue(lines: DataFrame) -> DataFrame:
    """Gross sale revenue rounded to pence; null when there is no sale."""
    return valid_sales(lines).agg(round_money(F.sum(line_revenue())).alias("total_revenue"))


# ------------------------------------------------------------ grouped reports


def product_quantity(lines: DataFrame) -> DataFrame:
    """Units sold per exact (stock_code, description) pair, best sellers first."""
    return (
        valid_sales(lines)
        .groupBy("stock_code", "description")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
        .orderBy(
            F.col("total_quantity").desc(),
            F.col("stock_code").asc_nulls_last(),
            F.col("description").asc_nulls_last(),
        )
    )


def customer_spend(lines: DataFrame) -> DataFrame:
    """Rounded spend per known customer, biggest first."""
    return (
        known_customer_sales(lines)
        .groupBy("customer_id")
        .agg(round_money(F.sum(line_revenue())).alias("total_spend"))
        .orderBy(F.col("total_spend").desc(), F.col("customer_id").asc())
    )


def top_foreign_countries(lines: DataFrame, home: str = HOME_COUNTRY, k: int = 5) -> DataFrame:
    """The ``k`` countries outside ``home`` with the most rounded sale revenue.

    ``orderBy`` directly followed by ``limit`` plans as a distributed top-k
    (``TakeOrderedAndProject``), not a full sort.
    """
    return (
        foreign_sales(lines, home)
        .groupBy("country")
        .agg(round_money(F.sum(line_revenue())).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc(), F.col("country").asc())
        .limit(k)
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Sale revenue per invoice (null invoice number is one group), rounded to pence."""
    return valid_sales(lines).groupBy("invoice_no").agg(round_money(F.sum(line_revenue())).alias("invoice_total"))


def ticket_stats(lines: DataFrame) -> DataFrame:
    """Mean, min and max of the rounded invoice totals (rounded twice on purpose)."""
    return invoice_totals(lines).agg(
        mean_half_up(F.sum("invoice_total"), F.count("invoice_total")).alias("avg_ticket"),
        F.min("invoice_total").alias("min_ticket"),
        F.max("invoice_total").alias("max_ticket"),
    )


def invoice_line_counts(lines: DataFrame) -> DataFrame:
    """Sale lines with a stock code per sale invoice (lines, not units); may be 0."""
    return valid_sales(lines).groupBy("invoice_no").agg(F.count("stock_code").alias("line_count"))


def basket_stats(lines: DataFrame) -> DataFrame:
    """Min, max and mean coded lines per sale invoice."""
    return invoice_line_counts(lines).agg(
        F.min("line_count").alias("min_lines"),
        F.max("line_count").alias("max_lines"),
        mean_half_up(F.sum("line_count"), F.count("line_count")).alias("avg_lines"),
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Rounded sale revenue per (year, month), best month first (not by date)."""
    return (
        valid_sales(lines)
        .groupBy(
            F.year("invoice_ts").alias("invoice_year"),
            F.month("invoice_ts").alias("invoice_month"),
        )
        .agg(round_money(F.sum(line_revenue())).alias("total_revenue"))
        .orderBy(
            F.col("total_revenue").desc(),
            F.col("invoice_year").asc_nulls_last(),
            F.col("invoice_month").asc_nulls_last(),
        )
    )


def return_rate(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Return invoices as a percentage of all invoice numbers.

    One distinct pass over invoice numbers feeds both counts; returns stay in
    the denominator and are not matched to sales.
    """
    invoices = lines.select("invoice_no").distinct()
    return invoices.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.count_if(is_return(prefix=prefix)).alias("return_invoices"),
    ).select(
        "total_invoices",
        "return_invoices",
        pct_half_up("return_invoices", "total_invoices").alias("return_pct"),
    )


def customer_summary(lines: DataFrame) -> DataFrame:
    """Per known customer: rounded spend, sale lines with an invoice number, mean line revenue."""
    rev = line_revenue()
    return (
        known_customer_sales(lines)
        .groupBy("customer_id")
        .agg(
            round_money(F.sum(rev)).alias("total_spend"),
            F.count("invoice_no").alias("line_count"),
            mean_half_up(F.sum(rev), F.count(rev)).alias("avg_line_revenue"),
        )
    )


def enriched_sales(lines: DataFrame) -> DataFrame:
    """Every known-customer sale line with that customer's summary attached.

    The lines are moved once, to sort them; the summaries of up to ``BROADCAST_CUSTOMERS`` customers are then sent to
    every task.  More are joined by a shuffle, which can split a hot customer's partition.  The sort uses
    every column after customer_id so that range partitioning can spread one very large customer over several tasks.
    """
    columns = ["customer_id", "invoice_no", "stock_code", "description", "quantity", "unit_price"]
    order = [F.col(c).asc_nulls_last() for c in columns]
    sales = known_customer_sales(lines).select(columns)
    summary = stored(customer_summary(lines), "customer-summary")
    allowed = lines.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    if allowed and summary.count() <= BROADCAST_CUSTOMERS:
        sales, summary = sales.repartitionByRange(*order), F.broadcast(summary)
    found = sales.join(summary, "customer_id", "left").orderBy(*order)
    return found.select(*columns, line_revenue().alias("revenue"), "total_spend", "line_count", "avg_line_revenue")


def customer_ranking(lines: DataFrame) -> DataFrame:
    """Customer summary ranked by rounded spend: competition rank and row number."""
    ranked = with_global_rank(customer_summary(lines), "total_spend", ["customer_id"])
    return ranked.select(
        "customer_id",
        "total_spend",
        "line_count",
        "avg_line_revenue",
        F.col("rank").cast("int").alias("rank"),
        F.col("row_number").cast("int").alias("row_number"),
    ).orderBy("rank", "row_number")


def customer_line_rank(lines: DataFrame) -> DataFrame:
    """Customers ranked by number of sale lines, where ties are common."""
    counts = customer_summary(lines).select("customer_id", "line_count")
    ranked = with_global_rank(counts, "line_count", ["customer_id"])
    return ranked.select(
        "customer_id",
        "line_count",
        F.col("rank").cast("int").alias("rank"),
        F.col("row_number").cast("int").alias("row_number"),
    )


def kpi_summary(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """One row of headline figures, always exactly one row.

    The parts are one-row aggregates and top-1 rows.  They are stacked with
    ``unionByName`` (each part fills its own columns) and folded with ``max``,
    so no join is needed and an empty input still yields one row.
    """
    top_product = product_quantity(lines).limit(1).select(
        F.col("description").alias("top_product_description"),
        F.col("total_quantity").alias("top_product_quantity"),
    )
    top_customer = customer_spend(lines).limit(1).select(
        F.col("customer_id").alias("top_customer_id"),
        F.col("total_spend").alias("top_customer_spend"),
    )
    top_month = monthly_revenue(lines).limit(1).select(
        year_month_label("invoice_year", "invoice_month").alias("top_month"),
        F.col("total_revenue").alias("top_month_revenue"),
    )
    # One pass over sale lines for the customer count and revenue, and one
    # per-invoice rollup for both ticket and basket statistics.
    sales = valid_sales(lines).agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        round_money(F.sum(line_revenue())).alias("total_revenue"),
    )
    per_invoice = valid_sales(lines).groupBy("invoice_no").agg(
        round_money(F.sum(line_revenue())).alias("_total"),
        F.count("stock_code").alias("_lines"),
    )
    invoice_stats = per_invoice.agg(
        mean_half_up(F.sum("_total"), F.count("_total")).alias("avg_ticket"),
        F.min("_lines").alias("min_lines"),
        F.max("_lines").alias("max_lines"),
        mean_half_up(F.sum("_lines"), F.count("_lines")).alias("avg_lines"),
    )
    invoices = return_rate(lines, prefix).select("total_invoices", "return_pct")
    parts = [invoices, sales, top_product, top_customer, invoice_stats, top_month]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    columns = [
        ("total_invoices", "bigint"),
        ("unique_customers", "bigint"),
        ("total_revenue", "decimal(38,2)"),
        ("top_product_description", "string"),
        ("top_product_quantity", "bigint"),
        ("top_customer_id", "bigint"),
        ("top_customer_spend", "decimal(38,2)"),
        ("avg_ticket", "decimal(38,2)"),
        ("min_lines", "bigint"),
        ("max_lines", "bigint"),
        ("avg_lines", "decimal(38,2)"),
        ("top_month", "string"),
        ("top_month_revenue", "decimal(38,2)"),
        ("return_pct", "decimal(5,2)"),
    ]
    folded = stacked.agg(*[F.max(n).cast(t).alias(n) for n, t in columns])
    return folded.select(
        *[
            F.coalesce(F.col(n), F.lit(0)).alias(n) if n in ("total_invoices", "unique_customers") else F.col(n)
            for n, _ in columns
        ]
    )
