"""Further sales, returns, customer and data-quality reports.

Same conventions as ``plans.reports``: sale lines have quantity > 0 and
unit_price > 0, return invoices start with upper-case ``C``, money is summed
exactly and rounded half up once.  Heavy keys are pre-aggregated before any
per-key window (for example a customer's distinct purchase days, or a
product's distinct prices), so one very large customer or product never
puts its raw lines into a single task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lines import (
    LINE_COLUMNS,
    RETURN_PREFIX,
    is_return,
    is_sale,
    line_revenue,
    year_month_label,
)
from tillroll.functions.money import half_up_quotient, mean_half_up, pct_half_up, round_money
from tillroll.operators.ranking import materialize, ntile_of, with_global_rank, with_global_row_number, with_neighbour
from tillroll.plans.reports import invoice_line_counts, invoice_totals, known_customer_sales, valid_sales

AS_OF = dt.date(2024, 1, 1)


def _revenue_sum() -> Column:
    return round_money(F.sum(line_revenue()))


def _dated_sales(lines: DataFrame) -> DataFrame:
    return valid_sales(lines).filter(F.col("invoice_ts").isNotNull())


def _sales_profile(lines: DataFrame, key: Column) -> DataFrame:
    """Rounded revenue, distinct non-null invoices and lines per ``key`` of dated sale lines."""
    return _dated_sales(lines).groupBy(key).agg(
        _revenue_sum().alias("total_revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
    )


def _null_as_value_distinct(c: str) -> Column:
    """Distinct values of ``c`` where null counts as one value."""
    return F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def _month_index(ts: str = "invoice_ts") -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _index_label(idx: Column) -> Column:
    return year_month_label(F.call_function("div", idx, F.lit(12)), idx - F.call_function("div", idx, F.lit(12)) * 12 + 1)


# ------------------------------------------------------------- sales reports


def country_month_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, distinct invoices and lines per (country, year, month) of sale lines."""
    return valid_sales(lines).groupBy(
        "country",
        F.year("invoice_ts").alias("invoice_year"),
        F.month("invoice_ts").alias("invoice_month"),
    ).agg(
        _revenue_sum().alias("total_revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
    )


def product_revenue_ranking(lines: DataFrame) -> DataFrame:
    """Revenue and units per stock code (descriptions merged), with a competition rank."""
    per_code = (
        valid_sales(lines)
        .filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(_revenue_sum().alias("total_revenue"), F.sum("quantity").cast("bigint").alias("total_quantity"))
    )
    ranked = with_global_rank(per_code, "total_revenue", ["stock_code"], rank_output="revenue_rank")
    return ranked.select(
        "stock_code", "total_revenue", "total_quantity", F.col("revenue_rank").cast("int").alias("revenue_rank")
    )


def top_products_per_country(lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` stock codes with most units in each country.

    Units are summed per (country, code) first, so the per-country window
    sees one row per code, never raw lines.
    """
    per_code = (
        valid_sales(lines)
        .filter(F.col("country").isNotNull() & F.col("stock_code").isNotNull())
        .groupBy("country", "stock_code")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    )
    w = Window.partitionBy("country").orderBy(F.col("total_quantity").desc(), F.col("stock_code").asc())
    return (
        per_code.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
        .select("country", "position", "stock_code", "total_quantity")
    )


def customer_monthly_spend(lines: DataFrame) -> DataFrame:
    """Spend, distinct invoices and lines per known customer and month."""
    return known_customer_sales(lines).groupBy(
        "customer_id",
        F.year("invoice_ts").alias("invoice_year"),
        F.month("invoice_ts").alias("invoice_month"),
    ).agg(
        _revenue_sum().alias("spend"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
    )


def returned_quantity_by_product(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Units and value returned per stock code, from return-invoice lines with negative quantity."""
    rev = line_revenue()
    returns = lines.filter(is_return(prefix=prefix) & (F.col("quantity") < 0))
    return returns.groupBy("stock_code").agg(
        (-F.sum("quantity")).cast("bigint").alias("returned_units"),
        round_money(-F.sum(F.when(F.col("unit_price").isNotNull(), rev))).alias("returned_value"),
        F.count(F.lit(1)).alias("return_lines"),
        F.count_distinct("invoice_no").alias("return_invoices"),
    )


def _return_rate_by(lines: DataFrame, keys: list[Column], names: list[str], prefix: str) -> DataFrame:
    """Share of return invoice numbers per group; one distinct pass over (group, invoice)."""
    pairs = lines.select(*keys, "invoice_no").distinct()
    return pairs.groupBy(*names).agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.count_if(is_return(prefix=prefix)).alias("return_invoices"),
    ).select(*names, "total_invoices", "return_invoices", pct_half_up("return_invoices", "total_invoices").alias("return_pct"))


def return_rate_by_country(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Return invoice share per country text; an invoice under two countries counts in both."""
    return _return_rate_by(lines, [F.col("country")], ["country"], prefix)


def return_rate_by_month(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Return invoice share per calendar month of the line time."""
    keys = [F.year("invoice_ts").alias("invoice_year"), F.month("invoice_ts").alias("invoice_month")]
    return _return_rate_by(lines, keys, ["invoice_year", "invoice_month"], prefix)


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, invoices and lines per calendar day with sales."""
    return _sales_profile(lines, F.to_date("invoice_ts").alias("sale_date"))


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    """Revenue, invoices and lines per hour of day over the whole period."""
    return _sales_profile(lines, F.hour("invoice_ts").cast("int").alias("hour"))


def weekday_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, invoices and lines per weekday, 1 = Monday to 7 = Sunday."""
    return _sales_profile(lines, (F.weekday("invoice_ts") + 1).cast("int").alias("weekday"))


def month_over_month_growth(lines: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue and the change in percent."""
    monthly = _dated_sales(lines).groupBy(_month_index().alias("_idx")).agg(_revenue_sum().alias("total_revenue"))
    prev = monthly.select((F.col("_idx") + 1).alias("_idx"), F.col("total_revenue").alias("prev_revenue"))
    joined = monthly.join(prev, "_idx", "left")
    return joined.select(
        F.call_function("div", F.col("_idx"), F.lit(12)).cast("int").alias("invoice_year"),
        (F.col("_idx") - F.call_function("div", F.col("_idx"), F.lit(12)) * 12 + 1).cast("int").alias("invoice_month"),
        "total_revenue",
        "prev_revenue",
        half_up_quotient((F.col("total_revenue") - F.col("prev_revenue")) * F.lit(100), F.col("prev_revenue")).alias(
            "growth_pct"
        ),
    )


def running_revenue_by_month(lines: DataFrame) -> DataFrame:
    """Monthly revenue with the running total in calendar order.

    The window runs over the monthly aggregate, one row per calendar month.
    """
    monthly = _dated_sales(lines).groupBy(
        F.year("invoice_ts").alias("invoice_year"), F.month("invoice_ts").alias("invoice_month")
    ).agg(_revenue_sum().alias("total_revenue"))
    w = Window.orderBy("invoice_year", "invoice_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_revenue", F.sum("total_revenue").over(w).cast("decimal(38,2)"))


def basket_size_histogram(lines: DataFrame) -> DataFrame:
    """Number of sale invoices per count of coded lines."""
    return invoice_line_counts(lines).groupBy("line_count").agg(F.count(F.lit(1)).alias("invoices"))


def ticket_stats_by_country(lines: DataFrame) -> DataFrame:
    """Invoice count and mean, min and max rounded invoice total per country."""
    tickets = (
        valid_sales(lines)
        .filter(F.col("invoice_no").isNotNull())
        .groupBy("country", "invoice_no")
        .agg(_revenue_sum().alias("ticket"))
    )
    return tickets.groupBy("country").agg(
        F.count(F.lit(1)).alias("invoices"),
        mean_half_up(F.sum("ticket"), F.count("ticket")).alias("avg_ticket"),
        F.min("ticket").alias("min_ticket"),
        F.max("ticket").alias("max_ticket"),
    )


def anonymous_sales_share(lines: DataFrame) -> DataFrame:
    """Share of sale revenue and lines without a customer."""
    rev = line_revenue()
    anonymous = F.col("customer_id").isNull()
    sums = valid_sales(lines).agg(
        F.count_if(anonymous).alias("anonymous_lines"),
        F.count(F.lit(1)).alias("total_lines"),
        F.sum(F.when(anonymous, rev).otherwise(F.lit(0).cast("decimal(29,4)"))).alias("_anon"),
        F.sum(rev).alias("_total"),
    )
    return sums.select(
        "anonymous_lines",
        "total_lines",
        round_money("_anon").alias("anonymous_revenue"),
        round_money("_total").alias("total_revenue"),
        pct_half_up(F.col("_anon"), F.col("_total")).alias("anonymous_pct"),
    )


def product_price_history(lines: DataFrame) -> DataFrame:
    """Each (stock code, price) sold at, with first and last time seen and line count."""
    return (
        _dated_sales(lines)
        .filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "unit_price")
        .agg(
            F.min("invoice_ts").alias("first_seen"),
            F.max("invoice_ts").alias("last_seen"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def median_price_per_code(sales: DataFrame) -> DataFrame:
    """Exact median unit price per stock code (mean of the two middle values when even).

    Lines are first counted per (code, price); the cumulative counts over a
    code's distinct prices locate the middle positions, so the window never
    holds raw lines.
    """
    counts = sales.groupBy("stock_code", "unit_price").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("stock_code").orderBy("unit_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(
        "stock_code",
        "unit_price",
        F.sum("_n").over(w).alias("_upto"),
        F.sum("_n").over(Window.partitionBy("stock_code")).alias("_total"),
        "_n",
    )
    lo = F.call_function("div", F.col("_total") + 1, F.lit(2))
    hi = F.call_function("div", F.col("_total"), F.lit(2)) + 1

    def covers(k: Column) -> Column:
        return (F.col("_upto") - F.col("_n") < k) & (k <= F.col("_upto"))

    mid = cum.groupBy("stock_code").agg(
        F.max(F.when(covers(lo), F.col("unit_price"))).alias("_lo"),
        F.max(F.when(covers(hi), F.col("unit_price"))).alias("_hi"),
    )
    return mid.select(
        "stock_code",
        ((F.col("_lo") + F.col("_hi")) * F.lit(0.5).cast("decimal(1,1)")).cast("decimal(19,5)").alias("median_price"),
    )


def price_anomalies(lines: DataFrame, factor: int = 3) -> DataFrame:
    """Sale lines priced more than ``factor`` times above or below their product's median."""
    sales = valid_sales(lines).filter(F.col("stock_code").isNotNull())
    # Stored first, so that the join can split a popular code's partition.
    medians = materialize(median_price_per_code(sales))
    joined = sales.join(medians, "stock_code")
    far = (F.col("unit_price") > F.col("median_price") * factor) | (F.col("unit_price") * factor < F.col("median_price"))
    return joined.filter(far).select("invoice_no", "stock_code", "invoice_ts", "unit_price", "median_price")


def net_revenue_by_customer(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Per known customer: gross sales, value of returned goods and the net."""
    rev = line_revenue()
    sale = is_sale()
    ret = is_return(prefix=prefix) & (F.col("quantity") < 0) & (F.col("unit_price") > 0)
    known = lines.filter(F.col("customer_id").isNotNull() & (sale | F.coalesce(ret, F.lit(False))))
    sums = known.groupBy("customer_id").agg(
        F.sum(F.when(sale, rev)).alias("_sales"),
        F.sum(F.when(ret, rev)).alias("_returns"),
    )
    zero = F.lit(0).cast("decimal(38,2)")
    gross = F.coalesce(round_money("_sales"), zero)
    returned = F.coalesce(round_money(-F.col("_returns")), zero)
    return sums.select(
        "customer_id",
        gross.alias("gross_sales"),
        returned.alias("returns_value"),
        (gross - returned).cast("decimal(38,2)").alias("net_revenue"),
    )


def net_revenue_by_month(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Per calendar month: gross sales, value of returned goods and the net.

    Sales are sale lines; returned goods are return-invoice lines with a
    negative quantity and a positive price, valued at their price.  A null
    time forms its own month.
    """
    rev = line_revenue()
    sale = is_sale()
    ret = is_return(prefix=prefix) & (F.col("quantity") < 0) & (F.col("unit_price") > 0)
    sums = lines.filter(sale | ret).groupBy(
        F.year("invoice_ts").alias("invoice_year"), F.month("invoice_ts").alias("invoice_month")
    ).agg(F.sum(F.when(sale, rev)).alias("_sales"), F.sum(F.when(ret, rev)).alias("_returns"))
    zero = F.lit(0).cast("decimal(38,2)")
    gross = F.coalesce(round_money("_sales"), zero)
    returned = F.coalesce(round_money(-F.col("_returns")), zero)
    return sums.select(
        "invoice_year",
        "invoice_month",
        gross.alias("gross_sales"),
        returned.alias("returns_value"),
        (gross - returned).cast("decimal(38,2)").alias("net_revenue"),
    )


def ticket_percentiles(lines: DataFrame, percents: tuple[int, ...] = (25, 50, 75, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of the rounded invoice totals.

    Totals are counted per distinct value and ordered globally with running
    counts (no single-task sort); the p-th percentile is the first value whose
    running count reaches ceil(p * n / 100).
    """
    counts = invoice_totals(lines).groupBy("invoice_total").agg(F.count(F.lit(1)).alias("_n"))
    ordered = with_global_row_number(
        counts, [("invoice_total", True)], output="_pos", running_sum="_n", running_output="_upto", total_output="_all"
    )
    picks = []
    for p in percents:
        target = F.call_function("div", F.col("_all") * p + 99, F.lit(100))
        hit = (F.col("_upto") - F.col("_n") < target) & (target <= F.col("_upto"))
        picks.append(F.max(F.when(hit, F.col("invoice_total"))).cast("decimal(38,2)").alias(f"p{p}"))
    return ordered.agg(*picks)


# --------------------------------------------------------- customer behaviour


def customer_rfm(lines: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency (days to ``as_of``), frequency (distinct invoices) and money per known customer."""
    per_customer = known_customer_sales(lines).groupBy("customer_id").agg(
        F.max(F.to_date("invoice_ts")).alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        _revenue_sum().alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        "last_purchase",
        F.datediff(F.lit(as_of), F.col("last_purchase")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_segments(lines: DataFrame, as_of: dt.date = AS_OF, groups: int = 5) -> DataFrame:
    """Quintile scores 1..5 on recency, frequency and money, and the 3-digit segment.

    The per-customer measures are stored once; each score is an independent
    global ordering of that small table, joined back on customer_id.
    """
    rfm = materialize(customer_rfm(lines, as_of).filter(F.col("recency_days").isNotNull()))
    scored = rfm.select("customer_id")
    for measure, ascending, out in (
        ("recency_days", False, "r_score"),
        ("frequency", True, "f_score"),
        ("monetary", True, "m_score"),
    ):
        ordered = with_global_row_number(
            rfm.select("customer_id", measure),
            [(measure, ascending), ("customer_id", True)],
            output="_pos",
            total_output="_all",
        )
        scored = scored.join(ordered.select("customer_id", ntile_of("_pos", "_all", groups).alias(out)), "customer_id")
    return scored.select(
        "customer_id",
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias(
            "segment"
        ),
    )


def _customer_months(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (customer, month index) with sales, and each customer's first month index."""
    dated = known_customer_sales(lines).filter(F.col("invoice_ts").isNotNull())
    active = dated.select("customer_id", _month_index().alias("_month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("_month").alias("_first"))
    return active, first


def first_purchase_cohorts(lines: DataFrame) -> DataFrame:
    """Active customers per (first-purchase month, later month)."""
    active, first = _customer_months(lines)
    joined = active.join(first, "customer_id")
    return joined.groupBy("_first", "_month").agg(F.count(F.lit(1)).alias("active_customers")).select(
        _index_label(F.col("_first")).alias("cohort_month"),
        _index_label(F.col("_month")).alias("activity_month"),
        (F.col("_month") - F.col("_first")).cast("int").alias("months_since"),
        "active_customers",
    )


def new_vs_returning_by_month(lines: DataFrame) -> DataFrame:
    """Per month: customers buying for the first time and customers who bought before."""
    active, first = _customer_months(lines)
    joined = active.join(first, "customer_id")
    return joined.groupBy("_month").agg(
        F.count_if(F.col("_month") == F.col("_first")).alias("new_customers"),
        F.count_if(F.col("_month") > F.col("_first")).alias("returning_customers"),
    ).select(_index_label(F.col("_month")).alias("month"), "new_customers", "returning_customers")


def inter_purchase_gaps(lines: DataFrame) -> DataFrame:
    """Spacing in days between a known customer's distinct purchase dates."""
    days = (
        known_customer_sales(lines)
        .filter(F.col("invoice_ts").isNotNull())
        .select("customer_id", F.to_date("invoice_ts").alias("_day"))
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("_day")
    gaps = days.withColumn("_gap", F.datediff(F.col("_day"), F.lag("_day").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("_gap").cast("int").alias("min_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"),
        F.datediff(F.max("_day"), F.min("_day")).alias("_span"),
    )
    return per.filter(F.col("purchase_days") >= 2).select(
        "customer_id",
        "purchase_days",
        "min_gap_days",
        "max_gap_days",
        (F.col("_span").cast("double") / (F.col("purchase_days") - 1).cast("double")).alias("mean_gap_days"),
    )


def customer_churn_flags(lines: DataFrame, as_of: dt.date = AS_OF, window_days: int = 90) -> DataFrame:
    """Known customers with no purchase in the ``window_days`` days before ``as_of``."""
    last = (
        known_customer_sales(lines)
        .filter(F.col("invoice_ts").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(F.to_date("invoice_ts")).alias("last_purchase"))
    )
    days = F.datediff(F.lit(as_of), F.col("last_purchase")).cast("int")
    return last.select("customer_id", "last_purchase", days.alias("days_since"), (days > window_days).alias("churned"))


def pareto_customers(lines: DataFrame) -> DataFrame:
    """Cumulative share of known-customer spend, biggest customers first."""
    spend = (
        known_customer_sales(lines)
        .groupBy("customer_id")
        .agg(_revenue_sum().alias("total_spend"))
    )
    ordered = with_global_row_number(
        spend,
        [("total_spend", False), ("customer_id", True)],
        output="position",
        running_sum="total_spend",
        running_output="_upto",
        total_output="_all",
    )
    return ordered.select(
        "customer_id",
        "total_spend",
        "position",
        (F.col("_upto").cast("double") / F.col("_all").cast("double")).alias("cumulative_share"),
    )


# --------------------------------------------------------------- data quality


def line_quality_report(lines: DataFrame) -> DataFrame:
    """Per column: total rows, nulls and distinct non-null values.

    Each column is counted by value on its own, so a task passes on one row for each value it has met.
    """

    def profile(c: str) -> DataFrame:
        values = lines.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            F.lit(c).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_values"),
        )

    return reduce(DataFrame.unionByName, map(profile, LINE_COLUMNS))


def line_class_counts(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Lines that are sales only, returns only, both or neither."""
    sale, ret = is_sale(), is_return(prefix=prefix)
    cls = (
        F.when(sale & ret, F.lit("both"))
        .when(sale, F.lit("sale"))
        .when(ret, F.lit("return"))
        .otherwise(F.lit("neither"))
    )
    return lines.groupBy(cls.alias("line_class")).agg(F.count(F.lit(1)).alias("lines"))


def _copies_together(lines: DataFrame) -> DataFrame:
    """The lines with identical ones in one partition.

    Few lines have copies, so combining them before the shuffle would only fill the memory of the tasks that read them.
    """
    return lines.select(*LINE_COLUMNS).repartition(*LINE_COLUMNS)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of identical lines (null equal to null) with more than one copy."""
    return _copies_together(lines).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """The lines with exact duplicate rows removed."""
    return _copies_together(lines).distinct()


def _main_value(value: str, count: str) -> Column:
    """The value with the largest count, ties broken by the smallest text."""
    return F.min_by(F.col(value), F.struct((-F.col(count)).alias("n"), F.col(value).alias("v")))


def description_variants(lines: DataFrame) -> DataFrame:
    """Stock codes with more than one exact description, and the most common one."""
    counts = (
        lines.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_code = counts.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("variants"),
        _main_value("description", "_n").alias("main_description"),
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("description").alias("v"))).alias("_best"),
        F.sum("_n").alias("_rows"),
    )
    return per_code.filter(F.col("variants") >= 2).select(
        "stock_code",
        "variants",
        "main_description",
        ((-F.col("_best.n")).cast("double") / F.col("_rows").cast("double")).alias("main_share"),
    )


def invoice_consistency_check(lines: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer, country or time."""
    per = lines.filter(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        _null_as_value_distinct("customer_id").alias("customers"),
        _null_as_value_distinct("country").alias("countries"),
        _null_as_value_distinct("invoice_ts").alias("timestamps"),
    )
    return per.filter((F.col("customers") > 1) | (F.col("countries") > 1) | (F.col("timestamps") > 1)).select(
        "invoice_no",
        F.col("customers").cast("bigint"),
        F.col("countries").cast("bigint"),
        F.col("timestamps").cast("bigint"),
    )


def customer_country_conflicts(lines: DataFrame) -> DataFrame:
    """Known customers seen under more than one country text, with their main country."""
    counts = (
        lines.filter(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per = counts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("countries"),
        _main_value("country", "_n").alias("main_country"),
    )
    return per.filter(F.col("countries") >= 2)


def customer_country_history(lines: DataFrame) -> DataFrame:
    """Periods in which each known customer bought from one country, for joining sales to the country valid then.

    Country text counts without case and surrounding spaces.  At one time, the
    country on most of the customer's lines holds, ties to the smallest text.
    ``valid_to`` is the start of the customer's next period, null for the last.
    """
    country = F.upper(F.trim("country")).alias("country")
    counts = (
        lines.filter(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull() & F.col("country").isNotNull())
        .groupBy("customer_id", "invoice_ts", country)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    key = ["customer_id", "invoice_ts"]
    held = counts.groupBy(*key).agg(_main_value("country", "_n").alias("country"))
    before = with_neighbour(held, key, ["customer_id", "country"], "_before")
    same = (F.col("_before.customer_id") == F.col("customer_id")) & (F.col("_before.country") == F.col("country"))
    starts = before.filter(~F.coalesce(same, F.lit(False))).drop("_before")
    return with_neighbour(starts, key, key, "_after", following=True).select(
        "customer_id",
        F.col("invoice_ts").alias("valid_from"),
        F.when(F.col("_after.customer_id") == F.col("customer_id"), F.col("_after.invoice_ts")).alias("valid_to"),
        "country",
    )


# ----------------------------------------------------------- approximations


def approx_distinct_customers_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct known customers per month (relative error ~rsd)."""
    dated = known_customer_sales(lines).filter(F.col("invoice_ts").isNotNull())
    return dated.groupBy(
        F.year("invoice_ts").alias("invoice_year"), F.month("invoice_ts").alias("invoice_month")
    ).agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate"))


def approx_invoice_count(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null invoice numbers."""
    return lines.agg(F.approx_count_distinct("invoice_no", rsd).cast("bigint").alias("invoices_estimate"))


def approx_ticket_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of invoice totals with rank error about n / accuracy."""
    totals = invoice_totals(lines).select(F.col("invoice_total").cast("double").alias("t"))
    q = totals.agg(F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Stock codes on at least ``share`` of the coded sale lines, with line counts.

    Counting per code is a grouped count with map-side combining: the shuffle
    carries at most one row per code and task, so the counts are exact at
    the cost of an approximation.  The total is a scalar subquery.
    """
    coded = valid_sales(lines).filter(F.col("stock_code").isNotNull())
    counts = coded.groupBy("stock_code").agg(F.count(F.lit(1)).alias("estimated_lines"))
    total = coded.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("estimated_lines") >= total * share).select("stock_code", "estimated_lines")
