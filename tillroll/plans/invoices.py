"""Reports and repairs that look at an invoice's lines, or at all invoice numbers, together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import line_revenue
from tillroll.functions.money import round_money
from tillroll.operators.ranking import with_neighbour
from tillroll.plans.products import most_frequent
from tillroll.sources.extracts import latest_deliveries, parse_csv_lines
from tillroll.storage import stored

SHARED_BY_INVOICE = ["customer_id", "country", "invoice_ts"]


def fill_missing_values(lines: DataFrame) -> DataFrame:
    """All lines, with missing customers, countries and times taken from the other lines of the same invoice.

    The value on most of the invoice's lines counts, ties to the smallest.  ``filled`` tells how many of
    the three were filled.  Lines without an invoice number, and values that no line of the invoice has,
    stay null.  Only lines with a gap are joined; all others pass through.  The lines are first counted by
    their invoice and its three values, which mostly leaves one row for each invoice.
    """
    gap = F.col("invoice_no").isNotNull() & reduce(lambda a, b: a | b, (F.col(c).isNull() for c in SHARED_BY_INVOICE))
    open_lines = lines.filter(gap)
    counted = lines.filter(F.col("invoice_no").isNotNull()).groupBy("invoice_no", *SHARED_BY_INVOICE).agg(F.count("*").alias("_lines"))
    gaps = stored(open_lines.select("invoice_no").distinct(), "invoices-with-gaps")
    known = stored(counted.join(gaps, "invoice_no", "left_semi"), "values-by-invoice")
    for c in SHARED_BY_INVOICE:
        found = most_frequent(known.filter(F.col(c).isNotNull()), "invoice_no", c, f"_{c}", F.sum("_lines"))
        gaps = gaps.join(found, "invoice_no", "left")
    open_lines = open_lines.join(stored(gaps, "values-for-gaps"), "invoice_no", "left")
    values = [F.coalesce(c, f"_{c}").alias(c) if c in SHARED_BY_INVOICE else F.col(c) for c in lines.columns]
    filled = sum((F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in SHARED_BY_INVOICE)
    return open_lines.select(*values, filled.alias("filled")).unionByName(lines.filter(~gap).withColumn("filled", F.lit(0)))


def missing_invoice_numbers(csv_lines: DataFrame) -> DataFrame:
    """Unbroken runs of invoice numbers that no landed line has, between the smallest and the greatest one.

    Sales, returns and adjustments share one numbering, so a leading letter is left out.
    Only the newest delivery of each file counts; texts without 1 to 18 digits are no numbers.
    """
    digits = F.regexp_replace("invoice_no", "^[A-Za-z]", "")
    parsed = parse_csv_lines(latest_deliveries(csv_lines)).select(digits.alias("digits"))
    numbers = parsed.filter(F.col("digits").rlike(r"^[0-9]{1,18}\z")).select(F.col("digits").cast("bigint").alias("number")).distinct()
    first, last = F.col("number") + 1, F.col("_next.number") - 1
    runs = with_neighbour(numbers, ["number"], ["number"], "_next", following=True).filter(first <= last)
    return runs.select(first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("missing_invoices"))


def invoice_documents(lines: DataFrame) -> DataFrame:
    """One document per invoice number: customer, country and time, the lines nested in a fixed order, and the total.

    Customer, country and time are those on most of the invoice's lines, ties to the smallest.  Lines without
    a number form one document, so that no line is lost.  A document is one value, so the lines
    of one invoice must fit into a task's memory.
    """
    fields = ["stock_code", "description", "quantity", "unit_price"]
    entry = F.struct(*fields, line_revenue().alias("amount"))
    return lines.groupBy("invoice_no").agg(
        *(F.mode(c, deterministic=True).alias(c) for c in SHARED_BY_INVOICE),
        F.sort_array(F.collect_list(entry)).alias("lines"),
        F.count("*").alias("line_count"),
        round_money(F.sum(line_revenue())).alias("invoice_total"),
    ).select("invoice_no", *SHARED_BY_INVOICE, "lines", "line_count", "invoice_total")
