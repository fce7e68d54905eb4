"""Predicates and derived columns of one invoice line.

A *sale* line has quantity > 0 and unit_price > 0; a *return* line has an
invoice number starting with the upper-case prefix ``C``.  The two sets do not
partition the lines: a ``C`` line with positive quantity and price is both,
and a non-``C`` line with a non-positive quantity or price is neither.  SQL
three-valued logic applies: a null quantity or price is never a sale and a
null invoice number is never a return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight columns of a typed invoice line, in table order.
LINE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]

RETURN_PREFIX = "C"
HOME_COUNTRY = "United Kingdom"


def is_sale(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """True for a valid sale line.

    A null factor makes the predicate null, which ``filter``, ``count_if`` and
    ``when`` all treat as not a sale.  Kept as plain comparisons so that the
    filter is pushed down to the Parquet scan.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q > 0) & (p > 0)


def is_return(invoice_no: str | Column = "invoice_no", prefix: str = RETURN_PREFIX) -> Column:
    """True when the invoice number starts with ``prefix`` (case-sensitive); null for a null number."""
    inv = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    return inv.startswith(prefix)


def line_revenue(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Quantity times price, exact and signed: INT x DECIMAL(18,4) -> DECIMAL(29,4)."""
    return (F.col(quantity) * F.col(unit_price)).cast("decimal(29,4)")


def year_month_label(year: str | Column, month: str | Column) -> Column:
    """'yyyy-MM' text for a (year, month) pair; null when either is null."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", y, m))


def ntz_epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 of a TIMESTAMP_NTZ read as UTC.

    Computed from calendar fields so that it does not depend on the session
    time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.unix_date(F.to_date(c)).cast("bigint") * 86400
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.floor(F.second(c))
    )
