"""Reports on goods that came back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import RETURN_PREFIX, is_return, is_sale, line_revenue
from tillroll.functions.money import round_money
from tillroll.operators.asof import with_latest_value

SERVICE_CODES = ["SHIPPING", "ADJUST", "SVCFEE", "DISCOUNT", "SAMPLES", "CARRIAGE"]


def refund_price_check(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Return lines refunded at a higher price than the customer last paid for that stock code.

    The price paid is the highest one of the customer's latest sale not after the return.
    Lines without a customer, stock code or time, and returns without such a sale, are left out.
    """
    keys = ["customer_id", "stock_code"]
    dated = lines.filter(F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull())
    refund = is_return(prefix=prefix) & (F.col("quantity") < 0) & (F.col("unit_price") > 0)
    moments = dated.filter(is_sale() | refund).groupBy(*keys, "invoice_ts").agg(
        F.max(F.when(is_sale(), F.col("unit_price"))).alias("sold_at"),
        F.max(F.when(refund, F.col("unit_price"))).alias("refunded_at"),
    )
    paid = with_latest_value(moments, keys, "invoice_ts", "sold_at", "paid_price")
    too_high = paid.filter(F.col("refunded_at") > F.col("paid_price")).select(*keys, "invoice_ts", "paid_price")
    excess = -F.col("quantity").cast("bigint") * (F.col("unit_price") - F.col("paid_price"))
    return (
        dated.filter(refund)
        .join(too_high, [*keys, "invoice_ts"])
        .filter(F.col("unit_price") > F.col("paid_price"))
        .select("invoice_no", *keys, "invoice_ts", "quantity", "unit_price", "paid_price", excess.cast("decimal(30,4)").alias("excess_refund"))
    )


def returns_by_reason_code(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Returned units and value per month: each service code by itself, damaged goods, and ordinary product returns."""
    reason = (
        F.when(F.col("stock_code").isin(SERVICE_CODES), F.col("stock_code"))
        .when(F.lower("description").contains("damaged"), "DAMAGED")
        .otherwise("PRODUCT")
    )
    returned = lines.filter(is_return(prefix=prefix) & (F.col("quantity") < 0))
    months = [F.year("invoice_ts").alias("invoice_year"), F.month("invoice_ts").alias("invoice_month")]
    return returned.groupBy(*months, reason.alias("reason")).agg(
        (-F.sum(F.col("quantity").cast("bigint"))).alias("returned_units"),
        round_money(-F.sum(line_revenue())).alias("returned_value"),
        F.count("*").alias("return_lines"),
    )
