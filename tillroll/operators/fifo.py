"""First-in-first-out matching of returned units to earlier sales.

For one (customer, product), returns are taken in time order and each takes
as many units as it can from sales dated at or before it that earlier
returns have not used.  Which sale units are used never matters for later
returns (every sale open to an earlier return is open to a later one), so
only the running total matched counts:

    M_j = min(M_{j-1} + r_j, S(t_j))

with r_j the units of return j and S(t) the units sold up to t.  Unrolled,

    matched = min(R, R + min_j (S(t_j) - R_j))

where R_j is the running total of returned units and R their sum.  That is
two running sums and a grouped ``min`` -- no per-unit simulation.  Lines are
first summed per (customer, product, time); the running sums are split by
calendar month with month totals as offsets, so no task has to hold a busy
pair's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lines import RETURN_PREFIX, is_return, is_sale


def match_returns_to_sales(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Returned, matched and unmatched units per (customer, product) with a return line."""
    keys = ["customer_id", "stock_code"]
    known = lines.filter(
        F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull()
    )
    sale = is_sale()
    ret = is_return(prefix=prefix) & F.coalesce(F.col("quantity") < 0, F.lit(False))
    events = known.filter(sale | ret).select(
        *keys,
        "invoice_ts",
        F.when(sale, F.col("quantity")).otherwise(0).cast("bigint").alias("_sold"),
        F.when(ret, -F.col("quantity")).otherwise(0).cast("bigint").alias("_returned"),
        ret.alias("_is_return"),
    )
    month = (F.year("invoice_ts") * 12 + F.month("invoice_ts")).alias("_month")
    per_time = events.groupBy(*keys, month, "invoice_ts").agg(
        F.sum("_sold").alias("_sold"),
        F.sum("_returned").alias("_returned"),
        F.max(F.col("_is_return").cast("int")).alias("_has_return"),
    )
    # Running sums in two levels so that one busy (customer, product) pair is
    # spread over tasks: month totals give each month's starting offset, and
    # the window inside a month holds at most that month's distinct times.
    monthly = per_time.groupBy(*keys, "_month").agg(
        (F.sum("_sold") - F.sum("_returned")).alias("_month_slack")
    )
    earlier = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = monthly.select(*keys, "_month", F.coalesce(F.sum("_month_slack").over(earlier), F.lit(0)).alias("_offset"))
    upto = Window.partitionBy(*keys, "_month").orderBy("invoice_ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_time.join(offsets, [*keys, "_month"]).select(
        *keys,
        "_returned",
        "_has_return",
        (F.col("_offset") + F.sum("_sold").over(upto) - F.sum("_returned").over(upto)).alias("_slack"),
    )
    totals = running.groupBy(*keys).agg(
        F.sum("_returned").alias("returned_units"),
        F.max("_has_return").alias("_any_return"),
        F.min(F.when(F.col("_has_return") == 1, F.col("_slack"))).alias("_worst"),
    )
    matched = F.least(F.col("returned_units"), F.col("returned_units") + F.least(F.col("_worst"), F.lit(0)))
    return totals.filter(F.col("_any_return") == 1).select(
        *keys,
        F.col("returned_units").cast("bigint"),
        matched.cast("bigint").alias("matched_units"),
        (F.col("returned_units") - matched).cast("bigint").alias("unmatched_units"),
    )
