"""Reports that compare two states of the sales: before and after corrections, or one year and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import is_sale, line_revenue
from tillroll.functions.money import half_up_quotient, round_money
from tillroll.plans.reports import valid_sales
from tillroll.sources.extracts import clean_lines


def restated_revenue(csv_lines: DataFrame) -> DataFrame:
    """Monthly sale revenue as first delivered and as last corrected.

    Each file counts with its first and its latest delivery; those in between, and malformed lines, don't count.
    """
    ends = csv_lines.groupBy("file_path").agg(F.min("landed_at").alias("_first"), F.max("landed_at").alias("_latest"))
    used = csv_lines.join(ends.select("file_path", F.explode(F.array("_first", "_latest")).alias("landed_at")), ["file_path", "landed_at"], "left_semi")
    sales = clean_lines(used).filter(is_sale()).join(ends, "file_path")
    total = lambda which: F.coalesce(round_money(F.sum(F.when(F.col("landed_at") == F.col(which), line_revenue()))), F.lit(0).cast("decimal(38,2)"))
    months = [F.year("invoice_ts").alias("invoice_year"), F.month("invoice_ts").alias("invoice_month")]
    monthly = sales.groupBy(*months).agg(total("_first").alias("first_revenue"), total("_latest").alias("latest_revenue"))
    return monthly.withColumn("restatement", (F.col("latest_revenue") - F.col("first_revenue")).cast("decimal(38,2)"))


def revenue_change_drivers(lines: DataFrame, before: int = 2022, after: int = 2023) -> DataFrame:
    """Each stock code's revenue change between two years, split into the effects of volume and of price.

    The volume effect is the change in units at the earlier year's mean price; the rest is due to price.
    A code sold in only one of the years changed by volume alone.
    """
    year = F.year("invoice_ts")
    sales = valid_sales(lines).filter(year.isin(before, after))
    units = lambda y: F.coalesce(F.sum(F.when(year == y, F.col("quantity"))), F.lit(0)).cast("bigint")
    revenue = lambda y: F.coalesce(F.sum(F.when(year == y, line_revenue())), F.lit(0)).cast("decimal(30,4)")
    per_code = sales.groupBy("stock_code").agg(
        units(before).alias("u0"), units(after).alias("u1"), revenue(before).alias("exact"), revenue(after).alias("r1")
    ).withColumns({"r0": round_money("exact"), "r1": round_money("r1")})
    change = (F.col("r1") - F.col("r0")).cast("decimal(38,2)")
    at_old_price = half_up_quotient((F.col("u1") - F.col("u0")).cast("decimal(12,0)") * F.col("exact").cast("decimal(24,4)"), F.col("u0"))
    volume = F.when(F.col("u0") == 0, change).otherwise(at_old_price)
    return per_code.select(
        "stock_code",
        F.col("u0").alias(f"units_{before}"),
        F.col("u1").alias(f"units_{after}"),
        F.col("r0").alias(f"revenue_{before}"),
        F.col("r1").alias(f"revenue_{after}"),
        change.alias("revenue_change"),
        volume.alias("volume_effect"),
        (change - volume).cast("decimal(38,2)").alias("price_effect"),
    )
