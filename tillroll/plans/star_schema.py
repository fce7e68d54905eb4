"""Invoice lines as a star schema: a fact table and one table each for customers, products, countries and days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = {"customer": ["customer_id"], "product": ["stock_code", "description"], "country": ["country"]}
TABLES = [*DIMENSIONS, "calendar", "lines"]
UNKNOWN_DAY = 0


def _day_key(day: Column) -> Column:
    """The day as a number, like 20230131; 0 for the unknown day."""
    return F.coalesce(F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(UNKNOWN_DAY))


def _calendar(lines: DataFrame) -> DataFrame:
    span = lines.agg(F.min(F.to_date("invoice_ts")).alias("a"), F.max(F.to_date("invoice_ts")).alias("b"), F.count_if(F.col("invoice_ts").isNull()).alias("unknown"))
    known = span.filter(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("day"))
    days = known.unionByName(span.filter(F.col("unknown") > 0).select(F.lit(None).cast("date").alias("day")))
    return days.select(
        _day_key(F.col("day")).alias("day_key"),
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        (F.weekday("day") + 1).alias("weekday"),
    )


def build_star_schema(lines: DataFrame, folder: str) -> DataFrame:
    """Write the five tables under ``folder`` and return each one's name and row count.

    Nulls have rows of their own in the smaller tables, so every line has all four keys, and joining by them gives every
    line back.  Keys are dealt out by all tasks at once and stay as written.  The job fails if a
    line does not find exactly one row in each table.
    """
    spark = lines.sparkSession
    facts = lines
    for name, columns in DIMENSIONS.items():
        rows = lines.select(*columns).distinct().select(F.monotonically_increasing_id().alias(f"{name}_key"), *columns)
        rows.write.mode("overwrite").parquet(f"{folder}/{name}")
        table = spark.read.schema(rows.schema).parquet(f"{folder}/{name}").withColumnsRenamed({c: f"_{c}" for c in columns})
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns))
        facts = facts.join(table, same, "left").drop(*(f"_{c}" for c in columns))
    _calendar(lines).write.mode("overwrite").parquet(f"{folder}/calendar")
    keys = [*(f"{name}_key" for name in DIMENSIONS), "day_key"]
    facts = facts.withColumn("day_key", _day_key(F.to_date("invoice_ts")))
    facts.select("invoice_no", "invoice_ts", "quantity", "unit_price", *keys).write.mode("overwrite").parquet(f"{folder}/lines")

    written = spark.read.parquet(f"{folder}/lines")
    days = spark.read.parquet(f"{folder}/calendar").select("day_key")
    lost = reduce(Column.__or__, (F.col(k).isNull() for k in keys))
    found = written.agg(F.count("*").alias("rows"), F.count_if(lost).alias("lost")).first()
    if found.lost or found.rows != lines.count() or not written.join(days, "day_key", "left_anti").isEmpty():
        raise ValueError(f"some of the {found.rows} lines don't find exactly one row in each table")
    counts = [spark.read.parquet(f"{folder}/{name}").agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name in TABLES]
    return reduce(DataFrame.unionByName, counts)
