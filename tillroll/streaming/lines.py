"""Structured Streaming jobs over arriving invoice lines and landed extract lines.

Every job reads a streaming DataFrame, keeps its state in a checkpoint and
writes to a table folder, so a stopped job restarts from its last committed
micro-batch without counting anything twice:

* aggregates run in ``update`` mode through ``foreachBatch``; each batch's
  changed rows are written to ``<table>/_batch=<id>`` with overwrite, so a
  replayed batch replaces its own output, and the current result is the row
  of the latest batch for each key (:func:`read_latest`);
* deduplicated lines use the file sink, which commits each batch exactly once;
* ingest of extract lines stages raw lines per batch and rewrites the typed
  rows of every touched file (dynamic partition overwrite by ``file_path``).

The ``run_*`` helpers start a query, process everything available and stop,
which is how a scheduled incremental run uses them; a long-running service
would call ``start`` with a processing-time trigger instead.

State grows with the number of keys: months, countries and hours stay
small; exact streaming deduplication keeps every distinct line, so
:func:`run_append` keeps state in RocksDB, on disk instead of in the executors' heap.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.lines import LINE_COLUMNS, is_sale, line_revenue, ntz_epoch_seconds
from tillroll.functions.money import round_money
from tillroll.sources.tables import INVOICE_LINE_TYPES

LINE_SCHEMA = ", ".join(f"{n} {t}" for n, t in INVOICE_LINE_TYPES)
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
CSV_LINE_SCHEMA = "file_path string, landed_at timestamp, line_no int, line string"


def _file_stream(
    spark: SparkSession, schema: str, folder: str, files_per_batch: int | None, table: str | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if table:
        # A pattern that matches only this name, as a file or as a folder of part files.
        return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]")
    return reader.parquet(folder)


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None, table: str | None = None
) -> DataFrame:
    """Invoice lines arriving as Parquet files in ``folder`` (or in its table ``table``)."""
    return _file_stream(spark, LINE_SCHEMA, folder, files_per_batch, table)


def read_csv_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None, table: str | None = None
) -> DataFrame:
    """Landed extract lines arriving as Parquet files in ``folder`` (or in its table ``table``)."""
    return _file_stream(spark, CSV_LINE_SCHEMA, folder, files_per_batch, table)


# ----------------------------------------------------------------- aggregates


def monthly_revenue_stream(lines: DataFrame) -> DataFrame:
    """Running rounded sale revenue per (year, month); a null time is one group."""
    return lines.filter(is_sale()).groupBy(
        F.year("invoice_ts").alias("invoice_year"), F.month("invoice_ts").alias("invoice_month")
    ).agg(round_money(F.sum(line_revenue())).alias("total_revenue"))


def country_revenue_stream(lines: DataFrame) -> DataFrame:
    """Running rounded sale revenue and line count per exact country text."""
    return lines.filter(is_sale()).groupBy("country").agg(
        round_money(F.sum(line_revenue())).alias("total_revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def hourly_windows_stream(lines: DataFrame) -> DataFrame:
    """Sale revenue per whole event-time hour, without dropping late lines."""
    start = F.date_trunc("hour", "invoice_ts").cast("timestamp_ntz")
    return (
        lines.filter(is_sale() & F.col("invoice_ts").isNotNull())
        .groupBy(start.alias("window_start"))
        .agg(round_money(F.sum(line_revenue())).alias("total_revenue"), F.count(F.lit(1)).alias("lines"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "total_revenue",
            "lines",
        )
    )


def _epoch_to_ntz(seconds: Column) -> Column:
    """UTC wall-clock time of an epoch second as TIMESTAMP_NTZ (zone independent)."""
    day = F.date_from_unix_date(F.call_function("div", seconds, F.lit(86400)).cast("int"))
    rest = seconds - F.call_function("div", seconds, F.lit(86400)) * 86400
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.call_function("div", rest, F.lit(3600)).cast("int"),
        (F.call_function("div", rest, F.lit(60)) % 60).cast("int"),
        (rest % 60).cast("int"),
    )


def late_windows_stream(lines: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Hourly windows with an event-time watermark; lines older than it are dropped.

    The invoice time is read as UTC to form the event-time instant.  Windows
    are emitted once, when the watermark passes their end (append mode).  A
    line is dropped when its event time is older than the watermark of the
    previous micro-batch, which is how Spark judges late input.
    """
    event = F.timestamp_seconds(ntz_epoch_seconds("invoice_ts")).alias("event_time")
    sales = lines.filter(is_sale() & F.col("invoice_ts").isNotNull()).select(event, line_revenue().alias("revenue"))
    windows = (
        sales.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(round_money(F.sum("revenue")).alias("total_revenue"), F.count(F.lit(1)).alias("lines"))
    )
    return windows.select(
        _epoch_to_ntz(F.unix_seconds(F.col("window.start"))).alias("window_start"),
        _epoch_to_ntz(F.unix_seconds(F.col("window.end"))).alias("window_end"),
        "total_revenue",
        "lines",
    )


def dedup_lines_stream(lines: DataFrame) -> DataFrame:
    """Lines with exact duplicates dropped, also across micro-batches."""
    return lines.dropDuplicates(LINE_COLUMNS)


# --------------------------------------------------------------------- sinks


def start_upserts(aggregate: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Write an aggregate's changed rows per batch to ``table/_batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/_batch={batch_id}")

    trigger = trigger or {"availableNow": True}
    return (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_latest(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Current result of an upsert table: each key's row from its latest batch."""
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in keys and c != "_batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_aggregate(
    spark: SparkSession,
    lines: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    keys: list[str],
    table: str,
    checkpoint: str,
) -> DataFrame:
    """Process all available lines into ``table`` and return the current result."""
    start_upserts(build(lines), table, checkpoint).awaitTermination()
    return read_latest(spark, table, keys)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with other settings for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_append(
    spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, mode: str = "append"
) -> DataFrame:
    """Process all available rows into a Parquet file sink and read the table back."""
    writer = (
        stream.writeStream.outputMode(mode)
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with _settings(spark, STATE_ON_DISK):  # a query keeps the settings it was started with
        query = writer.start()
    query.awaitTermination()
    return spark.read.parquet(table)
