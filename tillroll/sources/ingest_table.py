"""Incremental ingest of landed extracts into a typed invoice-line table.

The table is Parquet partitioned by ``file_path``.  Each file's partition
holds the typed clean lines of the newest delivery of that file plus one
marker row (``line_no = 0``) recording which delivery it holds.  A run:

1. finds, per file in the input, its newest delivery;
2. keeps the files whose newest delivery is newer than the one the table
   holds, or has more lines than had arrived by then (an older delivery
   arriving late changes nothing);
3. rewrites only those files' partitions with dynamic partition overwrite,
   together with their quarantined lines in a second table.

A stopped run leaves committed partitions and their markers consistent, and
the rerun redoes exactly the files whose marker is still old, so nothing is
lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.functions.lines import LINE_COLUMNS
from tillroll.sources.extracts import DELIVERY, classified_lines, typed_columns
from tillroll.storage import Workspace

# The marker row also tells how many raw lines of the delivery had arrived.
ARRIVED = "delivery_lines"
LINES_PER_TASK = 1_000_000
TABLE_COLUMNS = ["landed_at", "line_no", *LINE_COLUMNS, "file_path"]
QUARANTINE_COLUMNS = ["landed_at", "line_no", "reason", "line", "file_path"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return runtime.read_parquet_if_exists(spark, path)


def held_deliveries(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The delivery that each file's partition holds, and how many raw lines it had."""
    table = _read_or_none(spark, table_dir)
    if table is None:
        return None
    return table.filter(F.col("line_no") == 0).select("file_path", F.col("landed_at").alias("_held"), F.col(ARRIVED).alias("_held_lines"))


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed clean lines of the table (marker rows left out)."""
    return spark.read.parquet(table_dir).filter(F.col("line_no") > 0).drop(ARRIVED)


def _markers(newest: DataFrame, rows: DataFrame, further: list[str]) -> DataFrame:
    """One marker row for each delivery, with the columns of ``rows`` and ``further`` ones of ``newest``."""
    known = {"line_no": F.lit(0)} | {c: F.col(c) for c in DELIVERY}
    return newest.select(*(known.get(c, F.lit(None)).cast(rows.schema[c].dataType).alias(c) for c in rows.columns), *further)


def upsert_deliveries(spark: SparkSession, csv_lines: DataFrame, table_dir: str, quarantine_dir: str) -> int:
    """Bring the table up to date with ``csv_lines``; returns the number of files rewritten."""
    deliveries = csv_lines.groupBy("file_path", "landed_at").agg(F.count("*").alias(ARRIVED))
    newest = deliveries.groupBy("file_path").agg(F.max(F.struct("landed_at", ARRIVED)).alias("_last")).select("file_path", "_last.*")
    held = held_deliveries(spark, table_dir)
    if held is not None:
        newest = newest.join(held, "file_path", "left").filter(
            F.col("_held").isNull()
            | (F.col("landed_at") > F.col("_held"))
            | ((F.col("landed_at") == F.col("_held")) & (F.col(ARRIVED) > F.col("_held_lines")))
        ).drop("_held", "_held_lines")
    newest = newest.cache()
    try:
        touched = newest.count()
        if touched == 0:
            return 0
        sorted_out = classified_lines(csv_lines.join(newest, DELIVERY, "left_semi"))
        work = Workspace(spark, "ingest-lines")
        # Typed once and stored; both tables are written from there.
        lines = work.stored(sorted_out.select("landed_at", "line_no", "reason", "line", "file_path", *typed_columns()), "typed")
        good = lines.filter(F.col("reason").isNull()).select(*TABLE_COLUMNS)
        bad = lines.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        for rows, target in ((bad, quarantine_dir), (good, table_dir)):
            marked = rows.unionByName(_markers(newest, rows, [ARRIVED] if rows is good else []), allowMissingColumns=True)
            # A large file is written by several tasks.
            dealt = marked.repartition("file_path", F.floor(F.col("line_no") / LINES_PER_TASK))
            dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_path").parquet(target)
        work.delete()
        return touched
    finally:
        newest.unpersist()


def ingest_to_table(spark: SparkSession, csv_lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Upsert the newest deliveries and return the table's clean lines."""
    upsert_deliveries(spark, csv_lines, table_dir, quarantine_dir)
    return read_ingested(spark, table_dir)
