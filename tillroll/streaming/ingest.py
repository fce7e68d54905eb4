"""Continuous ingest of landed extract lines into the typed invoice-line table.

Each micro-batch first stages its raw lines under
``staging/_batch=<id>/_bucket=<hash of file_path>`` (overwritten on replay, so
a restarted batch does not duplicate them), then re-derives every file it
touched from all staged lines of that file, reading only the buckets of the
touched files: the newest delivery wins, wherever and whenever its lines
arrived.  The table
update itself is :func:`tillroll.sources.ingest_table.upsert_deliveries`,
which rewrites only files whose newest delivery changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.ingest_table import read_ingested, upsert_deliveries


STAGING_BUCKETS = 256


def _bucket() -> Column:
    return F.pmod(F.xxhash64("file_path"), F.lit(STAGING_BUCKETS)).cast("int")


def start_ingest(
    spark: SparkSession,
    csv_lines: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    staging_dir: str,
    checkpoint: str,
    **trigger,
) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("_bucket", _bucket())
        # One file per bucket and batch rather than one per task and bucket.
        staged_batch = keyed.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket")
        staged_batch.parquet(f"{staging_dir.rstrip('/')}/_batch={batch_id}")
        # At most STAGING_BUCKETS values reach the driver.
        buckets = [r._bucket for r in keyed.select("_bucket").distinct().collect()]
        touched = batch.select("file_path").distinct()
        staged = (
            spark.read.parquet(staging_dir)
            .filter(F.col("_bucket").isin(buckets))
            .drop("_batch", "_bucket")
            .join(touched, "file_path", "left_semi")
        )
        upsert_deliveries(spark, staged, table_dir, quarantine_dir)

    trigger = trigger or {"availableNow": True}
    return (
        csv_lines.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def run_ingest(
    spark: SparkSession,
    csv_lines: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    staging_dir: str,
    checkpoint: str,
) -> DataFrame:
    """Process all available extract lines and return the table's clean lines."""
    start_ingest(spark, csv_lines, table_dir, quarantine_dir, staging_dir, checkpoint).awaitTermination()
    return read_ingested(spark, table_dir)
