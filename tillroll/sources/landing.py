"""Landing job: zipped workbooks become CSV extracts, with a run log.

The log holds entries ``(path, stage, status, logged_at, output_path,
run_id)`` with stages ``extract`` and ``convert`` and statuses ``started``,
``committed`` and ``failed``.  An archive is done only when a ``convert``
entry for its exact path is ``committed``; anything else (no entry, only
``started``, ``failed``) is pending and is redone on the next run, replacing
any partial output.  Entries are appended, never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.sources.workbooks import archive_status, write_extracts

LOG_SCHEMA = "path string, stage string, status string, logged_at timestamp, output_path string, run_id string"


def committed_entries(log: DataFrame) -> DataFrame:
    """The entries that tell of a complete extract."""
    return log.filter((F.col("stage") == "convert") & (F.col("status") == "committed"))


def committed_paths(log: DataFrame) -> DataFrame:
    """Distinct archive paths with a committed convert entry."""
    return committed_entries(log).select("path").distinct()


def pending_archives(archives: DataFrame, log: DataFrame) -> DataFrame:
    """Archives without a committed convert entry, with their modification time."""
    return archives.join(committed_paths(log), "path", "left_anti").select("path", "modified_at")


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Entries appended by earlier runs under ``log_dir`` (empty when none)."""
    log = runtime.read_parquet_if_exists(spark, log_dir, LOG_SCHEMA)
    return log if log is not None else spark.createDataFrame([], LOG_SCHEMA)


def log_entries(df: DataFrame, stage: str, status, run_id: str, output_path=None) -> DataFrame:
    return df.select(
        "path",
        F.lit(stage).alias("stage"),
        (status if not isinstance(status, str) else F.lit(status)).alias("status"),
        F.current_timestamp().alias("logged_at"),
        (output_path if output_path is not None else F.lit(None).cast("string")).alias("output_path"),
        F.lit(run_id).alias("run_id"),
    )


def land_archives(
    spark: SparkSession,
    archives: DataFrame,
    prior_log: DataFrame | None,
    out_dir: str,
    log_dir: str,
) -> DataFrame:
    """Land every pending archive and return one outcome row per archive.

    1. Pending archives get ``started`` entries for both stages (appended to
       ``log_dir``).
    2. Their ZIP directories are read to name archives that are unreadable or
       hold no workbook; the rest are converted by :func:`write_extracts`,
       whose write commits each extract folder only when it is complete.
    3. Only then are ``committed`` or ``failed`` entries appended, so a stage
       is committed after its output exists; a run stopped before that leaves
       the archive pending and the next run replaces its partial output.

    ``outcome`` is ``skipped`` for archives already committed, otherwise
    ``landed``, ``unreadable`` or ``no_workbook`` (``failed`` for a workbook
    that cannot be parsed).
    """
    log = read_log(spark, log_dir)
    if prior_log is not None:
        log = prior_log.select(*[c.split()[0] for c in LOG_SCHEMA.split(", ")]).unionByName(log)
    run_id = f"run-{uuid.uuid4().hex[:12]}"
    done = committed_paths(log)
    pending = archives.join(done, "path", "left_anti")

    starts = log_entries(pending, "extract", "started", run_id).unionByName(
        log_entries(pending, "convert", "started", run_id)
    )
    starts.write.mode("append").parquet(log_dir)

    status = archive_status(pending)
    results_dir = f"{log_dir.rstrip('/')}_outcomes/{run_id}"
    status.write.mode("overwrite").parquet(results_dir + "/status")
    status = spark.read.parquet(results_dir + "/status")
    readable = pending.join(status.filter(F.col("error").isNull()).select("path"), "path", "left_semi")
    written = write_extracts(readable, out_dir, run_id)
    outcomes = status.filter(F.col("error").isNotNull()).select(
        "path",
        F.col("error").alias("outcome"),
        F.lit(None).cast("bigint").alias("data_rows"),
        F.lit(None).cast("string").alias("output_path"),
        F.lit(None).cast("string").alias("message"),
    ).unionByName(written.select("path", "outcome", "data_rows", "output_path", "message"))

    extract_status = F.when(F.col("outcome").isin("landed", "failed"), F.lit("committed")).otherwise(F.lit("failed"))
    convert_status = F.when(F.col("outcome") == "landed", F.lit("committed")).otherwise(F.lit("failed"))
    finals = log_entries(outcomes, "extract", extract_status, run_id).unionByName(
        log_entries(outcomes, "convert", convert_status, run_id, F.col("output_path"))
    )
    finals.write.mode("append").parquet(log_dir)

    skipped = archives.join(done, "path", "left_semi").select(
        "path", F.lit("skipped").alias("outcome"), F.lit(None).cast("bigint").alias("data_rows")
    )
    return skipped.unionByName(outcomes.select("path", "outcome", "data_rows"))
