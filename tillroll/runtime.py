"""Where jobs keep the files they write.

Jobs that write (extracts, logs, tables, reports) take an explicit folder.
When a caller does not give one, a fresh folder is made under the shared
storage the cluster names in ``spark.checkpoint.dir``; only a local session
without that setting falls back to a temporary folder on this machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(folder + "/checkpoints")
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/tillroll-work/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder (the shared one when set)."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return
    shared_root(spark)


def _arrow_exists(path: str) -> bool | None:
    """Existence by Arrow's filesystems; None when Arrow cannot tell (scheme it does not know)."""
    try:
        from pyarrow import fs as pafs

        filesystem, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
        return filesystem.get_file_info(inner).type != pafs.FileType.NotFound
    except Exception:
        return None


def read_parquet_if_exists(spark: SparkSession, path: str, schema: str | None = None):
    """``spark.read.parquet(path)``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    if _arrow_exists(path) is False:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
