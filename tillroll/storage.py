"""Intermediate tables in the shared folder of ``spark.checkpoint.dir``."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from tillroll.runtime import new_work_dir


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written once, to a new folder or to one in ``folder``, and read back.

    Unlike a checkpoint, the table has its true size, by which Spark chooses how to
    join it, and columns are read one by one.  It stays until someone deletes it.
    """
    path = f"{folder}/{name}" if folder else new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()  # Spark deletes a step's shuffle files once the driver has forgotten the step
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """A new folder for the steps of one computation, deleted when its result is stored."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name, self.steps = spark, name, 0
        self.folder = new_work_dir(spark, name)

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        self.steps += 1
        return stored(df, f"{self.steps}-{name}", self.folder)

    def result(self, df: DataFrame) -> DataFrame:
        """``df`` stored for good; all other tables of this workspace go."""
        out = stored(df, self.name)
        self.delete()
        return out

    def delete(self) -> None:
        """Delete the tables of this workspace."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
