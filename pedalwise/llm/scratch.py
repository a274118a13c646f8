"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from pedalwise.session import work_dir


class Scratch:
    """A new folder for the intermediate tables of one job, removed when the job leaves it.

    A table written here cuts the lineage: what follows reads it again from the shared folder,
    also after executors are lost. The shuffle files behind it are no longer needed then, and
    ``release`` frees their disk space.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark, self.folder, self.tables = spark, work_dir(spark, purpose), 0

    def keep(self, df: DataFrame, lasting: bool = False) -> DataFrame:
        """Write a table and read it back. A lasting one stays, for results that still read it."""
        self.tables += 1
        path = work_dir(self.spark, "result") if lasting else f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Let Spark remove the shuffle files of finished steps, which it does once their plans are collected."""
        self.spark.range(1).count()  # the listeners hold on to the last plan until another one has ended
        self.spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        self.spark._jvm.System.gc()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, kind: type | None, error: BaseException | None, trace: TracebackType | None) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
