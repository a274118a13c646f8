"""The hourly job as a resumable run over batches of deliveries.

The job takes pending deliveries (files not yet recorded as committed) in
``received_at`` order, in batches of one arrival period each, and for every
batch merges the rows under the keep-first rule (``pedalwise.plans.incremental``)
and records the batch's files as committed in the same commit record as its
new full rows. A stop at any point, including during a write, leaves either
the whole batch visible or none of it, so a restart skips exactly the committed
files and redoes the rest. The daily and weekly tables are republished
atomically at the end of each run from the stored full table.

Batches are arrival periods (by default calendar quarters of ``received_at``),
which bounds the work of one commit and keeps each Spark job distributed over
the batch's rows; the driver only iterates over the short list of periods.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.operators import validation
from pedalwise.plans import incremental
from pedalwise.schema import FULL_SCHEMA
from pedalwise.session import stored_once
from pedalwise.sources import store

COMMITTED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("batch", T.StringType()),
])


class StopRequested(RuntimeError):
    """Raised by a stop hook to interrupt a run (as a lost driver would)."""


def committed_files(spark: SparkSession, root: str) -> DataFrame:
    return store.read_current(spark, root, "committed_files", COMMITTED_SCHEMA)


def pending_batches(spark: SparkSession, root: str, feed_files: DataFrame,
                    period: str = "quarter") -> list[tuple[str, str]]:
    """``(first, last)`` arrival times of each period holding uncommitted files, in order.

    One row per arrival period reaches the driver, a short list whatever the
    data size; the bounds become range filters that reach the Parquet scans.
    """
    pending = feed_files.join(committed_files(spark, root), "file_id", "left_anti")
    rows = (pending.groupBy(F.date_trunc(period, "received_at").alias("b"))
            .agg(_text(F.min("received_at")).alias("lo"), _text(F.max("received_at")).alias("hi"))
            .orderBy("b").collect())
    return [(r.lo, r.hi) for r in rows]


def _text(ts):
    return ts.cast("string")


def run_batch(spark: SparkSession, root: str, hourly_counts: DataFrame, feed_files: DataFrame,
              batch: tuple[str, str],
              before_commit: Callable[[str], None] | None = None) -> None:
    """Merge the pending files received within ``batch`` and commit them with their rows."""
    lo, hi = batch
    in_batch = F.col("received_at").between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))
    tables = store.visible_tables(spark, root)
    committed = store.read_current(spark, root, "committed_files", COMMITTED_SCHEMA, tables)
    files = feed_files.where(in_batch).join(committed, "file_id", "left_anti")
    counts = hourly_counts.where(in_batch)
    checks = stored_once(validation.validate_feed_files(counts, files), "new-checks")
    new_full, new_quarantined = incremental.new_outcomes(spark, root, counts, checks, tables)
    written = store.write_versions({
        "full": new_full, "quarantined_keys": new_quarantined, "file_checks_log": checks,
        "committed_files": checks.select("file_id", F.lit(lo).alias("batch"))}, root, "append")
    if before_commit is not None:
        before_commit(lo)
    store.commit_versions(spark, root, written)


def run_resumable_job(spark: SparkSession, hourly_counts: DataFrame, feed_files: DataFrame, root: str,
                      period: str = "quarter",
                      before_commit: Callable[[str], None] | None = None) -> DataFrame:
    """Process every pending batch in arrival order, then republish the rollups.

    ``before_commit`` is called after a batch's versions are written and before
    they are committed; raising there simulates a stop during a write.
    Returns the stored full table.
    """
    for batch in pending_batches(spark, root, feed_files, period):
        run_batch(spark, root, hourly_counts, feed_files, batch, before_commit)
    incremental.publish_rollups(spark, root)
    return store.read_current(spark, root, "full", FULL_SCHEMA)
