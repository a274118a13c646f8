"""A table store with atomic publication, for the job's outputs.

Each publication of a table writes a new version folder and then appends one
record to the store's commit log. Readers resolve a table through the log, so
they see either the previous complete version or the new complete version,
never a partly written one. A job stopped during a write leaves only an
unreferenced folder behind. Nothing is deleted: replacing a table publishes a
new version.

Layout under ``root``::

    <name>/<version>/part-*.parquet     one folder per published version
    _commits/part-*.parquet            (table, version, path, kind, committed_at, sequence)

Commits are numbered one after the other, so their order does not depend on any
host's clock. One job at a time may write to a store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),  # 'replace' or 'append'
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("sequence", T.LongType()),
])


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows, which Spark knows when it plans, so that joins with them cost nothing."""
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).where(F.lit(False))


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, root: str, rows: list[tuple]) -> None:
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    last = max((r.sequence for r in commits(spark, root).select("sequence").collect()), default=0)
    records = [F.struct(*[F.lit(str(v)).cast(f.dataType).alias(f.name) for f, v in zip(COMMIT_SCHEMA, (*r, stamp, last + 1))]) for r in rows]
    spark.range(1).select(F.inline(F.array(*records))).coalesce(1).write.mode("append").parquet(f"{root}/_commits")


def write_version(df: DataFrame, root: str, name: str, version: str | None = None,
                  partition_by: list[str] | None = None) -> tuple[str, str]:
    """Write ``df`` as a new, not yet visible version of ``name``; returns ``(version, path)``."""
    version = version or new_version()
    path = f"{root}/{name}/{version}"
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return version, path


def write_versions(tables: dict[str, DataFrame], root: str, kind: str) -> list[tuple[str, str, str, str]]:
    """Write a new, not yet visible version of each table, all at the same time; returns the entries to commit."""
    def write(name: str) -> tuple[str, str, str, str]:
        return (name, *write_version(tables[name], root, name), kind)

    with ThreadPoolExecutor(len(tables)) as pool:
        return [started.result() for started in [pool.submit(inheritable_thread_target(write), name) for name in tables]]


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace table ``name`` atomically with the rows of ``df``; returns the new version's path."""
    version, path = write_version(df, root, name, partition_by=partition_by)
    _commit(df.sparkSession, root, [(name, version, path, "replace")])
    return path


def commit_versions(spark: SparkSession, root: str, entries: list[tuple[str, str, str, str]]) -> None:
    """Make written versions visible together: ``entries`` of (table, version, path, kind)."""
    _commit(spark, root, entries)


def commits(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, COMMIT_SCHEMA)


def visible_tables(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Data folders of the current state of each table: its last replacement plus later appends.

    The commit log is metadata, one small record per publication, so it is
    resolved on the driver like any table format's log.
    """
    log = commits(spark, root).select("table_name", "version", "path", "kind", "sequence")
    paths: dict[str, list[str]] = defaultdict(list)
    for e in sorted(log.collect(), key=lambda r: (r.sequence, r.version)):
        if e.kind == "replace":
            paths[e.table_name] = [e.path]
        elif e.path not in paths[e.table_name]:
            paths[e.table_name].append(e.path)
    return paths


def visible_paths(spark: SparkSession, root: str, name: str) -> list[str]:
    """Data folders of the current state of ``name``."""
    return visible_tables(spark, root)[name]


def read_current(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                 tables: dict[str, list[str]] | None = None) -> DataFrame:
    """The current, completely published state of ``name``, or its state in ``tables``, read from the log before."""
    paths = (visible_tables(spark, root) if tables is None else tables)[name]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"table {name!r} has not been published under {root}")
        return empty_table(spark, schema)
    return reader.parquet(*paths)
