"""Output manifest: rows, column count and stored size of written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_bytes(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``bytes``: total size of the Parquet data files under ``path``.

    The ``binaryFile`` source lists the files and reports their lengths; the
    file contents are pruned away and never read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("length")
    )
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def output_manifest(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per table (name -> stored path) plus a ``total`` row."""
    parts = []
    for name, path in tables.items():
        df = spark.read.parquet(path)
        rows = df.agg(F.count(F.lit(1)).cast("bigint").alias("records")).withColumn("bytes", F.lit(None).cast("bigint"))
        size = stored_bytes(spark, path).withColumn("records", F.lit(None).cast("bigint"))
        both = rows.unionByName(size).agg(F.max("records").alias("records"), F.max("bytes").alias("bytes"))
        parts.append(
            both.select(
                F.lit(name).alias("table_name"),
                F.col("records"),
                F.lit(len(df.columns)).cast("int").alias("columns"),
                (F.col("bytes") / F.lit(1024.0)).alias("size_kb"),
            )
        )
    per_table = parts[0]
    for p in parts[1:]:
        per_table = per_table.unionByName(p)
    total = per_table.agg(
        F.lit("total").alias("table_name"),
        F.sum("records").cast("bigint").alias("records"),
        F.lit(len(tables)).cast("int").alias("columns"),
        F.sum("size_kb").alias("size_kb"),
    )
    return per_table.unionByName(total)
