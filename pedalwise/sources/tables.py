"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table: ``systems``,
``stations``, ``feed_files`` (the delivery manifest) and ``hourly_counts``
(one row per delivered data line). Reads are lazy, so Catalyst prunes the
columns and pushes the filters of each query into the Parquet scan.

The two delivered tables are read with their declared columns and types: a folder that has
others is refused, instead of giving nulls or failing in the middle of a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalwise.schema import FEED_FILES_SCHEMA, HOURLY_COUNTS_SCHEMA

DECLARED = {"hourly_counts": HOURLY_COUNTS_SCHEMA, "feed_files": FEED_FILES_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder; ``ValueError`` if a declared column is missing or has another type."""
    found = spark.read.parquet(table_path(data_dir, name))
    if name not in DECLARED:
        return found
    types = {f.name: f.dataType.simpleString() for f in found.schema}
    wrong = [f"{f.name} is {types.get(f.name, 'missing')} instead of {f.dataType.simpleString()}"
             for f in DECLARED[name] if types.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"{table_path(data_dir, name)}: {', '.join(wrong)}")
    return found.select(DECLARED[name].names)


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The delivered rows and the delivery manifest: ``(hourly_counts, feed_files)``."""
    return read_table(spark, data_dir, "hourly_counts"), read_table(spark, data_dir, "feed_files")
