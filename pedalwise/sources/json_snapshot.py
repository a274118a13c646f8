"""JSON Lines export and typed import of a stage table.

Stages can hand a table to another system as text: one JSON object per row,
dates as ISO ``YYYY-MM-DD`` text, nulls written explicitly. Import reads the
text back under the declared schema, so no type is re-inferred and doubles
come back bit for bit (they are written in their shortest round-trip form).
Every row repeats all column names, so the files are compressed. Such a file is read by
one task, and each holds a limited number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"
ROWS_PER_FILE = 1_000_000


def export_json_lines(df: DataFrame, path: str) -> None:
    (
        df.write.mode("errorifexists")
        .option("dateFormat", DATE_FORMAT)
        .option("ignoreNullFields", "false")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .json(path)
    )


def import_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("dateFormat", DATE_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )
