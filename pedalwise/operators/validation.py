"""Stage one: validate every delivered file and keep the rows of accepted files.

A delivery is accepted or rejected whole. Its header must equal the expected
header exactly, it must hold at least one row, every non-null ``dteday`` must be
``YYYY-MM-DD`` text naming a real day, and the earliest and latest day must lie
within the accepted years. Rejected files never stop a run; they are set aside
with their reason.

Plan shape: the per-file checks aggregate two pruned columns (``file_id``,
``dteday``) with map-side partial aggregation, first by file and day, so that each
day's text is parsed once, and then by file. The result, one row per delivery, is
joined back to the manifest and then semi-joined to the rows. Store it before that:
Spark then knows its size and broadcasts it while it is small, where an estimate
from the rows behind it would have every delivered row shuffled by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalwise.functions.dates import parse_iso_date
from pedalwise.schema import DATA_COLUMNS, EXPECTED_HEADER, VALIDATED_COLUMNS, YEAR_BOUNDS

VALIDATION_COLUMNS = [
    "file_id", "system_id", "data_rows", "header_ok", "min_date", "max_date", "dates_ok", "accepted",
]


def file_date_checks(hourly_counts: DataFrame) -> DataFrame:
    """Per ``file_id``: rows, distinct bad dates and the span of valid dates."""
    days = hourly_counts.groupBy("file_id", "dteday").agg(F.count(F.lit(1)).alias("rows")).withColumn("day", parse_iso_date("dteday"))
    return days.groupBy("file_id").agg(
        F.sum("rows").alias("data_rows"),
        F.count_if(F.col("dteday").isNotNull() & F.col("day").isNull()).alias("bad_dates"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
    )


def validate_feed_files(
    hourly_counts: DataFrame,
    feed_files: DataFrame,
    expected_header: str = EXPECTED_HEADER,
    year_bounds: tuple[int, int] = YEAR_BOUNDS,
) -> DataFrame:
    """One row per delivered file with its checks and whether it is accepted."""
    checks = file_date_checks(hourly_counts)
    joined = feed_files.select("file_id", "system_id", "header_line").join(checks, "file_id", "left")
    return judge_files(joined, expected_header, year_bounds)


def judge_files(joined: DataFrame, expected_header: str = EXPECTED_HEADER, year_bounds: tuple[int, int] = YEAR_BOUNDS) -> DataFrame:
    """The verdict on each file, from the manifest joined with ``file_date_checks``."""
    lo, hi = year_bounds
    data_rows = F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint")
    header_ok = F.coalesce(F.col("header_line") == F.lit(expected_header), F.lit(False))
    dates_ok = F.coalesce(
        (data_rows > 0)
        & (F.col("bad_dates") == 0)
        & F.col("min_date").isNotNull()
        & (F.year("min_date") >= lo)
        & (F.year("max_date") <= hi),
        F.lit(False),
    )
    return joined.select(
        "file_id", "system_id",
        data_rows.alias("data_rows"),
        header_ok.alias("header_ok"),
        "min_date", "max_date",
        dates_ok.alias("dates_ok"),
        (header_ok & dates_ok).alias("accepted"),
    )


def rejected_files(validation: DataFrame) -> DataFrame:
    """The quarantine of whole files: rejected deliveries with their reason."""
    return validation.where(~F.col("accepted")).select(
        "file_id", "system_id", "data_rows",
        F.when(~F.col("header_ok"), F.lit("header")).otherwise(F.lit("dates")).alias("reason"),
        "min_date", "max_date",
    )


def extract_validated_rows(hourly_counts: DataFrame, validation: DataFrame) -> DataFrame:
    """Rows of accepted files, repeats included, with ``dteday`` parsed to a date."""
    accepted = validation.where(F.col("accepted")).select("file_id")
    rows = hourly_counts.join(accepted, "file_id", "left_semi")
    return rows.withColumn("dteday", parse_iso_date("dteday")).select(*VALIDATED_COLUMNS)


def ingest_summary(validated: DataFrame) -> DataFrame:
    """Profile of the validated rows before de-duplication (one row)."""
    return validated.agg(
        F.count(F.lit(1)).alias("records"),
        F.lit(len(DATA_COLUMNS)).alias("columns"),
        F.min("dteday").alias("min_date"),
        F.max("dteday").alias("max_date"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("total_rentals"),
        F.avg("cnt").alias("avg_rentals"),
    )


VALID_DAY_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"

# Reference SQL (DuckDB) of the per-file checks and the validated rows, as CTEs.
FEED_FILE_CHECKS_SQL = f"""
file_checks AS (
  SELECT file_id, count(*) AS data_rows,
         count(*) FILTER (WHERE dteday IS NOT NULL AND ({VALID_DAY_SQL.format(c='dteday')}) IS NULL) AS bad_dates,
         min({VALID_DAY_SQL.format(c='dteday')}) AS min_date,
         max({VALID_DAY_SQL.format(c='dteday')}) AS max_date
  FROM hourly_counts GROUP BY file_id
),
validation AS (
  SELECT f.file_id, f.system_id, CAST(coalesce(c.data_rows, 0) AS BIGINT) AS data_rows,
         coalesce(f.header_line = '{EXPECTED_HEADER}', false) AS header_ok,
         c.min_date, c.max_date,
         coalesce(coalesce(c.data_rows, 0) > 0 AND c.bad_dates = 0 AND c.min_date IS NOT NULL
                  AND year(c.min_date) >= {YEAR_BOUNDS[0]} AND year(c.max_date) <= {YEAR_BOUNDS[1]}, false) AS dates_ok
  FROM feed_files f LEFT JOIN file_checks c USING (file_id)
),
validated AS (
  SELECT h.file_id, h.line_no, h.instant, h.system_id, h.station_id,
         {VALID_DAY_SQL.format(c='h.dteday')} AS dteday,
         h.season, h.yr, h.mnth, h.hr, h.holiday, h.weekday, h.workingday, h.weathersit,
         h.temp, h.atemp, h.hum, h.windspeed, h.casual, h.registered, h.cnt, h.received_at
  FROM hourly_counts h
  WHERE h.file_id IN (SELECT file_id FROM validation WHERE header_ok AND dates_ok)
)"""

VALIDATE_FEED_FILES_SQL = f"""WITH {FEED_FILE_CHECKS_SQL}
SELECT file_id, system_id, data_rows, header_ok, min_date, max_date, dates_ok,
       header_ok AND dates_ok AS accepted
FROM validation"""

EXTRACT_VALIDATED_ROWS_SQL = f"WITH {FEED_FILE_CHECKS_SQL}\nSELECT * FROM validated"

INGEST_SUMMARY_SQL = f"""WITH {FEED_FILE_CHECKS_SQL}
SELECT CAST(count(*) AS BIGINT) AS records, CAST(17 AS INTEGER) AS columns,
       min(dteday) AS min_date, max(dteday) AS max_date,
       CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals, avg(cnt) AS avg_rentals
FROM validated"""
