"""Data-quality and shape reports of the hourly job.

These report what the job saw and set aside; none of them corrects or removes
anything. Each is a single aggregation (or two joined per-system aggregates).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalwise.functions.dates import parse_iso_date
from pedalwise.operators.validation import VALID_DAY_SQL
from pedalwise.schema import DAY_LABELS, FULL_COLUMNS, MEASURES, MONTH_LABELS, SEASON_LABELS, WEATHER_LABELS


def _sum0(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def measure_ranges(full: DataFrame) -> DataFrame:
    """Minimum and maximum of each physical-unit weather measure."""
    row = full.agg(*[agg(m).alias(f"{m}__{n}") for m in MEASURES for n, agg in (("min", F.min), ("max", F.max))])
    entries = [
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__min").alias("min_value"), F.col(f"{m}__max").alias("max_value"))
        for m in MEASURES
    ]
    return row.select(F.inline(F.array(*entries)))


def flag_counts(full: DataFrame, flags: tuple[str, ...] = ("is_peak_hour", "is_weekend")) -> DataFrame:
    """Rows flagged true per flag, with their percentage of all rows."""
    row = full.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f)).alias(f) for f in flags])
    entries = [
        F.struct(
            F.lit(f).alias("flag"),
            F.col(f).alias("flagged_rows"),
            F.try_divide((F.col(f) * 100).cast("double"), F.nullif("_n", F.lit(0)).cast("double")).alias("pct"),
        )
        for f in flags
    ]
    return row.select(F.inline(F.array(*entries)))


def full_table_profile(full: DataFrame) -> DataFrame:
    """Rows, columns, day span, total rentals, systems and stations of the full table."""
    return full.agg(
        F.count(F.lit(1)).alias("records"),
        F.lit(len(full.columns)).alias("columns"),
        F.min("dteday").alias("min_date"),
        F.max("dteday").alias("max_date"),
        _sum0("cnt").alias("total_rentals"),
        F.count_distinct("system_id").alias("systems"),
        F.count_distinct("station_id").alias("stations"),
    )


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Numbered column list of a table with the rows in which each column is null."""
    counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in table.columns])
    entries = [
        F.struct(F.lit(name).alias("table_name"), F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                 (F.col("_rows") - F.col(c)).alias("null_rows"))
        for i, c in enumerate(table.columns, start=1)
    ]
    return counts.select(F.inline(F.array(*entries)))


def rollup_summary(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Periods, grand total and mean per period of the daily and weekly rollups."""
    def one(df: DataFrame, grain: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("periods"), _sum0("total_rentals").alias("total_rentals")).select(
            F.lit(grain).alias("grain"), "periods", "total_rentals",
            F.try_divide(F.col("total_rentals").cast("double"), F.nullif("periods", F.lit(0)).cast("double")).alias("avg_rentals"),
        )
    return one(daily, "daily").unionByName(one(weekly, "weekly"))


# Dictionaries of the code columns: codes outside them leave the label empty.
CODE_DICTIONARIES = {
    "season": sorted(SEASON_LABELS),
    "weathersit": sorted(WEATHER_LABELS),
    "weekday": sorted(DAY_LABELS),
    "mnth": sorted(MONTH_LABELS),
}


def unknown_code_report(full: DataFrame) -> DataFrame:
    """Non-null codes outside their dictionary, with rows and rentals.

    Each hourly row yields only its out-of-dictionary codes (usually none)
    before the partial aggregate, so the expansion costs nothing for clean rows.
    """
    entries = [
        F.struct(F.lit(c).alias("code_column"), F.col(c).alias("code"), F.col("cnt").alias("cnt"))
        for c in CODE_DICTIONARIES
    ]
    allowed = {c: F.array(*[F.lit(v) for v in vals]) for c, vals in CODE_DICTIONARIES.items()}

    def unknown(e: Column) -> Column:
        cond = F.lit(False)
        for c, arr in allowed.items():
            cond = F.when(e["code_column"] == c, ~F.array_contains(arr, e["code"])).otherwise(cond)
        return e["code"].isNotNull() & cond

    odd = full.select(F.inline(F.filter(F.array(*entries), unknown)))
    return odd.groupBy("code_column", "code").agg(F.count(F.lit(1)).alias("rows"), _sum0("cnt").alias("total_rentals"))


def count_consistency_report(full: DataFrame) -> DataFrame:
    """Per system: kept rows whose total is missing a part or differs from casual + registered."""
    incomplete = F.col("cnt").isNull() | F.col("casual").isNull() | F.col("registered").isNull()
    mismatch = ~incomplete & (F.col("cnt") != F.col("casual") + F.col("registered"))
    return full.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(incomplete).alias("incomplete_rows"),
        F.count_if(mismatch).alias("mismatched_rows"),
        _sum0(F.when(mismatch, F.col("cnt") - F.col("casual") - F.col("registered"))).alias("excess_rentals"),
    )


def unknown_station_report(full: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations that report counts but are missing from the station list."""
    missing = full.join(stations.select("station_id"), "station_id", "left_anti")
    return missing.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _sum0("cnt").alias("total_rentals"),
        F.min("dteday").alias("first_date"),
        F.max("dteday").alias("last_date"),
    )


def quarantine_report(validation: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Files rejected for header or dates, and kept rows dropped for null codes."""
    header = ~F.col("header_ok")
    dates = F.col("header_ok") & ~F.col("dates_ok")
    by_file = [
        validation.agg(
            F.lit(reason).alias("reason"),
            F.count_if(cond).alias("files"),
            _sum0(F.when(cond, F.col("data_rows"))).alias("rows"),
        )
        for reason, cond in (("header", header), ("dates", dates))
    ]
    codes = quarantined.agg(
        F.lit("null_codes").alias("reason"),
        F.count_distinct("file_id").alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )
    return by_file[0].unionByName(by_file[1]).unionByName(codes)


def delivery_lag_profile(hourly_counts: DataFrame) -> DataFrame:
    """How many hours after the end of the hour it describes each row arrived, per system."""
    day = parse_iso_date("dteday")
    hour_end = F.col("_day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hr") + 1)
    lag = F.timestamp_diff("MICROSECOND", hour_end, F.col("received_at")).cast("double") / F.lit(3600e6)
    rows = (
        hourly_counts.select("system_id", "hr", "received_at", day.alias("_day"))
        .where(F.col("_day").isNotNull())
        .withColumn("lag_hours", lag)
    )
    return rows.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("lag_hours").alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count_if(F.col("lag_hours") > 24).alias("rows_over_1_day"),
        F.count_if(F.col("lag_hours") > 168).alias("rows_over_7_days"),
        F.count_if(F.col("lag_hours") > 720).alias("rows_over_30_days"),
    )


__all__ = [
    "FULL_COLUMNS", "count_consistency_report", "delivery_lag_profile", "flag_counts",
    "full_table_profile", "measure_ranges", "quarantine_report", "rollup_summary",
    "unknown_code_report", "unknown_station_report",
]


def _quality_sql(select: str) -> str:
    from pedalwise.operators.enrich import with_enriched

    return with_enriched(select)


# Reference SQL (DuckDB) of the quality reports.
FLAG_COUNTS_SQL = _quality_sql("""
SELECT 'is_peak_hour' AS flag, count(*) FILTER (WHERE is_peak_hour) AS flagged_rows,
       count(*) FILTER (WHERE is_peak_hour) * 100.0 / nullif(count(*), 0) AS pct FROM enriched
UNION ALL
SELECT 'is_weekend', count(*) FILTER (WHERE is_weekend),
       count(*) FILTER (WHERE is_weekend) * 100.0 / nullif(count(*), 0) FROM enriched""")

MEASURE_RANGES_SQL = _quality_sql(" UNION ALL ".join(
    f"SELECT '{m}' AS measure, min({m}) AS min_value, max({m}) AS max_value FROM enriched"
    for m in ["temp_celsius", "atemp_celsius", "humidity_pct", "windspeed_kmh"]))

FULL_TABLE_PROFILE_SQL = _quality_sql("""
SELECT count(*) AS records, CAST(31 AS INTEGER) AS columns, min(dteday) AS min_date, max(dteday) AS max_date,
       CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals,
       count(DISTINCT system_id) AS systems, count(DISTINCT station_id) AS stations
FROM enriched""")

COUNT_CONSISTENCY_REPORT_SQL = _quality_sql("""
SELECT system_id, count(*) AS rows,
       count(*) FILTER (WHERE cnt IS NULL OR casual IS NULL OR registered IS NULL) AS incomplete_rows,
       count(*) FILTER (WHERE cnt <> casual + registered) AS mismatched_rows,
       CAST(coalesce(sum(cnt - casual - registered) FILTER (WHERE cnt <> casual + registered), 0) AS BIGINT)
         AS excess_rentals
FROM enriched GROUP BY system_id""")

UNKNOWN_CODE_REPORT_SQL = _quality_sql(" UNION ALL ".join(
    f"""SELECT '{c}' AS code_column, {c} AS code, count(*) AS rows,
       CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals
FROM enriched WHERE {c} IS NOT NULL AND {c} NOT BETWEEN {lo} AND {hi} GROUP BY {c}"""
    for c, lo, hi in [("season", 1, 4), ("weathersit", 1, 4), ("weekday", 0, 6), ("mnth", 1, 12)]))

UNKNOWN_STATION_REPORT_SQL = _quality_sql("""
SELECT station_id, count(*) AS rows, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals,
       min(dteday) AS first_date, max(dteday) AS last_date
FROM enriched WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY station_id""")


def _rollup_summary_sql() -> str:
    from pedalwise.operators.enrich import with_enriched
    from pedalwise.operators.rollups import daily_rollup_sql, weekly_rollup_sql

    return with_enriched(" UNION ALL ".join(f"""
SELECT '{grain}' AS grain, count(*) AS periods, CAST(coalesce(sum(total_rentals), 0) AS BIGINT) AS total_rentals,
       avg(total_rentals) AS avg_rentals FROM {grain}""" for grain in ["daily", "weekly"]), daily_rollup_sql() + "," + weekly_rollup_sql())


ROLLUP_SUMMARY_SQL = _rollup_summary_sql()

QUARANTINE_REPORT_SQL = _quality_sql("""
SELECT 'header' AS reason, count(*) AS files, CAST(coalesce(sum(data_rows), 0) AS BIGINT) AS rows
FROM validation WHERE NOT header_ok
UNION ALL
SELECT 'dates', count(*), CAST(coalesce(sum(data_rows), 0) AS BIGINT) FROM validation WHERE header_ok AND NOT dates_ok
UNION ALL
SELECT 'null_codes', count(DISTINCT file_id), count(*) FROM quarantined""")

DELIVERY_LAG_PROFILE_SQL = f"""
WITH days AS (SELECT system_id, hr, received_at, {VALID_DAY_SQL.format(c='dteday')} AS day FROM hourly_counts),
lags AS (
  SELECT system_id, (epoch_us(received_at) - epoch_us(CAST(day AS TIMESTAMP))) / 3600e6 - hr - 1 AS lag_hours
  FROM days WHERE day IS NOT NULL
)
SELECT system_id, count(*) AS rows, avg(lag_hours) AS avg_lag_hours, max(lag_hours) AS max_lag_hours,
       count(*) FILTER (WHERE lag_hours > 24) AS rows_over_1_day, count(*) FILTER (WHERE lag_hours > 168) AS rows_over_7_days,
       count(*) FILTER (WHERE lag_hours > 720) AS rows_over_30_days
FROM lags GROUP BY system_id"""
