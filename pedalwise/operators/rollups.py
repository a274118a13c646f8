"""Stage four: daily and weekly rollups of the full hourly table.

Rollups group by the system (or station) and the period. Every aggregate is
mergeable (sums, counts, fixed-point means, min/max, a mode over the handful of
weather codes), so Spark computes a partial aggregate before the shuffle and
ships one row per group and task, whatever the skew of the hourly rows.
Rows with a null ``dteday`` belong to no period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalwise.functions.dates import iso_week_year
from pedalwise.functions.measures import exact_mean


def _sum0(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def _rental_sums() -> list[Column]:
    return [
        _sum0("cnt").alias("total_rentals"),
        _sum0("casual").alias("casual_users"),
        _sum0("registered").alias("registered_users"),
    ]


def _weather_means() -> list[Column]:
    return [
        exact_mean("temp_celsius").alias("avg_temp_celsius"),
        exact_mean("humidity_pct").alias("avg_humidity_pct"),
        exact_mean("windspeed_kmh").alias("avg_windspeed_kmh"),
    ]


def _daily_aggs() -> list[Column]:
    return [
        *_rental_sums(),
        *_weather_means(),
        # Most frequent code, ties to the smallest code; nulls ignored.
        F.mode("weathersit", deterministic=True).alias("most_common_weather"),
        F.count_if(F.col("is_peak_hour")).alias("peak_hours_count"),
        F.coalesce(F.bool_or("is_weekend"), F.lit(False)).alias("is_weekend"),
    ]


def daily_summary(full: DataFrame, by: str = "system_id") -> DataFrame:
    """One row per (``by``, date) with rentals, mean weather, modal weather and flags."""
    return (
        full.where(F.col("dteday").isNotNull())
        .groupBy(by, F.col("dteday").alias("date"))
        .agg(*_daily_aggs())
    )


def station_daily_summary(full: DataFrame) -> DataFrame:
    """The daily rollup at station grain."""
    return daily_summary(full, by="station_id")


def _weekly(full: DataFrame, year: Column, by: str = "system_id") -> DataFrame:
    return (
        full.where(F.col("dteday").isNotNull())
        .groupBy(by, year.alias("year"), F.col("week"))
        .agg(
            *_rental_sums(),
            *_weather_means(),
            F.min("dteday").alias("week_start"),
            F.max("dteday").alias("week_end"),
        )
    )


def weekly_summary(full: DataFrame) -> DataFrame:
    """Weekly rollup keyed by calendar year and ISO week number, as the full table carries them."""
    return _weekly(full, F.col("year"))


def station_weekly_summary(full: DataFrame) -> DataFrame:
    """The weekly rollup at station grain."""
    return _weekly(full, F.col("year"), by="station_id")


def weekly_summary_iso(full: DataFrame) -> DataFrame:
    """Weekly rollup on true ISO weeks: ISO week-numbering year with its ISO week."""
    return _weekly(full, iso_week_year("dteday").cast("int"))


def _exact_mean_sql(col: str) -> str:
    return f"CAST(sum(CAST(round({col} * 1000000) AS BIGINT)) AS DOUBLE) / count({col}) / 1000000"


ROLLUP_SUMS_SQL = """CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals,
       CAST(coalesce(sum(casual), 0) AS BIGINT) AS casual_users,
       CAST(coalesce(sum(registered), 0) AS BIGINT) AS registered_users"""

ROLLUP_MEANS_SQL = f"""{_exact_mean_sql('temp_celsius')} AS avg_temp_celsius,
       {_exact_mean_sql('humidity_pct')} AS avg_humidity_pct,
       {_exact_mean_sql('windspeed_kmh')} AS avg_windspeed_kmh"""


def daily_rollup_sql(by: str = "system_id") -> str:
    """Reference SQL (DuckDB) of the daily rollup as a CTE named ``daily`` over ``enriched``."""
    return f"""
weather_modes AS (
  SELECT {by}, dteday, weathersit,
         row_number() OVER (PARTITION BY {by}, dteday ORDER BY count(*) DESC, weathersit) AS _r
  FROM enriched WHERE dteday IS NOT NULL AND weathersit IS NOT NULL
  GROUP BY {by}, dteday, weathersit
),
daily AS (
  SELECT e.{by}, e.dteday AS date,
       {ROLLUP_SUMS_SQL},
       {ROLLUP_MEANS_SQL},
       any_value(m.weathersit) AS most_common_weather,
       CAST(count(*) FILTER (WHERE is_peak_hour) AS BIGINT) AS peak_hours_count,
       coalesce(bool_or(is_weekend), false) AS is_weekend
  FROM enriched e LEFT JOIN weather_modes m ON m.{by} = e.{by} AND m.dteday = e.dteday AND m._r = 1
  WHERE e.dteday IS NOT NULL
  GROUP BY e.{by}, e.dteday
)"""


def weekly_rollup_sql(iso_year: bool = False, by: str = "system_id") -> str:
    """Reference SQL (DuckDB) of the weekly rollup as a CTE named ``weekly`` over ``enriched``."""
    year = "CAST(isoyear(dteday) AS INTEGER)" if iso_year else "year"
    return f"""
weekly AS (
  SELECT {by}, {year} AS year, week,
       {ROLLUP_SUMS_SQL},
       {ROLLUP_MEANS_SQL},
       min(dteday) AS week_start, max(dteday) AS week_end
  FROM enriched WHERE dteday IS NOT NULL
  GROUP BY {by}, {year}, week
)"""


def _rollup_sql(cte: str, select: str) -> str:
    from pedalwise.operators.enrich import with_enriched

    return with_enriched(select, cte)


# Reference SQL (DuckDB) of the daily, station-daily and weekly rollups.
DAILY_SUMMARY_SQL = _rollup_sql(daily_rollup_sql(), "SELECT * FROM daily")
STATION_DAILY_SUMMARY_SQL = _rollup_sql(daily_rollup_sql("station_id"), "SELECT * FROM daily")
WEEKLY_SUMMARY_SQL = _rollup_sql(weekly_rollup_sql(), "SELECT * FROM weekly")
STATION_WEEKLY_SUMMARY_SQL = _rollup_sql(weekly_rollup_sql(by="station_id"), "SELECT * FROM weekly")
WEEKLY_SUMMARY_ISO_SQL = _rollup_sql(weekly_rollup_sql(iso_year=True), "SELECT * FROM weekly")
