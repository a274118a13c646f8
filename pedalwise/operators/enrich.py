"""Stage three: the full hourly table.

Adds weather in physical units, the peak-hour and weekend flags, the four code
labels, and the week keys: the calendar year of ``dteday`` and its ISO 8601
week number. The two are deliberately not paired with the ISO week-numbering
year, so early-January days in ISO week 52 or 53 join the last week of the same
calendar year (see ``weekly_summary_iso`` in the rollups for true ISO weeks).

All columns are narrow projections, fused into one generated stage with the
scan and the de-duplication's final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalwise.functions.dates import iso_week
from pedalwise.functions.flags import peak_hour_flag, weekend_flag
from pedalwise.functions.labels import day_label, month_label, season_label, weather_label
from pedalwise.functions.measures import rescale_measures
from pedalwise.schema import FULL_COLUMNS, MEASURE_FACTORS, PEAK_HOUR_RANGES, WEEKEND_CODES


def enrich_hourly(kept: DataFrame) -> DataFrame:
    """De-duplicated rows -> the 31-column full table."""
    out = rescale_measures(kept).withColumns({
        "is_peak_hour": peak_hour_flag("hr"),
        "is_weekend": weekend_flag("weekday"),
        "season_name": season_label("season"),
        "weather_desc": weather_label("weathersit"),
        "day_name": day_label("weekday"),
        "month_name": month_label("mnth"),
        "year": F.year("dteday"),
        "week": iso_week("dteday"),
    })
    return out.select(*FULL_COLUMNS)


def _case_sql(col: str, mapping: dict[int, str]) -> str:
    arms = " ".join(f"WHEN {k} THEN '{v}'" for k, v in mapping.items())
    return f"CASE {col} {arms} END"


def enriched_rows_sql() -> str:
    """Reference SQL (DuckDB) of the full table as a CTE named ``enriched`` over ``kept``."""
    from pedalwise.schema import DAY_LABELS, MONTH_LABELS, SEASON_LABELS, WEATHER_LABELS

    measures = ", ".join(f"{src} * {factor} AS {out}" for out, (src, factor) in MEASURE_FACTORS.items())
    peak = " OR ".join(f"hr BETWEEN {lo} AND {hi}" for lo, hi in PEAK_HOUR_RANGES)
    weekend = ", ".join(str(c) for c in WEEKEND_CODES)
    return f"""
enriched AS (
  SELECT system_id, station_id, instant, dteday, season, yr, mnth, hr, holiday, weekday,
         workingday, weathersit, temp, atemp, hum, windspeed, casual, registered, cnt,
         {measures},
         ({peak}) AS is_peak_hour,
         weekday IN ({weekend}) AS is_weekend,
         {_case_sql('season', SEASON_LABELS)} AS season_name,
         {_case_sql('weathersit', WEATHER_LABELS)} AS weather_desc,
         {_case_sql('weekday', DAY_LABELS)} AS day_name,
         {_case_sql('mnth', MONTH_LABELS)} AS month_name,
         CAST(year(dteday) AS INTEGER) AS year,
         CAST(weekofyear(dteday) AS INTEGER) AS week
  FROM kept
)"""


def with_enriched(select: str, extra_ctes: str = "") -> str:
    """A DuckDB statement over the CTE chain validation -> keep-first -> ``enriched``."""
    from pedalwise.operators.dedupe import KEEP_FIRST_SQL
    from pedalwise.operators.validation import FEED_FILE_CHECKS_SQL

    more = f",{extra_ctes}" if extra_ctes else ""
    return f"WITH {FEED_FILE_CHECKS_SQL},{KEEP_FIRST_SQL},{enriched_rows_sql()}{more}\n{select}"


# Reference SQL (DuckDB) of the full hourly table.
ENRICH_HOURLY_SQL = with_enriched("SELECT * FROM enriched")
