"""The exploration report: every analytical question over the three stored outputs.

Reads the full, daily and weekly tables of a store and answers, in one job,
the first rows, columns, profile, descriptive statistics, distributions,
extremes, shares and comparisons. The answers are returned as one long table of
``(section, item, metric, value)`` text rows, ready to print or to load into a
dashboard; each answer is also available as its own typed report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.operators import dedupe, quality, reports
from pedalwise.schema import FULL_SCHEMA
from pedalwise.sources import store


def _long(df: DataFrame, section: str, item_col: str | None) -> DataFrame:
    item = F.col(item_col).cast("string") if item_col else F.lit(section)
    values = [c for c in df.columns if c != item_col]
    as_text = df.select(item.alias("item"), *[F.col(c).cast("string").alias(c) for c in values])
    out = as_text.unpivot(["item"], values, "metric", "value")
    return out.select(F.lit(section).alias("section"), "item", "metric", "value")


def exploration_report(spark: SparkSession, root: str) -> DataFrame:
    full = store.read_current(spark, root, "full", FULL_SCHEMA)
    daily = store.read_current(spark, root, "daily")
    weekly = store.read_current(spark, root, "weekly")
    kept, _ = dedupe.split_kept(store.read_current(spark, root, "kept_rows"))

    def columns_of(table: DataFrame, name: str) -> DataFrame:
        return _long(quality.column_profile(table, name).drop("table_name"), f"{name}_columns", "column_name")

    def keyed(table: DataFrame, *key: str) -> DataFrame:
        return table.withColumn("item", F.concat_ws(" ", *key))

    parts = [
        columns_of(full, "full"),
        _long(keyed(reports.first_hours_preview(kept), "dteday", "hr", "station_id"), "first_hours", "item"),
        columns_of(daily, "daily"),
        _long(keyed(reports.first_days_preview(daily), "date", "system_id"), "first_days", "item"),
        columns_of(weekly, "weekly"),
        _long(keyed(reports.first_weeks_preview(weekly), "year", "week", "system_id"), "first_weeks", "item"),
        _long(quality.full_table_profile(full), "full_profile", None),
        _long(reports.describe_hourly(full), "describe_hourly", "column_name"),
        _long(reports.weather_counts(full), "weather_counts", "weather_desc"),
        _long(reports.mean_by_day_name(full), "mean_by_day_name", "day_name"),
        _long(reports.top_hours(full), "top_hours", "hr"),
        _long(quality.rollup_summary(daily, weekly), "rollup_summary", "grain"),
        _long(reports.describe_daily(daily), "describe_daily", "column_name"),
        _long(reports.busiest_day(daily), "busiest_day", "date"),
        _long(reports.quietest_day(daily), "quietest_day", "date"),
        _long(reports.describe_weekly(weekly), "describe_weekly", "column_name"),
        _long(reports.busiest_week(weekly).withColumn("item", F.concat_ws("-W", "year", "week")), "busiest_week", "item"),
        _long(reports.user_mix(full), "user_mix", None),
        _long(reports.peak_share(full), "peak_share", None),
        _long(reports.weekend_vs_weekday(full), "weekend_vs_weekday", None),
        _long(reports.season_share(full), "season_share", "season_name"),
    ]
    return reduce(DataFrame.unionByName, parts)
