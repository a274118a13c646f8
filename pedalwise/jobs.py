"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the ``hourly_counts``, ``feed_files``, ``stations`` and
``systems`` Parquet tables. Every job reads whole tables. Jobs that keep a table
publish it, in place of the previous one, in the lasting store (``session.store_dir``);
exports use a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalwise.operators import anomalies, dedupe, estimates, forecast, planning, quality, reports, rollups, series, validation
from pedalwise.plans import hourly_job
from pedalwise.plans.stages import side_table, stages
from pedalwise.schema import FULL_SCHEMA, MEASURES
from pedalwise.session import store_dir, stored_once, work_dir
from pedalwise.sources import json_snapshot, store
from pedalwise.sources.csv_feed import csv_feed_roundtrip as _csv_roundtrip


def _published(df: DataFrame, name: str) -> DataFrame:
    """Replace a table of the store with these rows, and read them from there."""
    path = store.publish(df, store_dir(df.sparkSession), name)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- stages

#: The counts and measures that a daily or weekly rollup sums up.
ROLLUP_USES = ["cnt", "casual", "registered", "temp", "hum", "windspeed"]


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: header and date checks and whether it is accepted."""
    return stages(spark, data_dir).validation


def extract_validated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of accepted deliveries with ``dteday`` as a date, before cleaning.

    Publishes the rejected files with their reasons and the profile of the accepted rows.
    """
    st = stages(spark, data_dir)
    _published(validation.rejected_files(st.validation), "rejected_files")
    _published(validation.ingest_summary(st.validated), "ingest_summary")
    return st.validated


def dedupe_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered row per station-hour, without quarantined rows.

    Publishes the kept rows, those set aside for null codes, and the duplicates per system.
    """
    st = stages(spark, data_dir)
    kept = _published(st.kept_all, "kept_rows")
    clean, quarantined = dedupe.split_kept(kept)
    _published(quarantined, "quarantined_rows")
    _published(dedupe.duplicate_report(st.validated, kept), "duplicate_report")
    return clean


def discarded_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated rows that lost to an earlier row of their station-hour."""
    st = stages(spark, data_dir)
    return dedupe.discarded_duplicates(st.validated)


def enrich_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31-column full hourly table, published in the store."""
    return _published(stages(spark, data_dir).full, "full")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup per system, published in the store."""
    return _published(stages(spark, data_dir).daily, "daily")


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rollup per system on (calendar year, ISO week), published in the store."""
    return _published(stages(spark, data_dir).weekly, "weekly")


def weekly_summary_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rollup per system on true ISO weeks."""
    return rollups.weekly_summary_iso(stages(spark, data_dir).full)


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup per station."""
    return rollups.station_daily_summary(stages(spark, data_dir, ROLLUP_USES).full)


def station_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rollup per station."""
    return rollups.station_weekly_summary(stages(spark, data_dir, ROLLUP_USES).full)


# ---------------------------------------------------------------- ingest and quality


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the validated rows before de-duplication."""
    return validation.ingest_summary(stages(spark, data_dir).validated)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system: validated rows, kept keys, duplicates removed, quarantined rows."""
    st = stages(spark, data_dir, [])
    return dedupe.duplicate_report(st.validated, st.kept_all)


def approx_distinct_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system: HyperLogLog estimate of distinct station-hours among validated rows."""
    return dedupe.approx_distinct_station_hours(stages(spark, data_dir, []).validated)


def measure_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each physical-unit weather measure."""
    return quality.measure_ranges(stages(spark, data_dir).full)


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak-hour and weekend rows with their share of all rows."""
    return quality.flag_counts(stages(spark, data_dir, []).full)


def full_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and span of the full table."""
    return quality.full_table_profile(stages(spark, data_dir, ["cnt"]).full)


def rollup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods, totals and means of the daily and weekly rollups."""
    full = stored_once(stages(spark, data_dir, ["cnt"]).full, "rollup-summary")
    return quality.rollup_summary(rollups.daily_summary(full), rollups.weekly_summary(full))


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes outside their dictionaries, with rows and rentals."""
    return quality.unknown_code_report(stages(spark, data_dir, ["cnt"]).full)


def count_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system: kept rows with incomplete or inconsistent counts."""
    return quality.count_consistency_report(stages(spark, data_dir, ["cnt", "casual", "registered"]).full)


def unknown_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations reporting counts but missing from the station list."""
    return quality.unknown_station_report(stages(spark, data_dir, ["cnt"]).full, side_table(spark, data_dir, "stations"))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the job set aside: rejected files and null-code rows."""
    st = stages(spark, data_dir, [])
    return quality.quarantine_report(st.validation, st.quarantined)


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system: how late rows arrive after the hour they describe."""
    return quality.delivery_lag_profile(stages(spark, data_dir).hourly_counts)


# ---------------------------------------------------------------- exploration reports


def weather_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per weather description, most frequent first."""
    return reports.weather_counts(stages(spark, data_dir, []).full)


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per season label, most frequent first."""
    return reports.season_counts(stages(spark, data_dir, []).full)


def describe_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the hourly measures and rentals."""
    return reports.describe_hourly(stages(spark, data_dir).full)


def describe_hourly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly descriptive statistics with sketched quartiles."""
    return reports.describe_hourly_approx(stages(spark, data_dir).full)


def describe_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of rentals per system-day."""
    return reports.describe_daily(stages(spark, data_dir, ["cnt"]).daily)


def describe_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of rentals per system-week."""
    return reports.describe_weekly(stages(spark, data_dir, ["cnt"]).weekly)


def first_days_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten daily rows in date order."""
    return reports.first_days_preview(stages(spark, data_dir).daily)


def first_hours_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the full table in delivery order."""
    return reports.first_hours_preview(stages(spark, data_dir).kept)


def first_weeks_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten weekly rows in week order."""
    return reports.first_weeks_preview(stages(spark, data_dir).weekly)


def mean_by_day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals per hourly row for each day name."""
    return reports.mean_by_day_name(stages(spark, data_dir, ["cnt"]).full)


def top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest hours of the day."""
    return reports.top_hours(stages(spark, data_dir, ["cnt"]).full)


def rentals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rentals for each hour of the day."""
    return reports.rentals_by_hour(stages(spark, data_dir, ["cnt"]).full)


def busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day with the most rentals over all systems."""
    return reports.busiest_day(stages(spark, data_dir, ["cnt"]).daily)


def quietest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day with the fewest rentals over all systems."""
    return reports.quietest_day(stages(spark, data_dir, ["cnt"]).daily)


def busiest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week with the most rentals over all systems."""
    return reports.busiest_week(stages(spark, data_dir, ["cnt"]).weekly)


def user_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casual and registered rentals and their shares."""
    return reports.user_mix(stages(spark, data_dir, ["cnt", "casual", "registered"]).full)


def peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals inside and outside peak hours."""
    return reports.peak_share(stages(spark, data_dir, ["cnt"]).full)


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean day totals on weekend days against weekdays."""
    return reports.weekend_vs_weekday(stages(spark, data_dir, ["cnt"]).full)


def season_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per season with their share of all rentals."""
    return reports.season_share(stages(spark, data_dir, ["cnt"]).full)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rentals and mean temperature."""
    return reports.dashboard_kpis(stages(spark, data_dir, ["cnt", "temp"]).full)


def rentals_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend against weekday rental totals."""
    return reports.rentals_by_day_type(stages(spark, data_dir, ["cnt"]).full)


def rentals_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per system with its code and city."""
    return reports.rentals_by_city(stages(spark, data_dir, ["cnt"]).full, side_table(spark, data_dir, "systems"))


def busiest_day_per_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, the day with the most rentals."""
    return reports.busiest_day_per_system(stages(spark, data_dir, ["cnt"]).daily)


def top_hours_per_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, the five busiest hours of the day."""
    return reports.top_hours_per_system(stages(spark, data_dir, ["cnt"]).full)


def user_mix_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, casual and registered rentals and their shares."""
    return reports.user_mix_by_system(stages(spark, data_dir, ["cnt", "casual", "registered"]).full)


def season_share_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, rentals per season and their share."""
    return reports.season_share_by_system(stages(spark, data_dir, ["cnt"]).full)


def peak_share_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, rentals inside and outside peak hours."""
    return reports.peak_share_by_system(stages(spark, data_dir, ["cnt"]).full)


def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals by weekday and hour."""
    return reports.hour_weekday_heatmap(stages(spark, data_dir, ["cnt"]).full)


def weather_rental_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of hourly rentals per weather description."""
    return reports.weather_rental_distribution(stages(spark, data_dir, ["cnt"]).full)


def weather_rental_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of hourly rentals with each weather measure."""
    return reports.weather_rental_correlation(stages(spark, data_dir).full)


def holiday_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals per system-day by day type."""
    return reports.holiday_impact(stages(spark, data_dir, ["cnt"]).full)


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, growth of rentals between the two years."""
    return reports.yearly_growth(stages(spark, data_dir, ["cnt"]).full)


def monthly_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rentals per system by user type."""
    return reports.monthly_rentals(stages(spark, data_dir, ["cnt", "casual", "registered"]).full)


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, the ten busiest stations."""
    return reports.top_stations(stages(spark, data_dir, ["cnt"]).full, side_table(spark, data_dir, "stations"))


def rolling_7day_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day rentals per system and day."""
    return reports.rolling_7day_rentals(stages(spark, data_dir, ["cnt"]).daily)


def approx_daily_median_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, sketched quartiles of daily rentals."""
    return reports.approx_daily_quartiles(stages(spark, data_dir, ["cnt"]).daily)


# ---------------------------------------------------------------- fleet and feed planning


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The additive table behind the dashboard, published in the store."""
    full = stages(spark, data_dir, ["cnt", "casual", "registered", "temp"]).full
    return _published(planning.dashboard_extract(full), "dashboard")


def weather_bucket_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly rentals per band of temperature and humidity."""
    return planning.weather_bucket_demand(stages(spark, data_dir, ["cnt", "temp", "hum"]).full)


def station_fleet_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the busiest hour against its docks and the low season."""
    return planning.station_fleet_plan(stages(spark, data_dir, ["cnt"]).full, side_table(spark, data_dir, "stations"))


def redelivery_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected deliveries with the station-hours that no accepted one covers."""
    st = stages(spark, data_dir)
    return planning.redelivery_worklist(st.hourly_counts, st.feed_files, st.validation, st.validated)


def late_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, the corrections that keep-first ignores and how much they would change."""
    st = stages(spark, data_dir, ["cnt", "casual", "registered"])
    return planning.late_correction_report(st.validated, st.feed_files)


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rentals per station in the last quarter, forecast from the time before."""
    rows = stages(spark, data_dir, ["cnt", "temp"]).full.select(forecast.LEARNED_FROM)
    return forecast.forecast_demand(stored_once(rows, "forecast"))


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures for every combination of the dashboard's filters."""
    return planning.dashboard_filter_totals(stages(spark, data_dir, ["cnt", "temp"]).full)


def date_range_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and typical rentals per system and range of days, from daily summaries that are published first."""
    summaries = _published(estimates.daily_summaries(stages(spark, data_dir, ["cnt"]).full), "daily_sketches")
    return estimates.date_range_estimates(summaries)


# ---------------------------------------------------------------- series and second looks

SERIES_USES = ["cnt", "casual", "registered", "temp", "hum", "windspeed"]


def complete_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of each station from its first to its last."""
    st = stages(spark, data_dir, SERIES_USES)
    full = stored_once(st.full.select(series.SERIES_FROM), "series-rows")
    return series.complete_hourly_series(full, st.hourly_counts)


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows with missing weather taken from their system's latest known hour."""
    full = stages(spark, data_dir, ["temp", "atemp", "hum", "windspeed"]).full
    return series.weather_gap_fill(stored_once(full.select("station_id", "dteday", "hr", "system_id", *MEASURES), "measured-rows"))


def demand_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table that demand models learn from, published in the store."""
    st = stages(spark, data_dir, SERIES_USES)
    full = _published(st.full, "feature_rows")
    hours = stored_once(series.complete_hourly_series(full, st.hourly_counts).select(series.FEATURES_FROM), "feature-hours")
    return _published(series.demand_features(full, hours), "demand_features")


def unusual_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours far from what the station usually has."""
    return anomalies.unusual_station_hours(stages(spark, data_dir, ["cnt"]).full)


def counts_outside_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that report before they opened or after they closed."""
    return anomalies.counts_outside_opening(stages(spark, data_dir, ["cnt"]).full, side_table(spark, data_dir, "stations"))


def count_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reported versions of each station-hour's counts, published in the store."""
    return _published(anomalies.count_version_history(stages(spark, data_dir, ["cnt", "casual", "registered"]).validated), "count_history")


# ---------------------------------------------------------------- sources, sinks and the job


def csv_feed_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries written as CSV files and read back under the declared schema.

    Publishes the list of files whose header differs.
    """
    st = stages(spark, data_dir)
    rows, rejected = _csv_roundtrip(spark, st.hourly_counts, st.feed_files, work_dir(spark, "csv-feed"))
    _published(rejected, "rejected_csv_files")
    return rows


def json_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full table exported as JSON Lines and imported with its declared types."""
    path = work_dir(spark, "json-snapshot")
    json_snapshot.export_json_lines(stages(spark, data_dir).full, path)
    return json_snapshot.import_json_lines(spark, path, FULL_SCHEMA)


def hourly_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job (full refresh) and return its output manifest."""
    st = stages(spark, data_dir)
    return hourly_job.run_hourly_job(spark, st.hourly_counts, st.feed_files, store_dir(spark))


def hourly_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job and return what each stage took in and passed on."""
    hourly_etl_job(spark, data_dir)
    return hourly_job.run_report(spark, stages(spark, data_dir).hourly_counts, store_dir(spark))


def output_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job and list the columns of its tables with their missing values."""
    hourly_etl_job(spark, data_dir)
    return hourly_job.column_profiles(spark, store_dir(spark))


def output_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and stored size of the job's written tables."""
    return hourly_etl_job(spark, data_dir)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job, then every exploration report over its three stored outputs."""
    from pedalwise.plans.exploration import exploration_report as _report

    st = stages(spark, data_dir)
    root = work_dir(spark, "exploration")
    hourly_job.run_hourly_job(spark, st.hourly_counts, st.feed_files, root)
    return _report(spark, root)
