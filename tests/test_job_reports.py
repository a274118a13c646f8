"""The scheduled job's own reports, and the demand forecast, on a small folder."""

from pyspark.sql import functions as F

from pedalwise import jobs
from pedalwise.operators.forecast import FORECAST_START, forecast_demand
from pedalwise.session import store_dir
from pedalwise.sources import store


def test_run_report_follows_the_rows_through_the_job(spark, data_dir):
    steps = {r.stage: r for r in jobs.hourly_run_report(spark, data_dir).collect()}
    assert [steps[s].step for s in ("validate", "deduplicate", "quarantine", "daily", "weekly")] == [1, 2, 3, 4, 5]
    assert steps["validate"].rows_in == spark.read.parquet(f"{data_dir}/hourly_counts.parquet").count()
    assert steps["deduplicate"].rows_in == steps["validate"].rows_out
    assert steps["quarantine"].rows_in == steps["deduplicate"].rows_out
    assert steps["daily"].rows_in == steps["weekly"].rows_in == steps["quarantine"].rows_out
    report = jobs.duplicate_report(spark, data_dir).agg(F.sum("duplicates_removed"), F.sum("quarantined_rows")).first()
    assert steps["validate"].rows_out - steps["deduplicate"].rows_out == report[0]
    assert steps["deduplicate"].rows_out - steps["quarantine"].rows_out == report[1]
    summary = jobs.ingest_summary(spark, data_dir).first()
    assert steps["validate"][3:] == (summary.records, summary.total_rentals, summary.min_date, summary.max_date)


def test_column_profile_lists_every_column(spark, data_dir):
    rows = jobs.output_column_profile(spark, data_dir).collect()
    full = jobs.enrich_hourly(spark, data_dir)
    assert len(rows) == 53
    assert [r.column_name for r in sorted(rows, key=lambda r: r.position) if r.table_name == "full"] == full.columns
    nulls = {r.column_name: r.null_rows for r in rows if r.table_name == "full"}
    assert nulls["temp"] == full.where("temp is null").count()


def test_stages_publish_what_they_set_aside(spark, data_dir):
    def stored(name):
        return store.read_current(spark, store_dir(spark), name)

    jobs.extract_validated_rows(spark, data_dir)
    rejected = jobs.validate_feed_files(spark, data_dir).where("not accepted").count()
    assert stored("rejected_files").count() == rejected
    clean = jobs.dedupe_hourly(spark, data_dir)
    assert stored("kept_rows").count() == clean.count() + stored("quarantined_rows").count()
    assert stored("duplicate_report").count() > 0
    assert jobs.daily_summary(spark, data_dir).count() == stored("daily").count()


def test_forecast_beats_the_mean_of_the_hour_and_sees_no_later_counts(spark, data_root):
    full = jobs.enrich_hourly(spark, f"{data_root}/sf0.001")
    later = F.col("dteday") >= F.lit(FORECAST_START)
    base = full.where(~later).groupBy("hr", "workingday").agg(F.avg("cnt").alias("mean"))
    key = ["station_id", "dteday", "hr"]
    forecast = forecast_demand(full)
    errors = (forecast.join(full.select(*key, "workingday"), key).join(base, ["hr", "workingday"])
              .where("actual_rentals is not null")
              .agg(F.avg((F.col("actual_rentals") - F.col("predicted_rentals")) ** 2), F.avg((F.col("actual_rentals") - F.col("mean")) ** 2)).first())
    assert errors[0] <= 0.9 * errors[1]

    changed = forecast_demand(full.withColumn("cnt", F.when(later, F.lit(7)).otherwise(F.col("cnt"))))
    both = forecast.alias("a").join(changed.alias("b"), key)
    assert both.where("abs(a.predicted_rentals - b.predicted_rentals) > 1e-9").count() == 0


def test_forecast_of_unknown_stations_codes_and_measures(spark, data_root):
    full = jobs.enrich_hourly(spark, f"{data_root}/sf0.001")
    odd = full.where(F.col("dteday") >= F.lit(FORECAST_START)).limit(3).withColumns({
        "station_id": F.lit(-1).cast("long"), "temp": F.lit(float("nan")), "weathersit": F.lit(77)})
    for rows in (full.unionByName(odd), odd):
        predicted = forecast_demand(rows).where("station_id = -1")
        assert predicted.count() == 3
        assert predicted.where("predicted_rentals is null or isnan(predicted_rentals) or predicted_rentals < 0").count() == 0
