"""Plans read only what a report needs, and sums and streams stay whole as data grows."""

import re

import pytest
from pyspark.sql import functions as F

from pedalwise import jobs
from pedalwise.functions.measures import _fixed_point, exact_mean
from pedalwise.schema import HOURLY_COUNTS_SCHEMA
from pedalwise.operators.dedupe import keep_first
from pedalwise.plans import incremental
from pedalwise.plans.stages import stages
from pedalwise.sources import store
from pedalwise.sources.tables import read_table


def test_a_rental_report_scans_only_its_columns(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)  # else the plan cuts its schemas short
    plan = jobs.top_hours(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    widest = max(len(columns.split(",")) for columns in re.findall(r"ReadSchema: struct<([^>]*)", plan))
    assert "temp:" not in plan
    assert widest <= 15


def test_mean_goes_beyond_the_range_of_a_long(spark):
    rows = spark.range(200).select(F.lit(9e10).alias("v"))  # 200 x 9e16 millionths
    assert rows.agg(exact_mean("v")).first()[0] == 9e10


def test_mean_leaves_out_nan(spark):
    rows = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,)], "v double")
    assert rows.agg(exact_mean("v")).first()[0] == 2.0


def test_an_unreadable_commit_log_is_an_error(spark, tmp_path):
    assert store.visible_paths(spark, str(tmp_path / "new"), "full") == []
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception):
        store.visible_paths(spark, str(tmp_path), "full")


def test_mean_keeps_very_large_values(spark):
    rows = spark.createDataFrame([(1e12,), (3e12,)], "v double")
    assert rows.agg(exact_mean("v")).first()[0] == 2e12


@pytest.mark.parametrize("job, most", [(jobs.hourly_demand_forecast, 13), (jobs.rollup_summary, 3)])
def test_shared_stages_run_once(spark, data_root, job, most):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() <= most
    assert "received_at" not in plan.toString()  # deliveries are not de-duplicated again


def test_a_table_with_other_types_is_refused(spark, data_root, tmp_path):
    counts = spark.read.parquet(f"{data_root}/sf0.001/hourly_counts.parquet")
    counts.withColumn("cnt", F.col("cnt").cast("string")).drop("hum").write.parquet(str(tmp_path / "hourly_counts.parquet"))
    with pytest.raises(ValueError, match="hum is missing instead of double, cnt is string instead of bigint"):
        read_table(spark, str(tmp_path), "hourly_counts")


def test_rows_are_filtered_by_stored_file_checks(spark, data_root):
    plan = stages(spark, f"{data_root}/sf0.001").validated._jdf.queryExecution()
    assert plan.optimizedPlan().collectLeaves().size() == 2
    assert "hashpartitioning(file_id" not in plan.executedPlan().toString()


def test_keep_first_sorts_rows_once(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", "hourly_counts")
    plan = keep_first(rows)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert plan.count("Exchange") == 1


def test_absent_hours_are_filled_in_after_the_only_shuffle(spark, data_root):
    plan = jobs.complete_hourly_series(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_mean_rounds_half_away_from_zero(spark):
    rows = spark.createDataFrame([(0.5,), (2.5,), (-0.5,), (-4.5,)], "v double")
    assert [r[0] for r in rows.select(_fixed_point("v", 0).cast("int")).collect()] == [1, 3, -1, -5]


def test_station_rollups_need_no_second_shuffle(spark, data_root):
    for job in (jobs.station_daily_summary, jobs.station_weekly_summary):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == (1 if job is jobs.station_daily_summary else 2)


def test_a_table_without_versions_costs_nothing(spark, tmp_path):
    none = store.read_current(spark, str(tmp_path), "full", HOURLY_COUNTS_SCHEMA)
    assert none.schema == HOURLY_COUNTS_SCHEMA
    assert none._jdf.queryExecution().optimizedPlan().toString().startswith("LocalRelation <empty>")


def test_stored_hours_are_summed_up_before_they_meet_new_rows(spark):
    rows = spark.createDataFrame([], HOURLY_COUNTS_SCHEMA).withColumn("dteday", F.col("dteday").cast("date"))
    known = spark.range(10).select(F.lit(1).cast("long").alias("station_id"), F.lit("2012-01-01").cast("date").alias("dteday"),
                                   F.col("id").cast("int").alias("hr"))
    settled = incremental.settled_hours(known)
    assert [r.asDict() for r in settled.drop("dteday").collect()] == [{"station_id": 1, "_block": 0, "_settled": 1023}]
    assert incremental.unknown_rows(rows, known).count() == 0


def test_mean_adds_up_longs_and_only_large_values_as_decimals(spark):
    rows = spark.createDataFrame([(-0.000001,), (-134.217729,), (5e12,), (134.217730,), (None,)], "v double")
    assert rows.agg(exact_mean("v")).first()[0] == 1.25e12
    assert rows.where("abs(v) < 1000").agg(exact_mean("v")).first()[0] == 0.0
    plan = rows.agg(exact_mean("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(shiftright(" in plan
