"""The scheduled hourly job: a full refresh of the full, daily and weekly tables.

1. Validate every delivery and publish the per-file checks (the quarantine of
   rejected files with their reasons) before anything else is written.
2. Keep the rows of accepted files and publish their profile. Keep the first delivered row of each
   station-hour, store them, and set aside kept rows with null codes.
3. Publish the enriched full table, then build both rollups from that stored
   copy, so de-duplication runs once, and publish them.
4. Report the output manifest.

Every run ignores its run date and replaces all outputs, so a rerun writes the
same rows and repairs a mix left by a failed run. Each publication is atomic
(see ``pedalwise.sources.store``).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.operators import dedupe, enrich, quality, rollups, validation
from pedalwise.schema import FULL_SCHEMA
from pedalwise.sources import store
from pedalwise.sources.manifest import output_manifest

OUTPUT_TABLES = ("full", "daily", "weekly")

log = logging.getLogger(__name__)


def run_hourly_job(spark: SparkSession, hourly_counts: DataFrame, feed_files: DataFrame, out_root: str) -> DataFrame:
    """Run the whole job into the store at ``out_root``; returns the output manifest."""
    checks = validation.validate_feed_files(hourly_counts, feed_files)
    store.publish(checks, out_root, "file_checks")
    checks = store.read_current(spark, out_root, "file_checks")
    store.publish(validation.rejected_files(checks), out_root, "rejected_files")

    validated = validation.extract_validated_rows(hourly_counts, checks)
    store.publish(validation.ingest_summary(validated), out_root, "ingest_summary")
    profile = store.read_current(spark, out_root, "ingest_summary").first()
    log.info("accepted %d rows of %s to %s with %d rentals", profile.records, profile.min_date, profile.max_date, profile.total_rentals)

    store.publish(dedupe.keep_first(validated), out_root, "kept_rows")
    kept = store.read_current(spark, out_root, "kept_rows", validated.schema)
    duplicates = profile.records - kept.count()
    if duplicates:
        log.warning("removed %d duplicates", duplicates)
    clean, quarantined = dedupe.split_kept(kept)
    store.publish(quarantined, out_root, "quarantined_rows")
    store.publish(enrich.enrich_hourly(clean), out_root, "full")

    full = store.read_current(spark, out_root, "full", FULL_SCHEMA)
    store.publish(rollups.daily_summary(full), out_root, "daily")
    store.publish(rollups.weekly_summary(full), out_root, "weekly")
    return manifest(spark, out_root)


def manifest(spark: SparkSession, out_root: str) -> DataFrame:
    paths = {}
    for name in OUTPUT_TABLES:
        (path,) = store.visible_paths(spark, out_root, name)
        paths[name] = path
    return output_manifest(spark, paths)


def run_report(spark: SparkSession, hourly_counts: DataFrame, out_root: str) -> DataFrame:
    """What each stage of the job stored at ``out_root`` took in and passed on, in five rows."""
    def passed(table: DataFrame, rentals: str, first: str, last: str) -> DataFrame:
        return table.agg(F.count(F.lit(1)).alias("rows_out"), F.coalesce(F.sum(rentals), F.lit(0)).cast("bigint").alias("total_rentals"),
                         F.min(first).alias("min_date"), F.max(last).alias("max_date"))

    kept = store.read_current(spark, out_root, "kept_rows")
    full = store.read_current(spark, out_root, "full", FULL_SCHEMA)
    stages = {
        "validate": store.read_current(spark, out_root, "ingest_summary").select(
            F.col("records").alias("rows_out"), "total_rentals", "min_date", "max_date"),
        "deduplicate": passed(kept, "cnt", "dteday", "dteday"),
        "quarantine": passed(full, "cnt", "dteday", "dteday"),
        "daily": passed(store.read_current(spark, out_root, "daily"), "total_rentals", "date", "date"),
        "weekly": passed(store.read_current(spark, out_root, "weekly"), "total_rentals", "week_start", "week_end"),
    }
    rows = reduce(DataFrame.unionByName, [
        df.withColumns({"step": F.lit(i), "stage": F.lit(name)}) for i, (name, df) in enumerate(stages.items(), start=1)])
    delivered = hourly_counts.agg(F.count(F.lit(1)).alias("delivered"))

    # Five rows, gathered into one map so that each step finds the one before it.
    passed_on = rows.agg(F.map_from_entries(F.collect_list(F.struct("step", "rows_out"))).alias("passed"))
    rows_in = (F.when(F.col("step") == 1, F.col("delivered"))
               .otherwise(F.element_at("passed", F.least(F.col("step") - 1, F.lit(3)))))
    return (rows.crossJoin(passed_on).crossJoin(delivered)
            .select("step", "stage", rows_in.alias("rows_in"), "rows_out", "total_rentals", "min_date", "max_date"))


def column_profiles(spark: SparkSession, out_root: str) -> DataFrame:
    """Numbered columns of the stored output tables, with their missing values."""
    return reduce(DataFrame.unionByName, [
        quality.column_profile(store.read_current(spark, out_root, name), name) for name in OUTPUT_TABLES])
