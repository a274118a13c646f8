"""Incremental maintenance of the stored tables: merge new deliveries, upsert rollups.

A full rebuild re-reads every delivery. The incremental path reads only files
received after the last run, validates them per file (a file's checks depend on
its own rows only), and merges their rows under the keep-first rule: every
stored row and every quarantined key was delivered earlier, so any key already
known keeps its earlier outcome and only new keys are added. The result equals
a full rebuild for any cutoff, and merging the same deliveries again adds
nothing.

State kept in the store (see ``pedalwise.sources.store``):

- ``full``: the enriched hourly table, grown by appended versions;
- ``quarantined_keys``: keys whose first row had a null code, so that a later
  delivery of the same key can never take its place;
- ``daily`` / ``weekly``: the rollups, replaced group-wise by upserts;
- ``rolled_up``: the versions of ``full`` that the rollups cover, committed with
  them, so that an upsert after a stop also catches up on earlier merges.

Plan shape: one shuffle both de-duplicates the new rows and brings them together with the
stored keys. Those are read only within the days of the new deliveries, and take part as one
row for each station and day, with a bit for every settled hour, so the stored table may be
far larger than a delivery without being shuffled or sorted. Rollup upserts recompute only the touched groups (a left-semi join of the
full table on the touched keys) and replace them with an anti-join union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.operators import dedupe, enrich, rollups, validation
from pedalwise.schema import DEDUPE_KEY, FULL_SCHEMA
from pedalwise.session import stored_once
from pedalwise.sources import store

KEY_SCHEMA = T.StructType([FULL_SCHEMA[c] for c in DEDUPE_KEY])
DAILY_KEY = ["system_id", "date"]
WEEKLY_KEY = ["system_id", "year", "week"]


def known_keys(spark: SparkSession, root: str, tables: dict[str, list[str]] | None = None) -> DataFrame:
    """Every key with a settled outcome: stored full rows plus quarantined keys."""
    tables = store.visible_tables(spark, root) if tables is None else tables
    full = store.read_current(spark, root, "full", FULL_SCHEMA, tables).select(*DEDUPE_KEY)
    return full.unionByName(store.read_current(spark, root, "quarantined_keys", KEY_SCHEMA, tables))


def _hour_bit() -> Column:
    """The bit of ``hr`` among the 64 hour numbers that ``_hour_block`` puts together; null has a block of its own."""
    return F.coalesce(F.expr("shiftleft(1L, hr & 63)"), F.lit(1).cast("long"))


def _hour_block() -> Column:
    return F.shiftright("hr", 6)


def settled_hours(known: DataFrame) -> DataFrame:
    """The keys as one row for each station, day and block of hours, with a bit for every hour."""
    return known.groupBy(*dedupe.STATION_DAY, _hour_block().alias("_block")).agg(F.bit_or(_hour_bit()).alias("_settled"))


def unknown_rows(validated: DataFrame, known: DataFrame) -> DataFrame:
    """The first delivered row of every key that is not among the ``known`` ones."""
    group = [*dedupe.STATION_DAY, "_block"]
    both = (validated.withColumns({"_block": _hour_block(), "_new": F.lit(True)})
            .unionByName(settled_hours(known).withColumn("_new", F.lit(False)), allowMissingColumns=True))
    first = dedupe.keep_first(both, key=[*group, "_new", "hr"])
    hours = F.coalesce(F.max("_settled").over(Window.partitionBy(*group)), F.lit(0))
    return (first.withColumn("_hours", hours).where(F.col("_new") & (F.col("_hours").bitwiseAND(_hour_bit()) == 0))
            .select(*validated.columns))


def new_outcomes(spark: SparkSession, root: str, new_counts: DataFrame, checks: DataFrame,
                 tables: dict[str, list[str]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split the first rows of unknown keys in new deliveries: ``(clean_full_rows, quarantined_keys)``.

    ``checks`` are the stored checks of the new files. The rows of unknown keys are stored too, so
    that they are not derived again for each table written from them.
    """
    validated = validation.extract_validated_rows(new_counts, checks)
    days = checks.where("accepted").agg(F.min("min_date").alias("first"), F.max("max_date").alias("last")).first()
    known = known_keys(spark, root, tables).where(F.col("dteday").isNull() | F.col("dteday").between(F.lit(days.first), F.lit(days.last)))
    clean, quarantined = dedupe.split_kept(stored_once(unknown_rows(validated, known), "new-rows"))
    return enrich.enrich_hourly(clean), quarantined.select(*DEDUPE_KEY)


def seed_state(spark: SparkSession, root: str, full: DataFrame, quarantined_keys: DataFrame) -> None:
    """Publish an initial full table and its quarantined keys (as a full build leaves them)."""
    store.publish(full.select(*FULL_SCHEMA.fieldNames()), root, "full")
    store.publish(quarantined_keys.select(*DEDUPE_KEY), root, "quarantined_keys")


def merge_new_deliveries(spark: SparkSession, root: str, new_counts: DataFrame, new_files: DataFrame) -> DataFrame:
    """Merge the rows of newly received files into the stored full table.

    The new full rows and the new quarantined keys are written as versions
    first and made visible together by one commit record, so a stop in between
    leaves the store as it was. Returns the new full rows (as stored).
    """
    checks = stored_once(validation.validate_feed_files(new_counts, new_files), "new-checks")
    new_full, new_quarantined = new_outcomes(spark, root, new_counts, checks)
    written = store.write_versions({"full": new_full, "quarantined_keys": new_quarantined, "file_checks_log": checks}, root, "append")
    store.commit_versions(spark, root, written)
    return spark.read.schema(FULL_SCHEMA).parquet(written[0][2])


def touched_groups(new_full: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct daily and weekly keys that gain rows from ``new_full``."""
    dated = new_full.where(F.col("dteday").isNotNull())
    daily = dated.select("system_id", F.col("dteday").alias("date")).distinct()
    weekly = dated.select(*WEEKLY_KEY).distinct()
    return daily, weekly


def upsert_groups(current: DataFrame, recomputed: DataFrame, touched: DataFrame, key: list[str]) -> DataFrame:
    """``current`` with the ``touched`` groups replaced by ``recomputed``."""
    untouched = current.join(touched, key, "left_anti")
    return untouched.unionByName(recomputed.select(*current.columns))


def _commit_rollups(spark: SparkSession, root: str, daily: DataFrame, weekly: DataFrame, covered: list[str]) -> None:
    """Replace both rollups and note the versions of ``full`` that they newly cover, in one commit."""
    store.commit_versions(spark, root, [
        *store.write_versions({"daily": daily, "weekly": weekly}, root, "replace"),
        *[("rolled_up", path.rsplit("/", 1)[-1], path, "append") for path in covered],
    ])


def upsert_rollups(spark: SparkSession, root: str) -> None:
    """Bring the rollups up to date: recompute and replace the daily and weekly groups that
    have rows in versions of ``full`` which the rollups do not cover yet."""
    tables = store.visible_tables(spark, root)
    pending = [path for path in tables["full"] if path not in set(tables["rolled_up"])]
    if not pending:
        return
    new_full = spark.read.schema(FULL_SCHEMA).parquet(*pending)
    full = store.read_current(spark, root, "full", FULL_SCHEMA, tables)
    daily_touched, weekly_touched = (stored_once(groups, "touched-groups") for groups in touched_groups(new_full))

    touched_rows = full.join(
        daily_touched.withColumnRenamed("date", "dteday"), ["system_id", "dteday"], "left_semi")
    new_daily = rollups.daily_summary(touched_rows)
    week_rows = full.join(weekly_touched, WEEKLY_KEY, "left_semi")
    new_weekly = rollups.weekly_summary(week_rows)

    daily = upsert_groups(store.read_current(spark, root, "daily", new_daily.schema, tables), new_daily, daily_touched, DAILY_KEY)
    weekly = upsert_groups(store.read_current(spark, root, "weekly", new_weekly.schema, tables), new_weekly, weekly_touched, WEEKLY_KEY)
    _commit_rollups(spark, root, daily, weekly, pending)


def publish_rollups(spark: SparkSession, root: str) -> None:
    """Replace the daily and weekly tables with full rollups of the stored full table."""
    full = store.read_current(spark, root, "full", FULL_SCHEMA)
    _commit_rollups(spark, root, rollups.daily_summary(full), rollups.weekly_summary(full),
                    store.visible_paths(spark, root, "full"))


def received_after(hourly_counts: DataFrame, feed_files: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """Deliveries received after ``cutoff``; the filter reaches both Parquet scans."""
    return hourly_counts.where(F.col("received_at") > cutoff), feed_files.where(F.col("received_at") > cutoff)


def received_until(hourly_counts: DataFrame, feed_files: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """Deliveries received at or before ``cutoff``."""
    return hourly_counts.where(F.col("received_at") <= cutoff), feed_files.where(F.col("received_at") <= cutoff)
