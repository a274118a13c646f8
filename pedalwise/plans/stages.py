"""The stages of the hourly job as lazily built DataFrames.

``HourlyStages`` wires validation, extraction, de-duplication, enrichment and
the rollups together once, so every report reuses one logical plan. Only the
checks of the files run at once; all else waits for an action, and Catalyst prunes
each report down to the columns it needs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.operators import dedupe, enrich, rollups, validation
from pedalwise.schema import CODE_COLUMNS, DEDUPE_KEY, DELIVERY_ORDER
from pedalwise.session import stored_once
from pedalwise.sources.tables import read_deliveries, read_table


@dataclass
class HourlyStages:
    hourly_counts: DataFrame
    feed_files: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "HourlyStages":
        hourly_counts, feed_files = read_deliveries(spark, data_dir)
        return cls(hourly_counts, feed_files)

    @cached_property
    def validation(self) -> DataFrame:
        """The checks of each file, stored: one row for each delivery, which all other stages filter by."""
        return stored_once(validation.validate_feed_files(self.hourly_counts, self.feed_files), "file-checks")

    @cached_property
    def validated(self) -> DataFrame:
        return validation.extract_validated_rows(self.hourly_counts, self.validation)

    @cached_property
    def kept_all(self) -> DataFrame:
        """Keep-first rows before the null-code quarantine."""
        return dedupe.keep_first(self.validated)

    @cached_property
    def kept(self) -> DataFrame:
        return dedupe.split_kept(self.kept_all)[0]

    @cached_property
    def quarantined(self) -> DataFrame:
        return dedupe.split_kept(self.kept_all)[1]

    @cached_property
    def full(self) -> DataFrame:
        return enrich.enrich_hourly(self.kept)

    @cached_property
    def daily(self) -> DataFrame:
        return rollups.daily_summary(self.full)

    @cached_property
    def weekly(self) -> DataFrame:
        return rollups.weekly_summary(self.full)


def stages(spark: SparkSession, data_dir: str, uses: list[str] | None = None) -> HourlyStages:
    """The stages over a data folder.

    Keep-first carries whole rows through its shuffle. A report names in ``uses`` the counts and
    measures that it needs; all others then read as null, so the scan leaves them out.
    """
    found = HourlyStages.from_folder(spark, data_dir)
    if uses is None:
        return found
    needed = {*DEDUPE_KEY, *DELIVERY_ORDER, *CODE_COLUMNS, "system_id", *uses}
    rows = found.hourly_counts
    nulls = {f.name: F.lit(None).cast(f.dataType) for f in rows.schema if f.name not in needed}
    return HourlyStages(rows.withColumns(nulls), found.feed_files)


def side_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A dimension table of the data folder (``systems`` or ``stations``)."""
    return read_table(spark, data_dir, name)
