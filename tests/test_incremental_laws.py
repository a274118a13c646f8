"""Laws of the incremental paths: each equals a full rebuild over all deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalwise.operators import dedupe
from pedalwise.plans import incremental
from pedalwise.plans.stages import HourlyStages
from pedalwise.schema import DEDUPE_KEY
from pedalwise.session import work_dir
from pedalwise.sources import store
from pedalwise.sources.tables import read_deliveries


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a.select(*b.columns)).count() == 0


def _cutoff(feed_files, q):
    text = feed_files.select(F.expr(
        f"percentile_disc({q}) WITHIN GROUP (ORDER BY received_at - TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    ).alias("c")).select(F.date_format(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + c"),
                                       "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("c")).first().c
    return F.lit(text).cast("timestamp_ntz")


def _seed(spark, hourly_counts, feed_files, cutoff):
    old = HourlyStages(*incremental.received_until(hourly_counts, feed_files, cutoff))
    root = work_dir(spark, "test-incremental")
    incremental.seed_state(spark, root, old.full, old.kept_all.where(dedupe.null_code()).select(*DEDUPE_KEY))
    incremental.publish_rollups(spark, root)
    return root


@pytest.mark.parametrize("q", [0.2, 0.7])
def test_merge_and_upsert_equal_full_rebuild(spark, data_dir, q):
    hourly_counts, feed_files = read_deliveries(spark, data_dir)
    full = HourlyStages(hourly_counts, feed_files)
    cutoff = _cutoff(feed_files, q)
    root = _seed(spark, hourly_counts, feed_files, cutoff)
    new_counts, new_files = incremental.received_after(hourly_counts, feed_files, cutoff)
    incremental.merge_new_deliveries(spark, root, new_counts, new_files)
    # As after a stop before the upsert: the rerun merges nothing new, yet the rollups catch up.
    assert incremental.merge_new_deliveries(spark, root, new_counts, new_files).count() == 0
    incremental.upsert_rollups(spark, root)
    _same(store.read_current(spark, root, "full"), full.full)
    _same(store.read_current(spark, root, "daily"), full.daily)
    _same(store.read_current(spark, root, "weekly"), full.weekly)


def test_only_rows_of_unknown_keys_are_new(spark):
    hours = [None, -65, -1, 0, 23, 62, 63, 64, 127, 128]
    days = [None, dt.date(2012, 2, 29)]
    columns = "station_id long, dteday date, hr int, received_at int, file_id int, line_no int"
    known = [(s, d, h) for s in (1, 2) for d in days for i, h in enumerate(hours) if (i + s) % 2]
    delivered = [(s, d, h, at, 1, 1) for s in (1, 2, 3) for d in days for h in hours for at in (2, 1)]
    new = incremental.unknown_rows(spark.createDataFrame(delivered, columns),
                                   spark.createDataFrame(known + known, "station_id long, dteday date, hr int"))
    want = {(s, d, h, 1, 1, 1) for s, d, h, *_ in delivered} - {(*k, 1, 1, 1) for k in known}
    got = [tuple(r) for r in new.collect()]
    assert len(got) == len(want) == 40
    assert set(got) == want
