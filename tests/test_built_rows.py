"""Stages on small rows built here, odd cases included (all values made up for the test)."""

import datetime as dt

from pedalwise.operators import dedupe, enrich, validation
from pedalwise.schema import EXPECTED_HEADER, FEED_FILES_SCHEMA, HOURLY_COUNTS_SCHEMA

T0 = dt.datetime(2011, 3, 1, 8, 0, 0)
T1 = dt.datetime(2011, 9, 1, 8, 0, 0)


def _row(file_id, line_no, station_id, dteday, hr, cnt, received_at, season=1, weekday=3, weathersit=1):
    return (file_id, line_no, line_no, 1, station_id, dteday, season, 0, 1, hr, 0, weekday, 1, weathersit,
            0.5, 0.5, 0.5, 0.5, 1, cnt - 1 if cnt is not None else None, cnt, received_at)


def _files(spark, rows):
    return spark.createDataFrame(rows, FEED_FILES_SCHEMA)


def test_validation_rules(spark):
    counts = spark.createDataFrame([
        _row(1, 1, 10, "2011-01-01", 0, 5, T0),
        _row(1, 2, 10, None, 1, 5, T0),            # null day is ignored
        _row(2, 1, 10, "2011-02-30", 0, 5, T0),    # not a real day: whole file rejected
        _row(2, 2, 10, "2011-02-01", 1, 5, T0),
        _row(3, 1, 10, "2013-01-01", 0, 5, T0),    # out of the year range
        _row(4, 1, 10, "2011-01-05", 0, 5, T0),    # header in other case
        _row(6, 1, 10, "2011-1-05", 0, 5, T0),     # not zero-padded
    ], HOURLY_COUNTS_SCHEMA)
    files = _files(spark, [
        (1, 1, "a", "regular", T0, EXPECTED_HEADER, 10),
        (2, 1, "b", "regular", T0, EXPECTED_HEADER, 10),
        (3, 1, "c", "regular", T0, EXPECTED_HEADER, 10),
        (4, 1, "d", "regular", T0, EXPECTED_HEADER.upper(), 10),
        (5, 1, "e", "regular", T0, EXPECTED_HEADER, 10),   # header only, no rows
        (6, 1, "f", "regular", T0, EXPECTED_HEADER, 10),
    ])
    got = {r.file_id: r for r in validation.validate_feed_files(counts, files).collect()}
    assert got[1].accepted and got[1].data_rows == 2 and got[1].min_date == dt.date(2011, 1, 1)
    assert not got[2].dates_ok and got[2].header_ok
    assert not got[3].dates_ok
    assert not got[4].header_ok and got[4].dates_ok
    assert got[5].data_rows == 0 and not got[5].accepted and got[5].min_date is None
    assert not got[6].accepted
    rows = validation.extract_validated_rows(counts, validation.validate_feed_files(counts, files))
    assert sorted((r.file_id, r.line_no) for r in rows.collect()) == [(1, 1), (1, 2)]


def test_keep_first_follows_delivery_order_and_null_keys(spark):
    rows = spark.createDataFrame([
        _row(7, 3, 10, "2011-01-01", 5, 100, T1),   # later correction: loses
        _row(9, 2, 10, "2011-01-01", 5, 50, T0),    # same time, higher file id: loses
        _row(8, 4, 10, "2011-01-01", 5, 10, T0),    # first: wins
        _row(8, 4, 10, "2011-01-01", 5, 10, T0),    # exact repeated copy
        _row(8, 5, 10, None, 6, 1, T0),             # null days are one key
        _row(8, 6, 10, None, 6, 2, T0),
        _row(8, 7, 11, "2011-01-01", 5, 3, T0, season=None),   # kept, then quarantined
        _row(9, 8, 11, "2011-01-01", 5, 4, T1),                 # never replaces the quarantined row
    ], HOURLY_COUNTS_SCHEMA)
    validated = rows.withColumn("dteday", rows.dteday.cast("date"))
    kept_all = dedupe.keep_first(validated)
    kept = {(r.station_id, r.dteday, r.hr): (r.file_id, r.line_no, r.cnt) for r in kept_all.collect()}
    assert kept[(10, dt.date(2011, 1, 1), 5)] == (8, 4, 10)
    assert kept[(10, None, 6)] == (8, 5, 1)
    assert kept[(11, dt.date(2011, 1, 1), 5)] == (8, 7, 3)
    clean, quarantined = dedupe.split_kept(kept_all)
    assert clean.count() == 2 and quarantined.count() == 1
    losers = dedupe.discarded_duplicates(validated)
    assert losers.count() == rows.count() - kept_all.count()


def test_enrich_labels_units_and_iso_week(spark):
    rows = spark.createDataFrame([
        _row(1, 1, 10, "2012-01-01", 8, 5, T0, season=0, weekday=0, weathersit=9),
        _row(1, 2, 10, "2011-12-31", 18, 5, T0, season=4, weekday=6, weathersit=4),
    ], HOURLY_COUNTS_SCHEMA)
    kept = rows.withColumn("dteday", rows.dteday.cast("date"))
    out = {r.dteday: r for r in enrich.enrich_hourly(kept).collect()}
    jan = out[dt.date(2012, 1, 1)]
    assert jan.season_name is None and jan.weather_desc is None and jan.day_name == "Sunday"
    assert jan.is_weekend and jan.is_peak_hour and jan.year == 2012 and jan.week == 52
    dec = out[dt.date(2011, 12, 31)]
    assert dec.season_name == "Winter" and dec.weather_desc == "Heavy Rain/Snow" and dec.day_name == "Saturday"
    assert abs(dec.temp_celsius - 20.5) < 1e-9 and abs(dec.windspeed_kmh - 33.5) < 1e-9
