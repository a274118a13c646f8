"""Series, estimates, double entries and silences on small made-up rows and against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest

from pedalwise import jobs
from pedalwise.operators import anomalies, estimates
from pedalwise.session import store_dir
from pedalwise.sources import store


SOME_STATIONS = "station_id % 16 = 1"  # series are long, so only some are compared row by row


def test_features_follow_from_the_series(spark, data_dir):
    rows = jobs.demand_feature_table(spark, data_dir).where(SOME_STATIONS).collect()
    series = {(r.station_id, r.dteday, r.hr): r for r in jobs.complete_hourly_series(spark, data_dir).where(SOME_STATIONS).collect()}
    weather = {(r.station_id, r.dteday, r.hr): r for r in jobs.weather_gap_fill(spark, data_dir).where(SOME_STATIONS).collect()}
    holidays = {(r.system_id, r.dteday) for r in jobs.enrich_hourly(spark, data_dir).where("holiday = 1").collect()}
    assert len(rows) == len(series)
    for r in rows[::97]:
        def before(days):
            found = series.get((r.station_id, r.dteday - dt.timedelta(days), r.hr))
            return found.cnt if found else None
        past = [c for c in map(before, range(1, 29)) if c is not None]
        assert (r.cnt_1d_ago, r.cnt_7d_ago) == (before(1), before(7))
        assert r.avg_cnt_28d == (pytest.approx(sum(past) / len(past)) if past else None)
        assert r.is_holiday == ((r.system_id, r.dteday) in holidays) and r.weekday == r.dteday.isoweekday() % 7
        if r.observed:
            known = weather[(r.station_id, r.dteday, r.hr)]
            assert (r.temp_celsius, r.humidity_pct, r.windspeed_kmh) == (known.temp_celsius, known.humidity_pct, known.windspeed_kmh)


def test_estimates_of_ranges_are_close(spark, data_dir):
    full = jobs.enrich_hourly(spark, data_dir).where("dteday is not null").select("system_id", "station_id", "dteday", "cnt").collect()
    found = {(r.range_start, r.range_end, r.system_id): r for r in jobs.date_range_estimates(spark, data_dir).collect()}
    groups = defaultdict(list)
    for start, end in estimates.DATE_RANGES:
        for r in full:
            if start <= r.dteday <= end:
                groups[(start, end, r.system_id)].append(r)
    assert set(found) == set(groups)
    for key, rows in groups.items():
        counts, got = sorted(r.cnt for r in rows if r.cnt is not None), found[key]
        assert got.rows == len(rows)
        assert abs(got.approx_stations - len({r.station_id for r in rows})) <= 0.05 * len({r.station_id for r in rows})
        for q, value in ((0.5, got.p50_rentals), (0.9, got.p90_rentals)):
            places = [i for i, c in enumerate(counts, 1) if c == value]
            assert (value is None and not counts) or min(abs(i - q * len(counts)) for i in places) <= max(1, 0.02 * len(counts))


def test_double_entries(spark):
    north = 0.0005  # about 56 m
    rows = [
        (1, 1, " Old  Bridge ", 10.0, 20.0), (2, 1, "old bridg", 10.0 + north, 20.0),    # spaces, case and one letter
        (3, 2, "Old Bridge", 10.0, 20.0),                                               # another system
        (4, 1, "Old Bridge", 10.0 + 3 * north, 20.0),                                   # too far from 1, near enough to none
        (5, 1, "Ümläut", 0.0, 180.0), (6, 1, "Umlaut", 0.0, -180.0),                    # the same place, two letters apart
        (7, 1, "Pole", 90.0, 0.0), (8, 1, "Pole", 90.0, 120.0),
        (9, 1, "Old Bridge", None, 20.0), (10, 1, "Old Bridge", float("nan"), 20.0), (11, 1, "New Market", 10.0, 20.0),
    ]
    found = anomalies.station_double_entries(spark.createDataFrame(rows, "station_id long, system_id long, station_name string, latitude double, longitude double"))
    assert {(r.station_id_a, r.station_id_b): r.name_edits for r in found.collect()} == {(1, 2): 1, (5, 6): 2, (7, 8): 0}
    assert found.where("station_id_a = 1").first().distance_m == pytest.approx(55.6, abs=0.1)


def test_a_later_session_replaces_the_tables_of_an_earlier_one(spark, data_root):
    jobs.daily_summary(spark, f"{data_root}/odd")
    later = spark.newSession()
    want = jobs.daily_summary(later, f"{data_root}/sf0.001").count()
    assert store_dir(later) == store_dir(spark)
    assert store.read_current(spark, store_dir(spark), "daily").count() == want
    assert not store_dir(spark).startswith(spark.sparkContext.getCheckpointDir() or "-")  # not in what belongs to one session
