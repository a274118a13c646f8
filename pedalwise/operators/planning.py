"""Tables for running the fleet and the feed: what to size, to chase and to correct.

Each starts with a grouped aggregate that Spark computes before the shuffle; joins that
follow see one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalwise.functions.dates import parse_iso_date
from pedalwise.functions.measures import exact_mean_of_parts, exact_mean_parts, exact_sum
from pedalwise.operators.enrich import with_enriched
from pedalwise.schema import DEDUPE_KEY, DELIVERY_ORDER, YEAR_BOUNDS
from pedalwise.session import stored_once


def _sum0(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def dashboard_extract(full: DataFrame) -> DataFrame:
    """Sums per system, day, hour and label, which any filter of a dashboard can add up."""
    return full.groupBy("system_id", "dteday", "hr", "is_weekend", "season_name", "weather_desc").agg(
        F.count(F.lit(1)).alias("rows"),
        _sum0("cnt").alias("total_rentals"),
        _sum0("casual").alias("casual_users"),
        _sum0("registered").alias("registered_users"),
        F.count("temp_celsius").alias("temp_rows"),
        exact_sum("temp_celsius").alias("temp_sum_celsius"),
    )


def weather_bucket_demand(full: DataFrame, celsius: int = 5, percent: int = 10) -> DataFrame:
    """Mean hourly rentals per band of temperature and humidity; a boundary starts the higher band."""
    measured = [F.abs(c) < F.lit(float("inf")) for c in ("temp_celsius", "humidity_pct")]  # false for null and NaN
    return (full.where(measured[0] & measured[1] & F.col("cnt").isNotNull())
            .groupBy((F.floor(F.col("temp_celsius") / celsius) * celsius).cast("int").alias("temp_from_celsius"),
                     (F.floor(F.col("humidity_pct") / percent) * percent).cast("int").alias("humidity_from_pct"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("cnt").alias("avg_rentals")))


def station_fleet_plan(full: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: its busiest hour against its docks, and its season with the fewest rentals."""
    station = ["system_id", "station_id"]
    cells = stored_once(full.groupBy(*station, "hr", "season_name").agg(F.sum("cnt").alias("rentals"), F.count("cnt").alias("n")), "station-hours")
    mean = F.try_divide(F.sum("rentals").cast("double"), F.sum("n")).alias("mean")
    hours = (cells.groupBy(*station, "hr").agg(mean).groupBy(*station)
             .agg(F.max(F.when(F.col("mean").isNotNull(), F.struct("mean", (-F.col("hr")).alias("before")))).alias("busiest")))
    seasons = (cells.where("season_name is not null").groupBy(*station, "season_name").agg(mean).groupBy(*station)
               .agg(F.min(F.when(F.col("mean").isNotNull(), F.struct("mean", "season_name"))).alias("low")))
    return (hours.join(seasons, station, "left")
            .join(stations.select("station_id", "station_name", "capacity"), "station_id", "left")
            .select(*station, "station_name", "capacity",
                    (-F.col("busiest.before")).alias("busiest_hr"), F.col("busiest.mean").alias("busiest_hr_rentals"),
                    F.when(F.col("capacity") > 0, F.col("busiest.mean") / F.col("capacity")).alias("rentals_per_dock"),
                    F.col("low.season_name").alias("low_season"), F.col("low.mean").alias("low_season_rentals")))


def redelivery_worklist(hourly_counts: DataFrame, feed_files: DataFrame, validation: DataFrame, validated: DataFrame) -> DataFrame:
    """Each rejected file with its station-hours that no accepted file covers."""
    rejected = validation.where(~F.col("accepted")).select(
        "file_id", F.when(~F.col("header_ok"), "header").otherwise("dates").alias("reason"))
    hours = (hourly_counts.join(rejected, "file_id", "left_semi").withColumn("dteday", parse_iso_date("dteday"))
             .where(F.year("dteday").between(*YEAR_BOUNDS) & F.col("hr").isNotNull())
             .select("file_id", *DEDUPE_KEY).distinct())
    covered = validated.select(*DEDUPE_KEY).distinct().withColumn("covered", F.lit(True))
    missing = F.col("covered").isNull()
    per_file = hours.join(covered, DEDUPE_KEY, "left").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("station_hours"), F.count_if(missing).alias("missing_station_hours"),
        F.min(F.when(missing, F.col("dteday"))).alias("first_missing_date"),
        F.max(F.when(missing, F.col("dteday"))).alias("last_missing_date"))
    return (feed_files.join(rejected, "file_id").join(per_file, "file_id", "left")
            .select("file_id", "system_id", "file_path", "reason",
                    F.coalesce("station_hours", F.lit(0)).alias("station_hours"),
                    F.coalesce("missing_station_hours", F.lit(0)).alias("missing_station_hours"),
                    "first_missing_date", "last_missing_date"))


def late_correction_report(validated: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per system: station-hours with a later correction that keep-first ignores, and by how much
    the last correction differs from the kept row."""
    counts = ["cnt", "casual", "registered"]
    corrections = feed_files.where("delivery_kind = 'correction'").select("file_id", F.lit(True).alias("corrects"))
    row = F.struct(*DELIVERY_ORDER, "system_id", *counts)
    # One row per station-hour and file, so that a key delivered very often stays small.
    per_file = (validated.join(corrections, "file_id", "left").groupBy(*DEDUPE_KEY, "file_id")
                .agg(F.min(row).alias("first"), F.max(F.when(F.col("corrects"), row)).alias("last")))
    kept = per_file.groupBy(*DEDUPE_KEY).agg(F.min("first").alias("kept"))
    corrected = (per_file.where("last is not null").join(kept, DEDUPE_KEY).where("file_id <> kept.file_id")
                 .groupBy(*DEDUPE_KEY).agg(F.max("last").alias("last"), F.any_value("kept").alias("kept")))
    same = [F.col(f"last.{c}").eqNullSafe(F.col(f"kept.{c}")) for c in counts]
    change = {c: F.col(f"last.{c}") - F.col(f"kept.{c}") for c in counts}
    sums = corrected.groupBy(F.col("kept.system_id").alias("system_id")).agg(
        F.count(F.lit(1)).alias("corrected_station_hours"),
        F.count_if(~(same[0] & same[1] & same[2])).alias("changed_station_hours"),
        F.sum(change["cnt"]).alias("cnt_change"), F.sum(F.abs(change["cnt"])).alias("abs_cnt_change"),
        F.sum(change["casual"]).alias("casual_change"), F.sum(change["registered"]).alias("registered_change"))
    found = kept.select("kept.system_id").distinct().join(sums, "system_id", "left")
    return found.select("system_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in sums.columns[1:]])


# Reference SQL (DuckDB) of the tables above.
DASHBOARD_EXTRACT_SQL = with_enriched("""
SELECT system_id, dteday, hr, is_weekend, season_name, weather_desc, count(*) AS rows,
       coalesce(sum(cnt), 0) AS total_rentals, coalesce(sum(casual), 0) AS casual_users,
       coalesce(sum(registered), 0) AS registered_users, count(temp_celsius) AS temp_rows,
       coalesce(sum(temp_celsius), 0) AS temp_sum_celsius
FROM enriched GROUP BY ALL""")

WEATHER_BUCKET_DEMAND_SQL = with_enriched("""
SELECT CAST(floor(temp_celsius / 5) * 5 AS INTEGER) AS temp_from_celsius,
       CAST(floor(humidity_pct / 10) * 10 AS INTEGER) AS humidity_from_pct, count(*) AS rows, avg(cnt) AS avg_rentals
FROM enriched WHERE temp_celsius IS NOT NULL AND humidity_pct IS NOT NULL AND cnt IS NOT NULL GROUP BY ALL""")

STATION_FLEET_PLAN_SQL = with_enriched("""
SELECT p.system_id, p.station_id, s.station_name, s.capacity, h.hr AS busiest_hr, h.mean AS busiest_hr_rentals,
       CASE WHEN s.capacity > 0 THEN h.mean / s.capacity END AS rentals_per_dock,
       l.season_name AS low_season, l.mean AS low_season_rentals
FROM (SELECT DISTINCT system_id, station_id FROM enriched) p
LEFT JOIN (SELECT station_id, station_name, capacity FROM stations) s USING (station_id)
LEFT JOIN (SELECT system_id, station_id, hr, avg(cnt) AS mean FROM enriched WHERE cnt IS NOT NULL GROUP BY system_id, station_id, hr
           QUALIFY row_number() OVER (PARTITION BY system_id, station_id ORDER BY avg(cnt) DESC, hr) = 1) h
       USING (system_id, station_id)
LEFT JOIN (SELECT system_id, station_id, season_name, avg(cnt) AS mean FROM enriched
           WHERE cnt IS NOT NULL AND season_name IS NOT NULL GROUP BY system_id, station_id, season_name
           QUALIFY row_number() OVER (PARTITION BY system_id, station_id ORDER BY avg(cnt), season_name) = 1) l
       USING (system_id, station_id)""")

REDELIVERY_WORKLIST_SQL = with_enriched("""
SELECT f.file_id, f.system_id, f.file_path, CASE WHEN v.header_ok THEN 'dates' ELSE 'header' END AS reason,
       count(h.station_id) AS station_hours, count(h.station_id) FILTER (WHERE h.missing) AS missing_station_hours,
       min(h.dteday) FILTER (WHERE h.missing) AS first_missing_date, max(h.dteday) FILTER (WHERE h.missing) AS last_missing_date
FROM feed_files f JOIN validation v USING (file_id)
LEFT JOIN (SELECT *, (station_id, dteday, hr) NOT IN
                     (SELECT (station_id, dteday, hr) FROM validated WHERE dteday IS NOT NULL AND hr IS NOT NULL) AS missing
           FROM (SELECT DISTINCT file_id, station_id, TRY_CAST(dteday AS DATE) AS dteday, hr FROM hourly_counts
                 WHERE hr IS NOT NULL AND regexp_full_match(dteday, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
           WHERE year(dteday) IN (2011, 2012)) h USING (file_id)
WHERE NOT (v.header_ok AND v.dates_ok) GROUP BY ALL""")

LATE_CORRECTION_REPORT_SQL = with_enriched("""
SELECT k.system_id, count(c.cs) AS corrected_station_hours,
       count(*) FILTER (WHERE c.cs IS NOT NULL AND (c.cnt IS DISTINCT FROM k.cnt OR c.casual IS DISTINCT FROM k.casual
                                                    OR c.registered IS DISTINCT FROM k.registered)) AS changed_station_hours,
       coalesce(sum(c.cnt - k.cnt), 0) AS cnt_change, coalesce(sum(abs(c.cnt - k.cnt)), 0) AS abs_cnt_change,
       coalesce(sum(c.casual - k.casual), 0) AS casual_change, coalesce(sum(c.registered - k.registered), 0) AS registered_change
FROM kept_all k
LEFT JOIN (SELECT r.station_id AS cs, r.dteday, r.hr, r.cnt, r.casual, r.registered
           FROM ranked r JOIN kept_all a ON a.station_id = r.station_id AND a.dteday = r.dteday AND a.hr = r.hr
           JOIN feed_files f ON f.file_id = r.file_id AND f.delivery_kind = 'correction'
           WHERE r.file_id <> a.file_id
           QUALIFY row_number() OVER (PARTITION BY r.station_id, r.dteday, r.hr ORDER BY r._rn DESC) = 1) c
       ON c.cs = k.station_id AND c.dteday = k.dteday AND c.hr = k.hr
GROUP BY k.system_id""")


DASHBOARD_FILTERS = ["system_id", "month", "season_name", "weather_desc"]


def dashboard_filter_totals(full: DataFrame) -> DataFrame:
    """Ready figures for every setting of the dashboard's filters, each off or at one value.

    Rows are first summed up by station and day, so that only those sums are multiplied by the
    sixteen combinations. Days are few and gathered as a set; stations are counted distinctly.
    """
    def label(c: Column) -> Column:
        return F.coalesce(c, F.lit("unknown"))

    days = (full.select("system_id", label(F.date_format("dteday", "yyyy-MM")).alias("month"), label(F.col("season_name")).alias("season_name"),
                        label(F.col("weather_desc")).alias("weather_desc"), "dteday", "station_id", "cnt", "temp_celsius")
            .groupBy(*DASHBOARD_FILTERS, "dteday", "station_id")
            .agg(F.count("*").alias("rows"), F.sum("cnt").alias("rentals"), *exact_mean_parts("temp_celsius")))
    return days.cube(*DASHBOARD_FILTERS).agg(
        *[F.grouping(c).alias(f"{c}_off") for c in DASHBOARD_FILTERS[1:]],
        F.sum("rows").alias("rows"), F.coalesce(F.sum("rentals"), F.lit(0)).cast("long").alias("total_rentals"),
        F.size(F.collect_set("dteday")).cast("long").alias("active_days"), F.countDistinct("station_id").alias("active_stations"),
        exact_mean_of_parts("temp_celsius").alias("avg_temp_celsius"),
    ).select("system_id", *[F.when(F.col(f"{c}_off") == 1, "all").otherwise(F.col(c)).alias(c) for c in DASHBOARD_FILTERS[1:]],
             "rows", "total_rentals", "active_days", "active_stations", "avg_temp_celsius")


# Reference SQL (DuckDB) of the filter totals.
DASHBOARD_FILTER_TOTALS_SQL = with_enriched("""
SELECT system_id, CASE WHEN grouping(month) = 1 THEN 'all' ELSE month END AS month,
       CASE WHEN grouping(season_shown) = 1 THEN 'all' ELSE season_shown END AS season_name,
       CASE WHEN grouping(weather_shown) = 1 THEN 'all' ELSE weather_shown END AS weather_desc,
       count(*) AS rows, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals, count(DISTINCT dteday) AS active_days,
       count(DISTINCT station_id) AS active_stations, CAST(sum(millionths) AS DOUBLE) / count(millionths) / 1000000 AS avg_temp_celsius
FROM (SELECT *, CASE WHEN NOT isnan(temp_celsius) THEN CAST(round(temp_celsius * 1000000) AS HUGEINT) END AS millionths,
             coalesce(strftime(dteday, '%Y-%m'), 'unknown') AS month, coalesce(season_name, 'unknown') AS season_shown,
             coalesce(weather_desc, 'unknown') AS weather_shown FROM enriched)
GROUP BY CUBE (system_id, month, season_shown, weather_shown)""")
