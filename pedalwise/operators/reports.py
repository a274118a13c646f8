"""Exploration reports over the full, daily and weekly tables.

Each report is a function returning a DataFrame: a pruned scan, a partial
aggregate, one shuffle, a final aggregate and, for rankings, a window over the
few aggregated rows (never over hourly rows). Ties are always broken by the
group key so results are deterministic; ranked reports carry a ``rank`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalwise.functions.labels import month_label
from pedalwise.functions.measures import exact_mean
from pedalwise.operators.enrich import enrich_hourly, with_enriched
from pedalwise.schema import DELIVERY_ORDER, MEASURES


def _sum0(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _pct(part: Column, whole: Column) -> Column:
    """``part x 100 / whole`` as a double; null when ``whole`` is 0 or null."""
    return F.try_divide((part * F.lit(100)).cast("double"), F.nullif(whole, F.lit(0)).cast("double"))


def _ranked(df: DataFrame, order: list[Column], partition: list[str] | None = None) -> DataFrame:
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w))


# ---------------------------------------------------------------- distributions


def value_counts(full: DataFrame, label: str) -> DataFrame:
    """Frequency of a label column, most frequent first; null labels are left out."""
    counts = full.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    return _ranked(counts, [F.desc("rows"), F.asc(label)])


def weather_counts(full: DataFrame) -> DataFrame:
    return value_counts(full, "weather_desc")


def season_counts(full: DataFrame) -> DataFrame:
    return value_counts(full, "season_name")


def mean_by_day_name(full: DataFrame) -> DataFrame:
    """Mean rentals per hourly row for each day name, highest first."""
    means = full.where(F.col("day_name").isNotNull()).groupBy("day_name").agg(F.avg("cnt").alias("avg_rentals"))
    return _ranked(means, [F.desc_nulls_last("avg_rentals"), F.asc("day_name")])


def rentals_by_hour(full: DataFrame) -> DataFrame:
    """The 24-hour profile: total rentals per hour of day."""
    return full.groupBy("hr").agg(_sum0("cnt").alias("total_rentals"))


def top_hours(full: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours with the most rentals, ties to the smaller hour."""
    top = rentals_by_hour(full).orderBy(F.desc("total_rentals"), F.asc("hr")).limit(k)
    return _ranked(top, [F.desc("total_rentals"), F.asc("hr")])


def hour_weekday_heatmap(full: DataFrame) -> DataFrame:
    """Rentals by weekday code and hour: the heatmap cells."""
    return (
        full.where(F.col("weekday").isNotNull())
        .groupBy("weekday", "hr")
        .agg(
            F.any_value("day_name").alias("day_name"),
            F.count(F.lit(1)).alias("rows"),
            _sum0("cnt").alias("total_rentals"),
            F.avg("cnt").alias("avg_rentals"),
        )
    )


def weather_rental_distribution(full: DataFrame) -> DataFrame:
    """Box-plot statistics of hourly rentals per weather description.

    Quartiles are exact (linear interpolation). The percentile aggregate keeps a
    value-to-count histogram per group, merged map-side, so its size is bounded
    by the number of distinct hourly counts, not by the rows of the group.
    """
    cnt = F.col("cnt").cast("double")
    q = F.percentile(cnt, [0.25, 0.5, 0.75])
    return (
        full.where(F.col("weather_desc").isNotNull() & F.col("cnt").isNotNull())
        .groupBy("weather_desc")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(cnt).alias("min"),
            q.alias("_q"),
            F.max(cnt).alias("max"),
            F.avg(cnt).alias("mean"),
        )
        .select(
            "weather_desc", "rows", "min",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
            "max", "mean",
        )
    )


def weather_rental_correlation(full: DataFrame) -> DataFrame:
    """Pearson correlation of hourly rentals with each weather measure."""
    aggs = []
    for m in MEASURES:
        both = F.col("cnt").isNotNull() & F.col(m).isNotNull()
        x = F.when(both, F.col(m))
        y = F.when(both, F.col("cnt").cast("double"))
        aggs += [
            F.count_if(both).alias(f"{m}__pairs"),
            F.corr(x, y).alias(f"{m}__corr"),
            F.var_pop(x).alias(f"{m}__vx"),
            F.var_pop(y).alias(f"{m}__vy"),
        ]
    row = full.agg(*aggs)
    entries = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"{m}__pairs").alias("pairs"),
            F.when(
                (F.col(f"{m}__pairs") >= 2) & (F.col(f"{m}__vx") > 0) & (F.col(f"{m}__vy") > 0),
                F.col(f"{m}__corr"),
            ).alias("correlation"),
        )
        for m in MEASURES
    ]
    return row.select(F.inline(F.array(*entries)))


# ---------------------------------------------------------------- descriptive statistics


def describe(df: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column, in one pass.

    ``exact=True`` interpolates quartiles linearly between neighbouring values
    (``percentile``); ``exact=False`` uses the mergeable ``percentile_approx``
    sketch, whose rank error is at most ``count / accuracy``.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        qs = F.percentile(v, [0.25, 0.5, 0.75]) if exact else F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        mean = exact_mean(v) if c in MEASURES else F.avg(v)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            mean.alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            qs.alias(f"{c}__q"),
            F.max(v).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__std")).alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].cast("double").alias("p25"),
            F.col(f"{c}__q")[1].cast("double").alias("p50"),
            F.col(f"{c}__q")[2].cast("double").alias("p75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return row.select(F.inline(F.array(*entries)))


HOURLY_DESCRIBED = [*MEASURES, "cnt"]


def describe_hourly(full: DataFrame) -> DataFrame:
    return describe(full, HOURLY_DESCRIBED)


def describe_hourly_approx(full: DataFrame) -> DataFrame:
    return describe(full, HOURLY_DESCRIBED, exact=False)


def describe_daily(daily: DataFrame) -> DataFrame:
    return describe(daily, ["total_rentals"])


def describe_weekly(weekly: DataFrame) -> DataFrame:
    return describe(weekly, ["total_rentals"])


# ---------------------------------------------------------------- extremes and previews


def first_days_preview(daily: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` daily rows in (date, system) order."""
    return daily.orderBy("date", "system_id").limit(n)


def first_hours_preview(kept: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the full table in delivery order."""
    return enrich_hourly(kept.orderBy(*DELIVERY_ORDER).limit(n))


def first_weeks_preview(weekly: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` weekly rows in (year, week, system) order."""
    return weekly.orderBy("year", "week", "system_id").limit(n)


def _days_over_systems(daily: DataFrame) -> DataFrame:
    return daily.groupBy("date").agg(_sum0("total_rentals").alias("total_rentals"))


def busiest_day(daily: DataFrame) -> DataFrame:
    """The date with the most rentals over all systems; the earliest wins ties."""
    return _days_over_systems(daily).orderBy(F.desc("total_rentals"), F.asc("date")).limit(1)


def quietest_day(daily: DataFrame) -> DataFrame:
    """The date with the fewest rentals over all systems, among days with rows."""
    return _days_over_systems(daily).orderBy(F.asc("total_rentals"), F.asc("date")).limit(1)


def busiest_week(weekly: DataFrame) -> DataFrame:
    """The (year, week) with the most rentals over all systems; the smallest key wins ties."""
    weeks = weekly.groupBy("year", "week").agg(
        F.min("week_start").alias("week_start"),
        F.max("week_end").alias("week_end"),
        _sum0("total_rentals").alias("total_rentals"),
    )
    return weeks.orderBy(F.desc("total_rentals"), F.asc("year"), F.asc("week")).limit(1)


def busiest_day_per_system(daily: DataFrame) -> DataFrame:
    """Per system, the date with the most rentals; the earliest wins ties."""
    best = F.max_by(F.struct("date", "total_rentals"), F.struct(F.col("total_rentals"), -F.datediff("date", F.lit("1970-01-01"))))
    return daily.groupBy("system_id").agg(best.alias("_b")).select("system_id", "_b.date", "_b.total_rentals")


# ---------------------------------------------------------------- shares and comparisons


def user_mix(full: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Casual and registered rentals and their percentages of all rentals."""
    g = full.groupBy(*(by or []))
    sums = g.agg(
        _sum0("casual").alias("casual_users"),
        _sum0("registered").alias("registered_users"),
        F.sum("cnt").alias("_total"),
    )
    return sums.select(
        *(by or []), "casual_users", "registered_users",
        _pct(F.col("casual_users"), F.col("_total")).alias("casual_pct"),
        _pct(F.col("registered_users"), F.col("_total")).alias("registered_pct"),
    )


def user_mix_by_system(full: DataFrame) -> DataFrame:
    return user_mix(full, ["system_id"])


def peak_share(full: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rentals inside and outside peak hours and the peak percentage."""
    sums = full.groupBy(*(by or [])).agg(
        _sum0(F.when(F.col("is_peak_hour"), F.col("cnt"))).alias("peak_rentals"),
        _sum0(F.when(~F.col("is_peak_hour"), F.col("cnt"))).alias("non_peak_rentals"),
        F.sum("cnt").alias("_total"),
    )
    return sums.select(
        *(by or []), "peak_rentals", "non_peak_rentals",
        _pct(F.col("peak_rentals"), F.col("_total")).alias("peak_pct"),
    )


def peak_share_by_system(full: DataFrame) -> DataFrame:
    return peak_share(full, ["system_id"])


def weekend_vs_weekday(full: DataFrame) -> DataFrame:
    """Mean day totals (over all systems) on weekend days against weekdays."""
    days = (
        full.where(F.col("dteday").isNotNull())
        .groupBy("is_weekend", "dteday")
        .agg(_sum0("cnt").alias("day_total"))
    )
    avgs = days.agg(
        F.avg(F.when(F.col("is_weekend"), F.col("day_total"))).alias("weekend_avg"),
        F.avg(F.when(~F.col("is_weekend"), F.col("day_total"))).alias("weekday_avg"),
    )
    ratio = F.try_divide(F.col("weekday_avg"), F.nullif(F.col("weekend_avg"), F.lit(0.0)))
    return avgs.select("weekend_avg", "weekday_avg", ((ratio - F.lit(1)) * F.lit(100)).alias("diff_pct"))


def season_share(full: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rentals per season label with its share of all rentals, unlabelled rows included in the base."""
    by = by or []
    groups = full.groupBy(*by, "season_name").agg(F.sum("cnt").alias("_s"))
    base = F.sum("_s").over(Window.partitionBy(*by))
    shares = groups.withColumn("_base", base).where(F.col("season_name").isNotNull()).select(
        *by, "season_name",
        F.coalesce("_s", F.lit(0)).cast("bigint").alias("total_rentals"),
        _pct(F.coalesce("_s", F.lit(0)), F.col("_base")).alias("pct"),
    )
    return _ranked(shares, [F.desc("total_rentals"), F.asc("season_name")], by)


def season_share_by_system(full: DataFrame) -> DataFrame:
    return season_share(full, ["system_id"])


def dashboard_kpis(full: DataFrame) -> DataFrame:
    """Total rentals and mean temperature over hourly rows."""
    return full.agg(
        _sum0("cnt").alias("total_rentals"),
        exact_mean("temp_celsius").alias("avg_temp_celsius"),
    )


def rentals_by_day_type(full: DataFrame) -> DataFrame:
    """Weekend against weekday rental totals and their ratio."""
    sums = full.agg(
        _sum0(F.when(F.col("is_weekend"), F.col("cnt"))).alias("weekend_rentals"),
        _sum0(F.when(~F.col("is_weekend"), F.col("cnt"))).alias("weekday_rentals"),
    )
    return sums.select(
        "weekend_rentals", "weekday_rentals",
        F.try_divide(F.col("weekday_rentals").cast("double"), F.nullif("weekend_rentals", F.lit(0)).cast("double")).alias("ratio"),
    )


def holiday_impact(full: DataFrame) -> DataFrame:
    """Mean rentals per system-day on weekends, holidays and ordinary working days."""
    system_days = (
        full.where(F.col("dteday").isNotNull())
        .groupBy("system_id", "dteday")
        .agg(
            _sum0("cnt").alias("day_total"),
            F.bool_or("is_weekend").alias("_weekend"),
            F.bool_or(F.col("holiday") == 1).alias("_holiday"),
        )
    )
    day_type = (
        F.when(F.col("_weekend"), F.lit("weekend"))
        .when(F.col("_holiday"), F.lit("holiday"))
        .otherwise(F.lit("working_day"))
    )
    return system_days.groupBy(day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("day_total").alias("avg_daily_rentals"),
    )


def yearly_growth(full: DataFrame, first_year: int = 2011, second_year: int = 2012) -> DataFrame:
    """Per system: rentals of the two calendar years and the growth in percent."""
    year = F.year("dteday")
    sums = (
        full.where(F.col("dteday").isNotNull())
        .groupBy("system_id")
        .agg(
            _sum0(F.when(year == first_year, F.col("cnt"))).alias(f"rentals_{first_year}"),
            _sum0(F.when(year == second_year, F.col("cnt"))).alias(f"rentals_{second_year}"),
        )
    )
    a, b = F.col(f"rentals_{first_year}"), F.col(f"rentals_{second_year}")
    growth = (F.try_divide(b.cast("double"), F.nullif(a, F.lit(0)).cast("double")) - F.lit(1)) * F.lit(100)
    return sums.withColumn("growth_pct", growth)


def monthly_rentals(full: DataFrame) -> DataFrame:
    """Monthly rentals per system by user type.

    Two-level aggregation: system-days first (partial aggregates on the hourly
    rows), then months over the far fewer system-day rows, which also gives the
    number of distinct days without a distinct aggregate.
    """
    days = (
        full.where(F.col("dteday").isNotNull())
        .groupBy("system_id", "dteday")
        .agg(F.sum("cnt").alias("_c"), F.sum("casual").alias("_ca"), F.sum("registered").alias("_r"))
    )
    return (
        days.groupBy("system_id", F.year("dteday").alias("year"), F.month("dteday").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            _sum0("_c").alias("total_rentals"),
            _sum0("_ca").alias("casual_users"),
            _sum0("_r").alias("registered_users"),
        )
        .select("system_id", "year", "month", month_label("month").alias("month_name"),
                "days", "total_rentals", "casual_users", "registered_users")
    )


def top_hours_per_system(full: DataFrame, k: int = 5) -> DataFrame:
    """Per system, the ``k`` hours of day with the most rentals."""
    hours = full.groupBy("system_id", "hr").agg(_sum0("cnt").alias("total_rentals"))
    ranked = _ranked(hours, [F.desc("total_rentals"), F.asc("hr")], ["system_id"])
    return ranked.where(F.col("rank") <= k)


def top_stations(full: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """Per system, the ``k`` busiest stations with their stored names."""
    totals = full.groupBy("system_id", "station_id").agg(_sum0("cnt").alias("total_rentals"))
    ranked = _ranked(totals, [F.desc("total_rentals"), F.asc("station_id")], ["system_id"]).where(F.col("rank") <= k)
    names = stations.select("station_id", "station_name")
    return ranked.join(names, "station_id", "left").select(
        "system_id", "station_id", "station_name", "total_rentals", "rank"
    )


def rentals_by_city(full: DataFrame, systems: DataFrame) -> DataFrame:
    """Rentals per system with its code and city, and its share of all rentals.

    The share's base is the sum over all rows, including rows of system ids
    missing from ``systems``. Both windows below run over a few dozen aggregated
    rows (one per system), never over hourly rows.
    """
    per_system = full.groupBy("system_id").agg(F.sum("cnt").alias("_s"))
    per_system = per_system.withColumn("_all", F.sum("_s").over(Window.partitionBy()))
    dims = systems.select("system_id", "system_code", "city", F.lit(True).alias("_listed"))
    joined = dims.join(per_system, "system_id", "full").withColumn("_base", F.max("_all").over(Window.partitionBy()))
    base = F.col("_base")
    return joined.where("_listed").select(
        "system_id", "system_code", "city",
        F.coalesce("_s", F.lit(0)).cast("bigint").alias("total_rentals"),
        _pct(F.coalesce("_s", F.lit(0)), base).alias("pct"),
    )


def rolling_7day_rentals(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day rentals per system for each daily row.

    The window is partitioned by system over the daily rollup, which holds at
    most one row per system and calendar day, so a partition is bounded by the
    calendar span rather than by the hourly volume.
    """
    day_no = F.datediff("date", F.lit("1970-01-01"))
    w = Window.partitionBy("system_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "system_id", "date",
        F.sum("total_rentals").over(w).cast("bigint").alias("rentals_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


def approx_daily_quartiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per system: days, sketched quartiles of daily rentals and their exact mean.

    ``percentile_approx`` keeps a fixed-size mergeable sketch per system, so a
    system with a very long history costs no more memory than a short one; each
    quartile is an observed value whose rank is within ``days / accuracy`` of
    the exact rank.
    """
    q = F.percentile_approx("total_rentals", [0.25, 0.5, 0.75], accuracy)
    return daily.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("days"),
        q.alias("_q"),
        F.avg("total_rentals").alias("mean_daily_rentals"),
    ).select(
        "system_id", "days",
        F.col("_q")[0].cast("bigint").alias("p25"),
        F.col("_q")[1].cast("bigint").alias("p50"),
        F.col("_q")[2].cast("bigint").alias("p75"),
        "mean_daily_rentals",
    )


def _report_sql(select: str, extra_ctes: str = "") -> str:
    return with_enriched(select, extra_ctes)


def _daily_report_sql(select: str) -> str:
    from pedalwise.operators.rollups import daily_rollup_sql

    return _report_sql(select, daily_rollup_sql())


# Reference SQL (DuckDB) of the reports that state their result exactly.
RENTALS_BY_HOUR_SQL = _report_sql(
    "SELECT hr, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals FROM enriched GROUP BY hr")

TOP_HOURS_SQL = _report_sql("""
SELECT hr, total_rentals, CAST(row_number() OVER (ORDER BY total_rentals DESC, hr) AS INTEGER) AS rank
FROM (SELECT hr, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals FROM enriched GROUP BY hr)
ORDER BY total_rentals DESC, hr LIMIT 5""")

WEATHER_COUNTS_SQL = _report_sql("""
SELECT weather_desc, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, weather_desc) AS INTEGER) AS rank
FROM enriched WHERE weather_desc IS NOT NULL GROUP BY weather_desc""")

SEASON_COUNTS_SQL = _report_sql("""
SELECT season_name, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, season_name) AS INTEGER) AS rank
FROM enriched WHERE season_name IS NOT NULL GROUP BY season_name""")

USER_MIX_SQL = _report_sql("""
SELECT CAST(coalesce(sum(casual), 0) AS BIGINT) AS casual_users,
       CAST(coalesce(sum(registered), 0) AS BIGINT) AS registered_users,
       coalesce(sum(casual), 0) * 100.0 / nullif(sum(cnt), 0) AS casual_pct,
       coalesce(sum(registered), 0) * 100.0 / nullif(sum(cnt), 0) AS registered_pct
FROM enriched""")

USER_MIX_BY_SYSTEM_SQL = _report_sql("""
SELECT system_id, CAST(coalesce(sum(casual), 0) AS BIGINT) AS casual_users,
       CAST(coalesce(sum(registered), 0) AS BIGINT) AS registered_users,
       coalesce(sum(casual), 0) * 100.0 / nullif(sum(cnt), 0) AS casual_pct,
       coalesce(sum(registered), 0) * 100.0 / nullif(sum(cnt), 0) AS registered_pct
FROM enriched GROUP BY system_id""")

DASHBOARD_KPIS_SQL = _report_sql("""
SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals,
       CAST(sum(CAST(round(temp_celsius * 1000000) AS BIGINT)) AS DOUBLE) / count(temp_celsius) / 1000000
         AS avg_temp_celsius
FROM enriched""")

BUSIEST_DAY_SQL = _daily_report_sql("""
SELECT date, CAST(sum(total_rentals) AS BIGINT) AS total_rentals
FROM daily GROUP BY date ORDER BY total_rentals DESC, date LIMIT 1""")

QUIETEST_DAY_SQL = _daily_report_sql("""
SELECT date, CAST(sum(total_rentals) AS BIGINT) AS total_rentals
FROM daily GROUP BY date ORDER BY total_rentals, date LIMIT 1""")

PEAK_SHARE_SQL = _report_sql("""
SELECT CAST(coalesce(sum(cnt) FILTER (WHERE is_peak_hour), 0) AS BIGINT) AS peak_rentals,
       CAST(coalesce(sum(cnt) FILTER (WHERE NOT is_peak_hour), 0) AS BIGINT) AS non_peak_rentals,
       coalesce(sum(cnt) FILTER (WHERE is_peak_hour), 0) * 100.0 / nullif(sum(cnt), 0) AS peak_pct
FROM enriched""")

SEASON_SHARE_SQL = _report_sql("""
SELECT season_name, total_rentals, total_rentals * 100.0 / nullif((SELECT sum(cnt) FROM enriched), 0) AS pct,
       CAST(row_number() OVER (ORDER BY total_rentals DESC, season_name) AS INTEGER) AS rank
FROM (SELECT season_name, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals
      FROM enriched WHERE season_name IS NOT NULL GROUP BY season_name)""")

WEEKEND_VS_WEEKDAY_SQL = _report_sql("""
SELECT weekend_avg, weekday_avg, (weekday_avg / nullif(weekend_avg, 0) - 1) * 100 AS diff_pct
FROM (
  SELECT avg(day_total) FILTER (WHERE is_weekend) AS weekend_avg,
         avg(day_total) FILTER (WHERE NOT is_weekend) AS weekday_avg
  FROM (SELECT is_weekend, dteday, coalesce(sum(cnt), 0) AS day_total
        FROM enriched WHERE dteday IS NOT NULL GROUP BY is_weekend, dteday)
)""")

HOLIDAY_IMPACT_SQL = _report_sql("""
SELECT day_type, count(*) AS days, avg(day_total) AS avg_daily_rentals
FROM (
  SELECT CASE WHEN bool_or(is_weekend) THEN 'weekend' WHEN bool_or(holiday = 1) THEN 'holiday'
              ELSE 'working_day' END AS day_type,
         coalesce(sum(cnt), 0) AS day_total
  FROM enriched WHERE dteday IS NOT NULL GROUP BY system_id, dteday
) GROUP BY day_type""")

YEARLY_GROWTH_SQL = _report_sql("""
SELECT system_id, rentals_2011, rentals_2012,
       (rentals_2012 / nullif(rentals_2011, 0) - 1) * 100 AS growth_pct
FROM (
  SELECT system_id,
         CAST(coalesce(sum(cnt) FILTER (WHERE year(dteday) = 2011), 0) AS BIGINT) AS rentals_2011,
         CAST(coalesce(sum(cnt) FILTER (WHERE year(dteday) = 2012), 0) AS BIGINT) AS rentals_2012
  FROM enriched WHERE dteday IS NOT NULL GROUP BY system_id
)""")

TOP_HOURS_PER_SYSTEM_SQL = _report_sql("""
SELECT * FROM (
  SELECT system_id, hr, total_rentals,
         CAST(row_number() OVER (PARTITION BY system_id ORDER BY total_rentals DESC, hr) AS INTEGER) AS rank
  FROM (SELECT system_id, hr, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals
        FROM enriched GROUP BY system_id, hr)
) WHERE rank <= 5""")

TOP_STATIONS_SQL = _report_sql("""
SELECT t.system_id, t.station_id, s.station_name, t.total_rentals, t.rank FROM (
  SELECT system_id, station_id, total_rentals,
         CAST(row_number() OVER (PARTITION BY system_id ORDER BY total_rentals DESC, station_id) AS INTEGER) AS rank
  FROM (SELECT system_id, station_id, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals
        FROM enriched GROUP BY system_id, station_id)
) t LEFT JOIN stations s ON s.station_id = t.station_id
WHERE t.rank <= 10""")

RENTALS_BY_CITY_SQL = _report_sql("""
SELECT y.system_id, y.system_code, y.city, CAST(coalesce(e.total, 0) AS BIGINT) AS total_rentals,
       coalesce(e.total, 0) * 100.0 / nullif((SELECT sum(cnt) FROM enriched), 0) AS pct
FROM systems y LEFT JOIN (SELECT system_id, sum(cnt) AS total FROM enriched GROUP BY system_id) e
  ON e.system_id = y.system_id""")

BUSIEST_DAY_PER_SYSTEM_SQL = _daily_report_sql("""
SELECT system_id, date, total_rentals FROM (
  SELECT system_id, date, total_rentals,
         row_number() OVER (PARTITION BY system_id ORDER BY total_rentals DESC, date) AS r
  FROM daily
) WHERE r = 1""")


def _weekly_report_sql(select: str) -> str:
    from pedalwise.operators.rollups import weekly_rollup_sql

    return _report_sql(select, weekly_rollup_sql())


BUSIEST_WEEK_SQL = _weekly_report_sql("""
SELECT year, week, min(week_start) AS week_start, max(week_end) AS week_end,
       CAST(sum(total_rentals) AS BIGINT) AS total_rentals
FROM weekly GROUP BY year, week ORDER BY total_rentals DESC, year, week LIMIT 1""")

MEAN_BY_DAY_NAME_SQL = _report_sql("""
SELECT day_name, avg(cnt) AS avg_rentals,
       CAST(row_number() OVER (ORDER BY avg(cnt) DESC NULLS LAST, day_name) AS INTEGER) AS rank
FROM enriched WHERE day_name IS NOT NULL GROUP BY day_name""")

RENTALS_BY_DAY_TYPE_SQL = _report_sql("""
SELECT weekend_rentals, weekday_rentals, weekday_rentals / nullif(weekend_rentals, 0) AS ratio
FROM (SELECT CAST(coalesce(sum(cnt) FILTER (WHERE is_weekend), 0) AS BIGINT) AS weekend_rentals,
             CAST(coalesce(sum(cnt) FILTER (WHERE NOT is_weekend), 0) AS BIGINT) AS weekday_rentals
      FROM enriched)""")

ROLLING_7DAY_RENTALS_SQL = _daily_report_sql("""
SELECT system_id, date,
       CAST(sum(total_rentals) OVER w AS BIGINT) AS rentals_7d,
       CAST(count(*) OVER w AS INTEGER) AS days_present
FROM daily
WINDOW w AS (PARTITION BY system_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)""")

MONTHLY_RENTALS_SQL = _report_sql("""
SELECT system_id, CAST(year(dteday) AS INTEGER) AS year, CAST(month(dteday) AS INTEGER) AS month,
       monthname(min(dteday)) AS month_name, count(DISTINCT dteday) AS days,
       CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals,
       CAST(coalesce(sum(casual), 0) AS BIGINT) AS casual_users,
       CAST(coalesce(sum(registered), 0) AS BIGINT) AS registered_users
FROM enriched WHERE dteday IS NOT NULL
GROUP BY system_id, year(dteday), month(dteday)""")

HOUR_WEEKDAY_HEATMAP_SQL = _report_sql("""
SELECT weekday, hr, any_value(day_name) AS day_name, count(*) AS rows,
       CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals, avg(cnt) AS avg_rentals
FROM enriched WHERE weekday IS NOT NULL GROUP BY weekday, hr""")

SEASON_SHARE_BY_SYSTEM_SQL = _report_sql("""
SELECT s.system_id, s.season_name, s.total_rentals, s.total_rentals * 100.0 / nullif(t.total, 0) AS pct,
       CAST(row_number() OVER (PARTITION BY s.system_id ORDER BY s.total_rentals DESC, s.season_name) AS INTEGER)
         AS rank
FROM (SELECT system_id, season_name, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_rentals
      FROM enriched WHERE season_name IS NOT NULL GROUP BY system_id, season_name) s
JOIN (SELECT system_id, sum(cnt) AS total FROM enriched GROUP BY system_id) t USING (system_id)""")

PEAK_SHARE_BY_SYSTEM_SQL = _report_sql("""
SELECT system_id,
       CAST(coalesce(sum(cnt) FILTER (WHERE is_peak_hour), 0) AS BIGINT) AS peak_rentals,
       CAST(coalesce(sum(cnt) FILTER (WHERE NOT is_peak_hour), 0) AS BIGINT) AS non_peak_rentals,
       coalesce(sum(cnt) FILTER (WHERE is_peak_hour), 0) * 100.0 / nullif(sum(cnt), 0) AS peak_pct
FROM enriched GROUP BY system_id""")

FIRST_DAYS_PREVIEW_SQL = _daily_report_sql("SELECT * FROM daily ORDER BY date, system_id LIMIT 10")

FIRST_HOURS_PREVIEW_SQL = _report_sql("""
SELECT e.* FROM enriched e
JOIN kept k ON e.station_id = k.station_id AND e.dteday IS NOT DISTINCT FROM k.dteday AND e.hr = k.hr
ORDER BY k.received_at, k.file_id, k.line_no LIMIT 5""")

FIRST_WEEKS_PREVIEW_SQL = _weekly_report_sql("SELECT * FROM weekly ORDER BY year, week, system_id LIMIT 10")


def _described_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max
FROM {table}""" for c in columns)


DESCRIBE_HOURLY_SQL = _report_sql(_described_sql("enriched", HOURLY_DESCRIBED))
DESCRIBE_DAILY_SQL = _daily_report_sql(_described_sql("daily", ["total_rentals"]))
DESCRIBE_WEEKLY_SQL = _weekly_report_sql(_described_sql("weekly", ["total_rentals"]))

WEATHER_RENTAL_DISTRIBUTION_SQL = _report_sql("""
SELECT weather_desc, count(*) AS rows, CAST(min(cnt) AS DOUBLE) AS min, quantile_cont(CAST(cnt AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(cnt AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(cnt AS DOUBLE), 0.75) AS p75,
       CAST(max(cnt) AS DOUBLE) AS max, avg(cnt) AS mean
FROM enriched WHERE weather_desc IS NOT NULL AND cnt IS NOT NULL GROUP BY weather_desc""")

WEATHER_RENTAL_CORRELATION_SQL = _report_sql(" UNION ALL ".join(f"""
SELECT '{m}' AS measure, count(*) AS pairs, corr(cnt, {m}) AS correlation
FROM enriched WHERE cnt IS NOT NULL AND {m} IS NOT NULL""" for m in MEASURES))
