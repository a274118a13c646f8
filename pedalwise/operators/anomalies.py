"""Counts and station entries that call for a second look: unusual hours, counts outside a
station's opening, stations entered twice, and the versions that suppliers reported."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalwise.operators.dedupe import _with_validated
from pedalwise.operators.enrich import with_enriched
from pedalwise.schema import DEDUPE_KEY, DELIVERY_ORDER

UNUSUAL_LIMIT = 6
EARTH_RADIUS_M = 6_371_000.0
DOUBLE_ENTRY_M, DOUBLE_ENTRY_EDITS = 100.0, 2


def unusual_station_hours(full: DataFrame, limit: float = UNUSUAL_LIMIT) -> DataFrame:
    """Rows that differ from the station's median for that hour and kind of day by more than
    ``limit`` times the median difference.

    The peers of a row are at most one row a day, so both medians are taken in one pass over small groups.
    """
    peers = Window.partitionBy("station_id", "hr", "workingday")
    rows = (full.where("cnt is not null").select("station_id", "dteday", "hr", "system_id", "workingday", "cnt")
            .withColumn("usual_rentals", F.percentile("cnt", 0.5).over(peers))
            .withColumn("apart", F.abs(F.col("cnt") - F.col("usual_rentals")))
            .withColumn("spread", F.greatest(F.percentile("apart", 0.5).over(peers), F.lit(1.0))))
    return rows.where(F.col("apart") > limit * F.col("spread")).drop("apart").withColumn(
        "score", (F.col("cnt") - F.col("usual_rentals")) / F.col("spread"))


def counts_outside_opening(full: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations with rows before they opened or after they closed, and the rentals in those.

    Rows are summed up by station and day before they meet the station list.
    """
    days = (full.where("dteday is not null").groupBy("station_id", "dteday")
            .agg(F.count("*").alias("n"), F.coalesce(F.sum("cnt"), F.lit(0)).alias("rentals")))
    sides = {"before": F.col("dteday") < F.col("opened_on"), "after": F.col("dteday") > F.col("closed_on")}
    sums = [F.coalesce(F.sum(F.when(outside, F.col(value))), F.lit(0)).cast("long").alias(f"{name}_{side}")
            for side, outside in sides.items() for name, value in (("rows", "n"), ("rentals", "rentals"))]
    return (days.join(stations.select("station_id", "opened_on", "closed_on"), "station_id")
            .groupBy("station_id", "opened_on", "closed_on")
            .agg(*sums, F.min("dteday").alias("first_date"), F.max("dteday").alias("last_date"))
            .where("rows_before + rows_after > 0"))


def _cells(latitude: str, longitude: str) -> list[Column]:
    """The cell of a place in a grid of cubes through the Earth, a little wider than the search radius.

    Places within the radius lie in the same or in touching cubes, at the poles and across the
    180th meridian too.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(axis * (EARTH_RADIUS_M / (DOUBLE_ENTRY_M + 1))) for axis in axes]


def _distance_m() -> Column:
    lat_a, lat_b = F.radians("a.latitude"), F.radians("b.latitude")
    across = F.radians(F.col("b.longitude") - F.col("a.longitude"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def station_double_entries(stations: DataFrame) -> DataFrame:
    """Pairs of entries of one system that lie close together and are spelled nearly alike."""
    name = F.lower(F.trim(F.regexp_replace("station_name", " +", " ")))
    placed = (stations.where("latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)")
              .select("station_id", "system_id", "latitude", "longitude", name.alias("name"), F.array(*_cells("latitude", "longitude")).alias("cell")))
    around = F.array(*[F.array(*[F.col("cell")[axis] + step for axis, step in enumerate(steps)]) for steps in product((-1, 0, 1), repeat=3)])
    near = placed.withColumn("cell", F.explode(around))
    pairs = (placed.alias("a").join(near.alias("b"), ["system_id", "cell"]).where("a.station_id < b.station_id")
             .withColumn("distance_m", _distance_m()).where(F.col("distance_m") <= DOUBLE_ENTRY_M)
             .withColumn("name_edits", F.levenshtein("a.name", "b.name", DOUBLE_ENTRY_EDITS)))
    return pairs.where("name_edits >= 0").select(
        F.col("a.station_id").alias("station_id_a"), F.col("b.station_id").alias("station_id_b"), "system_id", "distance_m", "name_edits")


def count_version_history(validated: DataFrame) -> DataFrame:
    """Every version of a station-hour's counts, with the time from which and until which it held.

    Lines that were loaded repeatedly are brought down to one before versions are told apart.
    """
    counts = ["cnt", "casual", "registered"]
    rows = (validated.where("dteday is not null and hr is not null")
            .select(*DEDUPE_KEY, *DELIVERY_ORDER, "system_id", *counts).distinct())
    in_order = Window.partitionBy(*DEDUPE_KEY).orderBy(*DELIVERY_ORDER)
    now = F.struct(*counts)
    changes = rows.withColumn("before", F.lag(now).over(in_order)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(now))
    return changes.select(*DEDUPE_KEY, F.row_number().over(in_order).alias("version"), "system_id", "file_id", *counts,
                          F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"))


# Reference SQL (DuckDB) of the reports above.
UNUSUAL_STATION_HOURS_SQL = with_enriched(f"""
SELECT station_id, dteday, hr, system_id, workingday, cnt, usual_rentals, spread, (cnt - usual_rentals) / spread AS score
FROM apart JOIN (SELECT station_id, hr, workingday, greatest(median(abs(cnt - usual_rentals)), 1.0) AS spread FROM apart GROUP BY ALL) USING (station_id, hr, workingday)
WHERE abs(cnt - usual_rentals) > {UNUSUAL_LIMIT} * spread""", """
apart AS (SELECT e.*, usual_rentals FROM enriched e JOIN
            (SELECT station_id, hr, workingday, median(cnt) AS usual_rentals FROM enriched GROUP BY ALL) USING (station_id, hr, workingday)
          WHERE cnt IS NOT NULL)""")

COUNTS_OUTSIDE_OPENING_SQL = with_enriched("""
SELECT station_id, opened_on, closed_on, count(*) FILTER (dteday < opened_on) AS rows_before,
       CAST(coalesce(sum(cnt) FILTER (dteday < opened_on), 0) AS BIGINT) AS rentals_before,
       count(*) FILTER (dteday > closed_on) AS rows_after,
       CAST(coalesce(sum(cnt) FILTER (dteday > closed_on), 0) AS BIGINT) AS rentals_after, min(dteday) AS first_date, max(dteday) AS last_date
FROM enriched JOIN stations USING (station_id) WHERE dteday IS NOT NULL
GROUP BY station_id, opened_on, closed_on HAVING rows_before + rows_after > 0""")

COUNT_VERSION_HISTORY_SQL = _with_validated("""
SELECT station_id, dteday, hr, row_number() OVER w AS version, system_id, file_id, cnt, casual, registered,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY station_id, dteday, hr ORDER BY received_at, file_id, line_no)""", """
changes AS (SELECT * FROM (SELECT *, lag({'a': cnt, 'b': casual, 'c': registered}) OVER w AS before, row_number() OVER w AS nr
                           FROM (SELECT DISTINCT * FROM validated WHERE dteday IS NOT NULL AND hr IS NOT NULL)
                           WINDOW w AS (PARTITION BY station_id, dteday, hr ORDER BY received_at, file_id, line_no))
            WHERE nr = 1 OR before IS DISTINCT FROM {'a': cnt, 'b': casual, 'c': registered})""")
