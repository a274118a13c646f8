"""Answers for any range of days from small daily summaries that are stored once.

A system's day comes down to its number of rows and two sketches of bounded size: which stations
reported, and how rentals per row are distributed. Summaries of several days merge into that of
the whole range, so no hourly row is read again, and ranges may overlap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATE_RANGES = [(dt.date(2011, 1, 1), dt.date(2011, 12, 31)), (dt.date(2012, 1, 1), dt.date(2012, 12, 31)),
               (dt.date(2011, 12, 1), dt.date(2012, 2, 29))]
#: 2**13 registers estimate distinct stations to about 1 %; ranks in a sketch of this size are right to about 0.4 %.
STATION_REGISTERS_LOG2, RENTALS_SKETCH_SIZE = 13, 800


def daily_summaries(full: DataFrame) -> DataFrame:
    """Per system and day: rows, and the sketches ``stations`` and ``rentals``."""
    return full.where("dteday is not null").groupBy("system_id", "dteday").agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("station_id", STATION_REGISTERS_LOG2).alias("stations"),
        F.kll_sketch_agg_bigint("cnt", RENTALS_SKETCH_SIZE).alias("rentals"))


def date_range_estimates(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]] = DATE_RANGES) -> DataFrame:
    """Per range (both ends included) and system: exact rows, distinct stations about, and a typical and a high hourly count."""
    wanted = summaries.sparkSession.createDataFrame(ranges, "range_start date, range_end date")
    merged = (summaries.join(F.broadcast(wanted), F.col("dteday").between(F.col("range_start"), F.col("range_end")))
              .groupBy("range_start", "range_end", "system_id")
              .agg(F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
                   F.kll_merge_agg_bigint("rentals", RENTALS_SKETCH_SIZE).alias("rentals")))
    counted = F.kll_sketch_get_n_bigint("rentals") > 0
    quantiles = [F.when(counted, F.kll_sketch_get_quantile_bigint("rentals", F.lit(q))).alias(name)
                 for name, q in (("p50_rentals", 0.5), ("p90_rentals", 0.9))]
    return merged.select("range_start", "range_end", "system_id", "rows", "approx_stations", *quantiles)
