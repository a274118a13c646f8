"""Hourly demand forecast per station, from calendar and weather.

Demand is taken as a product: the station's mean rentals, times how busy that hour is on
working or other days, times how the weather changes it. Each factor is a quotient of
sums over the earlier rows, so learning is three grouped aggregates whatever the number of
rows, and only the station means grow with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The columns of the full table that a forecast needs.
LEARNED_FROM = ["system_id", "station_id", "dteday", "hr", "workingday", "weathersit", "temp", "cnt"]
FORECAST_START = dt.date(2012, 10, 1)
#: A station's or a weather band's own rows count in full once there are many more than this.
PRIOR_ROWS = 20
#: Width of a temperature band on the delivered 0-1 scale.
TEMPERATURE_BAND = 0.125


def _factor(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(1.0))


def forecast_demand(full: DataFrame, start: dt.date = FORECAST_START) -> DataFrame:
    """One row per hourly row from ``start`` on, with its rentals and their forecast.

    ``full`` needs the columns in ``LEARNED_FROM`` and is read several times, so pass a stored table.
    Learns only from rows dated before ``start``. New stations get the overall mean, new codes
    and missing measures a neutral factor; without any earlier count the forecast is 0.
    """
    finite = F.abs("temp") < F.lit(float("inf"))  # false for NaN too
    rows = full.where("dteday is not null").select(
        "system_id", "station_id", "dteday", "hr", "workingday", "weathersit", "cnt",
        F.coalesce(F.when(finite, F.floor(F.col("temp") / TEMPERATURE_BAND)), F.lit(-1)).alias("band"))
    past = rows.where((F.col("dteday") < F.lit(start)) & F.col("cnt").isNotNull())

    overall = past.agg(F.coalesce(F.avg("cnt"), F.lit(0.0)).alias("overall"))
    levels = (past.groupBy("station_id").agg(F.sum("cnt").alias("rentals"), F.count("cnt").alias("n")).crossJoin(F.broadcast(overall))
              .select("station_id", ((F.col("rentals") + PRIOR_ROWS * F.col("overall")) / (F.col("n") + PRIOR_ROWS)).alias("level")))
    past = past.join(levels, "station_id")
    hours = past.groupBy("hr", "workingday").agg(_factor(F.sum("cnt"), F.sum("level")).alias("busy"))
    expected = F.col("level") * F.col("busy")
    weather = (past.join(hours, ["hr", "workingday"]).groupBy("band", "weathersit")
               .agg(_factor(F.sum("cnt") + PRIOR_ROWS, F.sum(expected) + PRIOR_ROWS).alias("effect")))

    forecast = F.coalesce("level", "overall") * F.coalesce("busy", F.lit(1.0)) * F.coalesce("effect", F.lit(1.0))
    return (rows.where(F.col("dteday") >= F.lit(start)).crossJoin(F.broadcast(overall))
            .join(levels, "station_id", "left").join(hours, ["hr", "workingday"], "left").join(weather, ["band", "weathersit"], "left")
            .select("system_id", "station_id", "dteday", "hr", F.col("cnt").alias("actual_rentals"),
                    F.greatest(forecast, F.lit(0.0)).alias("predicted_rentals")))
