"""Alerts when a rental system or a station stops reporting.

Each source keeps the time of its last arrival in the stream's state, with a timer that runs out
after the allowance. Time is that of the arriving deliveries, whoever sends them, so an alert is
raised while its source is still silent, and again with the end of the silence once it reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALLOWANCE = dt.timedelta(days=45)
ALERT = "level string, system_id long, station_id long, last_us long, resumed_us long"


def arrivals(stream: DataFrame) -> DataFrame:
    """The sources of every arriving row, its system and its station, with the time in microseconds.

    The stream's clock stays just behind the latest arrival, so that more rows of the same moment still count.
    """
    def once(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.drop_duplicates()

    # All rows of a delivery arrive together, so a large source is brought down to its arrivals before any shuffle.
    seen = (stream.select("system_id", "station_id", F.unix_micros(F.col("received_at").cast("timestamp")).alias("us"))
            .mapInPandas(once, "system_id long, station_id long, us long"))
    sources = F.array(F.struct(F.lit("system").alias("level"), F.lit(None).cast("long").alias("station_id")),
                      F.struct(F.lit("station").alias("level"), F.col("station_id")))
    return (seen.select("system_id", "us", F.timestamp_micros("us").alias("received"), F.explode(sources).alias("source"))
            .select("source.level", "system_id", "source.station_id", "received", "us").withWatermark("received", "1 millisecond"))


def follow_source(allowance: dt.timedelta):
    """The state function of one source: alerts for silences that began, and again for those that ended."""
    most = int(allowance.total_seconds()) * 1_000_000

    def follow(source: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        silences = []
        if state.hasTimedOut:
            silences.append((last, None))
        else:
            for us in sorted({int(us) for part in rows for us in part["us"].unique()}):
                if last is not None and us - last > most:
                    silences.append((last, us))
                last = us if last is None else max(last, us)
            state.update((last,))
            state.setTimeoutTimestamp(max((last + most) // 1000, state.getCurrentWatermarkMs() + 1))
        level, system, station = source
        yield pd.DataFrame({"level": level, "system_id": system, "station_id": pd.array([station] * len(silences), "Int64"),
                            "last_us": [a for a, _ in silences], "resumed_us": pd.array([b for _, b in silences], "Int64")})

    return follow


def start_silence_alerts(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str,
                         allowance: dt.timedelta = ALLOWANCE) -> StreamingQuery:
    """Write the alerts of each batch to a folder of its own, which a repeated batch replaces."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    alerts = arrivals(stream).groupBy("level", "system_id", "station_id").applyInPandasWithState(
        follow_source(allowance), ALERT, "last_us long", "update", GroupStateTimeout.EventTimeTimeout)
    return (alerts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, out_path: str, allowance: dt.timedelta = ALLOWANCE) -> DataFrame:
    """One row per silence, with its end once that is known."""
    def time(us: str) -> F.Column:
        return F.timestamp_micros(us).cast("timestamp_ntz")

    return (spark.read.schema(ALERT).parquet(f"{out_path}/batch=*").groupBy("level", "system_id", "station_id", "last_us")
            .agg(F.min("resumed_us").alias("resumed_us"))
            .select("level", "system_id", "station_id", time("last_us").alias("last_received_at"),
                    (time("last_us") + F.lit(allowance)).alias("alert_at"), time("resumed_us").alias("resumed_at")))


# Reference SQL (DuckDB) of all silences, over the whole table at once.
SILENCE_ALERTS_SQL = f"""
WITH arrivals AS (
  SELECT 'system' AS level, system_id, CAST(NULL AS BIGINT) AS station_id, received_at FROM hourly_counts
  UNION SELECT 'station', system_id, station_id, received_at FROM hourly_counts
),
followed AS (
  SELECT level, system_id, station_id, received_at AS last_received_at, received_at + INTERVAL {ALLOWANCE.days} DAY AS alert_at,
         lead(received_at) OVER (PARTITION BY level, system_id, station_id ORDER BY received_at) AS resumed_at, max(received_at) OVER () AS latest
  FROM arrivals
)
SELECT * EXCLUDE (latest) FROM followed WHERE coalesce(resumed_at, latest) > alert_at"""
