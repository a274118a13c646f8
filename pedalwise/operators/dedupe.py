"""Stage two: keep the first delivered row of each station, day and hour.

"First" is delivery order: ``received_at``, then ``file_id``, then
``line_no``. Later corrections never replace an earlier row. Null key values
(a null ``dteday`` or ``hr``) count as equal, as grouping does. After
de-duplication, kept rows with a null code column are quarantined.

Plan shape: keep-first is a grouped ``min`` over a struct whose leading fields
are the delivery order. Spark has to sort for it. Nearly every station-hour is
delivered once or a few times, so sorting whole input splits before the shuffle would
take memory and drop hardly a row. Rows are therefore brought together by station and day
first and sorted once, in partitions that adaptive execution sizes. All rows of a key pass
through one task, which reads them one after the other and holds a single one. A delivery
lists the hours of a day in a row: kept together, they compress well in the shuffle, and
what sums up stations by day needs no further one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalwise.schema import CODE_COLUMNS, DEDUPE_KEY, DELIVERY_ORDER

#: The part of the key by which rows are brought together.
STATION_DAY = ["station_id", "dteday"]


def keep_first(
    rows: DataFrame,
    key: list[str] = DEDUPE_KEY,
    order: list[str] = DELIVERY_ORDER,
    together: list[str] = STATION_DAY,
) -> DataFrame:
    """One row per ``key``: the row that comes first in ``order``; columns unchanged.

    Rows with equal ``together``, a part of the key, go through the same task.
    """
    payload = [c for c in rows.columns if c not in key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_first")
    kept = rows.repartition(*together).groupBy(*key).agg(first)
    return kept.select(*key, *[F.col(f"_first.{c}").alias(c) for c in order + payload]).select(*rows.columns)


def null_code(columns: list[str] = CODE_COLUMNS) -> Column:
    """True when any code column is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def dedupe_hourly(validated: DataFrame) -> DataFrame:
    """Kept rows without null codes: the input of enrichment."""
    return keep_first(validated).where(~null_code())


def quarantined_rows(validated: DataFrame) -> DataFrame:
    """Kept rows set aside because a code column is null."""
    return keep_first(validated).where(null_code())


def split_kept(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` of already de-duplicated rows."""
    return kept.where(~null_code()), kept.where(null_code())


def discarded_duplicates(validated: DataFrame) -> DataFrame:
    """Every validated row that lost to an earlier row of its key.

    Only the key and the delivery order take part in finding the first row of each
    key. Rows at the same place in that order are copies of one line: all but one of
    them lose. Copies are counted before the join, so a line loaded very often is one
    row in it; adaptive execution splits a hot key's partition.
    """
    copies = validated.groupBy(*validated.columns).agg(F.count(F.lit(1)).alias("_copies"))
    winners = validated.groupBy(*[F.col(c).alias(f"_k_{c}") for c in DEDUPE_KEY]).agg(
        F.min(F.struct(*DELIVERY_ORDER)).alias("_first"))
    same_key = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in DEDUPE_KEY])
    lost = F.col("_copies") - F.struct(*DELIVERY_ORDER).eqNullSafe(F.col("_first")).cast("long")
    return (copies.join(winners, same_key)
            .withColumn("_lost", F.explode(F.array_repeat(F.lit(True), lost.cast("int"))))
            .select(*validated.columns, F.col("_first.file_id").alias("kept_file_id"),
                    F.col("_first.line_no").alias("kept_line_no")))


def duplicate_report(validated: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Per system: validated rows, kept keys, duplicates removed and quarantined kept rows."""
    if kept is None:
        kept = keep_first(validated)
    inputs = validated.groupBy("system_id").agg(F.count(F.lit(1)).alias("input_rows"))
    kept_counts = kept.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(null_code()).alias("quarantined_rows"),
    )
    return inputs.join(kept_counts, "system_id", "left").select(
        "system_id",
        "input_rows",
        F.coalesce("records", F.lit(0)).alias("records"),
        (F.col("input_rows") - F.coalesce("records", F.lit(0))).alias("duplicates_removed"),
        F.coalesce("quarantined_rows", F.lit(0)).alias("quarantined_rows"),
    )


def approx_distinct_station_hours(validated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per system: validated rows and a HyperLogLog estimate of distinct station-hour keys.

    Sizes de-duplication cheaply: the sketch is a fixed-size register array per
    system, merged map-side, whatever the number of keys.
    """
    return validated.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.approx_count_distinct(F.struct(*DEDUPE_KEY), rsd).alias("approx_keys"),
    )


_NULL_CODE_SQL = " OR ".join(f"{c} IS NULL" for c in CODE_COLUMNS)

# Reference SQL (DuckDB) of keep-first de-duplication, as CTEs over ``validated``.
KEEP_FIRST_SQL = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, dteday, hr
                               ORDER BY received_at, file_id, line_no) AS _rn
  FROM validated
),
kept_all AS (SELECT * EXCLUDE (_rn) FROM ranked WHERE _rn = 1),
kept AS (SELECT * FROM kept_all WHERE NOT ({_NULL_CODE_SQL})),
quarantined AS (SELECT * FROM kept_all WHERE {_NULL_CODE_SQL})"""

def _with_validated(select: str, extra_ctes: str = "") -> str:
    from pedalwise.operators.validation import FEED_FILE_CHECKS_SQL

    more = f",{extra_ctes}" if extra_ctes else ""
    return f"WITH {FEED_FILE_CHECKS_SQL},{KEEP_FIRST_SQL}{more}\n{select}"


DEDUPE_HOURLY_SQL = _with_validated("SELECT * FROM kept")

DISCARDED_DUPLICATES_SQL = _with_validated("""
SELECT r.* EXCLUDE (_rn), k.file_id AS kept_file_id, k.line_no AS kept_line_no
FROM ranked r JOIN kept_all k
  ON r.station_id = k.station_id AND r.dteday IS NOT DISTINCT FROM k.dteday AND r.hr IS NOT DISTINCT FROM k.hr
WHERE r._rn > 1""")

DUPLICATE_REPORT_SQL = _with_validated(
    """
SELECT i.system_id, i.input_rows, coalesce(k.records, 0) AS records,
       i.input_rows - coalesce(k.records, 0) AS duplicates_removed,
       coalesce(k.quarantined_rows, 0) AS quarantined_rows
FROM inputs i LEFT JOIN kept_counts k USING (system_id)""",
    f"""
inputs AS (SELECT system_id, count(*) AS input_rows FROM validated GROUP BY system_id),
kept_counts AS (
  SELECT system_id, count(*) AS records, count(*) FILTER (WHERE {_NULL_CODE_SQL}) AS quarantined_rows
  FROM kept_all GROUP BY system_id
)""",
)
