"""Repeats and versions of trip records.

The feed re-sends rows: exact copies, and corrected versions of a trip with
a later ``received_at``.  All three operators are aggregates keyed by the
row or by ``trip_id``; map-side partial aggregation collapses copies inside
each task before the shuffle, so even a row copied millions of times costs
one shuffled row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.rules import names_where
from tripkit.sources.schemas import TRIP_COLUMNS, TRIPS_COLUMNS


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once (null equals null and NaN equals NaN in grouping)."""
    return df.dropDuplicates()


DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM trips"


def latest_trip_versions(df: DataFrame) -> DataFrame:
    """Per trip_id the row with the greatest received_at, plus its version count.

    Rows equal in (trip_id, received_at) are identical, so the max over a
    struct led by received_at picks one well-defined row.
    """
    others = [c for c in df.columns if c not in ("trip_id", "received_at")]
    g = df.groupBy("trip_id").agg(
        F.max(F.struct("received_at", *others)).alias("latest"),
        F.size(F.collect_set("received_at")).cast("bigint").alias("versions"),
    )
    return g.select(
        "trip_id", *[F.col(f"latest.{c}").alias(c) for c in df.columns if c != "trip_id"],
        "versions",
    ).select(*df.columns, "versions")


LATEST_TRIP_VERSIONS_SQL = """
SELECT t.*, v.versions
FROM trips t
JOIN (SELECT trip_id, max(received_at) AS last_at, count(DISTINCT received_at) AS versions
      FROM trips GROUP BY trip_id) v
  ON t.trip_id = v.trip_id AND t.received_at = v.last_at
QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY t.received_at) = 1
"""


def conflicting_resends(df: DataFrame, columns: tuple[str, ...] = TRIP_COLUMNS) -> DataFrame:
    """Trips whose rows differ in the trip columns, with the changed columns.

    Distinct versions are taken first (one grouped row per distinct value
    combination); a column changed when its versions disagree: min and max
    differ, or some versions are null and others not.
    """
    versions = df.groupBy(*columns).agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    value_cols = [c for c in columns if c != "trip_id"]
    aggs = [
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_received_at"),
        F.max("_last").alias("last_received_at"),
    ]
    for c in value_cols:
        changed = ~F.min(c).eqNullSafe(F.max(c)) | (
            (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        )
        aggs.append(changed.alias(f"_chg_{c}"))
    g = versions.groupBy("trip_id").agg(*aggs).where(F.col("versions") > 1)
    changed_columns = names_where([(c, F.col(f"_chg_{c}")) for c in value_cols])
    return g.select(
        "trip_id", "versions", "first_received_at", "last_received_at",
        changed_columns.alias("changed_columns"),
    )


CONFLICTING_RESENDS_SQL = """
WITH d AS (
  SELECT trip_id, pickup_datetime, pickup_zone_id, dropoff_zone_id, passenger_count,
         trip_distance, fare_amount, tip_amount, min(received_at) AS f, max(received_at) AS l
  FROM trips GROUP BY ALL
)
SELECT trip_id, count(*) AS versions, min(f) AS first_received_at, max(l) AS last_received_at,
  list_filter([
    CASE WHEN count(DISTINCT pickup_datetime) + max(CASE WHEN pickup_datetime IS NULL THEN 1 ELSE 0 END) > 1 THEN 'pickup_datetime' END,
    CASE WHEN count(DISTINCT pickup_zone_id) + max(CASE WHEN pickup_zone_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'pickup_zone_id' END,
    CASE WHEN count(DISTINCT dropoff_zone_id) + max(CASE WHEN dropoff_zone_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'dropoff_zone_id' END,
    CASE WHEN count(DISTINCT passenger_count) + max(CASE WHEN passenger_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'passenger_count' END,
    CASE WHEN count(DISTINCT trip_distance) + max(CASE WHEN trip_distance IS NULL THEN 1 ELSE 0 END) > 1 THEN 'trip_distance' END,
    CASE WHEN count(DISTINCT fare_amount) + max(CASE WHEN fare_amount IS NULL THEN 1 ELSE 0 END) > 1 THEN 'fare_amount' END,
    CASE WHEN count(DISTINCT tip_amount) + max(CASE WHEN tip_amount IS NULL THEN 1 ELSE 0 END) > 1 THEN 'tip_amount' END
  ], lambda x: x IS NOT NULL) AS changed_columns
FROM d GROUP BY trip_id HAVING count(*) > 1
"""

__all__ = [
    "TRIPS_COLUMNS",
    "conflicting_resends",
    "drop_exact_duplicates",
    "latest_trip_versions",
]


def resend_rate_by_day(df: DataFrame) -> DataFrame:
    """Feed quality per received date: rows, distinct rows, exact copies,
    distinct trips and corrected re-sends.

    ``copy_rows`` = rows - distinct rows of the day; ``resent_trips`` counts
    trip ids received that day with more than one distinct version that
    day.  Two aggregates (per distinct row, then per trip) keep every count
    exact with map-side combining, so a heavily copied row costs one
    shuffled row per task.
    """
    day = F.to_date("received_at").alias("received_date")
    rows = df.groupBy(day, *df.columns).agg(F.count(F.lit(1)).alias("_n"))
    trips = rows.groupBy("received_date", "trip_id").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return trips.groupBy("received_date").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_versions").alias("distinct_rows"),
        (F.sum("_rows") - F.sum("_versions")).alias("copy_rows"),
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("_versions") > 1).alias("resent_trips"),
    )


RESEND_RATE_BY_DAY_SQL = """
WITH r AS (SELECT CAST(received_at AS DATE) AS received_date, trip_id, count(*) AS n
           FROM trips GROUP BY received_date, trip_id, pickup_datetime, pickup_zone_id, dropoff_zone_id,
                    passenger_count, trip_distance, fare_amount, tip_amount, received_at),
t AS (SELECT received_date, trip_id, sum(n) AS rows, count(*) AS versions FROM r GROUP BY 1, 2)
SELECT received_date, sum(rows)::BIGINT AS rows, sum(versions)::BIGINT AS distinct_rows,
       (sum(rows) - sum(versions))::BIGINT AS copy_rows, count(*) AS trips,
       count(*) FILTER (WHERE versions > 1) AS resent_trips
FROM t GROUP BY 1
"""
