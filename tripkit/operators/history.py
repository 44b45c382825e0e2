"""What was known when: trip versions on two time axes.

A trip happened at its pickup time, and each version of its record became
known at ``received_at`` and stayed the known one until the next version came.
With this interval beside each version, the state of all trips at any moment
is a filter, and figures for many moments need one pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.rules import is_valid
from tripkit.operators.cleaning import VALID_TRIP_PREDICATE_SQL


def known_versions(trips: DataFrame) -> DataFrame:
    """Each version of each trip once, with ``known_until``: when the next one came, null for the last."""
    # Rows equal in both columns are copies; they go before the window, so it only holds a trip's versions.
    versions = trips.dropDuplicates(["trip_id", "received_at"])
    later = Window.partitionBy("trip_id").orderBy("received_at")
    return versions.withColumn("known_until", F.lead("received_at").over(later))


def was_known(at: Column) -> Column:
    """Whether a version is what was known of its trip right before ``at``."""
    return (F.col("received_at") < at) & (F.col("known_until").isNull() | (F.col("known_until") >= at))


def trips_as_of(trips: DataFrame, at: datetime) -> DataFrame:
    """The trips as they were known at ``at``: the newest version of each, where it is valid."""
    moment = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    return known_versions(trips).where(was_known(moment) & is_valid()).drop("known_until")


def daily_restatement(trips: DataFrame) -> DataFrame:
    """Trips and fares of each pickup date, as known at the midnight that ended it and as known in the end."""
    versions = known_versions(trips.select("trip_id", "pickup_datetime", "trip_distance", "fare_amount", "passenger_count", "received_at"))
    day = F.to_date("pickup_datetime")
    closing, final = was_known(F.date_add(day, 1).cast("timestamp_ntz")), F.col("known_until").isNull()
    rows = versions.where(is_valid() & F.col("pickup_datetime").isNotNull()).select(
        day.alias("trip_date"), "fare_amount", closing.alias("closing"), final.alias("final")
    )

    def figures(name: str) -> list[Column]:
        return [
            F.count_if(name).alias(f"{name}_trips"),
            F.sum(F.when(F.col(name), F.col("fare_amount")).otherwise(0.0)).alias(f"{name}_fare"),
        ]

    return rows.where("closing or final").groupBy("trip_date").agg(*figures("closing"), *figures("final"))


DAILY_RESTATEMENT_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS trip_date FROM trips WHERE pickup_datetime IS NOT NULL),
known AS (
  SELECT d.trip_date, t.* FROM days d JOIN trips t ON t.received_at < CAST(d.trip_date + 1 AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY d.trip_date, t.trip_id ORDER BY t.received_at DESC) = 1
), latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1),
c AS (SELECT trip_date, count(*) AS n, sum(fare_amount) AS fare FROM known
      WHERE CAST(pickup_datetime AS DATE) = trip_date AND {VALID_TRIP_PREDICATE_SQL} GROUP BY 1),
f AS (SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS n, sum(fare_amount) AS fare FROM latest
      WHERE pickup_datetime IS NOT NULL AND {VALID_TRIP_PREDICATE_SQL} GROUP BY 1)
SELECT trip_date, coalesce(c.n, 0) AS closing_trips, coalesce(c.fare, 0) AS closing_fare,
       coalesce(f.n, 0) AS final_trips, coalesce(f.fare, 0) AS final_fare
FROM c FULL JOIN f USING (trip_date)
"""
