"""Trip figures that may be published: every row stands for so many trips that no rider can be singled out.

Groups that are too small are not dropped at once but merged, from pairs of
zones to pairs of boroughs to the whole city, and only what is still too small
then is withheld.  All levels come from one count of the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.calendar import hour_start
from tripkit.functions.rules import is_valid
from tripkit.operators.cleaning import VALID_TRIP_PREDICATE_SQL
from tripkit.operators.rides import latest_by_trip
from tripkit.operators.zones import attach_zones

LEAST_TRIPS = 5
UNKNOWN = "Unknown"
_PLACES = ("pickup_zone_id", "dropoff_zone_id", "pickup_borough", "dropoff_borough")


def open_trip_release(trips: DataFrame, lookup: DataFrame, least: int = LEAST_TRIPS) -> DataFrame:
    """Trips and mean fare per hour and place, at the finest level with at least ``least`` trips."""
    valid = latest_by_trip(trips).where(is_valid() & F.col("pickup_datetime").isNotNull())
    cells = valid.groupBy(hour_start().alias("hour_start"), "pickup_zone_id", "dropoff_zone_id").agg(
        F.count("*").alias("trips"), F.sum("fare_amount").alias("fares")
    )
    boroughs = {c: F.coalesce(c, F.lit(UNKNOWN)) for c in ("pickup_borough", "dropoff_borough")}
    rest = attach_zones(cells, lookup).withColumns(boroughs).select("hour_start", *_PLACES, "trips", "fares")
    types = dict(rest.dtypes)
    released = []
    for level, places in (("zone", _PLACES), ("borough", _PLACES[2:]), ("city", ())):
        groups = rest.groupBy("hour_start", *places).agg(F.sum("trips").alias("trips"), F.sum("fares").alias("fares"))
        large = groups.where(F.col("trips") >= least)
        columns = [F.col(c) if c in places else F.lit(None).cast(types[c]).alias(c) for c in _PLACES]
        released.append(large.select("hour_start", F.lit(level).alias("level"), *columns, "trips", (F.col("fares") / F.col("trips")).alias("mean_fare")))
        rest = groups.where(F.col("trips") < least)
    return released[0].unionByName(released[1]).unionByName(released[2])


OPEN_TRIP_RELEASE_SQL = f"""
WITH t AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1),
z AS (SELECT zone_id, coalesce(nullif(trim(borough), ''), 'Unknown') AS borough FROM zones),
v AS (SELECT date_trunc('hour', pickup_datetime) AS h, pickup_zone_id AS p, dropoff_zone_id AS d, fare_amount,
             coalesce(a.borough, 'Unknown') AS pb, coalesce(b.borough, 'Unknown') AS db
      FROM t LEFT JOIN z a ON a.zone_id = pickup_zone_id LEFT JOIN z b ON b.zone_id = dropoff_zone_id
      WHERE pickup_datetime IS NOT NULL AND {VALID_TRIP_PREDICATE_SQL}),
n1 AS (SELECT *, count(*) OVER (PARTITION BY h, p, d) AS n FROM v),
n2 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY h, pb, db) AS n FROM n1 WHERE n < 5),
n3 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY h) AS n FROM n2 WHERE n < 5)
SELECT h AS hour_start, 'zone' AS level, p AS pickup_zone_id, d AS dropoff_zone_id, pb AS pickup_borough, db AS dropoff_borough,
       count(*) AS trips, avg(fare_amount) AS mean_fare FROM n1 WHERE n >= 5 GROUP BY ALL
UNION ALL SELECT h, 'borough', NULL, NULL, pb, db, count(*), avg(fare_amount) FROM n2 WHERE n >= 5 GROUP BY ALL
UNION ALL SELECT h, 'city', NULL, NULL, NULL, NULL, count(*), avg(fare_amount) FROM n3 WHERE n >= 5 GROUP BY ALL
"""
