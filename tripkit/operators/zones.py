"""Spatial analytics: the zone lookup and per-zone, per-pair and borough summaries.

The zone lookup is a fixed-size dimension (one row per zone, a few hundred
rows); joins with it are broadcast hash joins behind an explicit size check,
so the trip side is never shuffled for a lookup.  Aggregations group trips
first and attach names afterwards, joining the lookup to the aggregated
rows.  The hot airport zone is absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.calendar import trip_date
from tripkit.operators.cleaning import VALID_TRIP_PREDICATE_SQL as _VALID
from tripkit.operators.common import hour_col, share_of_total, sum_or_zero

# Canonical service-zone spellings.
SERVICE_ZONES = ("Boro Zone", "Yellow Zone", "Airports")

# Largest lookup the joins will broadcast; beyond it they fall back to a
# shuffle join chosen by the optimizer.
MAX_BROADCAST_ZONES = 100_000


def trim_text(c: Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _clean_text(c: Column) -> Column:
    t = trim_text(c)
    return F.when(t != F.lit(""), t)


def clean_zones(zones: DataFrame) -> DataFrame:
    """Trimmed text, canonical service-zone spelling and a placeholder flag."""
    sz = F.lower(trim_text(F.col("service_zone")))
    canonical = F.lit(None).cast("string")
    for name in reversed(SERVICE_ZONES):
        canonical = F.when(sz == F.lit(name.lower()), F.lit(name)).otherwise(canonical)
    zone_name = _clean_text(F.col("zone_name"))
    return zones.select(
        "zone_id",
        _clean_text(F.col("borough")).alias("borough"),
        zone_name.alias("zone_name"),
        canonical.alias("service_zone"),
        (zone_name.isNull() | (F.lower(zone_name) == F.lit("unknown"))).alias("is_placeholder"),
    )


CLEAN_ZONES_SQL = """
SELECT zone_id,
       nullif(trim(borough), '') AS borough,
       nullif(trim(zone_name), '') AS zone_name,
       CASE lower(trim(service_zone)) WHEN 'boro zone' THEN 'Boro Zone'
            WHEN 'yellow zone' THEN 'Yellow Zone' WHEN 'airports' THEN 'Airports' END AS service_zone,
       coalesce(nullif(trim(zone_name), ''), 'unknown') ILIKE 'unknown' AS is_placeholder
FROM zones
"""


def zone_lookup(zones: DataFrame, max_rows: int = MAX_BROADCAST_ZONES) -> DataFrame:
    """The cleaned lookup, marked for broadcast when its row count is within bound.

    The lookup does not grow with trips; the count is one tiny job over it.
    """
    clean = clean_zones(zones)
    return F.broadcast(clean) if zones.count() <= max_rows else clean


def _attrs(lookup: DataFrame, prefix: str, key: str, cols: tuple[str, ...]) -> DataFrame:
    return lookup.select(
        F.col("zone_id").alias(key), *[F.col(c).alias(f"{prefix}{c}") for c in cols]
    )


def attach_zones(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join pickup and drop-off borough and zone name onto every trip."""
    pick = lookup.select(
        F.col("zone_id").alias("_pz"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone_name").alias("pickup_zone"),
    )
    drop = lookup.select(
        F.col("zone_id").alias("_dz"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone_name").alias("dropoff_zone"),
    )
    out = trips.join(pick, trips["pickup_zone_id"] == pick["_pz"], "left")
    out = out.join(drop, out["dropoff_zone_id"] == drop["_dz"], "left")
    return out.drop("_pz", "_dz")


def trips_with_zones(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    return attach_zones(
        trips.select("trip_id", "received_at", "pickup_zone_id", "dropoff_zone_id", "fare_amount"),
        lookup,
    ).select(
        "trip_id", "received_at", "pickup_zone_id", "dropoff_zone_id", "fare_amount",
        "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
    )


_ZONE_ATTRS_SQL = "SELECT zone_id, trim(borough) AS borough, trim(zone_name) AS zone_name, lower(trim(service_zone)) AS sz FROM zones"

TRIPS_WITH_ZONES_SQL = f"""
WITH z AS ({_ZONE_ATTRS_SQL})
SELECT t.trip_id, t.received_at, t.pickup_zone_id, t.dropoff_zone_id, t.fare_amount,
       p.borough AS pickup_borough, p.zone_name AS pickup_zone,
       d.borough AS dropoff_borough, d.zone_name AS dropoff_zone
FROM trips t LEFT JOIN z p ON t.pickup_zone_id = p.zone_id LEFT JOIN z d ON t.dropoff_zone_id = d.zone_id
WHERE {_VALID.replace('trip_distance', 't.trip_distance').replace('fare_amount', 't.fare_amount').replace('passenger_count', 't.passenger_count')}
"""


def zone_demand(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and distance, tip total and share per pickup zone id."""
    g = trips.groupBy("pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        sum_or_zero("tip_amount").alias("total_tip"),
    )
    return share_of_total(g, "trips")


ZONE_DEMAND_SQL = f"""
SELECT pickup_zone_id, count(*) AS trips, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       coalesce(sum(tip_amount), 0) AS total_tip, count(*) / sum(count(*)) OVER () AS share
FROM trips WHERE {_VALID} GROUP BY 1
"""


def top_pickup_zones(trips: DataFrame, lookup: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest pickup zones with names; the limit is a distributed top-k."""
    g = trips.where(F.col("pickup_zone_id").isNotNull()).groupBy("pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    top = g.orderBy(F.desc("trips"), F.asc("pickup_zone_id")).limit(n)
    named = top.join(
        _attrs(lookup, "", "pickup_zone_id", ("zone_name", "borough")), "pickup_zone_id", "left"
    )
    rank = F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("pickup_zone_id")))
    return named.select(
        rank.cast("int").alias("rank"), "pickup_zone_id", "zone_name", "borough", "trips"
    )


TOP_PICKUP_ZONES_SQL = f"""
WITH z AS ({_ZONE_ATTRS_SQL}),
g AS (SELECT pickup_zone_id, count(*) AS trips FROM trips WHERE {_VALID} AND pickup_zone_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_zone_id) AS INTEGER) AS rank,
       pickup_zone_id, z.zone_name, z.borough, trips
FROM g LEFT JOIN z ON g.pickup_zone_id = z.zone_id
QUALIFY rank <= 10
"""


def od_pair_counts(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per (pickup, drop-off) zone pair."""
    both = trips.where(F.col("pickup_zone_id").isNotNull() & F.col("dropoff_zone_id").isNotNull())
    return both.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
    )


OD_PAIR_COUNTS_SQL = f"""
SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance
FROM trips WHERE {_VALID} AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL GROUP BY 1, 2
"""


def top_od_pairs(trips: DataFrame, lookup: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest directed zone pairs with pickup and drop-off names."""
    g = od_pair_counts(trips).select("pickup_zone_id", "dropoff_zone_id", "trips")
    order = (F.desc("trips"), F.asc("pickup_zone_id"), F.asc("dropoff_zone_id"))
    top = g.orderBy(*order).limit(n)
    named = top.join(
        _attrs(lookup, "pickup_", "pickup_zone_id", ("zone_name",)), "pickup_zone_id", "left"
    ).join(_attrs(lookup, "dropoff_", "dropoff_zone_id", ("zone_name",)), "dropoff_zone_id", "left")
    rank = F.row_number().over(Window.orderBy(*order))
    return named.select(
        rank.cast("int").alias("rank"),
        "pickup_zone_id",
        "dropoff_zone_id",
        F.col("pickup_zone_name").alias("pickup_zone"),
        F.col("dropoff_zone_name").alias("dropoff_zone"),
        "trips",
    )


TOP_OD_PAIRS_SQL = f"""
WITH z AS ({_ZONE_ATTRS_SQL}),
g AS (SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips FROM trips
      WHERE {_VALID} AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_zone_id, dropoff_zone_id) AS INTEGER) AS rank,
       g.pickup_zone_id, g.dropoff_zone_id, p.zone_name AS pickup_zone, d.zone_name AS dropoff_zone, trips
FROM g LEFT JOIN z p ON g.pickup_zone_id = p.zone_id LEFT JOIN z d ON g.dropoff_zone_id = d.zone_id
QUALIFY rank <= 20
"""


def _by_pickup_zone(trips: DataFrame, keys: list[Column], aggs: list[Column]) -> DataFrame:
    """Aggregate per (pickup_zone_id, keys) before any lookup join."""
    return trips.groupBy(F.col("pickup_zone_id"), *keys).agg(*aggs)


def borough_hourly_demand(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips and mean fare per pickup borough and hour of day.

    Trips are pre-aggregated per (zone, hour) with fare sums, the lookup is
    joined to those few thousand rows, and the borough totals are re-summed.
    """
    pre = _by_pickup_zone(
        trips,
        [hour_col(trips).alias("pickup_hour")],
        [F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fare")],
    )
    named = pre.join(_attrs(lookup, "", "pickup_zone_id", ("borough",)), "pickup_zone_id", "left")
    return named.groupBy("borough", "pickup_hour").agg(
        F.sum("n").alias("trips"), (F.sum("fare") / F.sum("n")).alias("avg_fare")
    )


BOROUGH_HOURLY_DEMAND_SQL = f"""
WITH z AS ({_ZONE_ATTRS_SQL})
SELECT z.borough, CAST(hour(t.pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg(t.fare_amount) AS avg_fare
FROM (SELECT * FROM trips WHERE {_VALID}) t LEFT JOIN z ON t.pickup_zone_id = z.zone_id
GROUP BY 1, 2
"""


def service_zone_share(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips, share, mean fare and distance per pickup service zone.

    ``lookup`` is the zone table as delivered: every label counts, trimmed and lower-cased.
    """
    pre = _by_pickup_zone(
        trips,
        [],
        [
            F.count(F.lit(1)).alias("n"),
            F.sum("fare_amount").alias("fare"),
            F.sum("trip_distance").alias("dist"),
        ],
    )
    sz = lookup.select(
        F.col("zone_id").alias("pickup_zone_id"),
        F.lower(trim_text(F.col("service_zone"))).alias("service_zone"),
    )
    g = pre.join(sz, "pickup_zone_id", "left").groupBy("service_zone").agg(
        F.sum("n").alias("trips"),
        (F.sum("fare") / F.sum("n")).alias("avg_fare"),
        (F.sum("dist") / F.sum("n")).alias("avg_distance"),
    )
    return share_of_total(g, "trips").select(
        "service_zone", "trips", "share", "avg_fare", "avg_distance"
    )


SERVICE_ZONE_SHARE_SQL = f"""
WITH z AS ({_ZONE_ATTRS_SQL})
SELECT z.sz AS service_zone, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share,
       avg(t.fare_amount) AS avg_fare, avg(t.trip_distance) AS avg_distance
FROM (SELECT * FROM trips WHERE {_VALID}) t LEFT JOIN z ON t.pickup_zone_id = z.zone_id
GROUP BY 1
"""


def borough_flow_matrix(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips from each pickup borough to each drop-off borough."""
    pre = trips.groupBy("pickup_zone_id", "dropoff_zone_id").agg(F.count(F.lit(1)).alias("n"))
    named = attach_zones(pre, lookup)
    g = named.groupBy("pickup_borough", "dropoff_borough").agg(F.sum("n").alias("trips"))
    same = F.coalesce(F.col("pickup_borough") == F.col("dropoff_borough"), F.lit(False))
    return g.withColumn("same_borough", same)


BOROUGH_FLOW_MATRIX_SQL = f"""
WITH z AS ({_ZONE_ATTRS_SQL})
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips,
       coalesce(p.borough = d.borough, false) AS same_borough
FROM (SELECT * FROM trips WHERE {_VALID}) t
LEFT JOIN z p ON t.pickup_zone_id = p.zone_id LEFT JOIN z d ON t.dropoff_zone_id = d.zone_id
GROUP BY 1, 2
"""


def unknown_zone_trips(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips per side and zone id where the id is null or absent from the lookup."""
    ids = lookup.select(F.col("zone_id"))
    # Both sides in one scan: each trip yields a (side, zone id) pair per side.
    sides = F.array(
        F.struct(F.lit("pickup").alias("side"), F.col("pickup_zone_id").alias("zone_id")),
        F.struct(F.lit("dropoff").alias("side"), F.col("dropoff_zone_id").alias("zone_id")),
    )
    per_side = trips.select(F.inline(sides)).groupBy("side", "zone_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    return per_side.join(ids, "zone_id", "left_anti").select("side", "zone_id", "trips")


UNKNOWN_ZONE_TRIPS_SQL = f"""
WITH v AS (SELECT * FROM trips WHERE {_VALID})
SELECT 'pickup' AS side, pickup_zone_id AS zone_id, count(*) AS trips FROM v
WHERE pickup_zone_id IS NULL OR pickup_zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'dropoff', dropoff_zone_id, count(*) FROM v
WHERE dropoff_zone_id IS NULL OR dropoff_zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL) GROUP BY 2
"""


def busiest_zone_hours(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest (pickup zone, hour) cells with the cell's share of its zone."""
    cells = trips.where(
        F.col("pickup_zone_id").isNotNull() & F.col("pickup_datetime").isNotNull()
    ).groupBy("pickup_zone_id", hour_col(trips).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    # At most 24 cells per zone: the per-zone window runs over aggregated cells.
    shared = cells.withColumn(
        "zone_share", F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_zone_id"))
    )
    order = (F.desc("trips"), F.asc("pickup_zone_id"), F.asc("pickup_hour"))
    top = shared.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(
        rank.cast("int").alias("rank"), "pickup_zone_id", "pickup_hour", "trips", "zone_share"
    )


BUSIEST_ZONE_HOURS_SQL = f"""
WITH c AS (
  SELECT pickup_zone_id, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips
  FROM trips WHERE {_VALID} AND pickup_zone_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_zone_id, pickup_hour) AS INTEGER) AS rank,
       pickup_zone_id, pickup_hour, trips,
       trips / sum(trips) OVER (PARTITION BY pickup_zone_id) AS zone_share
FROM c QUALIFY rank <= 20
"""


def top_zones_per_day(trips: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest pickup zones of each date with their share of the date.

    Ranking runs over per-(date, zone) counts, partitioned by date: each
    partition holds at most one row per zone.
    """
    cells = trips.where(
        F.col("pickup_datetime").isNotNull() & F.col("pickup_zone_id").isNotNull()
    ).groupBy(trip_date().alias("trip_date"), "pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    by_date = Window.partitionBy("trip_date")
    ranked = cells.withColumn(
        "rank", F.row_number().over(by_date.orderBy(F.desc("trips"), F.asc("pickup_zone_id")))
    ).withColumn("day_share", F.col("trips") / F.sum("trips").over(by_date))
    return ranked.where(F.col("rank") <= n).select(
        "trip_date", F.col("rank").cast("int").alias("rank"), "pickup_zone_id", "trips", "day_share"
    )


TOP_ZONES_PER_DAY_SQL = f"""
WITH c AS (
  SELECT CAST(pickup_datetime AS DATE) AS trip_date, pickup_zone_id, count(*) AS trips
  FROM trips WHERE {_VALID} AND pickup_datetime IS NOT NULL AND pickup_zone_id IS NOT NULL GROUP BY 1, 2
)
SELECT trip_date, CAST(row_number() OVER (PARTITION BY trip_date ORDER BY trips DESC, pickup_zone_id) AS INTEGER) AS rank,
       pickup_zone_id, trips, trips / sum(trips) OVER (PARTITION BY trip_date) AS day_share
FROM c QUALIFY rank <= 3
"""


def daily_zone_revenue(trips: DataFrame) -> DataFrame:
    """Trips, fare and tip totals per (pickup date, pickup zone)."""
    dated = trips.where(F.col("pickup_datetime").isNotNull())
    return dated.groupBy(trip_date().alias("trip_date"), "pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("total_fare"),
        sum_or_zero("tip_amount").alias("total_tip"),
    )


DAILY_ZONE_REVENUE_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, pickup_zone_id, count(*) AS trips,
       sum(fare_amount) AS total_fare, coalesce(sum(tip_amount), 0) AS total_tip
FROM trips WHERE {_VALID} AND pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def zone_fare_per_mile(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pricing by pickup area: trips, miles, fare per mile and tip rate per zone.

    Ratios are of sums over the zone's valid trips (tip rate over rows with a
    tip).  Trips are aggregated per zone id first; names are joined to the
    aggregated rows.
    """
    tip = F.col("tip_amount")
    g = trips.where(F.col("pickup_zone_id").isNotNull()).groupBy("pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("miles"),
        F.sum("fare_amount").alias("_fare"),
        F.sum(tip).alias("_tips"),
        F.sum(F.when(tip.isNotNull(), F.col("fare_amount"))).alias("_tipped_fares"),
    )
    named = g.join(_attrs(lookup, "", "pickup_zone_id", ("zone_name", "borough")), "pickup_zone_id", "left")
    return named.select(
        "pickup_zone_id", "zone_name", "borough", "trips", "miles",
        (F.col("_fare") / F.col("miles")).alias("fare_per_mile"),
        F.try_divide(F.col("_tips"), F.col("_tipped_fares")).alias("tip_rate"),
    )


ZONE_FARE_PER_MILE_SQL = f"""
WITH z AS ({_ZONE_ATTRS_SQL})
SELECT t.pickup_zone_id, z.zone_name, z.borough, count(*) AS trips, sum(t.trip_distance) AS miles,
       sum(t.fare_amount) / sum(t.trip_distance) AS fare_per_mile,
       sum(t.tip_amount) / sum(CASE WHEN t.tip_amount IS NOT NULL THEN t.fare_amount END) AS tip_rate
FROM (SELECT * FROM trips WHERE {_VALID} AND pickup_zone_id IS NOT NULL) t
LEFT JOIN z ON t.pickup_zone_id = z.zone_id
GROUP BY 1, 2, 3
"""
