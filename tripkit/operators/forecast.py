"""Demand forecasts per pickup zone and hour.

A zone's mean demand in an hour carries the place; how the whole city's
demand in that hour differs by weekday carries the calendar.  Their product is
the forecast.  A zone alone has too few trips on each weekday to tell a
pattern from chance, and the city's factor is drawn towards 1 where it rests on
few days.  All steps after the first count work on one row per zone, date and hour.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.sources.workspace import saved

WEEK = 7
#: Days of ordinary demand that are added to the city's pattern of a weekday and hour.
ORDINARY_DAYS = 1.0


def demand_cells(trips: DataFrame) -> DataFrame:
    """(pickup_zone_id, trip_date, pickup_hour, trips) of trips that have a zone and a time."""
    known = trips.where("pickup_zone_id is not null and pickup_datetime is not null")
    hour = F.hour("pickup_datetime").alias("pickup_hour")
    return known.groupBy("pickup_zone_id", F.to_date("pickup_datetime").alias("trip_date"), hour).agg(F.count("*").alias("trips"))


def _weekday(day: str = "trip_date") -> Column:
    return F.dayofweek(day).alias("day_of_week")


def forecast_week(cells: DataFrame, zones: DataFrame, first: date, start: date) -> DataFrame:
    """Predicted trips for the seven days from ``start``, learned from the dates from ``first`` to the day before.

    Without such dates, and for hours in which a zone had no trips, 0 is predicted.
    """
    days = max((start - first).days, 0)
    past = cells.where(F.col("trip_date") < F.lit(start))
    local = past.groupBy("pickup_zone_id", "pickup_hour").agg((F.sum("trips") / max(days, 1)).alias("usual"))
    seen = [sum((first + timedelta(d)).isoweekday() % WEEK == w for d in range(days)) for w in range(WEEK)]  # Sunday first
    days_seen = F.element_at(F.array(*map(F.lit, seen)), F.col("day_of_week"))
    city = past.groupBy("pickup_hour").agg((F.sum("trips") / max(days, 1)).alias("city_usual"))
    pattern = past.groupBy("pickup_hour", _weekday()).agg(F.sum("trips").alias("city_trips")).join(city, "pickup_hour").select(
        "pickup_hour", "day_of_week",
        ((F.col("city_trips") / F.col("city_usual") + ORDINARY_DAYS) / (days_seen + ORDINARY_DAYS)).alias("factor"),
    )
    dates = F.explode(F.array(*[F.lit(start + timedelta(d)) for d in range(WEEK)])).alias("trip_date")
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour")
    grid = zones.select("pickup_zone_id", dates).select("*", hours).withColumn("day_of_week", F.dayofweek("trip_date"))
    predicted = F.coalesce("usual", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    return grid.join(local, ["pickup_zone_id", "pickup_hour"], "left").join(pattern, ["pickup_hour", "day_of_week"], "left").select(
        "pickup_zone_id", "trip_date", "pickup_hour", predicted.alias("predicted_trips")
    )


def forecast_demand(trips: DataFrame) -> DataFrame:
    """Forecasts for the last seven days, beside what happened, and for the seven days after them.

    The first week is predicted from the dates before it alone.
    """
    cells = saved(demand_cells(trips), "demand-cells")
    first, last = cells.agg(F.min("trip_date"), F.max("trip_date")).first()
    if last is None:
        return cells.select("pickup_zone_id", "trip_date", "pickup_hour", F.col("trips").alias("actual_trips"), F.lit(0.0).alias("predicted_trips"))
    zones = cells.select("pickup_zone_id").distinct()
    tested = forecast_week(cells, zones, first, last - timedelta(WEEK - 1))
    keys = ["pickup_zone_id", "trip_date", "pickup_hour"]
    actual = F.coalesce("trips", F.lit(0)).cast("long")
    tested = tested.join(cells, keys, "left").select(*keys, actual.alias("actual_trips"), "predicted_trips")
    ahead = forecast_week(cells, zones, first, last + timedelta(1))
    return tested.unionByName(ahead.select(*keys, F.lit(None).cast("long").alias("actual_trips"), "predicted_trips"))
