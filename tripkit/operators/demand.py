"""Demand summaries over valid trips: by hour, weekday, date and measure bins.

Every summary is a hash aggregate with map-side partial aggregation, so a
hot hour or zone is combined inside each task before the shuffle and the
shuffle carries one row per group per task.  Results are small, bounded by
the grouping domain (hours, weekdays, dates, bins), never by row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.calendar import DAY_NAMES, day_label, hour_start, is_weekend, trip_date
from tripkit.operators.cleaning import VALID_TRIP_PREDICATE_SQL as _VALID
from tripkit.operators.common import dow_col, hour_col, share_of_total, sum_or_zero

HOURS = tuple(range(24))

_HOUR_SQL = "CAST(hour(pickup_datetime) AS INTEGER)"
_DOW_SQL = "CAST(dayofweek(pickup_datetime) + 1 AS INTEGER)"


def hourly_demand(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Trips and mean fare per hour of day, pooled over dates; null hour first."""
    out = df.groupBy(hour_col(df).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg("fare_amount").alias("avg_fare")
    )
    return out.orderBy(F.col("pickup_hour").asc_nulls_first()) if ordered else out


HOURLY_DEMAND_SQL = f"""
SELECT {_HOUR_SQL} AS pickup_hour, count(*) AS total_trips, avg(fare_amount) AS avg_fare
FROM trips WHERE {_VALID}
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def weekly_demand(df: DataFrame) -> DataFrame:
    """Trips per (weekday, hour) cell, pooled over all dates; observed cells only."""
    return df.groupBy(
        dow_col(df).alias("day_of_week"), hour_col(df).alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("total_trips"))


WEEKLY_DEMAND_SQL = f"""
SELECT {_DOW_SQL} AS day_of_week, {_HOUR_SQL} AS pickup_hour, count(*) AS total_trips
FROM trips WHERE {_VALID} GROUP BY 1, 2
"""


def demand_matrix(df: DataFrame) -> DataFrame:
    """Weekday rows (Sunday first) by 24 hour columns h00..h23 of trip counts.

    A conditional sum per hour replaces ``pivot``: one aggregate, no extra
    job to discover pivot values, always 24 columns, and an empty cell
    stays null (a sum over no rows).  Rows without a timestamp are dropped.
    """
    hour = hour_col(df)
    dated = df.where(F.col("pickup_datetime").isNotNull())
    cells = [
        F.sum(F.when(hour == F.lit(h), F.lit(1).cast("bigint"))).alias(f"h{h:02d}") for h in HOURS
    ]
    out = dated.groupBy(dow_col(df).alias("day_of_week")).agg(*cells)
    return out.select(
        "day_of_week", day_label("day_of_week").alias("day_name"), *[f"h{h:02d}" for h in HOURS]
    ).orderBy("day_of_week")


DEMAND_MATRIX_SQL = f"""
SELECT {_DOW_SQL} AS day_of_week,
       CASE {_DOW_SQL} {" ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(DAY_NAMES, 1))} END AS day_name,
       {", ".join(f"sum(CASE WHEN hour(pickup_datetime) = {h} THEN 1 END)::BIGINT AS h{h:02d}" for h in HOURS)}
FROM trips WHERE {_VALID} AND pickup_datetime IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def demand_rollup(df: DataFrame) -> DataFrame:
    """Cells, weekday subtotals and the grand total, labelled by level."""
    dated = df.where(F.col("pickup_datetime").isNotNull())
    g = dated.rollup(
        dow_col(df).alias("day_of_week"), hour_col(df).alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("total_trips"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "day").otherwise("all")
    )
    return g.select(level.alias("level"), "day_of_week", "pickup_hour", "total_trips")


DEMAND_ROLLUP_SQL = f"""
WITH v AS (SELECT {_DOW_SQL} AS day_of_week, {_HOUR_SQL} AS pickup_hour
           FROM trips WHERE {_VALID} AND pickup_datetime IS NOT NULL)
SELECT 'cell' AS level, day_of_week, pickup_hour, count(*) AS total_trips FROM v GROUP BY 2, 3
UNION ALL SELECT 'day', day_of_week, NULL, count(*) FROM v GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM v
"""


def daily_trip_counts(df: DataFrame) -> DataFrame:
    """Trips, fare and tip totals and mean distance per pickup date."""
    dated = df.where(F.col("pickup_datetime").isNotNull())
    return dated.groupBy(trip_date().alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("total_fare"),
        sum_or_zero("tip_amount").alias("total_tip"),
        F.avg("trip_distance").alias("avg_distance"),
    )


DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips,
       sum(fare_amount) AS total_fare, coalesce(sum(tip_amount), 0) AS total_tip,
       avg(trip_distance) AS avg_distance
FROM trips WHERE {_VALID} AND pickup_datetime IS NOT NULL GROUP BY 1
"""


def weekday_daily_rate(df: DataFrame) -> DataFrame:
    """Trips per weekday divided by the number of dates of that weekday seen.

    Two small aggregates: per (weekday, date) first, then per weekday, so the
    distinct-date count needs no per-group set of values.
    """
    dated = df.where(F.col("pickup_datetime").isNotNull())
    per_date = dated.groupBy(
        dow_col(df).alias("day_of_week"), trip_date().alias("trip_date")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_date.groupBy("day_of_week").agg(
        F.sum("n").alias("total_trips"),
        F.count(F.lit(1)).alias("days"),
        (F.sum("n") / F.count(F.lit(1))).alias("trips_per_day"),
    )


WEEKDAY_DAILY_RATE_SQL = f"""
SELECT {_DOW_SQL} AS day_of_week, count(*) AS total_trips,
       count(DISTINCT CAST(pickup_datetime AS DATE)) AS days,
       count(*) / count(DISTINCT CAST(pickup_datetime AS DATE)) AS trips_per_day
FROM trips WHERE {_VALID} AND pickup_datetime IS NOT NULL GROUP BY 1
"""


def peak_hour_per_day(df: DataFrame) -> DataFrame:
    """Busiest hour of each pickup date (earliest hour on ties).

    Counts per (date, hour) first; the per-date pick is a max over
    ``(trips, -hour)`` structs - an aggregate, not a window, so it combines
    map-side like the counts.
    """
    dated = df.where(F.col("pickup_datetime").isNotNull())
    cells = dated.groupBy(
        trip_date().alias("trip_date"), hour_col(df).alias("h")
    ).agg(F.count(F.lit(1)).alias("n"))
    best = cells.groupBy("trip_date").agg(
        F.max(F.struct(F.col("n"), (-F.col("h")).alias("neg_h"))).alias("best"),
        F.sum("n").alias("day_trips"),
    )
    return best.select(
        "trip_date",
        (-F.col("best.neg_h")).cast("int").alias("peak_hour"),
        F.col("best.n").alias("trips"),
        "day_trips",
    )


PEAK_HOUR_PER_DAY_SQL = f"""
WITH c AS (
  SELECT CAST(pickup_datetime AS DATE) AS trip_date, {_HOUR_SQL} AS h, count(*) AS n
  FROM trips WHERE {_VALID} AND pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT trip_date, arg_max(h, n * 100 - h) AS peak_hour, max(n) AS trips, sum(n)::BIGINT AS day_trips
FROM c GROUP BY trip_date
"""


def hourly_change(df: DataFrame) -> DataFrame:
    """Trips per clock hour over the full span, zeros included, with the change
    from the hour before.

    Trips are scanned and counted once.  The windows order the hourly counts,
    whose number is bounded by the time span, never the trips.
    """
    dated = df.where(F.col("pickup_datetime").isNotNull())
    counts = dated.groupBy(hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    series = _fill_gaps(counts, "hour_start", "INTERVAL 1 HOUR")
    prev_trips = F.lag("trips").over(Window.orderBy("hour_start"))
    return series.withColumn("prev_trips", prev_trips).select(
        "hour_start", "trips", "prev_trips", (F.col("trips") - F.col("prev_trips")).alias("change")
    )


def _fill_gaps(counts: DataFrame, time_col: str, step: str) -> DataFrame:
    """``counts`` (time, trips) with a zero row for each missing step between its first and last."""
    before = F.lag(time_col).over(Window.orderBy(time_col)) + F.expr(step)
    since = counts.withColumn("_from", F.coalesce(before.cast(counts.schema[time_col].dataType), time_col))
    each = since.withColumn("_at", F.explode(F.sequence("_from", time_col, F.expr(step))))
    trips = F.when(F.col("_at") == F.col(time_col), F.col("trips")).otherwise(F.lit(0).cast("bigint"))
    return each.select(F.col("_at").alias(time_col), trips.alias("trips"))


HOURLY_CHANGE_SQL = f"""
WITH c AS (
  SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips
  FROM trips WHERE {_VALID} AND pickup_datetime IS NOT NULL GROUP BY 1
), s AS (
  SELECT unnest(generate_series((SELECT min(hour_start) FROM c), (SELECT max(hour_start) FROM c),
                                INTERVAL 1 HOUR)) AS hour_start
), j AS (
  SELECT s.hour_start, coalesce(c.trips, 0) AS trips FROM s LEFT JOIN c USING (hour_start)
)
SELECT hour_start, trips, lag(trips) OVER (ORDER BY hour_start) AS prev_trips,
       trips - lag(trips) OVER (ORDER BY hour_start) AS change
FROM j
"""


def rolling_daily_trips(df: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily trips over the full date span with a trailing moving average.

    Trips are scanned and counted once; the windows order one row per date.
    Dates before the first date do not count.
    """
    dated = df.where(F.col("pickup_datetime").isNotNull())
    daily = dated.groupBy(trip_date().alias("trip_date")).agg(F.count(F.lit(1)).alias("trips"))
    trailing = Window.orderBy("trip_date").rowsBetween(1 - window_days, Window.currentRow)
    return _fill_gaps(daily, "trip_date", "INTERVAL 1 DAY").withColumn(
        "avg_7d", F.avg("trips").over(trailing)
    )


ROLLING_DAILY_TRIPS_SQL = f"""
WITH d AS (
  SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips
  FROM trips WHERE {_VALID} AND pickup_datetime IS NOT NULL GROUP BY 1
), s AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT min(trip_date) FROM d) AS TIMESTAMP),
                                     CAST((SELECT max(trip_date) FROM d) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS trip_date
), j AS (SELECT s.trip_date, coalesce(d.trips, 0) AS trips FROM s LEFT JOIN d USING (trip_date))
SELECT trip_date, trips,
       avg(trips) OVER (ORDER BY trip_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM j
"""


def weekend_vs_weekday(df: DataFrame) -> DataFrame:
    """Volume, daily rate, fares, distances and tips for weekend vs weekday.

    is_weekend is 0 for a null timestamp.  A first aggregate per
    (is_weekend, date) keeps the distinct-date count exact without a set per
    group.
    """
    flag = F.col("is_weekend") if "is_weekend" in df.columns else is_weekend(dow_col(df))
    per_date = df.groupBy(flag.alias("is_weekend"), trip_date().alias("trip_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("fare_amount").alias("fare"),
        F.sum("trip_distance").alias("dist"),
        F.sum("tip_amount").alias("tip"),
        F.count("tip_amount").alias("n_tip"),
    )
    return per_date.groupBy("is_weekend").agg(
        F.sum("n").alias("trips"),
        F.count("trip_date").alias("days"),
        F.try_divide(F.sum("n"), F.count("trip_date")).alias("trips_per_day"),
        (F.sum("fare") / F.sum("n")).alias("avg_fare"),
        (F.sum("dist") / F.sum("n")).alias("avg_distance"),
        F.try_divide(F.sum("tip"), F.sum("n_tip")).alias("avg_tip"),
    )


WEEKEND_VS_WEEKDAY_SQL = f"""
SELECT CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       count(*) AS trips, count(DISTINCT CAST(pickup_datetime AS DATE)) AS days,
       count(*) / count(DISTINCT CAST(pickup_datetime AS DATE)) AS trips_per_day,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance, avg(tip_amount) AS avg_tip
FROM trips WHERE {_VALID} GROUP BY 1
"""


def tip_rate_by_hour(df: DataFrame) -> DataFrame:
    """How often riders tip and tips as a share of fares, per hour of day."""
    tip = F.col("tip_amount")
    g = df.groupBy(hour_col(df).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(tip > 0).alias("tipped_trips"),
        F.sum(tip).alias("_tips"),
        F.sum(F.when(tip.isNotNull(), F.col("fare_amount"))).alias("_fares"),
    )
    return g.select(
        "pickup_hour",
        "trips",
        "tipped_trips",
        (F.col("tipped_trips") / F.col("trips")).alias("tip_share"),
        F.try_divide(F.col("_tips"), F.col("_fares")).alias("tip_rate"),
    )


TIP_RATE_BY_HOUR_SQL = f"""
SELECT {_HOUR_SQL} AS pickup_hour, count(*) AS trips,
       count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       (count(*) FILTER (WHERE tip_amount > 0)) / count(*) AS tip_share,
       sum(tip_amount) / sum(CASE WHEN tip_amount IS NOT NULL THEN fare_amount END) AS tip_rate
FROM trips WHERE {_VALID} GROUP BY 1
"""


def fare_per_mile_by_hour(df: DataFrame) -> DataFrame:
    """Mean distance and fare per mile (ratio of sums) per hour of day."""
    return df.groupBy(hour_col(df).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
    )


FARE_PER_MILE_BY_HOUR_SQL = f"""
SELECT {_HOUR_SQL} AS pickup_hour, count(*) AS trips, avg(trip_distance) AS avg_distance,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM trips WHERE {_VALID} GROUP BY 1
"""


def distance_histogram(df: DataFrame) -> DataFrame:
    """Trips and mean fare per one-mile distance bin (bin = floor(distance))."""
    return df.groupBy(F.floor("trip_distance").cast("int").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")
    )


DISTANCE_HISTOGRAM_SQL = f"""
SELECT CAST(floor(trip_distance) AS INTEGER) AS bin_start, count(*) AS trips, avg(fare_amount) AS avg_fare
FROM trips WHERE {_VALID} GROUP BY 1
"""


def passenger_mix(df: DataFrame) -> DataFrame:
    """Trips, share of all trips and mean fare by passenger count."""
    g = df.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")
    )
    return share_of_total(g, "trips").select("passenger_count", "trips", "share", "avg_fare")


PASSENGER_MIX_SQL = f"""
SELECT passenger_count, count(*) AS trips,
       count(*) / sum(count(*)) OVER () AS share, avg(fare_amount) AS avg_fare
FROM trips WHERE {_VALID} GROUP BY 1
"""
