"""Cleaning: the validity filter, calendar enrichment and rejected-row reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.calendar import with_calendar
from tripkit.functions.rules import (
    RULE_NAMES,
    broken_rules,
    distance_ok,
    fails_any,
    fare_ok,
    is_valid,
    passengers_ok,
)

# Shared DuckDB predicate for the validity rules (NaN compares above every
# number in DuckDB as in Spark, so the upper bounds also reject NaN).
VALID_TRIP_PREDICATE_SQL = (
    "trip_distance > 0.1 AND trip_distance < 100 "
    "AND fare_amount >= 2.5 AND fare_amount < 500 AND passenger_count > 0"
)
VALID_TRIPS_SQL = f"SELECT * FROM trips WHERE {VALID_TRIP_PREDICATE_SQL}"

CLEAN_TRIPS_SQL = VALID_TRIPS_SQL


def clean_trips(df: DataFrame) -> DataFrame:
    """Keep rows passing every validity rule; rows and columns otherwise unchanged."""
    return df.where(is_valid())


def enrich_trips(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Append pickup_hour, day_of_week and is_weekend to every row."""
    return with_calendar(df, ts)


ENRICH_TRIPS_SQL = """
SELECT *,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM trips
"""


CURATED_TRIPS_SQL = f"""
SELECT *,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM trips WHERE {VALID_TRIP_PREDICATE_SQL}
"""

# Curated rows of the weekend directories (day_of_week 1 and 7).
WEEKEND_CURATED_TRIPS_SQL = f"SELECT * FROM ({CURATED_TRIPS_SQL}) WHERE day_of_week IN (1, 7)"


def curate_trips(df: DataFrame) -> DataFrame:
    """Valid rows with calendar columns: the rows of the curated store."""
    return enrich_trips(clean_trips(df))


def quarantine_trips(df: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with ``reasons`` in rule order."""
    return df.where(fails_any()).withColumn("reasons", broken_rules())


QUARANTINE_TRIPS_SQL = """
SELECT * EXCLUDE (r),
       list_filter(r, lambda x: x IS NOT NULL) AS reasons
FROM (
  SELECT *,
         [CASE WHEN NOT coalesce(trip_distance > 0.1 AND trip_distance < 100, false) THEN 'distance' END,
          CASE WHEN NOT coalesce(fare_amount >= 2.5 AND fare_amount < 500, false) THEN 'fare' END,
          CASE WHEN NOT coalesce(passenger_count > 0, false) THEN 'passengers' END] AS r
  FROM trips
)
WHERE len(list_filter(r, lambda x: x IS NOT NULL)) > 0
"""


def validation_counts(df: DataFrame) -> DataFrame:
    """Rows meeting each data-quality check, in one pass over the table."""
    d, f, p = F.col("trip_distance"), F.col("fare_amount"), F.col("passenger_count")

    def missing(c):
        return c.isNull() | F.isnan(c)

    checks = [
        ("raw_rows", F.lit(True)),
        ("distance_missing", missing(d)),
        ("distance_too_short", d <= 0.1),
        # NaN orders above every number, so it meets the upper-bound checks too.
        ("distance_too_long", d >= 100),
        ("fare_missing", missing(f)),
        ("fare_too_low", f < 2.5),
        ("fare_too_high", f >= 500),
        ("passengers_bad", p.isNull() | (p <= 0)),
        ("valid_rows", F.coalesce(is_valid(), F.lit(False))),
    ]
    counts = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks])
    stack = ", ".join(f"'{n}', `{n}`" for n, _ in checks)
    return counts.selectExpr(f"stack({len(checks)}, {stack}) AS (`check`, `rows`)")


VALIDATION_COUNTS_SQL = """
SELECT 'raw_rows' AS "check", count(*) AS rows FROM trips
UNION ALL SELECT 'distance_missing', count(*) FROM trips WHERE trip_distance IS NULL OR isnan(trip_distance)
UNION ALL SELECT 'distance_too_short', count(*) FROM trips WHERE trip_distance <= 0.1
UNION ALL SELECT 'distance_too_long', count(*) FROM trips WHERE trip_distance >= 100
UNION ALL SELECT 'fare_missing', count(*) FROM trips WHERE fare_amount IS NULL OR isnan(fare_amount)
UNION ALL SELECT 'fare_too_low', count(*) FROM trips WHERE fare_amount < 2.5
UNION ALL SELECT 'fare_too_high', count(*) FROM trips WHERE fare_amount >= 500
UNION ALL SELECT 'passengers_bad', count(*) FROM trips WHERE passenger_count IS NULL OR passenger_count <= 0
UNION ALL SELECT 'valid_rows', count(*) FROM trips WHERE trip_distance > 0.1 AND trip_distance < 100
    AND fare_amount >= 2.5 AND fare_amount < 500 AND passenger_count > 0
"""

__all__ = [
    "RULE_NAMES",
    "clean_trips",
    "curate_trips",
    "distance_ok",
    "enrich_trips",
    "fare_ok",
    "passengers_ok",
    "quarantine_trips",
    "validation_counts",
]
