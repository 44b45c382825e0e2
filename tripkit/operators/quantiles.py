"""Exact and approximate order statistics of fares and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.calendar import trip_date
from tripkit.operators.cleaning import VALID_TRIP_PREDICATE_SQL as _VALID
from tripkit.operators.common import hour_col


def fare_percentiles_by_hour(df: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of fare per hour of day.

    The nearest-rank q-percentile of n values is the k-th smallest with
    k = ceil(q * n), computed in integers: ceil(n / 2) and ceil(9 n / 10).
    Rows are first counted per (hour, fare): fares are in cents below $500,
    so each hour has at most ~50,000 distinct values however large the
    table, and only those value counts are ordered - per hour, in parallel
    across hours.  The percentile is then the smallest fare whose running
    count reaches k.
    """
    values = df.groupBy(hour_col(df).alias("pickup_hour"), F.col("fare_amount").alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    w = Window.partitionBy("pickup_hour").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = values.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("pickup_hour"))
    )
    k50 = F.floor((F.col("n") + 1) / 2)
    k90 = F.floor((F.col("n") * 9 + 9) / 10)
    return running.groupBy("pickup_hour").agg(
        F.first("n").alias("trips"),
        F.min(F.when(F.col("cum") >= k50, F.col("v"))).alias("p50_fare"),
        F.min(F.when(F.col("cum") >= k90, F.col("v"))).alias("p90_fare"),
    )


FARE_PERCENTILES_BY_HOUR_SQL = f"""
WITH v AS (
  SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, fare_amount,
         row_number() OVER (PARTITION BY hour(pickup_datetime) ORDER BY fare_amount) AS rk,
         count(*) OVER (PARTITION BY hour(pickup_datetime)) AS n
  FROM trips WHERE {_VALID}
)
SELECT pickup_hour, max(n) AS trips,
       min(fare_amount) FILTER (WHERE rk >= (n + 1) // 2) AS p50_fare,
       min(fare_amount) FILTER (WHERE rk >= (9 * n + 9) // 10) AS p90_fare
FROM v GROUP BY pickup_hour
"""

# Quantile levels reported for fares and distances.
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_quantiles(
    df: DataFrame,
    measures: tuple[str, ...] = ("fare_amount", "trip_distance"),
    qs: tuple[float, ...] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Greenwald-Khanna quantile sketches of several columns in one pass.

    ``accuracy`` 10,000 bounds the rank error by N / 10,000, well inside a
    0.1% rank tolerance; the sketches merge across tasks, so the cost is one
    scan and a few kilobytes of state per task.
    """
    aggs = [
        F.percentile_approx(m, list(qs), accuracy).alias(m) for m in measures
    ]
    sketch = df.agg(*aggs)
    rows = []
    for m in measures:
        for i, q in enumerate(qs):
            rows.append(
                F.struct(
                    F.lit(m).alias("measure"),
                    F.lit(float(q)).alias("q"),
                    F.col(m)[i].cast("double").alias("value"),
                )
            )
    return sketch.select(F.inline(F.array(*rows)))


def approx_distinct_od_pairs(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and HyperLogLog++ distinct (pickup, dropoff) pairs per date."""
    dated = df.where(
        F.col("pickup_datetime").isNotNull()
        & F.col("pickup_zone_id").isNotNull()
        & F.col("dropoff_zone_id").isNotNull()
    )
    pair = F.struct("pickup_zone_id", "dropoff_zone_id")
    return dated.groupBy(trip_date().alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(pair, rsd).alias("distinct_pairs"),
    )
