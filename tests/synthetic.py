"""A distributed generator of synthetic trips for load and model tests.

Every value is a column expression over ``spark.range``: no shuffle, no
driver-side arrays, and any number of partitions.  Each random draw is a
uniform number ``u`` in (0, 1) hashed from the seed, a per-draw salt and the
row id, so a row's values do not depend on partitioning and a retried task
reproduces them exactly.

Distributions: day uniform over ``days`` days from ``start``; hour from the
rush-hour weights below; minute uniform 0..59; both zones uniform 1..263;
passengers 1..5 with p = .70, .15, .05, .05, .05; distance 0.5 plus an
exponential of mean 3; tip exponential of mean 1.5; fare 2.5 + 2 x distance
plus normal noise of standard deviation 1, at least 2.5.  Amounts are
rounded to cents half-to-even.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Relative pickup weight of each hour 0..23 (morning and evening peaks).
HOUR_WEIGHTS = (1, 1, 1, 1, 1, 2, 8, 12, 10, 7, 5, 5, 5, 5, 6, 7, 10, 15, 12, 8, 5, 4, 3, 2)
# Probability of 1..5 passengers.
PASSENGER_PROBS = (0.70, 0.15, 0.05, 0.05, 0.05)


def uniform(seed: int, salt: str, key: str = "id") -> Column:
    """u in (0, 1) from the first 8 hex digits of md5('seed:salt:key')."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), F.col(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2**32))


def weighted_choice(u: Column, values, weights) -> Column:
    """The value whose cumulative-weight interval holds u."""
    total = float(sum(weights))
    out = F.lit(values[-1])
    acc = 0.0
    branches = []
    for v, w in zip(values[:-1], weights[:-1]):
        acc += w / total
        branches.append((acc, v))
    for edge, v in reversed(branches):
        out = F.when(u < F.lit(edge), F.lit(v)).otherwise(out)
    return out


def uniform_int(u: Column, low: int, high: int) -> Column:
    """Integer in [low, high) - the upper bound is exclusive."""
    return (F.lit(low) + F.floor(u * F.lit(high - low))).cast("int")


def exponential(u: Column, mean: float, shift: float = 0.0) -> Column:
    """shift + Exp(mean); the parameter is the mean, not the rate."""
    return F.lit(shift) - F.lit(mean) * F.log(u)


def standard_normal(u1: Column, u2: Column) -> Column:
    """Box-Muller transform of two independent uniforms."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def round_cents(x: Column) -> Column:
    """Two decimals, ties to even on the scaled value."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def clamp_min(x: Column, low: float) -> Column:
    """Raise values below ``low`` to it; a null stays null."""
    return F.when(x < F.lit(low), F.lit(low)).otherwise(x)


def compose_timestamp(start: str, days: Column, hours: Column, minutes: Column) -> Column:
    """start + days + hours + minutes, as TIMESTAMP_NTZ."""
    return F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(days, hours, minutes)


def generate_trips(
    spark: SparkSession,
    n_rows: int = 2_000_000,
    start: str = "2026-01-01",
    days: int = 30,
    first_id: int = 1_000_000,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """The eight raw trip columns for ``n_rows`` consecutive trip ids."""
    ids = spark.range(first_id, first_id + n_rows, numPartitions=partitions)

    def u(salt):
        return uniform(seed, salt)

    distance = round_cents(exponential(u("distance"), 3.0, 0.5))
    noise = standard_normal(u("fare1"), u("fare2"))
    fare = clamp_min(round_cents(F.lit(2.5) + F.lit(2.0) * F.col("trip_distance") + noise), 2.5)
    base = ids.select(
        F.col("id").alias("trip_id"),
        compose_timestamp(
            start,
            uniform_int(u("day"), 0, days),
            weighted_choice(u("hour"), list(range(24)), HOUR_WEIGHTS),
            uniform_int(u("minute"), 0, 60),
        ).alias("pickup_datetime"),
        uniform_int(u("pickup_zone"), 1, 264).alias("pickup_zone_id"),
        uniform_int(u("dropoff_zone"), 1, 264).alias("dropoff_zone_id"),
        weighted_choice(u("passengers"), [1, 2, 3, 4, 5], PASSENGER_PROBS).cast("int").alias("passenger_count"),
        distance.alias("trip_distance"),
        round_cents(exponential(u("tip"), 1.5)).alias("tip_amount"),
        F.col("id"),
    )
    return base.select(
        "trip_id", "pickup_datetime", "pickup_zone_id", "dropoff_zone_id", "passenger_count",
        "trip_distance", fare.alias("fare_amount"), "tip_amount",
    )
