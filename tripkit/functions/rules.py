"""Validity rules for trip rows.

A trip is valid when all three rules hold:

* distance:   0.1 < trip_distance < 100
* fare:       2.5 <= fare_amount < 500   (only the lower fare bound is inclusive)
* passengers: passenger_count > 0

A null in a checked column fails its rule.  NaN fails too: Spark orders NaN
above every number, so ``NaN < 100`` and ``NaN < 500`` are false.  The rules
are plain comparisons on purpose, so the optimizer pushes them into the
Parquet scan as ``PushedFilters``.  Timestamps, zones, tips and passenger
maxima are not checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule names in report order.
RULE_NAMES = ("distance", "fare", "passengers")

MIN_DISTANCE = 0.1
MAX_DISTANCE = 100.0
MIN_FARE = 2.5
MAX_FARE = 500.0


def distance_ok(distance: str | Column = "trip_distance") -> Column:
    d = F.col(distance) if isinstance(distance, str) else distance
    return (d > F.lit(MIN_DISTANCE)) & (d < F.lit(MAX_DISTANCE))


def fare_ok(fare: str | Column = "fare_amount") -> Column:
    f = F.col(fare) if isinstance(fare, str) else fare
    return (f >= F.lit(MIN_FARE)) & (f < F.lit(MAX_FARE))


def passengers_ok(passengers: str | Column = "passenger_count") -> Column:
    p = F.col(passengers) if isinstance(passengers, str) else passengers
    return p > F.lit(0)


def is_valid() -> Column:
    """True when every rule holds; null inputs make it null, which a filter drops."""
    return distance_ok() & fare_ok() & passengers_ok()


def _holds(rule: Column) -> Column:
    """A rule's outcome with null read as broken."""
    return F.coalesce(rule, F.lit(False))


def broken_rules() -> Column:
    """ARRAY<STRING> of the broken rule names, in rule order."""
    checks = (distance_ok(), fare_ok(), passengers_ok())
    return names_where([(n, ~_holds(c)) for n, c in zip(RULE_NAMES, checks)])


def fails_any() -> Column:
    """True when at least one rule is broken (never null)."""
    return ~_holds(is_valid())


def names_where(pairs) -> Column:
    """ARRAY<STRING> of the names whose condition is true, in the given order.

    Built from ``concat_ws`` (which skips nulls) and ``split`` rather than a
    higher-order array filter, so the expression keeps whole-stage code
    generation.  Names must not contain commas.
    """
    joined = F.concat_ws(",", *[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in pairs])
    return F.when(joined == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(joined, ","))
