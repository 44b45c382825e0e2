"""Column expressions shared by every operator."""

from tripkit.functions.calendar import (
    day_label,
    day_of_week,
    hour_start,
    is_weekend,
    pickup_hour,
    trip_date,
    with_calendar,
)
from tripkit.functions.rules import (
    RULE_NAMES,
    broken_rules,
    distance_ok,
    fare_ok,
    is_valid,
    passengers_ok,
)

__all__ = [
    "RULE_NAMES",
    "broken_rules",
    "day_label",
    "day_of_week",
    "distance_ok",
    "fare_ok",
    "hour_start",
    "is_valid",
    "is_weekend",
    "passengers_ok",
    "pickup_hour",
    "trip_date",
    "with_calendar",
]
