"""Calendar attributes of a pickup timestamp.

Timestamps are TIMESTAMP_NTZ (wall-clock, no time zone), so hour and
weekday never shift with the session time zone.  ``day_of_week`` follows
Spark's ``dayofweek``: 1 = Sunday .. 7 = Saturday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weekday labels for day_of_week 1..7 (Sunday first).
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
WEEKEND_DAYS = (1, 7)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pickup_hour(ts: str | Column = "pickup_datetime") -> Column:
    """Hour of day 0..23; null for a null timestamp."""
    return F.hour(_c(ts)).cast("int")


def day_of_week(ts: str | Column = "pickup_datetime") -> Column:
    """1 = Sunday .. 7 = Saturday; null for a null timestamp."""
    return F.dayofweek(_c(ts)).cast("int")


def is_weekend(dow: str | Column = "day_of_week") -> Column:
    """1 for Sunday and Saturday, else 0 - also 0 when the weekday is null."""
    return F.when(_c(dow).isin(*WEEKEND_DAYS), F.lit(1)).otherwise(F.lit(0)).cast("int")


def day_label(dow: str | Column = "day_of_week") -> Column:
    """Sun..Sat for 1..7; null for anything else."""
    mapping = F.create_map(*[x for i, n in enumerate(DAY_NAMES, 1) for x in (F.lit(i), F.lit(n))])
    return F.try_element_at(mapping, _c(dow))


def trip_date(ts: str | Column = "pickup_datetime") -> Column:
    """Calendar date of the timestamp."""
    return F.to_date(_c(ts))


def hour_start(ts: str | Column = "pickup_datetime") -> Column:
    """The timestamp truncated to its clock hour, kept as TIMESTAMP_NTZ."""
    t = _c(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def with_calendar(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Append pickup_hour, day_of_week and is_weekend, keeping every row and column."""
    return df.withColumns(
        {"pickup_hour": pickup_hour(ts), "day_of_week": day_of_week(ts)}
    ).withColumn("is_weekend", is_weekend("day_of_week"))
