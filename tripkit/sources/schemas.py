"""Declared schemas of the trip tables.

Readers always pass a schema instead of inferring one, so a malformed value
can never retype a whole column and every file binds columns by name.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eight columns of a raw trip record, in exchange-file order.
TRIP_FIELDS = (
    StructField("trip_id", LongType()),
    StructField("pickup_datetime", TimestampNTZType()),
    StructField("pickup_zone_id", IntegerType()),
    StructField("dropoff_zone_id", IntegerType()),
    StructField("passenger_count", IntegerType()),
    StructField("trip_distance", DoubleType()),
    StructField("fare_amount", DoubleType()),
    StructField("tip_amount", DoubleType()),
)
TRIP_COLUMNS = tuple(f.name for f in TRIP_FIELDS)

# Trip records as the dispatch feed delivers them.
TRIPS_SCHEMA = StructType([*TRIP_FIELDS, StructField("received_at", TimestampNTZType())])
TRIPS_COLUMNS = tuple(f.name for f in TRIPS_SCHEMA.fields)

CALENDAR_FIELDS = (
    StructField("pickup_hour", IntegerType()),
    StructField("day_of_week", IntegerType()),
    StructField("is_weekend", IntegerType()),
)
CALENDAR_COLUMNS = tuple(f.name for f in CALENDAR_FIELDS)

# Curated trips: feed records plus calendar columns.
CURATED_SCHEMA = StructType([*TRIPS_SCHEMA.fields, *CALENDAR_FIELDS])
CURATED_COLUMNS = tuple(f.name for f in CURATED_SCHEMA.fields)

# Curated rows of landed CSV files (no received_at in the exchange format).
FILE_CURATED_SCHEMA = StructType([*TRIP_FIELDS, *CALENDAR_FIELDS])

# One row per text line of a landed CSV export.
TRIP_LINES_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

TRIP_ENDS_SCHEMA = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

ZONES_SCHEMA = StructType(
    [
        StructField("zone_id", IntegerType()),
        StructField("borough", StringType()),
        StructField("zone_name", StringType()),
        StructField("service_zone", StringType()),
    ]
)

CLEAN_ZONES_SCHEMA = StructType(
    [*ZONES_SCHEMA.fields, StructField("is_placeholder", BooleanType())]
)

QUARANTINE_LINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("problems", ArrayType(StringType())),
    ]
)

TABLE_SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "trip_ends": TRIP_ENDS_SCHEMA,
    "trip_lines": TRIP_LINES_SCHEMA,
    "zones": ZONES_SCHEMA,
}
