"""Headed CSV files of raw trip rows - the exchange format of trip exports.

Fields follow the eight-column header, comma-joined with no quoting;
integers in decimal, the timestamp as ``yyyy-MM-dd HH:mm:ss``, a double as
a plain decimal that reads back as the same value (``NaN`` for NaN) and a
null as an empty field.  Spark's CSV writer emits one header per part file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripkit.sources.schemas import TRIP_COLUMNS, TRIP_FIELDS

CSV_HEADER = ",".join(TRIP_COLUMNS)
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
RAW_CSV_SCHEMA = StructType(list(TRIP_FIELDS))


def _plain_decimal(name: str) -> Column:
    """A double as text without an exponent, which line parsers reject."""
    text = F.col(name).cast("string")
    sign, digits, power = (F.regexp_extract(text, r"^(-?)([0-9.]+)E(-?[0-9]+)$", i) for i in (1, 2, 3))
    places, whole = power.try_cast("int"), F.replace(digits, F.lit("."), F.lit(""))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -places - 1), whole)
    point = places + 1  # the shortest text has one digit before its point
    large = F.concat(
        sign, F.rpad(F.substring(whole, F.lit(1), point), point, F.lit("0")), F.lit("."),
        F.rpad(F.substring(whole, point + 1, F.length(whole)), F.greatest(F.length(whole) - point, F.lit(1)), F.lit("0")),
    )
    return F.when(F.contains(text, F.lit("E")), F.when(places < 0, small).otherwise(large)).otherwise(text).alias(name)


def write_trips_csv(df: DataFrame, path: str) -> None:
    """Write the eight trip columns as headed CSV under ``path``, replacing earlier output."""
    (
        df.select(*[_plain_decimal(f.name) if f.dataType == DoubleType() else f.name for f in TRIP_FIELDS])
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .csv(path)
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of written CSV files as text (header lines removed)."""
    text = spark.read.text(path)
    return text.where(F.col("value") != F.lit(CSV_HEADER)).select(F.col("value").alias("line"))


def read_trips_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read headed trip CSV with the declared schema (or inference, if asked).

    ``enforceSchema=False`` checks each file's header against the schema's
    names, so a file with reordered or renamed columns is reported instead
    of being bound by position.
    """
    reader = (
        spark.read.option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("mode", "PERMISSIVE")
    )
    if infer:
        # Inferred timestamps would be moments in the session's time zone, some of which do not exist; they stay text.
        times = (TimestampType, TimestampNTZType, DateType)
        inferred = reader.option("inferSchema", True).csv(path).schema
        schema = StructType([StructField(f.name, StringType() if isinstance(f.dataType, times) else f.dataType) for f in inferred])
        found = reader.option("inferSchema", False).schema(schema).option("enforceSchema", False).csv(path)
        return found.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in TRIP_FIELDS])
    return reader.schema(RAW_CSV_SCHEMA).option("enforceSchema", False).csv(path)
