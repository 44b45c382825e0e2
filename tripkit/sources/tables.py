"""Readers for the trip tables kept as Parquet in one folder.

A folder holds ``trips.parquet``, ``trip_lines.parquet`` and
``zones.parquet``.  Each reader declares the schema and selects the columns
by name, so the scan reads only what later steps use (column pruning) and
file column order does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripkit.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*schema.fieldNames())


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def read_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_lines")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def run_sql(df: DataFrame, sql: str, view: str = "trips") -> DataFrame:
    """Register ``df`` as a session view and run ``sql`` against it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
