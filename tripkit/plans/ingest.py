"""Ingest jobs: raw trips or landed CSV lines -> curated weekday-partitioned store.

Each ``run_*`` function does the work and returns what it wrote and
counted; the ``(spark, data_dir)`` jobs run it into a fresh folder below
the session's shared checkpoint folder and return the store read back.
Counts are taken with ``DataFrame.observe`` in the same pass as the write,
so the input is scanned once.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.rules import is_valid
from tripkit.operators.cleaning import curate_trips, enrich_trips
from tripkit.sources import csv_export, trip_files
from tripkit.sources.schemas import FILE_CURATED_SCHEMA
from tripkit.sources.store import read_store, write_store
from tripkit.sources.tables import read_trip_lines, read_trips
from tripkit.sources.workspace import new_work_dir, saved

log = logging.getLogger("tripkit.ingest")


@dataclass
class IngestResult:
    store_path: str
    raw_rows: int
    written_rows: int
    quarantine_path: str | None = None
    malformed_lines: int = 0


def run_ingest_trips(trips: DataFrame, store_path: str) -> IngestResult:
    """Clean, enrich and store trips, replacing the whole store."""
    raw = Observation("raw")
    out = Observation("curated")
    counted = trips.observe(raw, F.count(F.lit(1)).alias("rows"))
    curated = curate_trips(counted).observe(out, F.count(F.lit(1)).alias("rows"))
    write_store(curated, store_path)
    res = IngestResult(store_path, raw.get["rows"], out.get["rows"])
    log.info("ingest: %d raw rows read, %d curated rows written to %s",
             res.raw_rows, res.written_rows, store_path)
    return res


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips, add calendar columns and store by weekday; return the store."""
    res = run_ingest_trips(read_trips(spark, data_dir), new_work_dir(spark, "store"))
    return read_store(spark, res.store_path)


def write_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated trips to a weekday-partitioned store and read it back."""
    path = new_work_dir(spark, "store")
    write_store(curate_trips(read_trips(spark, data_dir)), path)
    return read_store(spark, path)


def read_store_days(spark: SparkSession, data_dir: str, days=(1, 7)) -> DataFrame:
    """Store the curated trips, then read only the chosen weekday directories."""
    path = new_work_dir(spark, "store")
    write_store(curate_trips(read_trips(spark, data_dir)), path)
    return read_store(spark, path, days=days)


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw trip row as headed CSV; return the written data lines."""
    path = new_work_dir(spark, "csv")
    csv_export.write_trips_csv(read_trips(spark, data_dir), path)
    return csv_export.read_csv_lines(spark, path)


def run_ingest_trip_files(lines: DataFrame, store_path: str, quarantine_path: str) -> IngestResult:
    """Parse landed lines by header, quarantine malformed ones, store valid trips.

    The classified lines are written once to the shared checkpoint folder and
    feed both writes, each of which reads only the columns it needs; the line
    counts are observed during the first write.
    """
    st = F.col("status")
    seen = Observation("lines")
    classified = saved(
        trip_files.classify_lines(lines).observe(
            seen,
            F.count_if(st != "empty").alias("data_lines"),
            F.count_if(st == "malformed").alias("malformed"),
        ),
        "classified-lines",
    )
    trip_files.malformed_lines(classified).write.mode("overwrite").parquet(quarantine_path)
    out = Observation("curated")
    rows = trip_files.parsed_rows(classified).drop("source_file", "line_no")
    curated = enrich_trips(rows.where(is_valid())).observe(out, F.count(F.lit(1)).alias("rows"))
    write_store(curated, store_path)
    counts = seen.get
    res = IngestResult(store_path, counts["data_lines"], out.get["rows"], quarantine_path,
                       counts["malformed"])
    log.info("file ingest: %d data lines read, %d malformed lines quarantined in %s, "
             "%d curated rows written to %s", res.raw_rows, res.malformed_lines,
             quarantine_path, res.written_rows, store_path)
    return res


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines -> curated store by weekday; return the store."""
    work = new_work_dir(spark, "file-ingest")
    res = run_ingest_trip_files(
        read_trip_lines(spark, data_dir), os.path.join(work, "store"), os.path.join(work, "quarantine")
    )
    return read_store(spark, res.store_path, schema=FILE_CURATED_SCHEMA)


def reread_trips_csv(spark: SparkSession, data_dir: str, infer: bool = False) -> DataFrame:
    """Write the raw trips as headed CSV and read them back as typed rows."""
    path = os.path.join(new_work_dir(spark, "csv-trips"), "trips")
    csv_export.write_trips_csv(read_trips(spark, data_dir), path)
    return csv_export.read_trips_csv(spark, path, infer)


def parse_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the well-formed lines; malformed lines are kept in a quarantine.

    Lines are classified once and written partitioned by status, so the
    quarantine is the ``status=malformed`` directory and the result a read of
    ``status=parsed`` (partition pruning) - no second parsing pass.
    """
    path = os.path.join(new_work_dir(spark, "parse"), "lines")
    classified = trip_files.classify_lines(read_trip_lines(spark, data_dir))
    classified.write.mode("overwrite").partitionBy("status").parquet(path)
    log.info("parse: malformed lines quarantined in %s/status=malformed", path)
    return trip_files.parsed_rows(spark.read.schema(classified.schema).parquet(path))


def reject_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_files.reject_line_report(read_trip_lines(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_files.redelivered_files(read_trip_lines(spark, data_dir))


# Curated rows of landed files: parsed lines passing the validity rules.
INGEST_TRIP_FILES_SQL = (
    trip_files._DUCK_PARSE_CTE
    + ", p AS (SELECT "
    + ", ".join(
        trip_files._duck_typed(f.name, f.dataType.simpleString())[1] + f" AS {f.name}"
        for f in trip_files.TRIP_FIELDS
    )
    + " FROM c WHERE status = 'parsed')\n"
    + "SELECT *, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, "
    + "CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week, "
    + "CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend "
    + "FROM p WHERE trip_distance > 0.1 AND trip_distance < 100 AND fare_amount >= 2.5 "
    + "AND fare_amount < 500 AND passenger_count > 0"
)
