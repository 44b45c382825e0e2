"""Batch-by-batch upsert of trip records into a curated store keyed by trip_id.

Records are applied in batches by the date of ``received_at``, oldest first.
Each batch adds one delta: the latest version that it has of every trip,
valid or not.  Reading resolves the deltas to the newest version of each
trip and keeps it if it passes the validity rules, so a trip whose newest
version is invalid disappears even if an older one was valid.

``deltas/day_of_week=<d>/ingest_batch=<n>`` holds the rows and ``commits/``
a record of each finished batch.  Every ``COMPACT_EVERY`` batches the delta
holds all trips so far, and reading starts there.  A batch is known by its
date and a checksum of its rows: handing over the same records again changes
nothing, and new records are applied whatever dates have been seen before.
A stopped run resumes after its last commit.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tripkit.functions.calendar import with_calendar
from tripkit.functions.rules import is_valid
from tripkit.sources.schemas import CURATED_SCHEMA, TRIPS_SCHEMA
from tripkit.sources.tables import read_trips
from tripkit.sources.workspace import new_work_dir
from tripkit.streaming.sinks import write_batch

COMMITS_SCHEMA = "batch_date date, rows bigint, checksum decimal(38,0), compacted boolean, ingest_batch bigint"
COMPACT_EVERY = 32


def committed_batches(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMITS_SCHEMA).parquet(os.path.join(root, "commits"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_in_batch(batch: DataFrame) -> DataFrame:
    """Each trip's row with the greatest received_at (one partial aggregate).

    Rows equal in trip_id and received_at are identical, so the pick is
    well defined.
    """
    g = batch.groupBy("trip_id").agg(F.max_by(F.struct(*batch.columns), F.col("received_at")).alias("r"))
    return g.select("r.*")


def apply_batch(spark: SparkSession, root: str, batch: DataFrame, n: int, key: tuple) -> None:
    """Write batch ``n`` and commit it; ``key`` is its date, row count and checksum."""
    compacted = n % COMPACT_EVERY == COMPACT_EVERY - 1
    rows = batch.select(*TRIPS_SCHEMA.fieldNames())
    if compacted:
        rows = rows.unionByName(_versions(spark, root).select(*TRIPS_SCHEMA.fieldNames()))
    write_batch(with_calendar(latest_in_batch(rows)), os.path.join(root, "deltas"), n, ("day_of_week",))
    commit = spark.createDataFrame([(*key, compacted)], COMMITS_SCHEMA.rpartition(",")[0])
    write_batch(commit, os.path.join(root, "commits"), n)


def run_upsert(spark: SparkSession, trips: DataFrame, root: str, stop_after: int | None = None) -> int:
    """Apply every batch of ``trips`` that is not committed; return how many were applied.

    ``stop_after`` ends the run after that many batches (to stop early).
    """
    by_date = trips.groupBy(F.to_date("received_at").alias("batch_date")).agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64(*TRIPS_SCHEMA.fieldNames()).cast("decimal(38,0)")).alias("checksum")
    )
    # One row for each day of feed.
    found = [tuple(r) for r in by_date.orderBy("batch_date").collect()]
    done = committed_batches(spark, root)
    commits = [] if done is None else done.collect()
    seen = {(c.batch_date, c.rows, c.checksum) for c in commits}
    waiting = [key for key in found if key not in seen][:stop_after]
    if not waiting:
        return 0
    dates = [key[0] for key in waiting]
    # The waiting records are written once by date, so that each batch reads only its own.
    path = new_work_dir(spark, "upsert-batches")
    dated = trips.withColumn("received_date", F.to_date("received_at"))
    dated.where(F.col("received_date").isin(dates)).write.partitionBy("received_date").parquet(path)
    staged = spark.read.schema(StructType([*TRIPS_SCHEMA.fields, StructField("received_date", DateType())])).parquet(path)
    start = max((c.ingest_batch for c in commits), default=-1) + 1
    for n, key in enumerate(waiting, start):
        apply_batch(spark, root, staged.where(F.col("received_date") == F.lit(key[0])), n, key)
    return len(waiting)


def _versions(spark: SparkSession, root: str) -> DataFrame:
    """The committed deltas from the last compacted one on."""
    done = committed_batches(spark, root)
    span = done.agg(F.max(F.when(F.col("compacted"), F.col("ingest_batch"))), F.max("ingest_batch")).first()
    schema = StructType([*CURATED_SCHEMA.fields, StructField("ingest_batch", LongType())])
    deltas = spark.read.schema(schema).parquet(os.path.join(root, "deltas"))
    return deltas.where(F.col("ingest_batch").between(span[0] or 0, span[1]))


def read_upserted(spark: SparkSession, root: str) -> DataFrame:
    """The store: the newest version of each trip, where it is valid."""
    columns = CURATED_SCHEMA.fieldNames()
    return latest_in_batch(_versions(spark, root).select(*columns)).where(is_valid())


def upsert_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all trip batches (stopping once midway and resuming); return the store."""
    root = new_work_dir(spark, "upsert")
    trips = read_trips(spark, data_dir)
    run_upsert(spark, trips, root, stop_after=3)
    run_upsert(spark, trips, root)
    return read_upserted(spark, root)


UPSERT_TRIP_STORE_SQL = """
WITH l AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1)
SELECT *, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM l WHERE trip_distance > 0.1 AND trip_distance < 100 AND fare_amount >= 2.5
  AND fare_amount < 500 AND passenger_count > 0
"""
