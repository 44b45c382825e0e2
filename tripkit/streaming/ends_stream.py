"""Matching two streams, trips and their end records, with no limit on the time between them.

Both streams feed one aggregate per trip, whose checkpointed state keeps the
first trip record and the first end record seen so far.  A trip is passed on
once it has both.  A join of two streams would need a limit after which the
waiting records are given up.  The state holds a row for each trip ever seen,
since even a late repeat must find that its trip has been matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripkit.operators.profiling import lateness_micros
from tripkit.sources.schemas import TRIP_ENDS_SCHEMA
from tripkit.streaming import sinks
from tripkit.streaming.trips_stream import DEFAULT_TRIGGER, start_change_log

_TRIP = ("pickup_datetime", "pickup_zone_id", "dropoff_zone_id")
_END = ("dropoff_datetime",)
MATCH_COLUMNS = ("trip_id", *_TRIP, *_END, "duration_min", "matched_at")


def read_end_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """End records from the Parquet files that land in a folder."""
    return spark.readStream.schema(TRIP_ENDS_SCHEMA).parquet(source_dir)


def match_ends(trips: DataFrame, ends: DataFrame) -> DataFrame:
    """One row for each trip with both records: the first that was received of either."""
    trips = trips.select("trip_id", "received_at", F.struct(*_TRIP).alias("trip"))
    ends = ends.select("trip_id", "received_at", F.struct(*_END).alias("end"))

    def first(record: str) -> list[Column]:
        received = F.when(F.col(record).isNotNull(), F.col("received_at"))
        return [F.min_by(record, received).alias(record), F.min(received).alias(f"{record}_at")]

    records = trips.unionByName(ends, allowMissingColumns=True)
    both = records.groupBy("trip_id").agg(*first("trip"), *first("end")).where("trip_at is not null and end_at is not null")
    rows = both.select("trip_id", "trip.*", "end.*", F.greatest("trip_at", "end_at").alias("matched_at"))
    minutes = lateness_micros("dropoff_datetime", "pickup_datetime") / 60_000_000
    return rows.withColumn("duration_min", minutes).select(*MATCH_COLUMNS)


def start_matching(trips: DataFrame, ends: DataFrame, log_path: str, checkpoint: str, trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Match the records of both streams as they come; ``read_matches`` gives the result so far."""
    return start_change_log(match_ends(trips, ends), log_path, checkpoint, trigger)


def read_matches(spark: SparkSession, log_path: str) -> DataFrame:
    return sinks.latest_values(spark, log_path, ["trip_id"]).select(*MATCH_COLUMNS)
