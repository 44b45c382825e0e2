"""One curated store from two sources: the dispatch feed and landed CSV files.

Every record of either source says when it arrived.  Per trip the last one to
arrive counts; where two arrive together, a feed record comes before a file's,
and of file records the one in the later file and line.  This order is one
struct, so choosing is an aggregate that combines records before they are
shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tripkit.functions.calendar import with_calendar
from tripkit.functions.rules import is_valid
from tripkit.operators.cleaning import VALID_TRIP_PREDICATE_SQL
from tripkit.sources import trip_files
from tripkit.sources.schemas import CALENDAR_FIELDS, TRIP_COLUMNS, TRIP_FIELDS
from tripkit.sources.store import read_store, write_store
from tripkit.sources.tables import read_trip_lines, read_trips
from tripkit.sources.workspace import new_work_dir

CONSOLIDATED_SCHEMA = StructType(
    [*TRIP_FIELDS, StructField("source", StringType()), StructField("arrived_at", TimestampNTZType()), *CALENDAR_FIELDS]
)


def latest_records(feed: DataFrame, filed: DataFrame) -> DataFrame:
    """The record that counts for each trip, from ``feed`` (received_at) and ``filed`` (landed_at, source_file, line_no)."""
    rank = lambda arrived, from_feed, file, line: F.struct(
        F.col(arrived).alias("arrived_at"), F.lit(from_feed).alias("from_feed"), file.alias("source_file"), line.alias("line_no")
    ).alias("rank")
    trip = F.struct(*[c for c in TRIP_COLUMNS if c != "trip_id"]).alias("trip")
    none = F.lit(None)
    records = feed.select("trip_id", trip, rank("received_at", True, none.cast("string"), none.cast("long"))).unionByName(
        filed.select("trip_id", trip, rank("landed_at", False, F.col("source_file"), F.col("line_no")))
    )
    last = records.where("trip_id is not null").groupBy("trip_id").agg(F.max(F.struct("rank", "trip")).alias("last"))
    source = F.when(F.col("last.rank.from_feed"), "feed").otherwise("file").alias("source")
    return last.select("trip_id", "last.trip.*", source, F.col("last.rank.arrived_at").alias("arrived_at"))


def run_consolidation(feed: DataFrame, lines: DataFrame, work_dir: str) -> str:
    """Write the store, replacing an earlier one, and the malformed lines beside it; return the store's path.

    Lines are parsed once, into a folder for each status.
    """
    spark, parsed, store = feed.sparkSession, os.path.join(work_dir, "lines"), os.path.join(work_dir, "store")
    classified = trip_files.classify_lines(lines)
    classified.write.mode("overwrite").partitionBy("status").parquet(parsed)
    read = spark.read.schema(classified.schema).parquet(parsed)
    trip_files.malformed_lines(read).write.mode("overwrite").parquet(os.path.join(work_dir, "quarantine"))
    latest = latest_records(feed, read.where("status = 'parsed'"))
    write_store(with_calendar(latest.where(is_valid())), store)
    return store


def consolidate_trip_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store of all trips from the feed and the landed files, each in its latest version."""
    store = run_consolidation(read_trips(spark, data_dir), read_trip_lines(spark, data_dir), new_work_dir(spark, "consolidated"))
    return read_store(spark, store, schema=CONSOLIDATED_SCHEMA)


_WITH_PARSED_LINES, _, _PARSED_ROWS = trip_files.PARSE_TRIP_LINES_SQL.rpartition("SELECT source_file, line_no, ")

CONSOLIDATE_TRIP_SOURCES_SQL = f"""{_WITH_PARSED_LINES}, p AS (SELECT landed_at, source_file, line_no, {_PARSED_ROWS}),
r AS (SELECT {', '.join(TRIP_COLUMNS)}, 'feed' AS source, received_at AS arrived_at, 1 AS feed, '' AS file, 0 AS no FROM trips
      UNION ALL SELECT {', '.join(TRIP_COLUMNS)}, 'file', landed_at, 0, source_file, line_no FROM p),
latest AS (SELECT * EXCLUDE (feed, file, no) FROM r WHERE trip_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY arrived_at DESC, feed DESC, file DESC, no DESC) = 1)
SELECT *, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM latest WHERE {VALID_TRIP_PREDICATE_SQL}
"""
