"""Streaming ingest of landed CSV files.

The source is a folder the landing process fills with one Parquet file of
``(source_file, line_no, line, landed_at)`` rows per landed CSV file, in
landing order.  Each micro-batch takes whole files (``maxFilesPerTrigger``),
parses them with the batch parser, quarantines malformed lines and appends
curated rows to the weekday-partitioned store.  The stream checkpoint
records which files were processed; every output is written under the
batch id (``sinks.write_batch``) so a replayed batch replaces its own
output - no file is lost or ingested twice across stops and restarts.

With ``skip_repeats`` a file whose content repeats an earlier-landed file
is skipped and logged.  Within a batch, candidates are confirmed line by
line; against earlier batches the comparison is on the stored content
fingerprint (line count and two independent line-hash sums).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripkit.functions.calendar import with_calendar
from tripkit.functions.rules import is_valid
from tripkit.sources import trip_files
from tripkit.sources.schemas import TRIP_LINES_SCHEMA
from tripkit.streaming import sinks

FILE_LOG_SCHEMA = (
    "source_file string, landed_at timestamp_ntz, n_lines bigint, h64 decimal(30,0), "
    "h32 bigint, status string, duplicate_of string, ingest_batch bigint"
)


def read_lines_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Landed lines; None takes all that has landed as one micro-batch."""
    reader = spark.readStream.schema(TRIP_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _earlier_fingerprints(spark: SparkSession, log_path: str, batch_id: int) -> DataFrame | None:
    try:
        log = spark.read.schema(FILE_LOG_SCHEMA).parquet(log_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.where((F.col(sinks.BATCH_COLUMN) < batch_id) & (F.col("status") == "ingested"))


def classify_files(lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Per file of the batch: fingerprint, and status ingested or skipped."""
    fp = trip_files.file_fingerprints(lines)
    key = list(trip_files.FINGERPRINT)
    w = Window.partitionBy(*key).orderBy("landed_at", "source_file")
    ranked = fp.withColumn("_first", F.first("source_file").over(w)).withColumn(
        "_rn", F.row_number().over(w)
    )
    in_batch = ranked.where(F.col("_rn") > 1).select(
        "source_file", "landed_at", F.col("_first").alias("duplicate_of")
    )
    confirmed = trip_files.verify_same_content(lines, in_batch).select("source_file", "duplicate_of")
    dup = confirmed
    if earlier is not None:
        prior = earlier.select(*key, F.col("source_file").alias("_prior"), F.col("landed_at").alias("_pl"))
        w2 = Window.partitionBy(*key).orderBy("_pl", "_prior")
        first_prior = prior.withColumn("_rn", F.row_number().over(w2)).where("_rn = 1").drop("_rn", "_pl")
        cross = fp.join(first_prior, key).select("source_file", F.col("_prior").alias("duplicate_of"))
        dup = cross.unionByName(confirmed.join(cross.select("source_file"), "source_file", "left_anti"))
    out = fp.join(dup, "source_file", "left")
    status = F.when(F.col("duplicate_of").isNotNull(), F.lit("skipped")).otherwise(F.lit("ingested"))
    return out.withColumn("status", status).select(
        "source_file", "landed_at", "n_lines", F.col("h64").cast("decimal(30,0)").alias("h64"),
        "h32", "status", "duplicate_of",
    )


def file_ingest_writer(store_path: str, quarantine_path: str, log_path: str, skip_repeats: bool):
    """``foreachBatch`` function: parse, quarantine, validate, store, log."""

    def write(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        lines = lines.persist()
        try:
            if skip_repeats:
                files = classify_files(lines, _earlier_fingerprints(spark, log_path, batch_id)).persist()
                keep = files.where(F.col("status") == "ingested").select("source_file")
                todo = lines.join(keep, "source_file")
            else:
                files = trip_files.file_fingerprints(lines).select(
                    "source_file", "landed_at", "n_lines", F.col("h64").cast("decimal(30,0)").alias("h64"),
                    "h32", F.lit("ingested").alias("status"), F.lit(None).cast("string").alias("duplicate_of"),
                )
                todo = lines
            classified = trip_files.classify_lines(todo).persist()
            sinks.write_batch(trip_files.malformed_lines(classified), quarantine_path, batch_id)
            parsed = trip_files.parsed_rows(classified)
            curated = with_calendar(parsed.where(is_valid()))
            sinks.write_batch(curated, store_path, batch_id, partition_by=("day_of_week",))
            sinks.write_batch(files, log_path, batch_id)
            classified.unpersist()
            files.unpersist()
        finally:
            lines.unpersist()

    return write


def start_file_ingest(stream: DataFrame, store_path: str, quarantine_path: str, log_path: str,
                      checkpoint: str, skip_repeats: bool = False,
                      trigger: dict | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        file_ingest_writer(store_path, quarantine_path, log_path, skip_repeats)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


STREAM_STORE_COLUMNS = (
    "source_file", "line_no", "trip_id", "pickup_datetime", "pickup_zone_id", "dropoff_zone_id",
    "passenger_count", "trip_distance", "fare_amount", "tip_amount", "pickup_hour", "day_of_week",
    "is_weekend",
)


def read_file_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The curated rows written by the file ingest, by column name."""
    return spark.read.parquet(store_path).select(*STREAM_STORE_COLUMNS)
