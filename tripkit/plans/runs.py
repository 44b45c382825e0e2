"""The three-stage flow - ingest, explore, model - as jobs over one store.

``explore_demand`` and ``end_to_end_run`` read the curated store written
by ingest, by column name, so later stages never touch the raw table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tripkit.operators.correlation import correlation_matrix
from tripkit.operators.demand import hourly_demand, weekly_demand
from tripkit.operators.sampling import sample_rows
from tripkit.plans.ingest import run_ingest_trips, write_trip_store
from tripkit.plans.modeling import run_fare_model_report
from tripkit.sources.store import read_store
from tripkit.sources.tables import read_trips, run_sql
from tripkit.sources.workspace import new_work_dir


#: Hours by how far their trips exceed the mean of the same hour on the other dates of that weekday.
UNUSUAL_DEMAND_SQL = """
WITH counts AS (
  SELECT CAST(pickup_datetime AS DATE) AS trip_date, pickup_hour, count(*) AS trips
  FROM trip_store WHERE pickup_datetime IS NOT NULL GROUP BY ALL
), span AS (SELECT min(trip_date) AS first, max(trip_date) AS last FROM counts),
dates AS (SELECT explode(sequence(first, last)) AS trip_date FROM span WHERE first IS NOT NULL),
hours AS (SELECT trip_date, explode(sequence(0, 23)) AS pickup_hour FROM dates),
filled AS (
  SELECT trip_date, pickup_hour, dayofweek(trip_date) AS day_of_week, coalesce(trips, 0L) AS trips
  FROM hours LEFT JOIN counts USING (trip_date, pickup_hour)
), usual AS (
  SELECT *, try_divide((sum(trips) OVER w) - trips, (count(*) OVER w) - 1) AS usual_trips
  FROM filled WINDOW w AS (PARTITION BY day_of_week, pickup_hour)
)
SELECT *, trips - usual_trips AS excess FROM usual
ORDER BY excess DESC NULLS LAST, trip_date, pickup_hour
"""


def unusual_demand(spark: SparkSession, data_dir: str, sql: str = UNUSUAL_DEMAND_SQL) -> DataFrame:
    """Run ``sql`` against the curated store under the name ``trip_store``."""
    return run_sql(write_trip_store(spark, data_dir), sql, view="trip_store")


def run_explore(spark: SparkSession, store_path: str, out_dir: str) -> dict[str, DataFrame]:
    """Hourly demand, weekday-by-hour counts and the sampled correlation matrix.

    The side outputs are written as Parquet under ``out_dir``.
    """
    curated = read_store(spark, store_path)
    outputs = {
        "hourly": hourly_demand(curated),
        "weekly": weekly_demand(curated),
        "correlation": correlation_matrix(sample_rows(curated, 0.1, 42)),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return outputs


def explore_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a store, explore it; return hourly demand read from the store."""
    work = new_work_dir(spark, "explore")
    store = os.path.join(work, "store")
    out = os.path.join(work, "explore")
    run_ingest_trips(read_trips(spark, data_dir), store)
    run_explore(spark, store, out)
    # The written hourly output (at most 25 rows), in hour order.
    hourly = spark.read.parquet(os.path.join(out, "hourly"))
    return hourly.orderBy(F.col("pickup_hour").asc_nulls_first())


RUN_SUMMARY_SCHEMA = StructType(
    [
        StructField("raw_rows", LongType()),
        StructField("valid_rows", LongType()),
        StructField("model_rows", LongType()),
        StructField("test_rows", LongType()),
        StructField("rmse", DoubleType()),
        StructField("r2", DoubleType()),
    ]
)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, explore and model in order; one summary row of the run."""
    work = new_work_dir(spark, "run")
    store = os.path.join(work, "store")
    ingested = run_ingest_trips(read_trips(spark, data_dir), store)
    run_explore(spark, store, os.path.join(work, "explore"))
    report = run_fare_model_report(spark, read_store(spark, store), os.path.join(work, "model"))
    m = report["metrics"].first()
    model_rows = ingested.written_rows - report["skipped"]
    row = (ingested.raw_rows, ingested.written_rows, model_rows, int(m["rows"]),
           m["rmse"], m["r2"])
    return spark.createDataFrame([row], RUN_SUMMARY_SCHEMA)
