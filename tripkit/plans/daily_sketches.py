"""Daily summaries that merge: figures for any range of dates without reading its trips again.

A day's summary holds its number of trips, a quantile sketch of the fares and
a distinct-count sketch of the zone pairs.  Sketches of several days, or of
trips of one day that came at different times, merge into one of the same
accuracy.  So trips are added by appending summaries of these alone, and a
range of dates is answered from one small row for each date and addition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.plans.reports import valid_trips
from tripkit.sources.workspace import new_work_dir

#: Sizes of the sketches: ranks are off by about 0.3 percent, distinct counts by about 0.8 percent.
FARE_SKETCH, PAIR_SKETCH = 1000, 14
PERIODS = (1, 7, 30)
_SUMMARY = "trip_date date, trips long, fares binary, pairs binary"


def summarise_days(valid: DataFrame) -> DataFrame:
    """One summary for each pickup date of ``valid`` trips."""
    pair = F.shiftleft(F.col("pickup_zone_id").cast("long"), 32) + F.col("dropoff_zone_id")  # null if either is
    return valid.where("pickup_datetime is not null").groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_double("fare_amount", FARE_SKETCH).alias("fares"),
        F.hll_sketch_agg(pair, PAIR_SKETCH).alias("pairs"),
    )


def add_trips(valid: DataFrame, store: str) -> None:
    """Add further trips to the store; what it has is not read."""
    summarise_days(valid).coalesce(1).write.mode("append").parquet(store)


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_SUMMARY).parquet(store)


def merged_figures() -> list[Column]:
    """Aggregates over summaries: trips, median and 90th percentile of the fare, distinct zone pairs."""
    fares = F.kll_merge_agg_double("fares", FARE_SKETCH)
    quantile = lambda q: F.kll_sketch_get_quantile_double(fares, F.lit(q))
    return [
        F.sum("trips").alias("trips"), quantile(0.5).alias("median_fare"), quantile(0.9).alias("p90_fare"),
        F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("distinct_pairs"),
    ]


def figures_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """One row for all dates from ``first`` to ``last``."""
    return summaries.where(F.col("trip_date").between(F.lit(first), F.lit(last))).agg(*merged_figures())


def trailing_figures(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """For each date with trips, the figures of the periods that end with it."""
    ends = F.explode(F.sequence("trip_date", F.date_add("trip_date", F.col("days") - 1))).alias("last_date")
    spread = summaries.withColumn("days", F.explode(F.array(*map(F.lit, periods)))).select("*", ends)
    dates = summaries.select(F.col("trip_date").alias("last_date")).distinct()
    return spread.join(dates, "last_date").groupBy("last_date", "days").agg(*merged_figures())


def daily_sketch_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all trips by day and answer periods of 1, 7 and 30 days from the summaries."""
    store = new_work_dir(spark, "daily-sketches")
    add_trips(valid_trips(spark, data_dir), store)
    return trailing_figures(read_summaries(spark, store))
