"""Report jobs: read a folder of trip tables, return one summary DataFrame.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds
``trips.parquet`` (and ``zones.parquet`` for the spatial reports), and
composes a source reader, the validity filter and one operator.  Nothing
is computed until the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import (
    cleaning,
    correlation,
    dedupe,
    demand,
    drift,
    durations,
    forecast,
    history,
    hubs,
    profiling,
    quantiles,
    release,
    rides,
    zones,
)
from tripkit.operators.sampling import label_split, sample_rows
from tripkit.sources.tables import read_table, read_trips, read_zones
from tripkit.sources.workspace import new_work_dir, saved


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(read_trips(spark, data_dir))


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_lookup(read_zones(spark, data_dir))


# Row-level cleaning, enrichment and sampling ---------------------------------


def count_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows before cleaning."""
    return profiling.record_count(read_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing the distance, fare and passenger rules."""
    return valid_trips(spark, data_dir)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with pickup hour, weekday and weekend flag."""
    return cleaning.enrich_trips(read_trips(spark, data_dir))


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a rule, each with the names of the broken rules."""
    return cleaning.quarantine_trips(read_trips(spark, data_dir))


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10% Bernoulli sample of valid trips, seed 42."""
    return sample_rows(valid_trips(spark, data_dir), 0.1, 42)


def split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips labelled train (about 80%) or test, seed 42."""
    return label_split(valid_trips(spark, data_dir), (0.8, 0.2), 42)


# Data quality ----------------------------------------------------------------


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validation_counts(read_trips(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(read_trips(spark, data_dir))


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.measure_summary(read_trips(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_arrival_profile(read_trips(spark, data_dir))


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.drop_exact_duplicates(read_trips(spark, data_dir))


def latest_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.latest_trip_versions(read_trips(spark, data_dir))


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.conflicting_resends(read_trips(spark, data_dir))


# Demand over time --------------------------------------------------------------


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.hourly_demand(valid_trips(spark, data_dir))


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekly_demand(valid_trips(spark, data_dir))


def demand_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_matrix(valid_trips(spark, data_dir))


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_rollup(valid_trips(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.daily_trip_counts(valid_trips(spark, data_dir))


def weekday_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekday_daily_rate(valid_trips(spark, data_dir))


def peak_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.peak_hour_per_day(valid_trips(spark, data_dir))


def hourly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.hourly_change(valid_trips(spark, data_dir))


def rolling_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.rolling_daily_trips(valid_trips(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekend_vs_weekday(valid_trips(spark, data_dir))


def tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.tip_rate_by_hour(valid_trips(spark, data_dir))


def fare_per_mile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.fare_per_mile_by_hour(valid_trips(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.distance_histogram(valid_trips(spark, data_dir))


def passenger_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.passenger_mix(valid_trips(spark, data_dir))


# Distributions -------------------------------------------------------------------


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the five measures over all valid trips."""
    return correlation.correlation_matrix(valid_trips(spark, data_dir))


def sampled_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same matrix estimated from a 10% sample, seed 42."""
    return correlation.correlation_matrix(sample_rows(valid_trips(spark, data_dir), 0.1, 42))


def fare_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.fare_percentiles_by_hour(valid_trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.approx_quantiles(valid_trips(spark, data_dir))


def approx_distinct_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.approx_distinct_od_pairs(valid_trips(spark, data_dir))


# Spatial -----------------------------------------------------------------------------


def clean_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.clean_zones(read_zones(spark, data_dir))


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_demand(valid_trips(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.top_pickup_zones(valid_trips(spark, data_dir), _lookup(spark, data_dir))


def od_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.od_pair_counts(valid_trips(spark, data_dir))


def top_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.top_od_pairs(valid_trips(spark, data_dir), _lookup(spark, data_dir))


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.trips_with_zones(valid_trips(spark, data_dir), _lookup(spark, data_dir))


def borough_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.borough_hourly_demand(valid_trips(spark, data_dir), _lookup(spark, data_dir))


def service_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.service_zone_share(valid_trips(spark, data_dir), read_zones(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.borough_flow_matrix(valid_trips(spark, data_dir), _lookup(spark, data_dir))


def unknown_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.unknown_zone_trips(valid_trips(spark, data_dir), _lookup(spark, data_dir))


def busiest_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.busiest_zone_hours(valid_trips(spark, data_dir))


def top_zones_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.top_zones_per_day(valid_trips(spark, data_dir))


def daily_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.daily_zone_revenue(valid_trips(spark, data_dir))


def zone_fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_fare_per_mile(valid_trips(spark, data_dir), _lookup(spark, data_dir))


def resend_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.resend_rate_by_day(read_trips(spark, data_dir))


def _finished_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.finished_rides(read_trips(spark, data_dir), read_table(spark, data_dir, "trip_ends"))


def traffic_speed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed per pickup zone and hour; trips without a usable drop-off time are written aside with the reason."""
    return run_traffic_speed(read_trips(spark, data_dir), read_table(spark, data_dir, "trip_ends"), new_work_dir(spark, "traffic"))


def run_traffic_speed(trips: DataFrame, ends: DataFrame, out_dir: str) -> DataFrame:
    """Judge all rides once, into ``out_dir`` with a folder for each reason to set them aside; report on the rest."""
    judged = rides.judged_rides(trips, ends).where("pickup_zone_id is not null")
    judged.write.partitionBy("set_aside").parquet(out_dir)
    stored = trips.sparkSession.read.schema(judged.schema).parquet(out_dir)
    return rides.traffic_speed(stored.where("set_aside is null"))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.trips_in_progress(_finished_rides(spark, data_dir))


def congestion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each zone was congested: its unbroken runs of slow hours."""
    return rides.congestion_spells(_finished_rides(spark, data_dir))


def speed_known_at_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest traffic speed seen in each trip's pickup zone before it began."""
    return rides.speed_known_at_pickup(read_trips(spark, data_dir), read_table(spark, data_dir, "trip_ends"))


def vehicles_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicles that each zone must hold when a day starts to serve its pickups."""
    return rides.vehicles_needed(_finished_rides(spark, data_dir))


def open_trip_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts and fares for publication, each row for at least five trips."""
    return release.open_trip_release(read_trips(spark, data_dir), _lookup(spark, data_dir))


# History, network and outlook ----------------------------------------------------


def daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and corrected records changed each day's figures after it had closed."""
    return history.daily_restatement(read_trips(spark, data_dir))


def zone_hub_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones by how much of the city's traffic flows through them."""
    return hubs.hub_scores(valid_trips(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and hour: the last week as a test, the next one as a forecast."""
    return forecast.forecast_demand(valid_trips(spark, data_dir))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's arriving records depart from those of the week before."""
    return drift.feed_drift(read_trips(spark, data_dir))


def predict_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real and predicted minutes of the last week's rides, by a model that saw only earlier ones."""
    predicted = run_durations(read_trips(spark, data_dir), read_table(spark, data_dir, "trip_ends"))
    return predicted.where("duration_min is not null").select("trip_id", "pickup_datetime", "duration_min", "predicted_min")


def run_durations(trips: DataFrame, ends: DataFrame) -> DataFrame:
    """Predictions for all valid trips of the last week, written and read back; ``duration_min`` is null for those without a usable end."""
    judged = rides.judged_rides(trips, ends).where("pickup_datetime is not null").select(
        "trip_id", "pickup_datetime", "pickup_zone_id", "dropoff_zone_id", "passenger_count", "trip_distance",
        F.when(F.col("set_aside").isNull(), F.col("hours") * 60).alias("duration_min"),
    )
    judged = saved(judged, "judged-rides")
    start = durations.last_week(judged.where("duration_min is not null"))
    if start is None:
        return judged.withColumn("predicted_min", F.lit(0.0))
    return saved(durations.predict_durations(judged, start), "trip-durations")
