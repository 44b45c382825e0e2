"""Approximate and model outputs checked against brute-force computations at sf0.01."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripkit.operators import cleaning, correlation
from tripkit.plans import reports, runs

FEATURES = ("trip_distance", "passenger_count", "pickup_hour", "is_weekend")


@pytest.fixture(scope="module")
def model_frame(spark, sf001):
    rows = cleaning.enrich_trips(reports.valid_trips(spark, sf001)).where("pickup_datetime IS NOT NULL")
    return rows.select("trip_id", "received_at", "pickup_zone_id", *FEATURES, "fare_amount").toPandas()


@pytest.fixture(scope="module")
def full_fit(model_frame):
    x = np.column_stack([model_frame[c].astype(float) for c in FEATURES] + [np.ones(len(model_frame))])
    y = model_frame["fare_amount"].astype(float).to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    pred = x @ beta
    return beta, pred, y


def test_sampled_correlation_within_bound(spark, sf001):
    full = {(r.feature_x, r.feature_y): r.pearson_r for r in reports.correlation_matrix(spark, sf001).collect()}
    sampled = reports.sampled_correlation_matrix(spark, sf001).collect()
    sample = correlation.select_measures(reports.sample_trips(spark, sf001)).toPandas()
    assert len(sampled) == 25
    for r in sampled:
        n = len(sample[[r.feature_x, r.feature_y]].dropna())
        ref = full[(r.feature_x, r.feature_y)]
        assert abs(r.pearson_r - ref) <= 4 * (1 - ref * ref) / math.sqrt(n) + 0.01


def test_approx_quantiles_rank_error(spark, sf001):
    valid = reports.valid_trips(spark, sf001).select("fare_amount", "trip_distance").toPandas()
    n = len(valid)
    for r in reports.approx_fare_quantiles(spark, sf001).collect():
        col = valid[r.measure].to_numpy()
        assert r.value in set(col)
        assert (col < r.value).sum() <= (r.q + 0.001) * n
        assert (col <= r.value).sum() >= (r.q - 0.001) * n


def test_approx_distinct_pairs_within_five_percent(spark, sf001):
    valid = reports.valid_trips(spark, sf001).where(
        "pickup_datetime IS NOT NULL AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL"
    )
    exact = {
        r.trip_date: (r.trips, r.pairs)
        for r in valid.groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_distinct("pickup_zone_id", "dropoff_zone_id").alias("pairs"),
        ).collect()
    }
    got = reports.approx_distinct_od_pairs(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        trips, pairs = exact[r.trip_date]
        assert r.trips == trips
        assert abs(r.distinct_pairs - pairs) <= 0.05 * pairs


def test_end_to_end_summary(spark, sf001, full_fit):
    _, pred, y = full_fit
    r = runs.end_to_end_run(spark, sf001).first()
    assert r.raw_rows == reports.count_raw_trips(spark, sf001).first()[0]
    assert r.valid_rows == reports.valid_trips(spark, sf001).count()
    assert r.model_rows == len(y)
    assert abs(r.test_rows - r.model_rows / 5) <= 0.01 * r.model_rows + 50
    rmse = math.sqrt(((y - pred) ** 2).mean())
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    tol = 0.03 + 2 / math.sqrt(r.test_rows)
    assert abs(r.rmse - rmse) <= tol * rmse and abs(r.r2 - r2) <= tol * abs(r2)
