"""Distribution checks of the synthetic trip generator."""

import pytest
from pyspark.sql import functions as F
import synthetic

N = 200_000


@pytest.fixture(scope="module")
def trips(spark):
    return synthetic.generate_trips(spark, n_rows=N, partitions=8).cache()


def test_domains_and_moments(trips):
    r = trips.agg(
        F.min("trip_id"), F.max("trip_id"), F.count(F.lit(1)),
        F.min("pickup_zone_id"), F.max("pickup_zone_id"),
        F.avg("trip_distance"), F.avg("tip_amount"), F.avg("passenger_count"),
        F.min("fare_amount"), F.min("pickup_datetime"), F.max("pickup_datetime"),
        F.avg(F.when(F.hour("pickup_datetime") == 17, 1.0).otherwise(0.0)),
    ).first()
    assert (r[0], r[1], r[2]) == (1_000_000, 1_000_000 + N - 1, N)
    assert (r[3], r[4]) == (1, 263)
    assert r[5] == pytest.approx(3.5, abs=0.05)
    assert r[6] == pytest.approx(1.5, abs=0.03)
    assert r[7] == pytest.approx(1.6, abs=0.02)
    assert r[8] == 2.5
    assert str(r[9]).startswith("2026-01-01") and str(r[10]).startswith("2026-01-30")
    assert r[11] == pytest.approx(15 / 136, abs=0.004)


def test_independent_of_partitioning(spark):
    a = synthetic.generate_trips(spark, n_rows=1000, partitions=1)
    b = synthetic.generate_trips(spark, n_rows=1000, partitions=7)
    assert a.exceptAll(b).count() == 0


def test_rounding_is_half_even(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (2.5,)], "x double")
    got = [r[0] for r in df.select(synthetic.round_cents(F.col("x"))).collect()]
    assert got[1] == 0.12
