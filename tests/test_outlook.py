"""Hub scores, forecasts and the spatial fare model against plain calculations."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tripkit.operators import history, hubs
from tripkit.plans import reports
from tripkit.sources.schemas import TRIPS_SCHEMA


def exact_scores(pairs):
    """PageRank from the linear equations of the whole network."""
    zones = sorted({z for pair in pairs for z in pair})
    at = {z: i for i, z in enumerate(zones)}
    steps = np.zeros((len(zones), len(zones)))
    for (a, b), n in Counter(pairs).items():
        steps[at[b], at[a]] += n
    out = steps.sum(0)
    steps = np.where(out > 0, steps / np.maximum(out, 1), 1 / len(zones))
    found = np.linalg.solve(np.eye(len(zones)) - 0.85 * steps, np.full(len(zones), 0.15 / len(zones)))
    return {z: (int(out[i]), sum(b == z for _, b in pairs), found[i]) for z, i in at.items()}


def check_scores(trips):
    pairs = [(r.pickup_zone_id, r.dropoff_zone_id) for r in trips.collect() if None not in (r.pickup_zone_id, r.dropoff_zone_id)]
    found = {r.zone_id: r for r in hubs.hub_scores(trips).collect()}
    expected = exact_scores(pairs)
    assert found.keys() == expected.keys()
    assert sum(r.hub_score for r in found.values()) == pytest.approx(1, abs=1e-9)
    for zone, (out, into, score) in expected.items():
        r = found[zone]
        assert (r.trips_out, r.trips_in) == (out, into) and r.hub_score == pytest.approx(score, rel=5e-5)


def test_hub_scores_equal_exact_ones(spark, sf001):
    check_scores(reports.valid_trips(spark, sf001))


def test_hub_scores_of_a_slow_network(spark):
    # Made-up trips: two separate rounds of zones, one that no trip leaves, and a trip without a zone.
    pairs = [(i, (i + 1) % 7) for i in range(7)] + [(10, 11), (11, 10), (10, 12), (3, 3), (None, 4), (5, None)]
    check_scores(spark.createDataFrame(pairs, "pickup_zone_id int, dropoff_zone_id int"))
    assert hubs.hub_scores(spark.createDataFrame([], "pickup_zone_id int, dropoff_zone_id int")).collect() == []


def test_forecast_of_a_week(spark, sf001):
    trips = [(r.pickup_zone_id, r.pickup_datetime) for r in reports.valid_trips(spark, sf001).collect()]
    counts = Counter((z, t.date(), t.hour) for z, t in trips if z is not None and t is not None)
    last, first = max(d for _, d, _ in counts), min(d for _, d, _ in counts)
    start = last - timedelta(6)
    usual = defaultdict(float)
    for (z, d, h), n in counts.items():
        if d < start:
            usual[z, h] += n / (start - first).days
    found = reports.demand_forecast(spark, sf001).collect()
    zones = {z for z, _, _ in counts}
    assert {(r.pickup_zone_id, r.trip_date, r.pickup_hour) for r in found} == {
        (z, start + timedelta(d), h) for z in zones for d in range(14) for h in range(24)
    }
    assert len(found) == len(zones) * 14 * 24 and all(r.predicted_trips >= 0 for r in found)
    tested = [r for r in found if r.trip_date <= last]
    assert all(r.actual_trips == counts[r.pickup_zone_id, r.trip_date, r.pickup_hour] for r in tested)
    assert all(r.actual_trips is None for r in found if r.trip_date > last)
    error = lambda guess: sum((r.actual_trips - guess(r)) ** 2 for r in tested) ** 0.5
    assert error(lambda r: r.predicted_trips) <= 1.05 * error(lambda r: usual[r.pickup_zone_id, r.pickup_hour])
    for rows, until in ((tested, start), ([r for r in found if r.trip_date > last], last + timedelta(1))):
        learned = sum(n for (_, d, _), n in counts.items() if d < until) / (until - first).days
        assert sum(r.predicted_trips for r in rows) / 7 == pytest.approx(learned, rel=0.1)


def test_forecast_without_a_past(spark):
    rows = [(1, datetime(2026, 1, 5, 8), 3, 4, 1, 2.0, 9.0, 0.0, datetime(2026, 1, 5, 9))]
    found = reports.forecast.forecast_demand(spark.createDataFrame(rows, TRIPS_SCHEMA)).collect()
    assert len(found) == 14 * 24 and sum(r.predicted_trips for r in found if r.trip_date <= date(2026, 1, 5)) == 0
    assert reports.forecast.forecast_demand(spark.createDataFrame([], TRIPS_SCHEMA)).collect() == []


def test_trips_as_of_a_moment(spark):
    # Made-up versions: the second one of trip 1 is invalid, the third one valid again.
    at = lambda hour: datetime(2026, 1, 5, hour)
    rows = [(1, at(1), 3, 4, 1, 2.0, fare, 0.0, at(h)) for fare, h in ((9.0, 2), (9.0, 2), (0.0, 4), (12.0, 6))]
    rows.append((2, at(1), 3, 4, 1, 2.0, 5.0, 0.0, at(5)))
    trips = spark.createDataFrame(rows, TRIPS_SCHEMA)
    known = {h: sorted((r.trip_id, r.fare_amount) for r in history.trips_as_of(trips, at(h)).collect()) for h in (2, 3, 4, 5, 7)}
    assert known == {2: [], 3: [(1, 9.0)], 4: [(1, 9.0)], 5: [], 7: [(1, 12.0), (2, 5.0)]}
