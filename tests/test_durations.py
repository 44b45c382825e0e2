"""Predicted trip durations: against plain lines per hour, and what they may rest on."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
from tripkit.plans import reports


def test_zones_improve_the_lines_of_each_hour(spark, sf001):
    rides = reports._finished_rides(spark, sf001).selectExpr("trip_id", "pickup_datetime AS at", "trip_distance AS miles", "hours * 60 AS took").collect()
    start = max(r["at"] for r in rides).date() - timedelta(6)
    by_hour = defaultdict(list)
    for r in rides:
        if r["at"].date() < start:
            by_hour[r["at"].hour].append((r.miles, r.took))
    lines = {hour: np.polyfit(*np.array(rows).T, 1) for hour, rows in by_hour.items()}
    tested = {r.trip_id: r for r in rides if r["at"].date() >= start}
    found = reports.predict_trip_durations(spark, sf001).collect()
    assert {r.trip_id for r in found} == set(tested) and len(found) == len(tested)
    assert all(r.predicted_min >= 0 and abs(r.duration_min - tested[r.trip_id].took) < 1e-6 for r in found)
    rmse = lambda errors: np.mean(np.square(errors)) ** 0.5
    plain = rmse([r.took - np.polyval(lines[r["at"].hour], r.miles) for r in tested.values()])
    own = rmse([r.duration_min - r.predicted_min for r in found])
    assert own < plain


def test_without_rides(spark, sf001):
    trips, ends = reports.read_trips(spark, sf001), reports.read_table(spark, sf001, "trip_ends")
    assert reports.run_durations(trips.limit(0), ends).count() == 0
    assert {r.predicted_min for r in reports.run_durations(trips.limit(50), ends.limit(0)).collect()} == {0.0}
