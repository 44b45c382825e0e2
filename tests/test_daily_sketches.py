"""Sketched figures against exact ones over the same dates."""

from datetime import timedelta

from tripkit.plans import daily_sketches, reports


def check(row, trips):
    fares, n = sorted(t.fare_amount for t in trips), len(trips)
    assert row.trips == n
    for q, fare in ((0.5, row.median_fare), (0.9, row.p90_fare)):
        assert fare in fares
        assert sum(f < fare for f in fares) <= (q + 0.01) * n and sum(f <= fare for f in fares) >= (q - 0.01) * n
    pairs = len({(t.pickup_zone_id, t.dropoff_zone_id) for t in trips if None not in (t.pickup_zone_id, t.dropoff_zone_id)})
    assert abs(row.distinct_pairs - pairs) <= 0.05 * pairs


def timed_trips(spark, folder):
    return [t for t in reports.valid_trips(spark, folder).collect() if t.pickup_datetime is not None]


def test_periods_from_summaries(spark, sf001):
    trips = timed_trips(spark, sf001)
    found = daily_sketches.daily_sketch_store(spark, sf001).collect()
    dates = {t.pickup_datetime.date() for t in trips}
    assert sorted((r.last_date, r.days) for r in found) == sorted((d, n) for d in dates for n in (1, 7, 30))
    for r in found[::3]:
        first = r.last_date - timedelta(r.days - 1)
        check(r, [t for t in trips if first <= t.pickup_datetime.date() <= r.last_date])


def test_later_trips_are_added_without_the_earlier_ones(spark, odd, scratch):
    valid, store = reports.valid_trips(spark, odd), scratch + "/store"
    for part in ("trip_id % 3 = 0", "trip_id % 3 > 0"):
        daily_sketches.add_trips(valid.where(part), store)
    trips = timed_trips(spark, odd)
    first = min(t.pickup_datetime.date() for t in trips) + timedelta(2)
    last = first + timedelta(10)
    found = daily_sketches.figures_between(daily_sketches.read_summaries(spark, store), first, last).first()
    check(found, [t for t in trips if first <= t.pickup_datetime.date() <= last])
