"""Rows at the edges of the rules, each made up for its test."""

import os
from collections import defaultdict
from datetime import date, datetime

from tripkit.operators import demand, zones
from tripkit.plans import ingest, runs
from tripkit.sources import csv_export
from tripkit.sources.schemas import TRIP_COLUMNS, TRIP_LINES_SCHEMA, TRIPS_SCHEMA, ZONES_SCHEMA

AT = datetime(2026, 1, 5, 8)


def trip(trip_id=1, pickup=AT, zone=1, distance=1.0, fare=5.0, tip=1.0, received=AT):
    return (trip_id, pickup, zone, 2, 1, distance, fare, tip, received)


def write_lines(spark, folder, lines):
    rows = [("inbox/a.csv", i, text, AT) for i, text in enumerate(lines, 1)]
    spark.createDataFrame(rows, TRIP_LINES_SCHEMA).write.parquet(os.path.join(folder, "trip_lines.parquet"))


def test_lines_with_second_60_or_stray_returns_are_malformed(spark, scratch):
    good = "7,2026-01-05 08:00:59,1,2,1,1.5,5.0,1.0"
    bad = [good.replace(":59", ":60"), good.replace("1.0", "1.0\r\r"), good.replace(",1.5,", ",1.5\n,")]
    write_lines(spark, scratch, [",".join(TRIP_COLUMNS), good, *bad])
    assert [r.trip_id for r in ingest.parse_trip_lines(spark, scratch).collect()] == [7]


def test_only_header_lines_give_no_rows(spark, scratch):
    write_lines(spark, scratch, [",".join(TRIP_COLUMNS)])
    assert ingest.parse_trip_lines(spark, scratch).collect() == []


def test_service_zones_keep_labels_of_any_kind(spark):
    lookup = spark.createDataFrame([(1, "a", "b", " EWR ")], ZONES_SCHEMA)
    found = zones.service_zone_share(spark.createDataFrame([trip()], TRIPS_SCHEMA), lookup)
    assert [r.service_zone for r in found.collect()] == ["ewr"]


def test_weekend_report_without_pickup_times(spark):
    found = demand.weekend_vs_weekday(spark.createDataFrame([trip(pickup=None)], TRIPS_SCHEMA)).collect()
    assert [(r.is_weekend, r.trips, r.days, r.trips_per_day) for r in found] == [(0, 1, 0, None)]


def test_exported_doubles_are_plain_and_read_back(spark, scratch):
    values = [4.0e-4, -1.25e-7, 1.0e7, 123456789.125, 1.5e22, -2.0e9, 0.1, float("nan"), None]
    trips = spark.createDataFrame([trip(i, distance=v) for i, v in enumerate(values)], TRIPS_SCHEMA)
    path = os.path.join(scratch, "csv")
    csv_export.write_trips_csv(trips, path)
    assert not any("E" in r.line for r in csv_export.read_csv_lines(spark, path).collect())
    for infer in (False, True):
        read = csv_export.read_trips_csv(spark, path, infer)
        assert read.dtypes == trips.select(*TRIP_COLUMNS).dtypes
        assert repr([r.trip_distance for r in read.orderBy("trip_id").collect()]) == repr(values)


def test_unusual_demand_by_brute_force(spark, sf001):
    store = ingest.write_trip_store(spark, sf001).where("pickup_datetime is not null")
    counts = defaultdict(int)
    for r in store.select("pickup_datetime").collect():
        counts[r[0].date(), r[0].hour] += 1
    days = range(min(counts)[0].toordinal(), max(counts)[0].toordinal() + 1)
    found = runs.unusual_demand(spark, sf001).collect()
    assert len(found) == 24 * len(days)
    for r in found[::37]:
        others = [d for d in map(date.fromordinal, days) if d.weekday() == r.trip_date.weekday() and d != r.trip_date]
        usual = sum(counts[d, r.pickup_hour] for d in others) / len(others)
        assert (r.trips, r.usual_trips) == (counts[r.trip_date, r.pickup_hour], usual)
    assert [r.excess for r in found] == sorted((r.excess for r in found), reverse=True)
