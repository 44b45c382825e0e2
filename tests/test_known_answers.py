"""Known answers on small rows built by the tests, including odd rows."""

import math
from datetime import datetime

import pytest

from tripkit.operators import cleaning, correlation, demand
from tripkit.sources.schemas import TRIPS_SCHEMA
from tripkit.sources import trip_files

# Boundary rows made up for the test: every rule bound, nulls, NaN, duplicates
# and week boundaries.
BOUNDARY = [
    (1, "2026-01-01 08:00:00", 1, 263, 1, 2.00, 6.50, 1.00),
    (1, "2026-01-01 08:00:00", 1, 263, 1, 2.00, 6.50, 1.00),
    (2, "2026-01-02 23:59:00", 2, 3, 2, 0.11, 2.50, 0.00),
    (3, "2026-01-03 00:00:00", 2, 3, 5, 99.99, 499.99, 2.00),
    (4, "2026-01-04 23:59:00", 2, 3, 9, 1.00, 4.50, -1.00),
    (5, "2026-01-05 00:00:00", 999, 3, 1, 1.00, 4.01, None),
    (6, None, 2, 3, 1, 1.00, 5.00, 0.50),
    (7, "2026-01-06 12:00:00", 2, 3, 1, 0.10, 5.00, 0.50),
    (8, "2026-01-06 12:00:00", 2, 3, 1, 100.00, 5.00, 0.50),
    (9, "2026-01-06 12:00:00", 2, 3, 1, 1.00, 2.49, 0.50),
    (10, "2026-01-06 12:00:00", 2, 3, 1, 1.00, 500.00, 0.50),
    (11, "2026-01-06 12:00:00", 2, 3, 0, 1.00, 5.00, 0.50),
    (12, "2026-01-06 12:00:00", 2, 3, None, 1.00, 5.00, 0.50),
    (13, "2026-01-06 12:00:00", 2, 3, 1, float("nan"), 5.00, 0.50),
    (14, "2026-01-06 12:00:00", 2, 3, 1, None, 5.00, 0.50),
]


@pytest.fixture()
def boundary(spark):
    rows = [
        (*r[:1], datetime.fromisoformat(r[1]) if r[1] else None, *r[2:], datetime(2026, 2, 1))
        for r in BOUNDARY
    ]
    return spark.createDataFrame(rows, TRIPS_SCHEMA)


def test_clean_keeps_seven(boundary):
    kept = sorted(r.trip_id for r in cleaning.clean_trips(boundary).collect())
    assert kept == [1, 1, 2, 3, 4, 5, 6]


def test_quarantine_is_the_complement(boundary):
    q = cleaning.quarantine_trips(boundary)
    assert sorted(r.trip_id for r in q.collect()) == list(range(7, 15))
    reasons = {r.trip_id: r.reasons for r in q.collect()}
    assert reasons[13] == ["distance"] and reasons[11] == ["passengers"] and reasons[9] == ["fare"]


def test_calendar_boundaries(boundary):
    got = {
        r.trip_id: (r.pickup_hour, r.day_of_week, r.is_weekend)
        for r in cleaning.curate_trips(boundary).collect()
    }
    assert got[1] == (8, 5, 0)
    assert got[2] == (23, 6, 0)
    assert got[3] == (0, 7, 1)
    assert got[4] == (23, 1, 1)
    assert got[5] == (0, 2, 0)
    assert got[6] == (None, None, 0)


def test_hourly_demand_boundary(boundary):
    rows = [tuple(r) for r in demand.hourly_demand(cleaning.clean_trips(boundary)).collect()]
    assert rows == [(None, 1, 5.0), (0, 2, 252.0), (8, 2, 6.5), (23, 2, 3.5)]


def test_demand_matrix_keeps_empty_cells_null(boundary):
    m = demand.demand_matrix(cleaning.clean_trips(boundary)).collect()
    assert [r.day_of_week for r in m] == [1, 2, 5, 6, 7]
    thu = [r for r in m if r.day_of_week == 5][0]
    assert thu.day_name == "Thu" and thu.h08 == 2 and thu.h09 is None
    assert len(m[0]) == 26


def test_validation_counts_law(boundary):
    got = {r["check"]: r["rows"] for r in cleaning.validation_counts(boundary).collect()}
    assert got["raw_rows"] == 15 and got["valid_rows"] == 7
    assert got["distance_missing"] == 2 and got["passengers_bad"] == 2


def _grid(spark, weekday_only=False):
    rows = []
    i = 0
    for d in (1.0, 5.0):
        for p in (1, 3):
            for h in (8, 16):
                for w in (0, 1):
                    if weekday_only and w:
                        continue
                    i += 1
                    # 2026-01-05 is a Monday, 2026-01-03 a Saturday.
                    ts = datetime(2026, 1, 3 if w else 5, h, 0, 0)
                    fare = 2.5 + 2 * d + 0.5 * p + 0.25 * h - w
                    rows.append((i, ts, 1, 2, p, d, fare, 0.0, ts))
    return spark.createDataFrame(rows, TRIPS_SCHEMA)


def test_pairwise_null_correlation(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 5.0, 5.0), (9.0, 4.0, 5.0), (None, 7.0, 5.0)],
        "a double, b double, c double",
    )
    out = {(r.feature_x, r.feature_y): r.pearson_r for r in correlation.correlation_matrix(df, ("a", "b", "c")).collect()}
    assert out[("a", "b")] == pytest.approx(0.419314, abs=1e-6)
    assert out[("b", "a")] == out[("a", "b")]
    assert out[("a", "a")] == 1.0
    assert out[("a", "c")] is None and out[("c", "c")] is None


def test_correlation_matrix_matches_brute_force(spark, sf001):
    import numpy as np

    from tripkit.plans.reports import valid_trips

    valid = valid_trips(spark, sf001)
    got = {(r.feature_x, r.feature_y): r.pearson_r for r in correlation.correlation_matrix(valid).collect()}
    pdf = correlation.select_measures(valid).toPandas()
    for (x, y), r in got.items():
        if x == y:
            assert r == 1.0
            continue
        pair = pdf[[x, y]].dropna()
        expect = np.corrcoef(pair[x], pair[y])[0, 1]
        assert r == pytest.approx(expect, abs=1e-9)


def _lines(spark, files):
    rows = []
    for name, text_lines in files.items():
        for i, line in enumerate(text_lines, 1):
            rows.append((name, i, line, datetime(2026, 1, 2)))
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string, landed_at timestamp_ntz")


HEADER = "trip_id,pickup_datetime,pickup_zone_id,dropoff_zone_id,passenger_count,trip_distance,fare_amount,tip_amount"
SWAPPED = "trip_id,pickup_datetime,dropoff_zone_id,pickup_zone_id,passenger_count,trip_distance,tip_amount,fare_amount"


def test_parse_lines_by_header(spark):
    # Made-up landed files for the test, with deliberately malformed lines.
    lines = _lines(spark, {
        "a.csv": [HEADER + "\r", "1,2026-01-01 08:00:00,5,6,1,2.5,9.0,1.0\r", "\r",
                  "2,2026-02-30 08:00:00,5,6,1,2.5,9.0,1.0", "3,2026-01-01 08:00:00,5,6,1,NaN,9.0,",
                  "4,2026-01-01 08:00:00,5,6,1,12,5,9.0,1.0", "5,2026-01-01 08:00:00,abc,6,1,2.5,9.0,1.0",
                  "6,2026-01-01 25:00:00,5,6,1,2.5,9.0,1.0", "7,2026-01-01 08:00:00,5,6,1,$12.50,9.0,1.0"],
        "b.csv": [SWAPPED, '"8","2026-01-01 09:00:00","7","3","2","1.5","0.5","6.25"', ""],
    })
    classified = trip_files.classify_lines(lines)
    parsed = {r.trip_id: r for r in trip_files.parsed_rows(classified).collect()}
    assert sorted(parsed) == [1, 3, 8]
    assert math.isnan(parsed[3].trip_distance) and parsed[3].tip_amount is None
    b = parsed[8]
    assert (b.pickup_zone_id, b.dropoff_zone_id, b.fare_amount, b.tip_amount) == (3, 7, 6.25, 0.5)
    bad = sorted(r.line_no for r in trip_files.malformed_lines(classified).collect() if r.source_file == "a.csv")
    assert bad == [4, 6, 7, 8, 9]
    report = {r.source_file: r for r in trip_files.reject_line_report(lines).collect()}
    assert (report["a.csv"].data_lines, report["a.csv"].empty_lines, report["a.csv"].malformed_lines) == (7, 1, 5)
    assert report["b.csv"].parsed_rows == 1 and report["b.csv"].empty_lines == 1


def test_redelivered_needs_exact_content(spark):
    # Made-up files for the test: y repeats x exactly, z differs by a carriage return.
    body = [HEADER, "1,2026-01-01 08:00:00,5,6,1,2.5,9.0,1.0"]
    lines = _lines(spark, {"x.csv": body, "y.csv": body, "z.csv": [HEADER, "1,2026-01-01 08:00:00,5,6,1,2.5,9.0,1.0\r"]})
    out = {r.source_file: r.duplicate_of for r in trip_files.redelivered_files(lines).collect()}
    assert out == {"y.csv": "x.csv"}


def test_bad_header_makes_file_malformed(spark):
    # Made-up file for the test whose header repeats a column and lacks tip_amount.
    bad = HEADER.replace("tip_amount", "fare_amount")
    lines = _lines(spark, {"bad.csv": [bad, "1,2026-01-01 08:00:00,5,6,1,2.5,9.0,1.0"], "ok.csv": [HEADER, "2,2026-01-01 08:00:00,5,6,1,2.5,9.0,1.0"]})
    classified = trip_files.classify_lines(lines)
    got = {r.source_file: (r.status, r.problems) for r in classified.collect()}
    assert got["bad.csv"] == ("malformed", ["header"])
    assert got["ok.csv"] == ("parsed", [])
