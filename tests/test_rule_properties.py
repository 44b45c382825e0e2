"""Property test: the validity rules against a plain-Python statement of them."""

import math
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripkit.operators import cleaning
from tripkit.sources.schemas import TRIPS_SCHEMA

# Values at and around every rule bound, plus nulls and NaN.
DISTANCES = st.one_of(st.none(), st.sampled_from([0.0, 0.1, 0.10001, 1.0, 99.99, 100.0, 1e4, -2.0, math.nan]),
                      st.floats(-10, 200, allow_nan=False))
FARES = st.one_of(st.none(), st.sampled_from([0.0, 2.49, 2.5, 499.99, 500.0, 999.99, -5.0, math.nan]),
                  st.floats(-10, 1000, allow_nan=False))
PASSENGERS = st.one_of(st.none(), st.integers(-2, 9))

ROW = st.tuples(DISTANCES, FARES, PASSENGERS)


def _valid(d, f, p):
    if d is None or f is None or p is None or math.isnan(d) or math.isnan(f):
        return False
    return 0.1 < d < 100 and 2.5 <= f < 500 and p > 0


def _reasons(d, f, p):
    out = []
    if d is None or math.isnan(d) or not (0.1 < d < 100):
        out.append("distance")
    if f is None or math.isnan(f) or not (2.5 <= f < 500):
        out.append("fare")
    if p is None or not p > 0:
        out.append("passengers")
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_rules_match_plain_python(spark, rows):
    ts = datetime(2026, 1, 5, 8)
    data = [(i, ts, 1, 2, p, d, f, 0.0, ts) for i, (d, f, p) in enumerate(rows)]
    df = spark.createDataFrame(data, TRIPS_SCHEMA)
    kept = sorted(r.trip_id for r in cleaning.clean_trips(df).collect())
    assert kept == [i for i, r in enumerate(rows) if _valid(*r)]
    quarantined = {r.trip_id: r.reasons for r in cleaning.quarantine_trips(df).collect()}
    assert sorted(quarantined) == [i for i, r in enumerate(rows) if not _valid(*r)]
    for i, reasons in quarantined.items():
        assert reasons == _reasons(*rows[i])
