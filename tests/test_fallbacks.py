"""Paths beyond the broadcast bounds give the same results; hot keys combine before shuffling."""

from datetime import datetime

from tripkit.operators import zones
from tripkit.plans import reports
from tripkit.sources import trip_files
from tripkit.sources.schemas import TRIPS_SCHEMA
from tripkit.sources.tables import read_trip_lines, read_zones


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_zone_join_without_broadcast(spark, sf001):
    valid = reports.valid_trips(spark, sf001)
    small = zones.zone_lookup(read_zones(spark, sf001))
    large = zones.zone_lookup(read_zones(spark, sf001), max_rows=0)
    a = zones.trips_with_zones(valid, small)
    b = zones.trips_with_zones(valid, large)
    assert "BroadcastHashJoin" in plan_text(a)
    assert _rows(a) == _rows(b)


def test_header_join_without_broadcast(spark, sf001):
    lines = read_trip_lines(spark, sf001)
    a = trip_files.classify_lines(lines)
    b = trip_files.classify_lines(lines, max_broadcast_files=0)
    assert _rows(a.select("source_file", "line_no", "status")) == _rows(b.select("source_file", "line_no", "status"))


def test_hot_zone_is_combined_before_the_shuffle(spark):
    # Made-up rows for the test: a third of all trips start in one zone.
    ts = datetime(2026, 1, 5, 8)
    rows = [(i, ts, 132 if i % 3 == 0 else i % 50, 2, 1, 2.0, 9.0, 0.5, ts) for i in range(3000)]
    df = spark.createDataFrame(rows, TRIPS_SCHEMA)
    out = zones.zone_demand(df)
    jvm = spark.sparkContext._jvm
    tree = jvm.PythonSQLUtils.explainString(out._jdf.queryExecution(), "simple")
    # The simple plan prints the operator tree top-down: the partial count sits
    # below (runs before) the hash exchange on the zone.
    exchange = tree.index("Exchange hashpartitioning(pickup_zone_id")
    assert tree.index("partial_count(1)") > exchange
    got = {r.pickup_zone_id: r.trips for r in out.collect()}
    assert got[132] == 1000 and sum(got.values()) == 3000


def test_run_sql_over_a_view(spark, sf001):
    from tripkit.sources.tables import read_trips, run_sql

    out = run_sql(read_trips(spark, sf001), "SELECT count(*) AS n FROM trips WHERE fare_amount >= 2.5")
    assert out.first().n == read_trips(spark, sf001).where("fare_amount >= 2.5").count()


def test_csv_read_with_inference(spark, odd, scratch):
    import os

    from tripkit.sources import csv_export
    from tripkit.sources.tables import read_trips

    # A made-up pickup in an hour that New York's clocks skip.
    skipped = (1, datetime(2026, 3, 8, 2, 30), 1, 2, 1, 3.0, 9.0, 0.0, datetime(2026, 3, 8, 3))
    before = spark.conf.get("spark.sql.session.timeZone")
    text = lambda df: sorted(map(str, df.collect()))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        one = spark.createDataFrame([skipped], TRIPS_SCHEMA)
        for name, trips in (("odd", read_trips(spark, odd)), ("one", one)):
            path = os.path.join(scratch, name)
            csv_export.write_trips_csv(trips, path)
            declared, inferred = (csv_export.read_trips_csv(spark, path, infer=i) for i in (False, True))
            assert declared.dtypes == inferred.dtypes
            assert text(declared) == text(inferred) == text(trips.drop("received_at"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_store_keeps_null_weekday_in_default_directory(spark, scratch):
    import os

    from tripkit.operators import cleaning
    from tripkit.sources import store

    ts = datetime(2026, 1, 3, 9)
    rows = [(1, ts, 1, 2, 1, 2.0, 9.0, 0.5, ts), (2, None, 1, 2, 1, 2.0, 9.0, 0.5, ts)]
    path = os.path.join(scratch, "store")
    store.write_store(cleaning.curate_trips(spark.createDataFrame(rows, TRIPS_SCHEMA)), path)
    assert "day_of_week=__HIVE_DEFAULT_PARTITION__" in os.listdir(path)
    back = {r.trip_id: (r.day_of_week, r.is_weekend) for r in store.read_store(spark, path).collect()}
    assert back == {1: (7, 1), 2: (None, 0)}
    assert store.read_store(spark, path, days=[1, 7]).count() == 1
