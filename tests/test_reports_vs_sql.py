"""Every report job against its expected-result DuckDB SQL, on the regular and the odd tables."""

import pytest

from compare import assert_same, spark_rows
from tripkit.operators import correlation, demand
from tripkit.plans import ingest, reports, runs

ORDERED = {"hourly_demand", "demand_matrix"}


def test_exploration_writes_all_its_tables(spark, sf001, scratch):
    ingest.run_ingest_trips(reports.read_trips(spark, sf001), f"{scratch}/store")
    runs.run_explore(spark, f"{scratch}/store", f"{scratch}/out")
    written = {name: spark.read.parquet(f"{scratch}/out/{name}") for name in ("hourly", "weekly", "correlation")}
    assert_same(written["hourly"], sf001, demand.HOURLY_DEMAND_SQL)
    assert_same(written["weekly"], sf001, demand.WEEKLY_DEMAND_SQL)
    # The correlations come from a tenth of the trips, so they are close to those of all trips.
    found, whole = (spark_rows(df) for df in (written["correlation"], reports.correlation_matrix(spark, sf001)))
    names = lambda rows: {tuple(v for v in r if isinstance(v, str)): [v for v in r if isinstance(v, float)] for r in rows[1]}
    assert found[0] == whole[0] and names(found).keys() == names(whole).keys()
    assert all(abs(a - b) < 0.1 for k, row in names(found).items() for a, b in zip(row, names(whole)[k]))
