"""Hubs of the zone-to-zone network, by the share of an endless journey spent in each zone.

A traveller takes one of the trips that start where they are, or now and then,
and where no trip starts, moves to any zone.  Trips are counted per pair of
zones first, so the iterations work on the network, whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.sources.workspace import saved

#: The chance to take a trip, and how far off a score may be, relative to the score.
DAMPING, ACCURACY = 0.85, 2e-5


def zone_totals(flows: DataFrame) -> DataFrame:
    """(zone_id, trips_out, trips_in) from ``flows`` (pickup_zone_id, dropoff_zone_id, trips)."""
    none = F.lit(0).cast("long")
    ends = flows.select(F.col("pickup_zone_id").alias("zone_id"), F.col("trips").alias("trips_out"), none.alias("trips_in")).unionByName(
        flows.select(F.col("dropoff_zone_id").alias("zone_id"), none.alias("trips_out"), F.col("trips").alias("trips_in"))
    )
    return ends.groupBy("zone_id").agg(F.sum("trips_out").alias("trips_out"), F.sum("trips_in").alias("trips_in"))


def hub_scores(trips: DataFrame) -> DataFrame:
    """(zone_id, trips_out, trips_in, hub_score) for each zone that ``trips`` start or end in.

    A step shrinks the distance to the exact scores by ``DAMPING`` at least.
    So the change in the last step bounds what is left, and the steps go on
    until this is below ``ACCURACY`` for even the lowest score possible.
    """
    known = trips.where("pickup_zone_id is not null and dropoff_zone_id is not null")
    flows = saved(known.groupBy("pickup_zone_id", "dropoff_zone_id").agg(F.count("*").alias("trips")), "zone-flows")
    zones = saved(zone_totals(flows), "zone-totals")
    count, stuck = zones.agg(F.count("*"), F.count_if(F.col("trips_out") == 0)).first()
    if not count:
        return zones.withColumn("hub_score", F.lit(None).cast("double"))
    steps = saved(
        flows.join(zones.select(F.col("zone_id").alias("pickup_zone_id"), "trips_out"), "pickup_zone_id").select(
            F.col("pickup_zone_id").alias("zone_id"), "dropoff_zone_id", (F.col("trips") / F.col("trips_out")).alias("chance")
        ),
        "zone-steps",
    )
    scores, waiting = zones.withColumn("hub_score", F.lit(1 / count)), stuck / count
    lowest, change = (1 - DAMPING) / count, 1.0
    while change * DAMPING / (1 - DAMPING) > ACCURACY * lowest:
        arrived = steps.join(scores.select("zone_id", "hub_score"), "zone_id").groupBy(F.col("dropoff_zone_id").alias("zone_id")).agg(
            F.sum(F.col("chance") * F.col("hub_score")).alias("arrived")
        )
        moved = lowest + DAMPING * (F.coalesce("arrived", F.lit(0.0)) + waiting / count)
        rows = scores.withColumnRenamed("hub_score", "before").join(arrived, "zone_id", "left")
        rows = saved(rows.select("zone_id", "trips_out", "trips_in", "before", moved.alias("hub_score")), "hub-scores")
        change, waiting = rows.agg(
            F.sum(F.abs(F.col("hub_score") - F.col("before"))), F.sum(F.when(F.col("trips_out") == 0, F.col("hub_score")).otherwise(0.0))
        ).first()
        scores = rows.drop("before")
    return scores
