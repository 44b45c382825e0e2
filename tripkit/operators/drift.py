"""How far newly arrived records depart from those of the week before.

The measure is the greatest distance between two cumulative distributions: it
needs no bins and no assumption about a measure's shape.  Rows are counted per
date and value first.  Money and miles have two decimals, so what is left to
compare is bounded by the values a measure can take, not by the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.calendar import pickup_hour

EARLIER_DAYS = 7


def feed_drift(trips: DataFrame) -> DataFrame:
    """One row per received date and measure, with 0 (as in the week before) to 1 (no overlap) as ``drift``.

    All rows count, valid or not.  Nulls and NaN are left out, and so are
    dates that have no values of a measure, or none in the week before.
    """
    measures = {c: F.col(c) for c in ("trip_distance", "fare_amount", "tip_amount", "passenger_count")}
    measures["pickup_hour"] = pickup_hour()
    pairs = [F.struct(F.lit(n).alias("measure"), c.cast("double").alias("value")) for n, c in measures.items()]
    values = trips.select(F.to_date("received_at").alias("received_on"), F.inline(F.array(*pairs)))
    counts = values.where("value is not null and not isnan(value)").groupBy("received_on", "measure", "value").agg(F.count("*").alias("n"))
    # Each date's counts are new on that date and earlier ones on the seven dates after it.
    ages = F.explode(F.sequence(F.lit(0), F.lit(EARLIER_DAYS))).alias("age")
    sides = counts.select("*", ages).groupBy(F.date_add("received_on", F.col("age")).alias("received_date"), "measure", "value").agg(
        F.sum(F.when(F.col("age") == 0, F.col("n")).otherwise(0)).alias("new"),
        F.sum(F.when(F.col("age") > 0, F.col("n")).otherwise(0)).alias("earlier"),
    )
    upto = Window.partitionBy("received_date", "measure").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("received_date", "measure")
    shares = [F.sum(c).over(upto) / F.nullif(F.sum(c).over(whole), F.lit(0)) for c in ("new", "earlier")]
    return (
        sides.withColumn("gap", F.abs(shares[0] - shares[1]))
        .groupBy("received_date", "measure")
        .agg(F.sum("new").alias("new_values"), F.sum("earlier").alias("earlier_values"), F.max("gap").alias("drift"))
        .where("new_values > 0 and earlier_values > 0")
    )


FEED_DRIFT_SQL = """
WITH v AS (
  SELECT CAST(received_at AS DATE) AS day,
         unnest(['trip_distance', 'fare_amount', 'tip_amount', 'passenger_count', 'pickup_hour']) AS measure,
         unnest([trip_distance, fare_amount, tip_amount, CAST(passenger_count AS DOUBLE), CAST(hour(pickup_datetime) AS DOUBLE)]) AS x
  FROM trips
), c AS (SELECT day, measure, x, count(*) AS n FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL),
d AS (SELECT DISTINCT day, measure FROM c),
p AS (
  SELECT d.day, d.measure, x, sum(n) FILTER (c.day = d.day) AS a, sum(n) FILTER (c.day < d.day) AS b
  FROM d JOIN c ON c.measure = d.measure AND c.day BETWEEN d.day - 7 AND d.day GROUP BY ALL
), s AS (
  SELECT day, measure, coalesce(a, 0) AS a, coalesce(b, 0) AS b,
         sum(a) OVER w AS upto_a, sum(b) OVER w AS upto_b, sum(a) OVER g AS all_a, sum(b) OVER g AS all_b
  FROM p WINDOW w AS (PARTITION BY day, measure ORDER BY x), g AS (PARTITION BY day, measure)
)
SELECT day AS received_date, measure, CAST(sum(a) AS BIGINT) AS new_values, CAST(sum(b) AS BIGINT) AS earlier_values,
       max(abs(coalesce(upto_a, 0) / all_a - coalesce(upto_b, 0) / all_b)) AS drift
FROM s WHERE all_b > 0 GROUP BY ALL
"""
