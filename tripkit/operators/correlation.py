"""Pearson correlation matrix of trip measures in one distributed aggregate.

For every pair the co-moments come from ``regr_sxy``, ``regr_sxx`` and
``regr_syy``; these aggregates skip any row where either value is null, so
each pair uses its own rows, as a pairwise-complete correlation should.
r = sxy / sqrt(sxx * syy) is null when fewer than two rows remain or a
column is constant over them (a zero denominator), and never raises.
Only 3 x 15 partial moments per task cross the shuffle.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.cleaning import VALID_TRIP_PREDICATE_SQL as _VALID
from tripkit.operators.common import hour_col

# The five trip measures of the exploration step, in matrix order.
MEASURES = ("trip_distance", "fare_amount", "tip_amount", "passenger_count", "pickup_hour")


def select_measures(df: DataFrame, cols: tuple[str, ...] = MEASURES) -> DataFrame:
    """Project the measures as doubles, deriving pickup_hour when absent."""
    exprs = []
    for c in cols:
        col = hour_col(df) if c == "pickup_hour" else F.col(c)
        exprs.append(col.cast("double").alias(c))
    return df.select(*exprs)


def correlation_matrix(df: DataFrame, cols: tuple[str, ...] = MEASURES) -> DataFrame:
    """All ordered pairs (feature_x, feature_y, pearson_r) of ``cols``."""
    m = select_measures(df, cols)
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    aggs = []
    for i, j in pairs:
        x, y = F.col(cols[i]), F.col(cols[j])
        aggs += [
            F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"),
            F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
            F.regr_syy(y, x).alias(f"syy_{i}_{j}"),
        ]
    moments = m.agg(*aggs)
    entries = []
    for a in range(len(cols)):
        for b in range(len(cols)):
            i, j = min(a, b), max(a, b)
            sxy, sxx, syy = (F.col(f"{k}_{i}_{j}") for k in ("sxy", "sxx", "syy"))
            ok = (sxx > 0) & (syy > 0)
            if i == j:
                r = F.when(ok, F.lit(1.0))
            else:
                raw = sxy / F.sqrt(sxx * syy)
                r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
            entries.append(
                F.struct(
                    F.lit(cols[a]).alias("feature_x"),
                    F.lit(cols[b]).alias("feature_y"),
                    r.cast("double").alias("pearson_r"),
                )
            )
    return moments.select(F.inline(F.array(*entries)))


def _corr_sql(source: str) -> str:
    parts = []
    for a in MEASURES:
        for b in MEASURES:
            expr = (
                f"CASE WHEN var_pop({a}) > 0 THEN 1.0 END"
                if a == b
                else f"CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
                f"AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}, {b}) END"
            )
            parts.append(f"SELECT '{a}' AS feature_x, '{b}' AS feature_y, {expr} AS pearson_r FROM {source}")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = (
    "WITH m AS (SELECT CAST(trip_distance AS DOUBLE) AS trip_distance, "
    "CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(tip_amount AS DOUBLE) AS tip_amount, "
    "CAST(passenger_count AS DOUBLE) AS passenger_count, "
    "CAST(hour(pickup_datetime) AS DOUBLE) AS pickup_hour "
    f"FROM trips WHERE {_VALID})\n" + _corr_sql("m")
)
