"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.calendar import day_of_week, pickup_hour


def hour_col(df: DataFrame) -> Column:
    """``pickup_hour`` when the frame carries it (curated store), else derived."""
    return F.col("pickup_hour") if "pickup_hour" in df.columns else pickup_hour()


def dow_col(df: DataFrame) -> Column:
    return F.col("day_of_week") if "day_of_week" in df.columns else day_of_week()


def share_of_total(counts: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` over an already aggregated frame.

    The window spans the aggregated groups only (a few hundred rows at most,
    bounded by the grouping domain), never the raw rows.
    """
    total = F.sum(F.col(count_col)).over(Window.partitionBy())
    return counts.withColumn(share_col, F.col(count_col) / total)


def sum_or_zero(col: str) -> Column:
    """Sum ignoring nulls, 0.0 when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0.0))
