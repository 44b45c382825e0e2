"""The curated trip store: Parquet partitioned by weekday.

One directory per ``day_of_week`` value (``day_of_week=1`` .. ``=7``); a
null weekday lands in Spark's default partition directory.  Writing
replaces the whole store (static overwrite), so weekdays missing from a new
run leave no old files behind.  Reading with a declared schema types the
partition column as INT and returns columns by name; ``days`` prunes
directories (``PartitionFilters``) so other weekdays are never opened.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripkit.sources.schemas import CURATED_SCHEMA

PARTITION_COLUMN = "day_of_week"


def write_store(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (PARTITION_COLUMN,),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as a partitioned Parquet store.

    ``mode="overwrite"`` replaces the store as a whole; ``"append"`` adds
    files.  Rows are first clustered by the partition columns inside each
    task (no shuffle), so each task writes one open file at a time.
    """
    (
        df.sortWithinPartitions(*partition_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_store(
    spark: SparkSession,
    path: str,
    days: Iterable[int] | None = None,
    schema: StructType = CURATED_SCHEMA,
) -> DataFrame:
    """Read the store; with ``days``, only those weekday directories are scanned."""
    df = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if days is not None:
        df = df.where(F.col(PARTITION_COLUMN).isin([int(d) for d in days]))
    return df
