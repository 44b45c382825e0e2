"""tripkit: trip-record analytics on Apache Spark.

The package is a set of plain functions over the caller's SparkSession:

* ``tripkit.functions`` - Column expressions (validity rules, calendar
  attributes, hashing and rounding helpers).
* ``tripkit.sources`` - declared schemas, table readers, the landed-CSV
  line parser and the weekday-partitioned Parquet store.
* ``tripkit.operators`` - DataFrame -> DataFrame transforms: cleaning,
  profiling, de-duplication, demand summaries, quantiles, correlations,
  zone analytics and the MLlib fare models.
* ``tripkit.plans`` - jobs that read a folder of tables and compose the
  operators into one result, e.g. ingest, exploration, modelling.
* ``tripkit.streaming`` - Structured Streaming versions of ingest and the
  windowed demand monitors.
"""

__version__ = "0.1.0"
