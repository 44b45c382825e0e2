"""What the text classifiers share: feature vectors and calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.sources.workspace import new_work_dir


def measure_texts(docs: DataFrame, text_col: str, names: tuple[str, ...], measure: Callable[[str], list[float]]) -> DataFrame:
    """``docs`` with its text replaced by the numbers that ``measure`` finds in the whole of it.

    A null text is measured as empty.
    """
    kept = [f for f in docs.schema.fields if f.name != text_col]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text.as_py() or "") for text in batch.column(text_col)]
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array([r[i] for r in rows], pa.float64()) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, [*[f.name for f in kept], *names])

    schema = T.StructType([*kept, *[T.StructField(n, T.DoubleType()) for n in names]])
    return docs.mapInArrow(measured, schema)


def with_vector(rows: DataFrame, names: tuple[str, ...], column: str) -> DataFrame:
    return VectorAssembler(inputCols=list(names), outputCol=column).transform(rows)


def reread(model, spark: SparkSession):
    """``model`` saved and read again, which leaves out its training summary.

    The summary holds the session, and that cannot go to executors once the
    session has observed the metrics of any query.
    """
    path = new_work_dir(spark, "classifier")
    model.write().save(path)
    return type(model).load(path)


def raw_score(model, rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the model's probability of label 1 in ``column``."""
    scored = model.transform(rows).withColumn(column, vector_to_array("probability")[1])
    return scored.drop("rawPrediction", "probability", "prediction")


def fit_calibration(scored: DataFrame, score_col: str, label_col: str) -> IsotonicRegressionModel:
    return IsotonicRegression(featuresCol=score_col, labelCol=label_col, predictionCol=f"{score_col}_calibrated").fit(
        scored.select(score_col, F.col(label_col).cast("double").alias(label_col))
    )


def hash_share(key: Column, salt: str) -> Column:
    """A number from 0 to 1 that only depends on ``key``."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(1_000_000)) / 1_000_000


def labelled_parts(labelled: DataFrame, id_col: str, label_col: str, salt: str) -> tuple[Column, Column] | None:
    """Conditions for the rows to learn from and those to calibrate on, or None without labels of both kinds.

    Three tenths are kept aside for calibration.  Where either part would lack
    a kind of label, both are all rows.
    """
    aside = hash_share(F.col(id_col), salt) < 0.3
    kinds = [set(r.kinds) for r in labelled.groupBy(aside).agg(F.collect_set(label_col).alias("kinds")).collect()]
    if len(set().union(*kinds)) < 2:
        return None
    if len(kinds) == 2 and all(len(k) > 1 for k in kinds):
        return ~aside, aside
    return F.lit(True), F.lit(True)
