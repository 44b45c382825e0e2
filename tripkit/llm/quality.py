"""Document quality by co-training two views: the text and the page's metadata.

One classifier sees numbers measured in the text, the other only the source,
language and length.  Both start from the labelled documents.  In each round
either view labels the documents it is sure of, and the other view learns from
these.  How sure a view can be of good and of bad documents is measured on
labelled documents kept aside, so a view that tells nothing passes nothing on.
In the end both are calibrated on the documents kept aside, and a logistic
regression weighs the calibrated views for the final score.

Defined cases: a null text counts as empty, null metadata as a value of its
own; documents without a label are scored too; repeated rows get equal scores.
Without labels of both kinds there is nothing to learn: each document gets the
score ``UNKNOWN`` and is kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.classifiers import fit_calibration, labelled_parts, measure_texts, raw_score, reread, with_vector
from tripkit.llm.tables import read_corpus_table
from tripkit.sources.workspace import saved

ROUNDS = 2
#: A view is sure of scores at which it errs at most this much as often as one label for all documents would.
SURE_ERRORS = 0.2
#: How many documents kept aside must have such scores.
SURE_CHECKED = 20
TREES, DEPTH = 20, 6
BUCKETS = 16
REJECT_BELOW = 0.5
#: The score of all documents where no labels tell good from bad.
UNKNOWN = 0.5

TEXT_FEATURES = (
    "capitals", "digits", "signs", "spaces", "lines", "word_length", "distinct_words", "distinct_lines", "short_words", "packed_size", "words"
)
META_FEATURES = ("chars", *[f"source_{i}" for i in range(BUCKETS)], *[f"lang_{i}" for i in range(BUCKETS)])

_CAPITALS, _DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def measure_text(text: str) -> list[float]:
    """``TEXT_FEATURES`` of a text: rates that tell prose from debris."""
    raw = text.encode("utf-8", "surrogatepass")
    words, lines = raw.split(), raw.split(b"\n")
    size, n = len(raw) or 1, len(words) or 1
    rate = lambda chars: (len(raw) - len(raw.translate(None, chars))) / size
    return [
        rate(_CAPITALS), rate(_DIGITS), rate(_SIGNS), rate(b" \t"), len(lines) / n,
        sum(map(len, words)) / n, len(set(words)) / n, len(set(lines)) / len(lines),
        sum(len(w) < 3 for w in words) / n, len(zlib.compress(raw, 1)) / size, float(len(words)),
    ]


def _metadata(source: Column, lang: Column, chars: Column) -> dict[str, Column]:
    bucket = lambda value: F.pmod(F.xxhash64(F.coalesce(value.cast("string"), F.lit("\0"))), F.lit(BUCKETS))
    columns = {"chars": F.log1p(F.greatest(F.coalesce(chars, F.lit(0)), F.lit(0)).cast("double"))}
    for name, value in (("source", source), ("lang", lang)):
        columns |= {f"{name}_{i}": (bucket(value) == i).cast("double") for i in range(BUCKETS)}
    return columns


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """(id, text_score, meta_score, score) for each row of ``docs``; high is good.

    ``docs`` also has ``source``, ``lang`` and ``n_chars``.
    """
    rows = docs.select(id_col, text_col, *[c.alias(n) for n, c in _metadata(F.col("source"), F.col("lang"), F.col("n_chars")).items()])
    rows = with_vector(rows, META_FEATURES, "meta").drop(*META_FEATURES)
    measured = with_vector(_measured(rows, id_col, text_col), TEXT_FEATURES, "text").drop(*TEXT_FEATURES)
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("of"), F.col(label_col).cast("double").alias("label")
    ).dropDuplicates(["of"])
    views = saved(measured.join(known, F.col(id_col) == F.col("of"), "left").drop("of"), "quality-views")
    labelled = views.where(F.col("label").isNotNull())
    parts = labelled_parts(labelled, id_col, "label", "aside")
    if parts is None:
        return views.select(id_col, *[F.lit(UNKNOWN).alias(c) for c in ("text_score", "meta_score", "score")])
    learned, checks = map(labelled.where, parts)
    given = exchange_labels(learned, views.where(F.col("label").isNull()), checks)
    models = {view: _fit(rows, view) for view, rows in given.items()}
    checked = saved(_scored(models, checks), "quality-checks")
    calibrations = {view: fit_calibration(checked, f"{view}_raw", "label") for view in models}

    def calibrated(rows: DataFrame) -> DataFrame:
        for view, calibration in calibrations.items():
            rows = calibration.transform(rows)
        odds = lambda p: F.log((F.col(p) + 0.01) / (1.01 - F.col(p)))
        names = ("text_odds", "meta_odds")
        rows = rows.withColumns({n: odds(f"{v}_raw_calibrated") for n, v in zip(names, models, strict=True)})
        return with_vector(rows, names, "odds")

    combined = LogisticRegression(featuresCol="odds", labelCol="label", regParam=0.001).fit(calibrated(checked).select("odds", "label"))
    combined = reread(combined, docs.sparkSession)
    return raw_score(combined, calibrated(_scored(models, views)), "score").select(
        id_col, F.col("text_raw_calibrated").alias("text_score"), F.col("meta_raw_calibrated").alias("meta_score"), "score"
    )


def exchange_labels(learned: DataFrame, pool: DataFrame, checks: DataFrame) -> dict[str, DataFrame]:
    """The rows that each view learns from: ``learned`` and those of ``pool`` that the other view is sure of.

    All have the vectors ``text`` and ``meta`` and a ``label``, which is null in ``pool``.
    """
    given = {"text": learned, "meta": learned}
    for _ in range(ROUNDS):
        models = {view: _fit(rows, view) for view, rows in given.items()}
        scored = saved(_scored(models, pool.unionByName(checks)), "quality-pool")
        for view, other in (("text", "meta"), ("meta", "text")):
            bad, good = sure_scores(scored.where("label is not null"), f"{other}_raw")
            score = F.round(f"{other}_raw", 2)
            label = F.when(score >= good, 1.0).when(score <= bad, 0.0)
            passed_on = scored.where("label is null").withColumn("label", label).where("label is not null")
            given[view] = learned.unionByName(passed_on.select(*learned.columns))
    return given


def sure_scores(checked: DataFrame, score_col: str) -> tuple[float, float]:
    """The greatest score, in hundredths, that surely means bad, and the least that surely means good.

    Where a view is never sure, its bound lies outside 0 to 1.
    """
    counts = checked.groupBy(F.round(score_col, 2).alias("score")).agg(F.count("*").alias("n"), F.sum("label").alias("good"))
    bins = sorted((r.score, r.n, r.good) for r in counts.collect())  # 101 at most
    total, good = sum(n for _, n, _ in bins), sum(g for _, _, g in bins)

    def bound(ordered: list, wrong_of: Callable[[int, float], float], never: float) -> float:
        found, seen, wrong = never, 0, 0.0
        for score, n, good_ones in ordered:
            seen, wrong = seen + n, wrong + wrong_of(n, good_ones)
            if seen >= SURE_CHECKED and wrong * total <= SURE_ERRORS * wrong_of(total, good) * seen:
                found = score
        return found

    low, high = bound(bins, lambda n, g: g, -1.0), bound(bins[::-1], lambda n, g: n - g, 2.0)
    return (low, high) if low < high else (-1.0, 2.0)


def _scored(models: dict, rows: DataFrame) -> DataFrame:
    for view, model in models.items():
        rows = raw_score(model, rows, f"{view}_raw")
    return rows


def _measured(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Text features beside the metadata vector, which travels through Python as an array."""
    plain = rows.withColumn("meta", vector_to_array("meta"))
    return measure_texts(plain, text_col, TEXT_FEATURES, measure_text).withColumn("meta", array_to_vector("meta"))


def _fit(rows: DataFrame, view: str):
    forest = RandomForestClassifier(featuresCol=view, labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1)
    return reread(forest.fit(rows.select(view, "label")), rows.sparkSession)


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those that are more likely bad than good."""
    rejected = score_quality(docs, labels, id_col).where(F.col("score") < REJECT_BELOW).select(id_col).distinct()
    return docs.join(rejected, id_col, "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document by text, by metadata and by both."""
    scored = score_quality(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))
    return scored.withColumn("kept", F.col("score") >= REJECT_BELOW)
