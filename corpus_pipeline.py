"""From crawled documents to a training mix, in five stages.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame.
All but the last keep the columns of ``docs``.  The result of a stage is
written as Parquet and read again for the next one, so a lost executor or a
stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.llm.decontamination import drop_contaminated
from tripkit.llm.exact_copies import drop_exact_copies
from tripkit.llm.mixing import mix_texts
from tripkit.llm.near_copies import drop_near_copies
from tripkit.llm.quality import drop_low_quality
from tripkit.llm.tables import read_corpus_table
from tripkit.sources.workspace import saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that text and metadata together call bad."""
    return drop_low_quality(docs, read_corpus_table(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def keep_clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark text to a good part."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into blocks and mix their sources to target weights."""
    return mix_texts(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", keep_clean_documents),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
