"""Exact de-duplication of texts by deterministic block naming.

Each normalised text is cut into blocks of fixed size.  Equal blocks get one
integer name; then each run of ``RUN`` adjacent names is named in turn, until
one name is left for each text.  Two texts have the same final name if
and only if they are equal: every step compares whole keys, so no hash
collision can merge two texts.

Defined cases: a null text counts as empty, and all empty texts are equal;
rows with the same id and the same text are one document repeated, of which
one row stays; a row with a null id stays only where its group has no other id.  An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.naming import name_keys
from tripkit.llm.tables import free_name, read_corpus_table
from tripkit.sources.workspace import saved

BLOCK_BYTES = 512
#: How many adjacent names get one name at the next level: few levels, each of which costs several jobs.
RUN = 16


def normalised_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def name_texts(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """A ``name`` for each row of (id, check, body), the same for equal ``body``.

    ``check`` tells rows with one id but different bodies apart.  Returns
    (id, check, name), one row for each pair of id and check.
    """
    body = F.col("body")
    starts = F.sequence(F.lit(0), F.greatest(F.length(body) - 1, F.lit(0)), F.lit(block_bytes))
    blocks = F.transform(starts, lambda at: F.substring(body, at + 1, F.lit(block_bytes)))
    cut = texts.select("id", "check", F.posexplode(blocks).alias("at", "key"), blocks_of(body, block_bytes))
    named, finished = name_keys(cut), []
    for level in range(1, 64):
        finished.append(named.where("width = 1").select("id", "check", "name"))
        open_rows = named.where("width > 1")
        if open_rows.isEmpty():
            break
        places = [F.max(F.when(F.col("at") % RUN == i, F.col("name"))) for i in range(RUN)]
        runs = open_rows.groupBy(
            "id", "check", F.expr(f"at div {RUN}").cast("int").alias("at"), F.ceil(F.col("width") / RUN).cast("int").alias("width")
        ).agg(F.encode(F.concat_ws(":", *places), "UTF-8").alias("key"))
        named = name_keys(runs, level)
    return reduce(DataFrame.unionByName, finished).distinct()


def blocks_of(body: Column, block_bytes: int) -> Column:
    """The number of blocks that ``body`` has, one at least."""
    return F.greatest(F.ceil(F.length(body) / block_bytes), F.lit(1)).cast("int").alias("width")


def find_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_check: bool = False
) -> DataFrame:
    """One row for each row of ``docs``: which row of its group of equal texts stays.

    Columns: the id, ``keep_id`` (the smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text; with ``with_check``
    also ``check``, a hash that tells rows with one id but different texts apart.
    """
    text = normalised_text(F.col(text_col))
    body = F.encode(text, "UTF-8")
    texts = docs.select(F.col(id_col).alias("id"), body.alias("body")).withColumn(
        "check", F.xxhash64("body")
    )
    names = name_texts(texts)
    digests = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(body).alias("check"), F.sha2(text, 256).alias("text_sha256")
    )
    same = digests["id"].eqNullSafe(names["id"]) & (digests["check"] == names["check"])
    members = saved(
        digests.join(names, same).select(digests["id"], digests["check"], "name", "text_sha256"), "text-names"
    )
    groups = members.groupBy("name").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return members.join(groups, "name").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        *["check"] * with_check,
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the smallest id."""
    check = F.xxhash64(F.encode(normalised_text(F.col(text_col)), "UTF-8"))
    # A struct compares null ids as equal, and one key serves the join and the last step.
    key = free_name(docs, "copy_key")
    keyed = docs.withColumn(key, F.struct(F.col(id_col).alias("id"), check.alias("check")))
    found = find_exact_copies(docs, id_col, text_col, with_check=True)
    dropped = found.where("not kept").select(
        F.struct(F.col(id_col).alias("id"), F.col("check")).alias(key)
    )
    return (
        keyed.join(dropped, key, "left_anti")
        .dropDuplicates([key])
        .select(*docs.columns)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, with the document that stays."""
    return find_exact_copies(read_corpus_table(spark, data_dir, "documents"))
